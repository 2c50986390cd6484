"""Reject tables, which quarantine the records rejected during table loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract, translate, when
from pyspark.sql.types import StructType

from stridebeat import schemas
from stridebeat.operators.joins import spread_join
from stridebeat.scratch import materialize, temporary_results
from stridebeat.sinks import tables
from stridebeat.sources.files import Records

ORIGIN_SCHEMA = schemas.columns(source=schemas.TEXT, period=schemas.TEXT)

# Matches the last year and month in a path, as in 2024/11/ or 2024-11-05.
_MONTH_IN_PATH = r"^.*(?<!\d)((?:19|20)\d\d[-/](?:0[1-9]|1[0-2]))(?![\dA-Za-z])"


def rejects_of(name: str) -> str:
    """Return the name of the reject table for table `name`."""
    return f"{name}_rejects"


def full_path() -> Column:
    """Build a file's full path from its `source` folder and relative `file_path`."""
    return concat_ws("/", "source", "file_path")


def with_origin(df: DataFrame, source: str) -> DataFrame:
    """Add the `source` folder and the `period` parsed from the path. Requires `file_path`."""
    month = translate(regexp_extract(full_path(), _MONTH_IN_PATH, 1), "/", "-")
    period = when(month != "", month).otherwise("undated")
    return df.withColumn("source", lit(source)).withColumn("period", period)


def create_rejects_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType = schemas.REJECTED_RECORD,
) -> str:
    """Create `<name>_rejects` for rejected records with the given schema, and return its name."""
    table_schema = schemas.merge_schemas(schema, ORIGIN_SCHEMA)
    spec = tables.TableSpec(rejects_of(name), table_schema, partition_by="period")
    return tables.create_table(spark, database, spec)


def quarantine(
    records: Records, database: str, name: str, keep_others: bool = True
) -> str:
    """Write a load's rejected records to `<name>_rejects` and return the table name.

    They replace earlier rejects from the same input files, so reruns create no duplicates and
    reloading a corrected file clears its rejects. Rejects from other files are kept unless
    `keep_others` is False, as in a full reload. New files need only an append, while reloaded
    files with earlier rejects require rewriting their `period` partitions.
    """
    spark = records.rejected.sparkSession
    rejected_df = with_origin(records.rejected, records.source)
    table = create_rejects_table(spark, database, name, records.rejected.schema)
    if not tables.has_files(spark, table):
        tables.append_rows(repartition_by_period(rejected_df), table)
    elif not keep_others:
        tables.replace_rows(repartition_by_period(rejected_df), table)
    else:
        with temporary_results(spark):
            _replace_rejects(
                table, rejected_df, with_origin(records.files, records.source)
            )
    return table


def _replace_rejects(table: str, rejected_df: DataFrame, files_df: DataFrame) -> None:
    spark = rejected_df.sparkSession
    spark.catalog.refreshTable(table)
    files_df = materialize(files_df.select(full_path().alias("_file"), "period"))
    existing_df = spark.table(table).withColumn("_file", full_path())
    candidates_df = existing_df.filter(
        col("period").isin(get_distinct_periods(files_df))
    )
    stale_periods = get_distinct_periods(
        spread_join(candidates_df, files_df, ["_file"], "left_semi")
    )
    if not stale_periods:
        tables.append_rows(repartition_by_period(rejected_df), table)
        return
    affected_df = existing_df.filter(
        col("period").isin(*stale_periods, *get_distinct_periods(rejected_df))
    )
    retained_df = spread_join(affected_df, files_df, ["_file"], "left_anti").drop(
        "_file"
    )
    tables.replace_partitions(
        repartition_by_period(rejected_df.unionByName(retained_df)),
        table,
        expected=stale_periods,
    )


def get_distinct_periods(df: DataFrame) -> list[str]:
    """Collect the distinct `period` values. There is at most one per calendar month."""
    return [row.period for row in df.select("period").distinct().collect()]


def repartition_by_period(df: DataFrame) -> DataFrame:
    """Rebalance by `period` to limit small files while still writing large periods in parallel."""
    return df.hint("rebalance", "period")
