"""Event ingestion that tracks every input log line as loaded, repaired or quarantined.

Each event records its source file and line number. The load and replay jobs both skip lines that
are already loaded, so either is safe to rerun after a failure.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, lit

from stridebeat import schemas
from stridebeat.operators.joins import spread_join
from stridebeat.scratch import materialize, temporary_results
from stridebeat.sinks import rejects, tables
from stridebeat.sources.files import FileSet, Records
from stridebeat.sources.json_records import read_json, parse_json_permissive
from stridebeat.star.staging import resolve_event_paths

EVENT_LOG = tables.TableSpec(
    "event_log",
    schemas.merge_schemas(
        schemas.select_fields(schemas.RAW_LINE, *Records.PLACE),
        schemas.columns(outcome=schemas.TEXT, n_nulled=schemas.INT),
        schemas.EVENT,
        rejects.ORIGIN_SCHEMA,
    ),
    partition_by="period",
)

_LINE_LOCATION_COLUMNS = [*Records.PLACE, *rejects.ORIGIN_SCHEMA.names]

# Loaded lines are looked up in blocks, each encoded as a bigint bitmap with one bit per line.
_LINES_PER_BLOCK = 64


def _ensure_tables(spark: SparkSession, database: str) -> tuple[str, str]:
    """Create the event table and its rejects table if missing, and return their names."""
    table = tables.create_table(
        spark, tables.create_database(spark, database), EVENT_LOG
    )
    return table, rejects.create_rejects_table(spark, database, EVENT_LOG.name)


def load_event_log(
    spark: SparkSession,
    logs: FileSet | str,
    database: str,
    paths_file: str | None = None,
) -> None:
    """Append well-formed log lines to `event_log` and quarantine the malformed ones."""
    table, _ = _ensure_tables(spark, database)
    paths = resolve_event_paths(spark, paths_file)
    with temporary_results(spark):
        records = read_json(spark, logs, schemas.EVENT, paths, line_numbers=True)
        accepted_df, rejected_df = (
            _filter_new_lines(rejects.with_origin(lines_df, records.source), table)
            for lines_df in (records.accepted, records.rejected)
        )
        rejected_df = rejected_df.select(records.rejected.columns)
        rejects.quarantine(
            replace(records, rejected=rejected_df), database, EVENT_LOG.name
        )
        loaded_df = accepted_df.withColumns(
            {"outcome": lit("loaded"), "n_nulled": lit(0)}
        )
        tables.append_rows(loaded_df, table, loaded_df.columns)


def replay_rejects(
    spark: SparkSession, database: str, paths_file: str | None = None
) -> None:
    """Move quarantined JSON objects into `event_log`, nulling values that do not match the schema.

    Lines are replayed from the rejects table, so the source logs are not needed. Lines that are
    not JSON objects remain quarantined.
    """
    table, rejects_table = _ensure_tables(spark, database)
    rejected_df = spark.table(rejects_table)
    is_type_error = col("reason") == "type"
    lines_df = rejected_df.filter(is_type_error).select(
        *_LINE_LOCATION_COLUMNS, col("raw").alias("line")
    )
    parsed_df = parse_json_permissive(
        lines_df, schemas.EVENT, resolve_event_paths(spark, paths_file)
    )
    with temporary_results(spark):
        repaired_df = materialize(parsed_df).select(
            *_LINE_LOCATION_COLUMNS, "n_nulled", "record.*"
        )
        new_df = _filter_new_lines(repaired_df, table).withColumn(
            "outcome", lit("repaired")
        )
        # Append before removing lines from the rejects table, so a failure in between loses no data.
        tables.append_rows(rejects.repartition_by_period(new_df), table, new_df.columns)
        periods = rejects.get_distinct_periods(repaired_df)
        remaining_df = rejected_df.filter(col("period").isin(periods) & ~is_type_error)
        tables.replace_partitions(
            rejects.repartition_by_period(remaining_df), rejects_table, expected=periods
        )


def read_events_with_rejects(spark: SparkSession, database: str) -> DataFrame:
    """Return `event_log` plus one row with null event columns for each quarantined line."""
    table, rejects_table = _ensure_tables(spark, database)
    rejected_df = spark.table(rejects_table).select(
        *_LINE_LOCATION_COLUMNS,
        lit("quarantined").alias("outcome"),
        lit(0).alias("n_nulled"),
    )
    return spark.table(table).unionByName(rejected_df, allowMissingColumns=True)


def _filter_new_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Return the lines whose source file and line number are not yet in `table`.

    The lines are not shuffled if all of their files are new to the table.
    """
    spark = lines_df.sparkSession
    if not tables.has_files(spark, table):
        return lines_df
    block_cols = {
        "_file": rejects.full_path(),
        "_block": expr(f"line_no DIV {_LINES_PER_BLOCK}"),
    }
    line_mask = expr(f"shiftleft(1L, int(line_no % {_LINES_PER_BLOCK}))")
    incoming_df = lines_df.withColumns(block_cols)
    files_df = materialize(incoming_df.select("_file", "period").distinct())
    existing_df = spark.table(table).filter(
        col("period").isin(rejects.get_distinct_periods(files_df))
    )
    existing_df = existing_df.withColumns(block_cols).select(*block_cols, "line_no")
    existing_df = spread_join(existing_df, files_df, ["_file"], "left_semi")
    bitmaps_df = materialize(
        existing_df.groupBy(*block_cols).agg(bit_or(line_mask).alias("_bits"))
    )
    if bitmaps_df.isEmpty():
        return lines_df
    same_block = [incoming_df[name] == bitmaps_df[name] for name in block_cols]
    is_loaded = [*same_block, bitmaps_df["_bits"].bitwiseAND(line_mask) != 0]
    # Force a sort-merge join: repeated paths compress so well in Parquet that Spark would
    # underestimate the size and broadcast far too many blocks.
    return incoming_df.join(bitmaps_df.hint("merge"), is_loaded, "left_anti").drop(
        *block_cols
    )
