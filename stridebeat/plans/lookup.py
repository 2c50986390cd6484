"""Load a folder of daily CSV logs into the consolidated export and the three keyed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from stridebeat.lookup.logs import CONSOLIDATED, export_plays, extract_plays, read_logs
from stridebeat.lookup.model import LOOKUP_TABLES
from stridebeat.lookup.tables import load_lookup_table
from stridebeat.operators.frames import create_literal_df, union_all
from stridebeat.quality.checks import read_catalog_tables, count_rows
from stridebeat.scratch import temporary_results
from stridebeat.session import run_concurrently
from stridebeat.sinks.keyed import KeyedTable
from stridebeat.sinks.rejects import quarantine, rejects_of
from stridebeat.sinks.tables import create_database
from stridebeat.sources.files import FileSet


def consolidate_logs(
    spark: SparkSession, source: FileSet | str, database: str, folder: str | None = None
) -> int:
    """Merge the plays from all logs into one quoted CSV dataset and return its row count."""
    create_database(spark, database)
    with temporary_results(spark):
        logs = read_logs(spark, source)
        export_table, _ = run_concurrently(
            spark,
            lambda: export_plays(extract_plays(logs), database, folder),
            lambda: quarantine(logs, database, CONSOLIDATED),
        )
    return spark.table(export_table).count()


def load_lookup_tables(
    spark: SparkSession, source: FileSet | str, database: str
) -> DataFrame:
    """Read the logs once, overwrite the export, and upsert into the three keyed tables.

    The load is idempotent, so it is safe to rerun after a failure. Returns each table's counts of
    stored rows, distinct partition keys and rejected rows.
    """
    create_database(spark, database)
    with temporary_results(spark):
        logs = read_logs(spark, source)
        _, _, *keyed_tables = run_concurrently(
            spark,
            lambda: export_plays(extract_plays(logs), database),
            lambda: quarantine(logs, database, CONSOLIDATED),
            *[
                partial(load_lookup_table, logs, database, spec)
                for spec in LOOKUP_TABLES.values()
            ],
        )
    names = [CONSOLIDATED, *LOOKUP_TABLES]
    row_counts_df = count_rows(
        read_catalog_tables(spark, database, [*names, *map(rejects_of, names)])
    )
    key_counts_df = union_all(
        table.read().agg(
            lit(table.spec.name).alias("table_name"),
            count_distinct(*table.spec.partition_key).alias("n_partitions"),
        )
        for table in keyed_tables
    )
    row_counts, key_counts = map(
        dict, run_concurrently(spark, row_counts_df.collect, key_counts_df.collect)
    )
    return create_literal_df(
        spark,
        [
            (name, row_counts[name], key_counts.get(name), row_counts[rejects_of(name)])
            for name in names
        ],
        "table_name string, n_rows bigint, n_partitions bigint, n_rejected bigint",
    )


def drop_lookup_tables(spark: SparkSession, database: str) -> None:
    """Drop the three keyed tables. The export and other tables are unaffected."""
    for spec in LOOKUP_TABLES.values():
        KeyedTable(spark, database, spec).drop()
