"""JSON and CSV file exports for consumers outside Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridebeat import storage
from stridebeat.sinks.loads import REPLACE, publish_table

# RFC 4180: quotes are doubled, a backslash is an ordinary character, and nothing is trimmed.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "quoteAll": "true",
    "lineSep": "\n",
}


def append_json(
    df: DataFrame,
    folder: str,
    compression: str = "none",
    partition_by: Sequence[str] = (),
) -> None:
    """Append rows to a folder as JSON Lines, optionally compressed. Existing files are unchanged.

    With `partition_by`, rows are rebalanced first so that a small partition gets one file and a
    large one is still written by many tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.partitionBy(list(partition_by)).json(
        folder, mode="append", compression=compression
    )


def read_json_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder written by `append_json`. `schema` must include the partition columns."""
    return (
        spark.read.schema(schema).json(storage.escape_glob(folder)).select(schema.names)
    )


def export_quoted_csv(
    df: DataFrame, database: str, name: str, folder: str | None = None
) -> str:
    """Overwrite a table with UTF-8 CSV files that have a header and every field quoted."""
    return publish_table(
        df, database, name, REPLACE, folder, "csv", _QUOTED_CSV_OPTIONS
    )


def read_quoted_csv(spark: SparkSession, table: str) -> DataFrame:
    """Read a table written by `export_quoted_csv`. Empty text fields become empty strings."""
    return spark.table(table).fillna("")
