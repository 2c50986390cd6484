"""External table registration. Dropping an external table does not delete its files."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stridebeat import schemas, storage
from stridebeat.functions.sql_text import (
    schema_to_ddl,
    identifier,
    quote_literal,
    format_options,
)
from stridebeat.sinks.tables import create_view
from stridebeat.sources.json_records import accepted_records_sql


def register_files(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: StructType,
    file_format: str,
    **options: str,
) -> str:
    """Create an external table that reads `path` recursively, unless the table already exists."""
    table = identifier(database, name)
    table_options = {"recursiveFileLookup": "true", **options}
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_to_ddl(schema)}) USING {file_format}"
        f" OPTIONS ({format_options(table_options)})"
        f" LOCATION {quote_literal(storage.qualify_path(spark, path))}"
    )
    return table


def register_json_table(
    spark: SparkSession, database: str, name: str, folder: str, schema: StructType
) -> str:
    """Register a typed table over a folder of JSON Lines files, applying `schema` on read.

    Keys match case-insensitively, and blank and malformed lines are skipped. Spark's JSON
    tables support neither, so `name` is a view over an external text table `<name>_lines`.
    Registering again refreshes the table to pick up new files. The folder must exist.
    """
    storage.require_folder(spark, folder)
    raw_name = f"{name}_lines"
    raw_schema = schemas.columns(line=schemas.TEXT)
    raw_table = register_files(
        spark, database, raw_name, folder, raw_schema, "text", lineSep="\n"
    )
    spark.catalog.refreshTable(raw_table)
    view_sql = accepted_records_sql(f"SELECT line FROM {raw_table}", schema)
    return create_view(spark, database, name, view_sql, backed_by=[raw_name])
