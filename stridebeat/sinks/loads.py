"""Reusable load steps: stage a feed, append facts, load a dimension, publish a table."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year
from pyspark.sql.types import StructType

from stridebeat import storage
from stridebeat.functions.sql_text import schema_to_ddl, identifier
from stridebeat.operators.joins import null_safe_anti_join
from stridebeat.scratch import materialize, temporary_results
from stridebeat.sinks.rejects import quarantine
from stridebeat.sinks.tables import (
    TableSpec,
    move_files_into_table,
    append_rows,
    conform_to_schema,
    create_table,
    database_folder,
    has_files,
    replace_rows,
    replace_table,
)
from stridebeat.sources.files import FileSet, Records
from stridebeat.sources.json_records import read_json, read_paths_file

APPEND = "append"
REPLACE = "replace"
TRUNCATE_INSERT = "truncate-insert"

_WRITERS = {APPEND: append_rows, REPLACE: replace_rows, TRUNCATE_INSERT: replace_rows}


def _get_writer(mode: str):
    if mode not in _WRITERS:
        raise ValueError(
            f"unknown load mode {mode!r}; use one of {', '.join(_WRITERS)}"
        )
    return _WRITERS[mode]


def load_dimension(df: DataFrame, table: str, mode: str = APPEND) -> None:
    """Load a dimension table by column position, using `append` or `truncate-insert` (overwrite).

    In either mode, existing rows are preserved if the load fails.
    """
    _get_writer(mode)(df, table)


def load_fact(
    df: DataFrame,
    table: str,
    columns: Sequence[str] | None = None,
    skip_existing_on: Sequence[str] = (),
    time_column: str | None = None,
    batch_name: str | None = None,
) -> None:
    """Append a batch to a fact table by column position, optionally into the given `columns`.

    Rows that match existing rows on `skip_existing_on` (using null-safe equality) are skipped,
    which makes retries idempotent. Duplicates within the batch are kept. Setting `time_column`
    to the timestamp among those columns lets the check skip files outside the batch's time
    range. With a `batch_name`, the appended rows can be retrieved by `read_batch`.
    """
    spark = df.sparkSession
    if time_column is not None and time_column not in skip_existing_on:
        raise ValueError("time_column must be one of skip_existing_on")
    if not skip_existing_on or not has_files(spark, table):
        append_rows(df, table, columns, batch_name)
        return
    spark.catalog.refreshTable(table)
    existing_df = spark.table(table)
    with temporary_results(spark):
        batch_df = materialize(conform_to_schema(df, existing_df.schema, columns))
        if time_column is not None:
            existing_df = existing_df.filter(
                _build_time_range_filter(batch_df, time_column)
            )
        append_rows(
            null_safe_anti_join(batch_df, existing_df, skip_existing_on),
            table,
            batch=batch_name,
        )


def _build_time_range_filter(batch_df: DataFrame, time_column: str) -> Column:
    """Build a predicate that covers every timestamp in `batch_df`.

    It uses separate ranges for timestamps before, within and after 2000-2099, so that a few
    outliers do not widen a single range enough to defeat data skipping.
    """
    timestamp = col(time_column)
    data_type = batch_df.schema[time_column].dataType
    # Collect the bounds as strings because a Python datetime cannot represent every timestamp.
    bounds_df = batch_df.groupBy(year(timestamp) < 2000, year(timestamp) > 2099).agg(
        F.min(timestamp).cast("string").alias("first"),
        F.max(timestamp).cast("string").alias("last"),
    )
    range_filters = [
        timestamp.between(
            lit(bounds.first).cast(data_type), lit(bounds.last).cast(data_type)
        )
        for bounds in bounds_df.collect()
        if bounds.first is not None
    ]
    return reduce(or_, range_filters, timestamp.isNull())


def publish_table(
    df: DataFrame,
    database: str,
    name: str,
    mode: str = APPEND,
    folder: str | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> str:
    """Write rows by column name, creating the table or evolving its schema, and return its name.

    New columns are added to the table without rewriting existing files, and read as null for
    earlier rows. `folder`, `file_format` and `options` apply only to a new table, which is
    registered in the catalog only after its first rows are written.
    """
    spark = df.sparkSession
    write = _get_writer(mode)
    spec = TableSpec(name, df.schema, file_format=file_format, options=options or {})
    folder = folder or storage.join(database_folder(spark, database), name)
    table_exists = spark.catalog.tableExists(identifier(database, name))
    if not table_exists and storage.first_entry(spark, folder) is None:
        return replace_table(df, database, spec, folder)
    table = create_table(spark, database, spec, folder)
    existing_cols = {column.lower() for column in spark.table(table).columns}
    new_fields = StructType(
        [field for field in df.schema if field.name.lower() not in existing_cols]
    )
    if new_fields:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({schema_to_ddl(new_fields)})")
    write(df, table, df.columns)
    return table


def stage_records(
    records: Records,
    database: str,
    spec: TableSpec,
    mode: str = REPLACE,
    strict: bool = False,
    keep_other_rejects: bool = True,
) -> str:
    """Load a parsed feed into a staging table, quarantining its malformed records.

    If `strict`, any malformed record fails the load before the staging table is modified. The
    materialized files are moved into the table when possible, so `records` must not be reused.
    """
    spark = records.accepted.sparkSession
    write = _get_writer(mode)
    columns = spec.schema.names
    quarantine(records, database, spec.name, keep_other_rejects)
    if strict:
        records.require_clean()
    table = create_table(spark, database, spec)
    can_move_files = records.folder and set(records.rows.dtypes) == set(
        spark.table(table).dtypes
    )
    if not (
        can_move_files
        and move_files_into_table(spark, records.folder, table, replace=mode != APPEND)
    ):
        write(records.accepted.select(*map(identifier, columns)), table, columns)
    return table


def stage_json(
    spark: SparkSession,
    source: FileSet | str,
    database: str,
    spec: TableSpec,
    json_paths: Sequence[str] | str | None = None,
    whole_files: bool = False,
    mode: str = REPLACE,
    strict: bool = False,
) -> str:
    """Stage JSON Lines, or one record per file with `whole_files`, and return the table name.

    `json_paths` lists one JSON path per column, or names a file containing that list. If omitted,
    columns are matched to JSON keys by name, case-insensitively. The `file_path` and `line_no`
    columns are not mapped to a path or key: they hold the record's source location.
    """
    data_schema = StructType(
        [field for field in spec.schema if field.name not in Records.PLACE]
    )
    if isinstance(json_paths, str):
        json_paths = read_paths_file(spark, json_paths)
    include_line_numbers = "line_no" in spec.schema.names
    with temporary_results(spark):
        records = read_json(
            spark, source, data_schema, json_paths, whole_files, include_line_numbers
        )
        return stage_records(records, database, spec, mode, strict)
