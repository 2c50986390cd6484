"""Create, write and drop file-based catalog tables.

A static overwrite deletes the old files before the new ones exist, so a failed job leaves an
empty table. A dynamic partition overwrite stages its files and commits them only when every
task has succeeded. To give full-table overwrites the same guarantee, an unpartitioned table
stores its rows in a single partition folder, `<folder>/snapshot=current`, which is its catalog
location. Each load has a subfolder there, so all files are at the same depth and path-based
readers see the same rows.

Concurrent writes to the same table are not supported.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stridebeat import storage
from stridebeat.functions.sql_text import (
    schema_to_ddl,
    identifier,
    quote_literal,
    format_options,
)
from stridebeat.operators.frames import create_literal_df
from stridebeat.scratch import materialize, new_scratch_path, temporary_results

log = logging.getLogger(__name__)

_SNAPSHOT_COLUMN = "snapshot"
_SNAPSHOT_VALUE = "current"
_SNAPSHOT_PARTITION = f"{_SNAPSHOT_COLUMN}={_SNAPSHOT_VALUE}"
_BATCH_COLUMN, _FIRST_BATCH = "load_batch", "base"

# Table properties: whether this library owns a table's files, and a view's backing tables.
_OWNS_FILES = "stridebeat.owns_files"
_BACKED_BY = "stridebeat.backed_by"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, storage settings and declared constraints.

    File-based tables do not enforce constraints; `key`, `required` and `max_bytes` are used by
    the checks in `stridebeat.quality`.
    """

    name: str
    schema: StructType
    key: str | None = None
    required: tuple[str, ...] = ()
    max_bytes: Mapping[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Layout:
    """A table's location, file format, options and partitioning, as recorded in the catalog."""

    location: str
    file_format: str
    options: Mapping[str, str]
    partition_by: Sequence[str]

    @staticmethod
    def of(spark: SparkSession, table: str) -> "Layout":
        """Read the layout of `table` from the catalog."""
        metadata = _describe_table(spark, table)
        options = metadata.get("storage_properties", {})
        return Layout(
            metadata["location"],
            metadata["provider"],
            {key: value for key, value in options.items() if key.lower() != "path"},
            metadata.get("partition_columns", []),
        )

    @staticmethod
    def in_folder(folder: str, spec: TableSpec) -> "Layout":
        """Return the layout that `create_table` uses for a table in `folder`."""
        if spec.partition_by:
            return Layout(folder, spec.file_format, spec.options, [spec.partition_by])
        return Layout(
            storage.join(folder, _SNAPSHOT_PARTITION),
            spec.file_format,
            spec.options,
            [],
        )

    @property
    def is_snapshot(self) -> bool:
        """Whether all rows are in a single snapshot partition that can be replaced as a unit."""
        return self.location.endswith(f"/{_SNAPSHOT_PARTITION}")

    @property
    def folder(self) -> str:
        """The table's root folder, without the snapshot partition."""
        return self.location.removesuffix(f"/{_SNAPSHOT_PARTITION}")

    def batch_folder(self, batch: str) -> str:
        """Return the folder that holds one batch of an unpartitioned table."""
        return storage.join(self.location, f"{_BATCH_COLUMN}={batch}")


def _describe_table(spark: SparkSession, table: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])


def is_view(spark: SparkSession, table: str) -> bool:
    """Return whether a catalog name refers to a view."""
    return _describe_table(spark, table)["type"] == "VIEW"


def create_database(
    spark: SparkSession, database: str, folder: str | None = None
) -> str:
    """Create a database if it does not exist, in `folder` or else in the session's warehouse.

    On a cluster, Spark's default warehouse is rejected because it is local to each node.
    """
    uses_local_warehouse = not folder and _has_local_warehouse(spark)
    if uses_local_warehouse and not spark.catalog.databaseExists(identifier(database)):
        raise RuntimeError(
            f"give the database {database} a folder, or set spark.sql.warehouse.dir to one,"
            " that every executor can reach"
        )
    location_clause = (
        f" LOCATION {quote_literal(storage.qualify_path(spark, folder))}"
        if folder
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}{location_clause}")
    return database


def _has_local_warehouse(spark: SparkSession) -> bool:
    if spark.sparkContext.master.startswith("local"):
        return False
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return re.fullmatch("file:.*/spark-warehouse/?", warehouse) is not None


def use_database(spark: SparkSession, database: str, folder: str | None = None) -> None:
    """Create a database if it does not exist, and set it as the current database."""
    spark.sql(f"USE {identifier(create_database(spark, database, folder))}")


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared checkpoint folder for one-off runs."""
    return create_database(
        spark, f"stridebeat_{uuid.uuid4().hex}", new_scratch_path(spark)
    )


def database_folder(spark: SparkSession, database: str) -> str:
    """Return the location URI of a database."""
    return spark.catalog.getDatabase(identifier(database)).locationUri


def create_table(
    spark: SparkSession, database: str, spec: TableSpec, folder: str | None = None
) -> str:
    """Create a table if it does not exist, and return its quoted name.

    Existing data in its folder becomes queryable again, which lets a session without a
    persistent metastore recover tables from earlier runs.
    """
    table = identifier(database, spec.name)
    if spark.catalog.tableExists(table):
        return table
    layout = _plan_layout(spark, database, spec, folder)
    options = {**spec.options, "partitionOverwriteMode": "static"}
    if spec.partition_by:
        partition_clause = f"PARTITIONED BY ({identifier(spec.partition_by)})"
    else:
        partition_clause = ""
        options["recursiveFileLookup"] = "true"
    storage.make_folder(spark, layout.location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_to_ddl(spec.schema)}) USING {spec.file_format}"
        f" OPTIONS ({format_options(options)}) {partition_clause}"
        f" LOCATION {quote_literal(storage.qualify_path(spark, layout.location))}"
        f" TBLPROPERTIES ({format_options({_OWNS_FILES: 'true'})})"
    )
    if spec.partition_by and storage.first_entry(spark, layout.location):
        spark.catalog.recoverPartitions(table)
    return table


def _plan_layout(
    spark: SparkSession, database: str, spec: TableSpec, folder: str | None
) -> Layout:
    folder = folder or storage.join(database_folder(spark, database), spec.name)
    return Layout.in_folder(folder, spec)


def replace_table(
    rows: DataFrame, database: str, spec: TableSpec, folder: str | None = None
) -> str:
    """Create or replace an unpartitioned table from rows that match the schema of `spec`.

    The catalog is updated only after the files are written, so a failure preserves the existing
    data and schema and does not register a new table.
    """
    spark = rows.sparkSession
    table = identifier(database, spec.name)
    layout = _plan_layout(spark, database, spec, folder)
    metadata_changed = False
    if spark.catalog.tableExists(table):
        if (
            is_view(spark, table)
            or not (old_layout := Layout.of(spark, table)).is_snapshot
        ):
            raise ValueError(f"{table} is taken by another kind of table")
        storage_configs = {
            (storage.qualify_path(spark, x.folder), x.file_format)
            for x in (old_layout, layout)
        }
        schema_changed = schema_to_ddl(spark.table(table).schema) != schema_to_ddl(
            spec.schema
        )
        metadata_changed = schema_changed or len(storage_configs) > 1
    log.info("replacing %s", table)
    _replace_snapshot(rows.to(spec.schema), layout)
    if metadata_changed:
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.refreshTable(create_table(spark, database, spec, folder))
    return table


def create_view(
    spark: SparkSession, database: str, name: str, query: str, backed_by: Sequence[str]
) -> str:
    """Create or replace a view. `drop_tables` drops its `backed_by` tables along with it."""
    view = identifier(database, name)
    properties = format_options({_BACKED_BY: ",".join(backed_by)})
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ({properties}) AS {query}")
    return view


def has_files(spark: SparkSession, table: str) -> bool:
    """Return whether a table was written to since creation or truncation. Runs no Spark job."""
    return storage.first_entry(spark, Layout.of(spark, table).location) is not None


def truncate_table(spark: SparkSession, table: str) -> None:
    """Truncate a table by overwriting it, since Spark allows TRUNCATE only on managed tables."""
    layout = Layout.of(spark, table)
    if storage.first_entry(spark, layout.location) is None:
        return
    log.info("emptying %s", table)
    empty_df = create_literal_df(spark, [], spark.table(table).schema)
    if layout.is_snapshot:
        _truncate_snapshot(empty_df, layout)
        spark.catalog.refreshTable(table)
    else:
        empty_df.write.insertInto(table, overwrite=True)


def drop_tables(
    spark: SparkSession, database: str, names: Iterable[str], if_exists: bool = True
) -> None:
    """Drop tables and views from the catalog.

    Data is deleted for tables created by `create_table`. Files that were only registered are kept.
    """
    for name in names:
        table = identifier(database, name)
        if if_exists and not spark.catalog.tableExists(table):
            continue
        metadata = _describe_table(spark, table)
        properties = metadata.get("table_properties", {})
        if _OWNS_FILES in properties:
            truncate_table(spark, table)
        spark.sql(f"DROP {'VIEW' if metadata['type'] == 'VIEW' else 'TABLE'} {table}")
        if _BACKED_BY in properties:
            drop_tables(spark, database, properties[_BACKED_BY].split(","))


def reset_tables(
    spark: SparkSession, database: str, specs: Sequence[TableSpec]
) -> None:
    """Drop the tables and recreate them empty, also clearing data left by earlier sessions."""
    drop_tables(spark, database, [spec.name for spec in specs])
    for spec in specs:
        truncate_table(spark, create_table(spark, database, spec))


def conform_to_schema(
    rows: DataFrame, schema: StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Map `rows` by position onto `columns`, or else all of `schema`, as SQL INSERT does.

    Unlisted columns are set to null. A value incompatible with its column type raises an error.
    """
    target_cols = [name.lower() for name in columns or schema.names]
    unknown_cols = set(target_cols) - {name.lower() for name in schema.names}
    if unknown_cols:
        raise ValueError(f"the table has no column {', '.join(sorted(unknown_cols))}")
    if len(target_cols) != len(rows.columns):
        raise ValueError(
            f"{len(rows.columns)} values cannot fill {len(target_cols)} columns"
        )
    return rows.toDF(*target_cols).to(schema)


def append_rows(
    rows: DataFrame,
    table: str,
    columns: Sequence[str] | None = None,
    batch: str | None = None,
) -> None:
    """Append rows to a table by column position, optionally into the given `columns`.

    For an unpartitioned table created by `create_table`, the rows are committed together as one
    new folder, and a `batch` name makes the append idempotent: an existing batch is skipped.
    """
    log.info("appending to %s", table)
    spark = rows.sparkSession
    layout = Layout.of(spark, table)
    rows = conform_to_schema(rows, spark.table(table).schema, columns)
    if not layout.is_snapshot:
        if batch is not None:
            raise ValueError(
                f"{table} cannot take named batches; create it with create_table"
            )
        rows.write.insertInto(table)
        return
    batch = batch or uuid.uuid4().hex
    if not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError(
            f"a batch name takes only letters, digits and . - _ but is {batch!r}"
        )
    if not storage.exists(spark, layout.batch_folder(batch)):
        _overwrite_partitions(
            _with_partition_value(rows, _BATCH_COLUMN, batch),
            layout,
            layout.location,
            _BATCH_COLUMN,
        )
    if storage.first_entry(spark, layout.location) is None:
        storage.make_folder(spark, layout.batch_folder(batch))
    spark.catalog.refreshTable(table)


def move_files_into_table(
    spark: SparkSession, folder: str, table: str, replace: bool
) -> bool:
    """Move a scratch folder of Parquet files into a table to avoid rewriting the data.

    The files must match the table's schema. Returns False without making changes if the table
    is not a Parquet snapshot table or is on a different file system.
    """
    layout = Layout.of(spark, table)
    batch = uuid.uuid4().hex
    if not layout.is_snapshot or layout.file_format != "parquet":
        return False
    staging_folder = storage.join(layout.folder, f"_{batch}")
    try:
        storage.move(spark, folder, staging_folder)
    except OSError:
        return False
    log.info("moving files into %s", table)
    if replace:
        truncate_table(spark, table)
    storage.move(spark, staging_folder, layout.batch_folder(batch))
    spark.catalog.refreshTable(table)
    return True


def read_batch(spark: SparkSession, table: str, batch: str) -> DataFrame:
    """Read the rows appended under a `batch` name, without opening the table's other files."""
    batch_filter = col("_metadata.file_path").contains(f"/{_BATCH_COLUMN}={batch}/")
    return spark.table(table).filter(batch_filter)


def replace_rows(
    rows: DataFrame, table: str, columns: Sequence[str] | None = None
) -> None:
    """Overwrite the table with `rows`. Existing rows are preserved if computing `rows` fails.

    `rows` may be derived from the table itself. The name of the last appended batch is retained,
    so a stream that stopped right after appending it does not append it again on restart.
    """
    log.info("replacing the rows of %s", table)
    spark = rows.sparkSession
    layout = Layout.of(spark, table)
    rows = conform_to_schema(rows, spark.table(table).schema, columns)
    if not layout.is_snapshot:
        # Non-snapshot tables are overwritten in place, so materialize the new rows first.
        with temporary_results(spark):
            staged_df = materialize(rows)
            if layout.partition_by:
                truncate_table(spark, table)
            staged_df.write.insertInto(table, overwrite=True)
        return
    _replace_snapshot(rows, layout)
    spark.catalog.refreshTable(table)


def _replace_snapshot(rows: DataFrame, layout: Layout) -> None:
    spark = rows.sparkSession
    old_entry = storage.first_entry(spark, layout.location)
    batch_glob = storage.escape_glob(layout.batch_folder("")) + "*"
    latest_batch_folders = storage.glob_latest(spark, batch_glob)
    snapshot_df = _with_partition_value(rows, _SNAPSHOT_COLUMN, _SNAPSHOT_VALUE)
    _overwrite_partitions(snapshot_df, layout, layout.folder, _SNAPSHOT_COLUMN)
    # A dynamic overwrite with no rows replaces no partition, so truncate the old data explicitly.
    if old_entry and storage.exists(spark, old_entry):
        _truncate_snapshot(rows.limit(0), layout)
    new_files = storage.entries(spark, layout.location)
    first_batch_folder = layout.batch_folder(_FIRST_BATCH)
    storage.make_folder(spark, first_batch_folder)
    for path in new_files:
        storage.move(
            spark, path, storage.join(first_batch_folder, storage.basename(path))
        )
    for folder in latest_batch_folders:
        storage.make_folder(spark, folder)


def _truncate_snapshot(no_rows: DataFrame, layout: Layout) -> None:
    """Truncate with a batch-partitioned write, as an empty unpartitioned write leaves a file."""
    empty_batch_df = _with_partition_value(no_rows, _BATCH_COLUMN, _FIRST_BATCH)
    _overwrite_partitions(
        empty_batch_df, layout, layout.location, _BATCH_COLUMN, "static"
    )


def replace_partitions(
    rows: DataFrame, table: str, expected: Iterable[object] = ()
) -> None:
    """Overwrite only the partitions present in `rows`. No partition is changed on failure.

    Partitions listed in `expected` are overwritten even if they receive no rows.
    """
    log.info("replacing partitions of %s", table)
    spark = rows.sparkSession
    layout = Layout.of(spark, table)
    (partition_col,) = layout.partition_by
    old_files = {
        value: storage.first_entry(
            spark, storage.join(layout.location, f"{partition_col}={value}")
        )
        for value in expected
    }
    _overwrite_partitions(rows, layout, layout.location, partition_col)
    spark.catalog.recoverPartitions(table)
    for value, old_file in old_files.items():
        if old_file and storage.exists(spark, old_file):
            spark.sql(
                f"INSERT OVERWRITE {table} PARTITION ({identifier(partition_col)} = {quote_literal(str(value))})"
                " BY NAME SELECT * FROM {no_rows}",
                no_rows=create_literal_df(spark, [], rows.drop(partition_col).schema),
            )


def _with_partition_value(rows: DataFrame, column: str, value: str) -> DataFrame:
    if column in map(str.lower, rows.columns):
        raise ValueError(
            f"the column name {column} is reserved for the table's folders"
        )
    return rows.withColumn(column, lit(value))


def _overwrite_partitions(
    rows: DataFrame,
    layout: Layout,
    folder: str,
    partition_by: str,
    mode: str = "dynamic",
) -> None:
    (
        rows.write.format(layout.file_format)
        .options(**layout.options)
        .option("partitionOverwriteMode", mode)
        .partitionBy(partition_by)
        .save(folder, mode="overwrite")
    )
