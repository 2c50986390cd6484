"""Compaction of the small files created by repeated appends. Table contents are unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stridebeat import schemas, storage
from stridebeat.functions.sql_text import identifier
from stridebeat.operators.joins import broadcast_if_small
from stridebeat.scratch import materialize, temporary_results
from stridebeat.session import get_shuffle_partitions
from stridebeat.sinks.tables import Layout, replace_partitions, replace_rows

TARGET_BYTES = 128 * 2**20

# File lists above this size use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_FILES = 200_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact each partition into as few files as the `target_bytes` file size allows.

    Partitions already at or below that file count are skipped, and an unpartitioned table is
    treated as one partition. Existing files are preserved on failure. Returns one row per
    partition that has files, with `files_before`, `bytes_before` and `files_after`.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    layout = Layout.of(spark, table)
    partition_cols = list(map(identifier, layout.partition_by))
    with temporary_results(spark) as keep_result:
        files_before = materialize(_list_data_files(df, layout))
        plan_df = materialize(_plan_compaction(files_before, layout, target_bytes))
        if not plan_df.isEmpty():
            write = replace_partitions if partition_cols else replace_rows
            write(_repartition_for_compaction(df, plan_df, layout), table)
        all_files = files_before.withColumn("_is_old", lit(True)).union(
            _list_data_files(df, layout).withColumn("_is_old", lit(False))
        )
        is_old = col("_is_old")
        return keep_result(
            all_files.groupBy(*partition_cols).agg(
                count_if(is_old).alias("files_before"),
                F.sum(when(is_old, col("_bytes"))).alias("bytes_before"),
                count_if(~is_old).alias("files_after"),
            )
        )


def _list_data_files(df: DataFrame, layout: Layout) -> DataFrame:
    """List each `_file` in a table with its partition values and `_bytes`, without opening it."""
    file_schema = StructType.fromDDL(_BINARY_FILE_SCHEMA)
    schema = schemas.merge_schemas(
        file_schema, schemas.select_fields(df.schema, *layout.partition_by)
    )
    files_df = df.sparkSession.read.load(
        storage.escape_glob(layout.location),
        "binaryFile",
        schema,
        recursiveFileLookup=not layout.partition_by,
    )
    return files_df.select(
        *map(identifier, layout.partition_by),
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_size").alias("_bytes"),
    )


def _partition_key(layout: Layout) -> Column:
    """Build a string key that uniquely identifies each partition, including the null partition."""
    values = [col(identifier(name)).cast("string") for name in layout.partition_by]
    return to_json(array(lit(""), *values))


def _plan_compaction(
    files_df: DataFrame, layout: Layout, target_bytes: int
) -> DataFrame:
    """Return each `_file` to compact, with its `_partition` and `_target` output file index."""
    window = Window.partitionBy("_partition")
    target_file_count = ceil(F.sum("_bytes").over(window) / target_bytes)
    byte_offset = F.sum("_bytes").over(window.orderBy("_file")) - col("_bytes")
    return (
        files_df.withColumn("_partition", _partition_key(layout))
        .withColumn("_target", floor(byte_offset / target_bytes))
        .withColumn("_is_crowded", count("*").over(window) > target_file_count)
        .filter("_is_crowded")
        .select("_file", "_partition", "_target")
    )


def _repartition_for_compaction(
    df: DataFrame, plan_df: DataFrame, layout: Layout
) -> DataFrame:
    """Repartition the rows being compacted so that each target file is written by one task."""
    # The collect is bounded: at most one row per table partition.
    target_counts = dict(
        plan_df.groupBy("_partition").agg(count_distinct("_target")).collect()
    )
    return (
        df.withColumn("_file", col("_metadata.file_path"))
        .filter(_partition_key(layout).isin(*target_counts))
        .join(broadcast_if_small(plan_df, _MAX_BROADCAST_FILES), "_file", "left")
        .withColumn("_target", xxhash64("_partition", "_target"))
        .drop("_file", "_partition")
        .repartition(
            max(sum(target_counts.values()), get_shuffle_partitions(df.sparkSession)),
            "_target",
        )
        .drop("_target")
    )


def sort_table(spark: SparkSession, table: str, order_by: Sequence[str]) -> None:
    """Rewrite a whole table as large, range-sorted files to improve data skipping."""
    spark.catalog.refreshTable(table)
    partition_by = Layout.of(spark, table).partition_by
    # Use the Spark partition ID as the last sort key so that a hot value can span several ranges.
    salted_df = spark.table(table).withColumn("_task", spark_partition_id())
    replace_rows(
        salted_df.orderBy(*partition_by, *order_by, "_task").drop("_task"), table
    )
