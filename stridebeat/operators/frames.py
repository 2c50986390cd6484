"""Helpers for building, combining and inspecting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

_SCAN_PLAN_NODES = (
    "Project",
    "Filter",
    "Union",
    "LocalRelation",
    "Range",
    "InMemoryRelation",
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows filter pushdown."""
    return reduce(lambda acc, name: acc.filter(col(name).isNotNull()), columns, df)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as parameters or a job report, inlined in the query plan.

    Unlike a DataFrame made from a Python list, this has a known size and needs no Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files and tables of `df` without running a job."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan too small to give each core a split. Use before expensive transforms."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if get_input_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_column_scan(df: DataFrame) -> bool:
    """Return whether `df` only filters and projects Parquet, so rereading one column is cheap."""

    def is_scan(node) -> bool:
        if node.nodeName() == "LogicalRelation":
            return node.relation().toString().lower() == "parquet"
        children = node.children()
        return node.nodeName() in _SCAN_PLAN_NODES and all(
            is_scan(children.apply(i)) for i in range(children.size())
        )

    return is_scan(df._jdf.queryExecution().optimizedPlan())
