"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import stridebeat
from stridebeat.llm.arrays import slice_by_size, to_numpy

# A task processes this many bytes of text at a time, or a single text if that is larger.
SLICE_BYTES = 8 * 2**20

Batches = Iterator[pa.RecordBatch]


def add_package_to_workers(spark: SparkSession) -> None:
    """Make this package importable by local Python workers. On a cluster, use `--py-files`."""
    sc = spark.sparkContext
    root = str(Path(stridebeat.__file__).parents[1])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, *paths]))


def clean_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def split_text_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches to about `limit` bytes of `column` each. The column must not contain nulls."""
    for batch in batches:
        for row_slice in slice_by_size(
            to_numpy(pc.binary_length(batch[column])), limit
        ):
            yield batch[row_slice]


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as a scalar Arrow UDF, about `limit` bytes at a time. Texts must not be null."""
    add_package_to_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def per_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(to_numpy(pc.binary_length(batch)), limit):
                yield func(batch[row_slice]).cast(arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it to filter its result.
    return per_text.asNondeterministic()(texts)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields its results as dictionaries of columns."""
    add_package_to_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield from pa.Table.from_pydict(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)
