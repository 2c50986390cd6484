"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and gives
the optimizer accurate size statistics for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from stridebeat import storage

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(_get_local_temp_dir().name)
    return sc.getCheckpointDir()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local sessions, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="stridebeat-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return storage.join(get_checkpoint_dir(spark), f"stridebeat-{uuid.uuid4().hex}")


def new_scoped_path(spark: SparkSession) -> str:
    """Return a scratch path that is deleted when the enclosing `temporary_results` block exits."""
    return _new_path_in_scope(spark, _scope_dir.get())


def _new_path_in_scope(spark: SparkSession, scope: str | None) -> str:
    return storage.join(scope, uuid.uuid4().hex) if scope else new_scratch_path(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them to Parquet and return a DataFrame that reads them back."""
    return _store(_scope_dir.get(), rows)


def _store(scope: str | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = _new_path_in_scope(spark, scope)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(storage.escape_glob(path))


@contextmanager
def temporary_results(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all results materialized inside the block when it exits.

    The block gets its own scratch directory, and only that directory is deleted. DataFrames that
    read from it must not be used afterwards. Yields a variant of `materialize` that writes to the
    parent scope, for results that must outlive the block.
    """
    materialize_in_parent = partial(_store, _scope_dir.get())
    scratch_dir = new_scratch_path(spark)
    token = _scope_dir.set(scratch_dir)
    try:
        yield materialize_in_parent
    finally:
        _scope_dir.reset(token)
        file_system, path = storage.resolve(spark, scratch_dir)
        file_system.delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each action in the block completes.

    A job that materializes every step never reuses its shuffle files, which would otherwise fill
    executor disks until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
