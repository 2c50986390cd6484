"""Ranking and row numbering operators that avoid shuffling a whole group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from stridebeat.operators.frames import create_literal_df
from stridebeat.scratch import materialize


def latest_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values (nulls sort lowest).

    Ties are broken by the greatest values in the remaining columns, so the result is independent
    of row order. Partial aggregation keeps one row per key in each task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    latest_df = df.groupBy(*key).agg(
        F.max(struct(*order_by, *other_cols)).alias("_best")
    )
    return latest_df.select(*key, "_best.*").select(df.columns)


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position` column.

    Spark also applies the `row_number` limit before the shuffle (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so each task emits at most `k` rows per group.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def with_identity(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 0,
    step: int = 1,
    only: Column | None = None,
) -> DataFrame:
    """Prepend a gapless bigint surrogate key: `start`, `start + step` and so on.

    Rows are numbered within each partition and materialized so that a task retry cannot change
    the numbering. Each number is then offset by the row count of the preceding partitions. Rows
    are shuffled only if `order_by` is set. If `only` is set, non-matching rows get a null key.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    # The per-partition counter increments only when evaluated, so skipped rows leave no gaps.
    row_id = when(lit(True) if only is None else only, monotonically_increasing_id())
    numbered_df = materialize(
        ordered_df.withColumns({"_task": spark_partition_id(), "_row": row_id})
    )
    min_row_id = coalesce(F.min("_row"), lit(0))
    # Collects only one row per partition, regardless of data volume.
    stats = sorted(
        numbered_df.groupBy("_task").agg(min_row_id, count("_row")).collect()
    )
    offsets = accumulate((n_rows for _, _, n_rows in stats), initial=0)
    offsets_df = create_literal_df(
        df.sparkSession,
        [
            (partition, offset - min_id)
            for (partition, min_id, _), offset in zip(stats, offsets)
        ],
        "_task int, _shift bigint",
    )
    identity = (col("_row") + col("_shift")) * step + start
    return numbered_df.join(broadcast(offsets_df), "_task").select(
        identity.alias(id_col), *df.columns
    )


def build_value_dictionary(
    df: DataFrame, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Materialize the distinct values of `columns`, with 0-based IDs assigned in sort order."""
    return materialize(
        with_identity(df.select(*columns).distinct(), id_col, order_by=columns)
    )
