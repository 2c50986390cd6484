"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which is not the case once a side has been grouped by the join key. `spread_join` does not
have this limitation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stridebeat.functions.sql_text import identifier
from stridebeat.operators.frames import (
    drop_nulls,
    estimate_size_bytes,
    is_column_scan,
    create_literal_df,
)
from stridebeat.scratch import materialize
from stridebeat.session import run_concurrently, get_shuffle_partitions

# Hot key detection samples about this many bytes of the key column, subject to a minimum fraction.
# Sampling only affects load balancing: a missed or misclassified key still joins correctly.
_SAMPLE_BYTES = 32 * 2**20
_MIN_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 20

# Salt buckets are hash-partitioned, so each task needs several small ones to balance the load.
_SALTS_PER_TASK = 8

_FILTERING_JOINS = ("left_semi", "left_anti")

_HELPER_COLUMNS = (
    "_key_hash",
    "_left_share",
    "_right_share",
    "_n_left",
    "_n_right",
    "_matched",
)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow `df` if it fits the threshold or `max_rows`; else it joins by shuffle."""
    if fits_broadcast(df):
        return df
    materialized = materialize(df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    unique: bool = False,
) -> DataFrame:
    """Compute `left.join(right, on, how)`, salting hot keys to distribute them across tasks.

    `how` is inner, left, left_semi or left_anti. If a side is small enough, it is broadcast and no
    salting is needed. Otherwise the join keys are sampled to find those with too many input or
    output rows for one task. A side that is expensive to compute is materialized first to avoid
    recomputation. Hot keys are salted on one or both sides, and each salt bucket is joined to every
    bucket on the other side; other keys are never replicated. Set `unique` if `right` is unique on
    the join key to skip sampling it.
    """
    if how not in ("inner", "left", *_FILTERING_JOINS):
        raise ValueError(f"unsupported join type: {how}")
    on = list(on)
    right = drop_nulls(right, on)
    if how in ("inner", "left_semi"):
        left = drop_nulls(left, on)
    if how in _FILTERING_JOINS:
        right = right.select(on)
        if not fits_broadcast(right) and fits_broadcast(left):
            # Spark cannot broadcast the left side here, but its keys can prefilter the right.
            matching_keys = right.join(left.select(on), on, "left_semi")
            return left.join(matching_keys.distinct(), on, how)
        right, unique = right.distinct(), True
    if _has_small_side(left, right, how):
        return left.join(right, on, how)
    left, right = run_concurrently(
        left.sparkSession,
        lambda: _materialize_unless_scan(left),
        lambda: right if unique else _materialize_unless_scan(right),
    )
    if _has_small_side(left, right, how):
        return left.join(right, on, how)
    return _salted_join(left, right, on, how, unique)


def _has_small_side(left: DataFrame, right: DataFrame, how: str) -> bool:
    return fits_broadcast(right) or (how == "inner" and fits_broadcast(left))


def _materialize_unless_scan(df: DataFrame) -> DataFrame:
    return df if is_column_scan(df) else materialize(df)


def _salted_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str, unique: bool
) -> DataFrame:
    left, right = _with_key_hash(left, right, on)
    # Spark sorts numbers much faster than structs, so prefix a struct join key with its hash.
    is_struct = isinstance(left.schema[on[0]].dataType, StructType)
    join_keys = ["_key_hash", *on] if is_struct else on
    hot_keys = _find_hot_keys(left, None if unique else right)
    if not hot_keys:
        return left.join(right, join_keys, how).drop(*_HELPER_COLUMNS)

    salt_counts = create_literal_df(
        left.sparkSession, hot_keys, "_key_hash bigint, _n_left int, _n_right int"
    )
    # Null keys are hashed like any other value, so null skew is salted too.
    left, right = (
        side.join(broadcast(salt_counts), "_key_hash", "left").fillna(
            1, ["_n_left", "_n_right"]
        )
        for side in (left, right)
    )
    _, left_salt_counts, right_salt_counts = zip(*hot_keys)
    should_salt_left = max(left_salt_counts) > 1
    should_salt_right = max(right_salt_counts) > 1
    if should_salt_right:
        right = _assign_salt(right, "_n_right", "_right_share", in_turn=True)
    if should_salt_left:
        left = _assign_salt(left, "_n_left", "_left_share", in_turn=not unique)
        right = right.withColumn("_left_share", _explode_salts("_n_left"))
        join_keys = [*join_keys, "_left_share"]
    right = right.drop("_n_left", "_n_right")
    if not should_salt_right:
        return left.join(right, join_keys, how).drop(*_HELPER_COLUMNS)

    left = left.withColumn("_right_share", _explode_salts("_n_right"))
    joined = left.join(
        right.withColumn("_matched", lit(True)), [*join_keys, "_right_share"], how
    )
    # A key salted on the right always has matches, so an unmatched replica hit an empty bucket.
    is_valid = col("_matched").isNotNull() | (col("_n_right") == 1)
    return joined.filter(is_valid).drop(*_HELPER_COLUMNS)


def _with_key_hash(left: DataFrame, right: DataFrame, on: list[str]) -> list[DataFrame]:
    """Add `_key_hash` to both sides. Hashes depend on type, so keys are hashed in a common one."""
    key_schema = left.select(on).union(right.select(on)).schema
    key_hash = xxhash64(*[col(field.name).cast(field.dataType) for field in key_schema])
    return [side.withColumn("_key_hash", key_hash) for side in (left, right)]


def _find_hot_keys(
    left: DataFrame, right: DataFrame | None
) -> list[tuple[int, int, int]]:
    """Return the hash and the left and right salt counts of each key that needs salting.

    A key's cost is its input rows plus its output rows. A salt bucket holds a fixed fraction of
    the average cost per task, so only a few keys per task can exceed it, regardless of data size.
    This bounds the result that is collected to the driver and later broadcast.
    """
    samples = _sample_key_hashes(left, "n_left", seed=0).withColumn("n_right", lit(0.0))
    if right is not None:
        right_samples = _sample_key_hashes(right, "n_right", seed=2**31).withColumn(
            "n_left", lit(0.0)
        )
        samples = samples.unionByName(right_samples)
    key_stats = samples.groupBy("_key_hash").agg(
        F.sum("n_left").alias("n_left"),
        F.sum("n_right").alias("n_right"),
        ((F.sum("n_left") + 1) * (F.sum("n_right") + 1) - 1).alias("work"),
        count("*").alias("hits"),
    )
    total_buckets = _SALTS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    n_buckets = ceil(
        col("work") * total_buckets / key_stats.agg(F.sum("work")).scalar()
    )
    hot_keys = (
        key_stats.filter(col("hits") >= _MIN_SAMPLE_HITS)
        .select("_key_hash", "n_left", "n_right", n_buckets.alias("n_shares"))
        .filter(col("n_shares") > 1)
    )
    return [
        (key_hash, *_choose_salt_counts(*counts))
        for key_hash, *counts in hot_keys.collect()
    ]


def _sample_key_hashes(df: DataFrame, weight_col: str, seed: int) -> DataFrame:
    """Sample key hashes, weighting each by the inverse of the sampling fraction."""
    hashes = df.select("_key_hash")
    fraction = min(
        1.0,
        max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(estimate_size_bytes(hashes), 1)),
    )
    return hashes.sample(fraction, seed=seed).withColumn(weight_col, lit(1 / fraction))


def _choose_salt_counts(
    n_left: float, n_right: float, n_buckets: int
) -> tuple[int, int]:
    """Choose left and right salt counts that give `n_buckets` pairs with minimal replication."""
    n_left_salts = min(
        n_buckets, max(1, round(math.sqrt(n_buckets * n_left / max(n_right, 1))))
    )
    n_right_salts = max(1, min(math.ceil(n_buckets / n_left_salts), int(n_right)))
    return math.ceil(n_buckets / n_right_salts), n_right_salts


def _assign_salt(
    df: DataFrame, salt_count_col: str, salt_col: str, in_turn: bool
) -> DataFrame:
    """Assign each row a salt that is deterministic across task retries.

    With `in_turn`, the salt is derived from row position. This requires a local sort, but spreads
    duplicate rows within an input partition across salts, which matters when the join can fan out.
    """
    row_key = xxhash64(
        *[_to_hashable(name, data_type) for name, data_type in df.dtypes]
    )
    row_key = when(col(salt_count_col) > 1, row_key)
    if in_turn:
        df, row_key = df.sortWithinPartitions(row_key), monotonically_increasing_id()
    salt_hash = xxhash64(spark_partition_id(), row_key)
    return df.withColumn(salt_col, pmod(salt_hash, col(salt_count_col)).cast("int"))


def _to_hashable(name: str, data_type: str) -> Column:
    column = col(identifier(name))
    return (
        column.cast("string")
        if "map<" in data_type or "variant" in data_type
        else column
    )


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_col) - 1))


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` with no match in `other` on `join_keys`, treating nulls as equal."""
    key_struct = struct(*join_keys).alias("_key")
    unmatched = spread_join(
        df.select("*", key_struct), other.select(key_struct), ["_key"], "left_anti"
    )
    return unmatched.drop("_key")
