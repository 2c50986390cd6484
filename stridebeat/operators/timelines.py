"""Skew-resistant operators for time series and other ordered data.

A window partitioned only by key would sort all rows of a hot key in one task. These operators
split the ordering column into bins (`_cell`), process each bin separately, and run per-key windows
over bin summaries only. Rows are first reduced to one per position, so the bin width bounds the
bin size, and the time range bounds the number of summaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    try_subtract,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from stridebeat.functions.times import floor_div
from stridebeat.operators.frames import drop_nulls
from stridebeat.scratch import materialize

# Bin width for nearest-match joins, as a multiple of the tolerance. Wider bins replicate fewer
# candidates across boundaries; narrower bins give smaller window partitions.
_TOLERANCES_PER_BIN = 32


def collapse_to_periods(
    df: DataFrame, key: str, time_col: str, value_col: str, cell_width: int
) -> DataFrame:
    """Collapse consecutive rows with the same value into validity periods (gaps and islands).

    `df` must have one row per `key` and integer `time_col`, with no nulls. Returns the key, a
    1-based `period_no`, the value, `valid_from`, and `valid_to`, which is the start of the next
    period or null for the last one.
    """
    bin_window = Window.partitionBy(key, "_cell").orderBy(time_col)
    starts_df = materialize(
        df.select(
            key,
            time_col,
            value_col,
            floor_div(col(time_col), cell_width).alias("_cell"),
        )
        .withColumn(
            "_repeats", lag(value_col).over(bin_window).eqNullSafe(col(value_col))
        )
        .filter(~col("_repeats"))
        .withColumns(
            {
                "_nth": row_number().over(bin_window),
                "_next": lead(time_col).over(bin_window),
            }
        )
    )
    bins_df = starts_df.groupBy(key, "_cell").agg(
        count("*").alias("n_starts"),
        F.min(struct(time_col, value_col, "_next")).alias("first"),
        max_by(value_col, time_col).alias("last_value"),
    )

    # A bin's first row does not start a new period if it repeats the previous bin's last value.
    key_window = Window.partitionBy(key).orderBy("_cell")
    preceding_bins = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_bins = (
        Window.partitionBy(key)
        .orderBy(desc("_cell"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first = col("first")
    is_continued = col("_continues")
    first_period_start = when(is_continued == 1, first["_next"]).otherwise(
        first[time_col]
    )
    boundaries_df = bins_df.withColumn(
        "_continues",
        lag("last_value").over(key_window).eqNullSafe(first[value_col]).cast("int"),
    ).select(
        key,
        "_cell",
        is_continued,
        coalesce(
            F.sum(col("n_starts") - is_continued).over(preceding_bins), lit(0)
        ).alias("_before"),
        F.min(first_period_start).over(following_bins).alias("_next_beyond"),
    )
    return (
        starts_df.join(boundaries_df, [key, "_cell"])
        .filter(col("_nth") > is_continued)
        .select(
            key,
            (col("_before") + col("_nth") - is_continued).alias("period_no"),
            value_col,
            col(time_col).alias("valid_from"),
            coalesce("_next", "_next_beyond").alias("valid_to"),
        )
    )


def sessionize(
    df: DataFrame,
    key: str,
    time_col: str,
    max_gap: int,
    measures: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Aggregate each key's rows into sessions, split where a gap in `time_col` exceeds `max_gap`.

    Returns the key, a 1-based `burst_no`, `started_at`, `ended_at` and the `measures`. Each
    measure pairs a function that supports re-aggregation (sum, min or max) with the expression
    to aggregate. Bins are too narrow to contain a session boundary, so they are pre-aggregated
    and the window processes one row per bin.
    """
    bins_df = df.groupBy(key, floor_div(col(time_col), max_gap + 1).alias("_cell")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in measures.items()
        ],
    )
    key_window = Window.partitionBy(key).orderBy("_cell")
    gap = try_subtract(col("started_at"), lag("ended_at").over(key_window))
    return (
        bins_df.withColumn("_opens", when(gap <= max_gap, 0).otherwise(1))
        .withColumn("burst_no", F.sum("_opens").over(key_window))
        .groupBy(key, "burst_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[
                agg_func(col(name)).alias(name)
                for name, (agg_func, _) in measures.items()
            ],
        )
    )


def join_nearest(
    df: DataFrame,
    candidates_df: DataFrame,
    key: Sequence[str],
    position: str,
    tolerance: float,
    tie_break: Sequence[str],
) -> DataFrame:
    """Join each row to the candidate with the same key and nearest `position` within `tolerance`.

    Returns the columns of `df` plus a `nearest` struct of the candidate's non-key columns, which
    is null if no candidate is within tolerance. Ties in distance are broken by the smallest
    `tie_break` values.

    Rows and candidates are sorted together per key and bin, and each row is compared only with
    its two adjacent candidates, so cost does not grow with the number of candidates in tolerance.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    other_cols = [
        name for name in candidates_df.columns if name not in (*key, *tie_break)
    ]
    unique_candidates_df = (
        drop_nulls(candidates_df, [*key, position])
        .groupBy(*key, position)
        .agg(F.min(struct(*tie_break, *other_cols)).alias("_offer"))
    )
    if isinstance(df.schema[position].dataType, IntegralType):
        binned_df = _assign_fixed_width_bins(
            df, unique_candidates_df, position, tolerance
        )
    else:
        binned_df = _assign_range_bins(df, unique_candidates_df, key, position)

    def get_adjacent_candidate(sort_order: Column) -> Column:
        window = (
            Window.partitionBy(*key, "_cell")
            .orderBy(sort_order, col("_offer").isNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return last("_offer", ignorenulls=True).over(window)

    def score_match(candidate: Column) -> Column:
        distance = F.abs(candidate[position] - col(position))
        return when(
            distance <= tolerance,
            struct(distance.alias("gap"), candidate.alias("offer")),
        )

    nearest = least(score_match(col("_below")), score_match(col("_above")))["offer"]
    return (
        binned_df.withColumns(
            {
                "_below": get_adjacent_candidate(asc(position)),
                "_above": get_adjacent_candidate(desc(position)),
            }
        )
        .filter(col("_offer").isNull())
        .select(*df.columns, nearest.alias("nearest"))
    )


def _assign_fixed_width_bins(
    df: DataFrame, candidates_df: DataFrame, position: str, tolerance: float
) -> DataFrame:
    """Union rows and candidates, assigning each a fixed-width bin in `_cell`.

    Used for integer positions, where the width bounds the number of distinct positions per bin.
    """

    def get_bin(offset: float) -> Column:
        return floor(
            (col(position).cast("double") + offset) / (tolerance * _TOLERANCES_PER_BIN)
        )

    # Replicate candidates near a boundary to both bins. The doubled margin covers rounding error.
    candidate_bins = array_distinct(
        array(get_bin(-2.0 * tolerance), get_bin(2.0 * tolerance))
    )
    candidates_df = candidates_df.withColumn("_cell", explode(candidate_bins))
    return df.withColumn("_cell", get_bin(0.0)).unionByName(
        candidates_df, allowMissingColumns=True
    )


def _assign_range_bins(
    df: DataFrame, candidates_df: DataFrame, key: Sequence[str], position: str
) -> DataFrame:
    """Union and range-partition rows and candidates, using the partition ID as `_cell`.

    A fixed-width bin can hold any number of fractional positions, whereas range partitions are
    roughly equal in size. For each key, a bin also receives the nearest candidate from the
    preceding partitions and from the following ones.
    """
    combined_df = df.unionByName(candidates_df, allowMissingColumns=True)
    partitioned_df = combined_df.repartitionByRange(
        *key, position, xxhash64(*df.columns)
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_cell", spark_partition_id())
    )
    candidate_position = col("_offer")[position]
    bounds_df = partitioned_df.groupBy(*key, "_cell").agg(
        min_by("_offer", candidate_position).alias("_lowest"),
        max_by("_offer", candidate_position).alias("_highest"),
    )

    def get_adjacent_bound(bound_col: str, sort_order: Column) -> Column:
        window = Window.partitionBy(*key).orderBy(sort_order)
        return last(bound_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    neighbours = array(
        get_adjacent_bound("_highest", asc("_cell")),
        get_adjacent_bound("_lowest", desc("_cell")),
    )
    neighbours_df = bounds_df.withColumn("_outside", neighbours).select(
        *key, "_cell", explode(array_compact("_outside")).alias("_offer")
    )
    return partitioned_df.unionByName(
        neighbours_df.withColumn(position, candidate_position), allowMissingColumns=True
    )
