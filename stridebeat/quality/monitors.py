"""Daily monitoring of incoming feeds: delivery health and anomaly detection."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_date,
    dayofweek,
    explode,
    greatest,
    inline,
    lag,
    last,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from stridebeat import schemas
from stridebeat.functions.keys import row_digest
from stridebeat.functions.times import DAY_MS, floor_div
from stridebeat.operators.frames import union_all
from stridebeat.scratch import materialize

ROW_COUNT = "row_count"
NULL_COUNT = "null_count"

# Scales a median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_TO_SIGMA = 1.4826
_MIN_WEEKDAY_SAMPLES = 4
_MIN_DAYS = 7
_RECENT_DAYS = 21
# A day is a partial outage if its row count is below this fraction of the highest count that
# the same weekday has reached twice in a row.
_OUTAGE_FRACTION = 0.1
# Zero timestamps, and epoch seconds misread as milliseconds, fall well before this date.
_FIRST_PLAUSIBLE_DAY = date(2000, 1, 1)

_SERIES_KEY = ["feed", "metric", "column_name"]


def build_delivery_report(events: DataFrame) -> DataFrame:
    """Count total, new, duplicate, late-arriving and null-timestamp events per `log_date`."""
    delay_days = unix_date("log_date") - floor_div(col("ts"), DAY_MS)
    daily_counts = events.groupBy("log_date").agg(
        F.count("*").alias("n_rows"),
        count_if(delay_days >= 1).alias("n_late"),
        count_if(delay_days >= 8).alias("n_over_week"),
        count_if(col("ts").isNull()).alias("n_no_time"),
    )
    first_seen_counts = (
        events.groupBy(row_digest(schemas.EVENT.names))
        .agg(F.min("log_date").alias("log_date"))
        .groupBy("log_date")
        .agg(F.count("*").alias("n_new"))
    )
    n_new = coalesce("n_new", lit(0))
    return daily_counts.join(first_seen_counts, "log_date", "left").select(
        "log_date",
        "n_rows",
        n_new.alias("n_new"),
        (col("n_rows") - n_new).alias("n_repeats"),
        "n_late",
        "n_over_week",
        "n_no_time",
    )


def compute_daily_metrics(
    feeds: Mapping[str, tuple[DataFrame, Column]],
    start_date: date | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Compute the row count and per-column null counts by feed and day, one row per metric.

    `feeds` maps each feed name to a DataFrame and its date expression. All feeds share one date
    spine from `start_date` to `as_of`, and missing days are zero-filled regardless of gap length.
    The bounds default to the earliest and latest dates in any feed between 2000 and today. Rows
    with a null or out-of-range date are still counted, but have `in_calendar` set to false.
    """

    def build_metrics_array(feed: str, df: DataFrame) -> Column:
        counts = [(ROW_COUNT, "*", F.count("*"))]
        counts += [
            (NULL_COUNT, name, count_if(col(name).isNull())) for name in df.columns
        ]
        metric_structs = [
            struct(
                *[lit(v).alias(k) for k, v in zip(_SERIES_KEY, (feed, *series))], count
            )
            for *series, count in counts
        ]
        return array(*metric_structs).alias("metrics")

    def aggregate_feed(feed: str, df: DataFrame, *group_by: Column) -> DataFrame:
        agg_df = df.groupBy(*group_by).agg(
            F.count("*").alias("n_rows"), build_metrics_array(feed, df)
        )
        return agg_df.select(
            "*", inline("metrics").alias(*_SERIES_KEY, "observed")
        ).drop("metrics")

    # After this aggregation there is one row per series and day, regardless of feed size.
    observed_df = materialize(
        union_all(
            aggregate_feed(feed, df, day.alias("day"))
            for feed, (df, day) in feeds.items()
        )
    )
    is_plausible = col("day").between(_FIRST_PLAUSIBLE_DAY, current_date())
    min_date, max_date = (
        observed_df.filter(is_plausible).agg(F.min("day"), F.max("day")).first()
    )
    start, end = (
        lit(day).cast("date") for day in (start_date or min_date, as_of or max_date)
    )
    zero_counts = union_all(
        aggregate_feed(feed, df.limit(0)) for feed, (df, _) in feeds.items()
    )
    date_spine = zero_counts.withColumn(
        "day", explode(when(start <= end, sequence(start, end)))
    )
    return (
        observed_df.unionByName(date_spine)
        .groupBy(*_SERIES_KEY, "day")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("observed").alias("observed"))
        .withColumn("in_calendar", col("day").between(start, end).eqNullSafe(True))
    )


def flag_anomalies(metrics_df: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score the output of `compute_daily_metrics` against per-series baselines and flag outliers.

    The expected row count is the rolling median of the previous 21 active days, multiplied by a
    day-of-week seasonality factor. The expected null count is the column's median null rate times
    that day's row count. Full and partial outages are excluded from the baseline so that they
    never become the norm, and medians keep it robust to other outliers.

    `score` is the signed deviation in standard deviations after an Anscombe transform, which
    gives Poisson noise the same variance on low- and high-volume days. The standard deviation is
    estimated per series and scaled with the expected count, with Poisson noise as a lower bound.

    `status` is `outage` (zero rows), `high` or `low` for an anomaly, and `usual` otherwise. Rows
    that cannot be scored have a null `is_anomaly` and a status of `undated`, `stray_date` or
    `not_scored` (fewer than seven active days).
    """
    series_window = Window.partitionBy(*_SERIES_KEY)
    rolling_window = (
        Window.partitionBy(*_SERIES_KEY, "works")
        .orderBy("day")
        .rowsBetween(-_RECENT_DAYS, -1)
    )
    weekday_window = Window.partitionBy(*_SERIES_KEY, dayofweek("day"))
    observed = col("observed")
    is_active = col("works")

    def active_median(
        value: Column, window: WindowSpec, min_samples: int = _MIN_DAYS
    ) -> Column:
        value = when(is_active, value)
        has_enough_samples = F.count(value).over(window) >= min_samples
        return when(has_enough_samples, percentile(value, 0.5).over(window))

    last_level = last("level", ignorenulls=True).over(series_window.orderBy("day"))
    weekday_factor = active_median(
        try_divide(observed, "level"), weekday_window, _MIN_WEEKDAY_SAMPLES
    )
    expected_rows = col("level") * coalesce(weekday_factor, lit(1.0))
    expected_nulls = col("n_rows") * active_median(
        try_divide(observed, "n_rows"), series_window
    )
    expected = when(col("metric") == ROW_COUNT, expected_rows).otherwise(expected_nulls)
    scale = _anscombe_transform(col("expected"))
    sigma = greatest(
        _MAD_TO_SIGMA * scale * active_median(F.abs("residual") / scale, series_window),
        lit(1.0),
    )
    status = (
        when(col("day").isNull(), "undated")
        .when(~col("in_calendar"), "stray_date")
        .when((col("metric") == ROW_COUNT) & (observed == 0), "outage")
        .when(col("score").isNull(), "not_scored")
        .when(col("score") > threshold, "high")
        .when(col("score") < -threshold, "low")
        .otherwise("usual")
    )
    is_anomaly = when(status.isin("outage", "high", "low"), True).when(
        status == "usual", False
    )
    return (
        _with_active_days(metrics_df)
        .withColumn("level", active_median(observed, rolling_window))
        .withColumn(
            "level", coalesce(last_level, active_median(observed, series_window))
        )
        .withColumn("expected", when(col("in_calendar"), expected))
        .withColumn(
            "residual",
            _anscombe_transform(observed) - _anscombe_transform(col("expected")),
        )
        .withColumn("score", col("residual") / sigma)
        .select(
            *("feed", "day", "metric", "column_name", "observed", "expected", "score"),
            is_anomaly.alias("is_anomaly"),
            status.alias("status"),
        )
    )


def _with_active_days(metrics_df: DataFrame) -> DataFrame:
    """Add a `works` flag for active days: in-range days with no full or partial outage."""
    has_rows = col("in_calendar") & (col("n_rows") > 0)
    weekday_window = Window.partitionBy(
        *_SERIES_KEY, dayofweek("day"), has_rows
    ).orderBy("day")
    return (
        metrics_df.withColumn(
            "held", least("n_rows", lag("n_rows", default=0).over(weekday_window))
        )
        .withColumn("held", F.max("held").over(weekday_window))
        .withColumn(
            "works", has_rows & (col("n_rows") >= _OUTAGE_FRACTION * col("held"))
        )
    )


def _anscombe_transform(count: Column) -> Column:
    """Stabilize a count's variance so that Poisson noise has a standard deviation of about 1."""
    return 2 * sqrt(count + 0.375)
