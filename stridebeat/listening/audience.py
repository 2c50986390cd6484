"""Exact daily, weekly and 28-day active listener counts, refreshed incrementally.

Two state tables back the KPIs: each listener's active days and their first play date. A refresh
is idempotent and recomputes only the dates that the incoming batch can affect.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    inline,
    lead,
    least,
    lit,
    struct,
    unix_date,
)

from stridebeat.functions.times import utc_date
from stridebeat.operators.frames import drop_nulls, get_input_bytes
from stridebeat.schemas import BIGINT, BOOLEAN, DATE, TEXT, columns
from stridebeat.scratch import materialize, temporary_results
from stridebeat.session import run_concurrently
from stridebeat.sinks import tables
from stridebeat.sinks.keyed import KeyedTableSpec, KeyedTable, estimate_bucket_count
from stridebeat.star.transforms import filter_listener_plays

WINDOW_DAYS = {"active_1d": 1, "active_7d": 7, "active_28d": 28}

AUDIENCE_KPIS = tables.TableSpec(
    "audience_kpis",
    columns(
        activity_date=DATE, **dict.fromkeys([*WINDOW_DAYS, "n_new", "n_paid"], BIGINT)
    ),
)
LISTENER_DAYS = tables.TableSpec(
    "listener_days", columns(userid=TEXT, activity_date=DATE, is_paid=BOOLEAN)
)
FIRST_PLAYS = KeyedTableSpec(
    "first_plays",
    columns(userid=TEXT, activity_date=DATE, earliness=BIGINT),
    partition_key=("userid",),
    version=("earliness",),
)

# A play affects the counts for its own date and for this many days after it.
_LOOKBACK_DAYS = max(WINDOW_DAYS.values()) - 1
_MAX_DAY = 2**31 - 1


def refresh_audience(
    events: DataFrame,
    database: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> str:
    """Refresh `audience_kpis` with the events delivered from `first_day` to `last_day`.

    Each date with a play gets active listener counts per window, plus that day's new and paid
    listener counts. Late-arriving plays update past dates. On failure, the existing KPIs are
    left unchanged. Returns the table name.
    """
    spark = events.sparkSession
    history_table = tables.create_table(
        spark, tables.create_database(spark, database), LISTENER_DAYS
    )
    kpi_table = tables.create_table(spark, database, AUDIENCE_KPIS)
    in_batch = col("log_date").between(first_day.isoformat(), last_day.isoformat())
    with temporary_results(spark):
        batch = materialize(_build_listener_days(events.filter(in_batch)))
        day_ranges = _get_day_ranges(batch)
        existing_rows = spark.table(history_table).filter(
            _in_padded_ranges(day_ranges, 0, 0)
        )
        new_rows = batch.join(existing_rows, batch.columns, "left_anti").hint(
            "rebalance", "activity_date"
        )
        first_plays = KeyedTable(
            spark, database, FIRST_PLAYS, estimate_bucket_count(get_input_bytes(batch))
        )
        run_concurrently(
            spark,
            lambda: tables.append_rows(
                new_rows.sortWithinPartitions("activity_date"), history_table
            ),
            lambda: first_plays.upsert(batch.withColumn("earliness", -_epoch_day())),
        )

        is_affected = _in_padded_ranges(day_ranges, 0, _LOOKBACK_DAYS)
        recomputed = _count_active_listeners(
            spark.table(history_table).filter(
                _in_padded_ranges(day_ranges, _LOOKBACK_DAYS, _LOOKBACK_DAYS)
            )
        )
        unchanged = spark.table(kpi_table).filter(~is_affected).drop("n_new")
        new_listener_counts = (
            first_plays.read().groupBy("activity_date").agg(count("*").alias("n_new"))
        )
        kpis = (
            recomputed.filter(is_affected)
            .unionByName(unchanged)
            .join(new_listener_counts, "activity_date", "left")
            .fillna({"n_new": 0})
        )
        tables.replace_rows(kpis.hint("rebalance"), kpi_table, kpis.columns)
    return kpi_table


def _epoch_day() -> Column:
    return unix_date("activity_date").cast("bigint")


def _build_listener_days(events: DataFrame) -> DataFrame:
    plays = filter_listener_plays(events).withColumn(
        "activity_date", utc_date(col("ts"))
    )
    is_paid = bool_or(col("level").eqNullSafe("paid")).alias("is_paid")
    return (
        drop_nulls(plays, ["activity_date"])
        .groupBy("userid", "activity_date")
        .agg(is_paid)
    )


def _get_day_ranges(batch: DataFrame) -> list[tuple[int, int]]:
    """Return separate (min, max) epoch days for 2000-2099 and for outliers on either side."""
    year = F.year("activity_date")
    day_ranges = batch.groupBy(year < 2000, year > 2099).agg(
        F.min(_epoch_day()), F.max(_epoch_day())
    )
    return [(first, last) for *_, first, last in day_ranges.collect()]


def _in_padded_ranges(
    day_ranges: Sequence[tuple[int, int]], days_before: int, days_after: int
) -> Column:
    def to_clamped_date(epoch_day: int) -> Column:
        return date_from_unix_date(lit(max(-_MAX_DAY, min(epoch_day, _MAX_DAY))))

    conditions = [
        col("activity_date").between(
            to_clamped_date(first - days_before), to_clamped_date(last + days_after)
        )
        for first, last in day_ranges
    ]
    return reduce(or_, conditions, lit(False))


def _count_active_listeners(listener_days: DataFrame) -> DataFrame:
    """Compute exact rolling distinct counts without exploding rows across each window's dates.

    Each active day adds +1 to every window, then -1 when the window expires or the listener is
    next active, whichever comes first. The counts are running sums of these deltas, aggregated
    to one row per date.
    """
    next_day = lead("day").over(Window.partitionBy("userid").orderBy("day"))
    boundaries = [
        struct(least(col("day") + n, "next_day").alias("day"), lit(n).alias("leaves"))
        for n in (0, *WINDOW_DAYS.values())
    ]
    is_window_start = col("leaves") == 0
    daily_deltas = (
        listener_days.withColumn("day", _epoch_day())
        .withColumn("next_day", next_day)
        .select("is_paid", inline(array(*boundaries)))
        .groupBy("day")
        .agg(
            bool_or(is_window_start).alias("has_plays"),
            count_if(is_window_start & col("is_paid")).alias("n_paid"),
            *[
                (count_if(is_window_start) - count_if(col("leaves") == n)).alias(name)
                for name, n in WINDOW_DAYS.items()
            ],
        )
    )
    cumulative_window = Window.orderBy("day")
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in WINDOW_DAYS}
        )
        .filter("has_plays")
        .select(
            date_from_unix_date("day").alias("activity_date"), *WINDOW_DAYS, "n_paid"
        )
    )
