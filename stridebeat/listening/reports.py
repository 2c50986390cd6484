"""Exact reports on listening events.

Every report aggregates before it ranks, windows or joins, so map-side aggregation reduces the skew
from hit songs, shared accounts and heavily duplicated rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    grouping_id,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from stridebeat import schemas
from stridebeat.functions.keys import row_digest
from stridebeat.functions.text import has_text, null_if_empty
from stridebeat.functions.times import HOUR_MS, utc_date, utc_hour, week_start, weekday
from stridebeat.operators.frames import drop_nulls
from stridebeat.operators.joins import spread_join
from stridebeat.operators.ranking import top_k
from stridebeat.operators.timelines import collapse_to_periods
from stridebeat.scratch import materialize
from stridebeat.star.transforms import PLAY_PAGE, filter_listener_plays, filter_plays


def get_weekly_top_songs(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's `k` most played songs, deduplicating redelivered plays.

    Distinct listeners are counted after ranking, and only for the top songs.
    """
    key_cols = ["week_start", "artist", "song"]
    plays = drop_nulls(filter_plays(events), ["ts", "artist", "song"]).withColumn(
        "week_start", week_start(col("ts"))
    )
    play_key = struct("ts", "userid", "sessionid")
    play_counts = plays.groupBy(key_cols).agg(count_distinct(play_key).alias("n_plays"))
    top_songs = materialize(
        top_k(play_counts, key_cols[:1], [desc("n_plays"), "artist", "song"], k)
    )
    return (
        spread_join(plays.select(*key_cols, "userid"), top_songs, key_cols, unique=True)
        .groupBy("week_start", "position", "artist", "song", "n_plays")
        .agg(count_distinct(null_if_empty(col("userid"))).alias("n_listeners"))
    )


def rollup_plays_by_time(events: DataFrame) -> DataFrame:
    """Count plays, listeners and sessions by level, weekday and hour, with subtotals.

    `depth` is the number of grouping columns for a row, from 3 down to 0 for the grand total.
    """
    # Pre-aggregate to one row per session and hour, since the rollup multiplies its input rows.
    session_hours = (
        drop_nulls(filter_plays(events), ["ts"])
        .groupBy(
            "level",
            weekday(utc_date(col("ts"))).alias("weekday"),
            utc_hour(col("ts")).alias("hour"),
            null_if_empty(col("userid")).alias("listener"),
            "sessionid",
        )
        .agg(count("*").alias("n_plays"))
    )
    return (
        session_hours.rollup("level", "weekday", "hour")
        .agg(
            (3 - bit_count(grouping_id())).alias("depth"),
            F.sum("n_plays").alias("n_plays"),
            count_distinct("listener").alias("n_listeners"),
            count_distinct("sessionid").alias("n_sessions"),
        )
        .select(
            "depth", "level", "weekday", "hour", "n_plays", "n_listeners", "n_sessions"
        )
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, plays, listeners and number of missing items.

    Only the event and play counts require shuffling every event, as a digest. Duplicates cannot
    affect the other metrics, so those are aggregated map-side, with items stored in bitmaps.
    """
    events = drop_nulls(events, ["sessionid"])
    is_play = col("page") == PLAY_PAGE
    item = col("iteminsession")
    distinct_events = events.groupBy("sessionid", *row_digest(schemas.EVENT.names)).agg(
        lit(1).alias("n_events"),
        F.max(is_play.cast("int")).alias("n_plays"),
        F.max(when(is_play, col("length"))).alias("seconds_played"),
    )
    item_bit = call_function("shiftleft", lit(1).cast("bigint"), pmod(item, lit(64)))
    item_blocks = events.groupBy("sessionid", shiftright(item, 6).alias("block")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(item).alias("first_item"),
        F.max(item).alias("last_item"),
        bit_count(bit_or(item_bit)).alias("n_items"),
    )
    listeners = (
        events.filter(has_text(col("userid"))).select("sessionid", "userid").distinct()
    )

    n_expected_items = F.max("last_item").cast("bigint") - F.min("first_item") + 1
    return (
        distinct_events.unionByName(item_blocks, allowMissingColumns=True)
        .unionByName(listeners, allowMissingColumns=True)
        .groupBy("sessionid")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_events").alias("n_events"),
            zeroifnull(F.sum("n_plays")).alias("n_plays"),
            zeroifnull(F.sum("seconds_played")).alias("seconds_played"),
            count("userid").alias("n_listeners"),
            zeroifnull(n_expected_items - F.sum("n_items")).alias("n_missing_items"),
        )
    )


def _filter_valid_listener_events(events: DataFrame) -> DataFrame:
    return events.filter(col("ts").isNotNull() & has_text(col("userid")))


def build_level_periods(events: DataFrame) -> DataFrame:
    """Build each listener's free and paid periods. Paid takes precedence on timestamp ties."""
    levels = (
        drop_nulls(_filter_valid_listener_events(events), ["level"])
        .groupBy("userid", "ts")
        .agg(F.max("level").alias("level"))
    )
    return collapse_to_periods(
        levels, "userid", "ts", "level", cell_width=HOUR_MS
    ).withColumns(
        {
            "period_no": col("period_no").cast("int"),
            "is_current": col("valid_to").isNull(),
        }
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for listener cohorts defined by the week of their first play."""
    week = week_start(col("ts")).alias("week")
    listener_weeks = filter_listener_plays(events).select("userid", week).distinct()
    # In both windows, each partition holds at most one row per calendar week.
    cohort_week = F.min("week").over(Window.partitionBy("userid"))
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        listener_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def compute_weekly_funnel(events: DataFrame) -> DataFrame:
    """Count the free listeners per cohort week who go on to view, submit and use an upgrade."""
    valid_events = _filter_valid_listener_events(events)

    def ts_for_level(level: str):
        return when(col("level") == level, col("ts"))

    def build_next_stage(
        listeners: DataFrame, stage: str, page: str, next_stage: str
    ) -> DataFrame:
        """Return the `listeners` who visit `page` after `stage`, with the first such timestamp."""
        page_views = valid_events.filter(col("page") == page).select("userid", "ts")
        return (
            spread_join(page_views, listeners, ["userid"], unique=True)
            .filter(col("ts") > col(stage))
            .groupBy(listeners.columns)
            .agg(F.min("ts").alias(next_stage))
        )

    # The latest paid play is enough to tell whether any paid play follows the submission.
    free_listeners = materialize(
        filter_plays(valid_events)
        .groupBy("userid")
        .agg(
            F.min(ts_for_level("free")).alias("free"),
            F.max(ts_for_level("paid")).alias("last_paid"),
        )
        .filter(col("free").isNotNull())
    )
    viewed = materialize(build_next_stage(free_listeners, "free", "Upgrade", "viewed"))
    submitted = build_next_stage(viewed, "viewed", "Submit Upgrade", "submitted")
    has_converted = col("last_paid") > col("submitted")
    stages = (
        free_listeners.select("free", lit("free").alias("stage"))
        .union(viewed.select("free", lit("viewed")))
        .union(
            submitted.select("free", when(has_converted, "paid").otherwise("submitted"))
        )
    )
    stage = col("stage")
    return stages.groupBy(week_start(col("free")).alias("cohort_week")).agg(
        count_if(stage == "free").alias("n_free"),
        count_if(stage == "viewed").alias("n_viewed"),
        count_if(stage.isin("submitted", "paid")).alias("n_submitted"),
        count_if(stage == "paid").alias("n_paid"),
    )
