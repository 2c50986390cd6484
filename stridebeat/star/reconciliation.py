"""Row count reconciliation between the two fact tables built from the same plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from stridebeat.functions.times import epoch_ms_to_timestamp
from stridebeat.operators.joins import spread_join
from stridebeat.star.transforms import (
    SONG_KEY,
    rename_song_join_keys,
    first_missing_column,
    filter_plays,
    build_songplay_candidates,
)


def reconcile_facts(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Reconcile play counts with fact row counts per `play_date` (null if there is no timestamp).

    `n_extra_matches` counts the rows added by join fan-out when a play matches multiple catalogue
    records. For each date:

        n_hourly_rows    = n_plays + n_extra_matches, or 0 for plays without a timestamp
        n_warehouse_rows = n_plays + n_extra_matches - n_unmatched - n_repeats - n_incomplete
    """
    play_date = col("start_time").cast("date").alias("play_date")
    play_counts = (
        filter_plays(events)
        .withColumn("start_time", epoch_ms_to_timestamp(col("ts")))
        .groupBy(play_date, *SONG_KEY)
        .agg(count("*").alias("plays"))
    )
    catalogue_counts = (
        rename_song_join_keys(songs).groupBy(SONG_KEY).agg(count("*").alias("matches"))
    )
    joined_counts = spread_join(
        play_counts, catalogue_counts, SONG_KEY, "left", unique=True
    ).drop(*SONG_KEY)
    is_complete = first_missing_column().isNull()
    candidates = build_songplay_candidates(events, songs).select(
        play_date, is_complete.alias("complete")
    )

    n_plays = col("plays")
    n_matches = col("matches")
    n_matched_rows = zeroifnull(F.sum(n_plays * n_matches))
    n_unmatched = zeroifnull(F.sum(when(n_matches.isNull(), n_plays)))
    n_hourly_rows = when(col("play_date").isNull(), 0).otherwise(
        n_matched_rows + n_unmatched
    )
    return (
        joined_counts.unionByName(candidates, allowMissingColumns=True)
        .groupBy("play_date")
        .agg(
            F.sum(n_plays).alias("n_plays"),
            (n_matched_rows + n_unmatched - F.sum(n_plays)).alias("n_extra_matches"),
            n_hourly_rows.alias("n_hourly_rows"),
            n_unmatched.alias("n_unmatched"),
            (n_matched_rows - count("complete")).alias("n_repeats"),
            count_if(~col("complete")).alias("n_incomplete"),
            count_if("complete").alias("n_warehouse_rows"),
        )
    )
