"""Diagnose why plays fail to match the song catalog, and find their most likely matches.

Plays are aggregated per logged song first, so popular songs do not skew the joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from stridebeat.functions.text import fold_spelling
from stridebeat.operators.frames import drop_nulls
from stridebeat.operators.joins import spread_join
from stridebeat.operators.timelines import join_nearest
from stridebeat.scratch import materialize
from stridebeat.star.transforms import SONG_KEY, rename_song_join_keys, filter_plays

_NORMALIZED_JOIN_KEY = ["folded_song", "folded_artist"]


def _normalized_name_columns() -> dict[str, Column]:
    return {f"folded_{name}": fold_spelling(col(name)) for name in ("song", "artist")}


def _count_plays_by_song(events: DataFrame) -> DataFrame:
    play_counts_df = (
        filter_plays(events).groupBy(SONG_KEY).agg(count("*").alias("n_plays"))
    )
    return play_counts_df.withColumns(_normalized_name_columns())


def diagnose_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the play count, exact match count and `outcome` per logged song, artist and length."""
    catalog_df = rename_song_join_keys(songs).withColumns(_normalized_name_columns())
    play_counts_df = materialize(_count_plays_by_song(events))
    for count_col, join_key in (
        ("n_matches", SONG_KEY),
        ("n_same_names", ["song", "artist"]),
        ("n_similar_names", _NORMALIZED_JOIN_KEY),
    ):
        match_counts_df = catalog_df.groupBy(join_key).agg(count("*").alias(count_col))
        play_counts_df = spread_join(
            play_counts_df, match_counts_df, join_key, "left", unique=True
        )
    is_incomplete = (
        col("song").isNull() | col("artist").isNull() | col("length").isNull()
    )
    outcome = (
        when(is_incomplete, "incomplete")
        .when(col("n_matches") == 1, "matched")
        .when(col("n_matches") > 1, "multiplied")
        .when(col("n_same_names") > 0, "duration_differs")
        .when(col("n_similar_names") > 0, "spelling_differs")
        .otherwise("unknown")
    )
    n_matches = coalesce("n_matches", lit(0)).alias("n_matches")
    return play_counts_df.select(
        *SONG_KEY, "n_plays", n_matches, outcome.alias("outcome")
    )


def recover_matches(
    events: DataFrame, songs: DataFrame, tolerance_seconds: float = 1.0
) -> DataFrame:
    """Return the closest `song_id`, if any, for each logged song without an exact match.

    Names are compared ignoring padding and ASCII case, and durations may differ by up to
    `tolerance_seconds`. The nearest duration is selected, with ties broken by the smallest ID.
    """
    catalog_df = rename_song_join_keys(songs).withColumns(_normalized_name_columns())
    # Both sides are unique on the join key, so this join cannot be skewed.
    unmatched_df = drop_nulls(_count_plays_by_song(events), SONG_KEY).join(
        catalog_df.select(SONG_KEY).distinct(), SONG_KEY, "left_anti"
    )
    candidates_df = drop_nulls(
        catalog_df.select(*_NORMALIZED_JOIN_KEY, "length", "song_id"), ["song_id"]
    )
    recovered_df = join_nearest(
        unmatched_df,
        candidates_df,
        _NORMALIZED_JOIN_KEY,
        "length",
        tolerance_seconds,
        ["song_id"],
    )
    return recovered_df.select(*SONG_KEY, "n_plays", "nearest.song_id")
