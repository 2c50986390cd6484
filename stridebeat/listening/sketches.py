"""Estimates from mergeable sketches, which shuffle a few kilobytes per group instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    length,
    lit,
    spark_partition_id,
    split,
    substr,
    substring,
    trunc,
)

from stridebeat.functions.text import has_text
from stridebeat.operators.frames import drop_nulls
from stridebeat.star.transforms import filter_plays

# Per-task sketches are merged in this many groups first, so that no task merges them all.
_MERGE_GROUPS = 256


def estimate_artist_listeners(events: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Count plays and estimate distinct listeners per artist, by delivery month and over all time.

    Uses HyperLogLog, whose standard error at 13 bits is about 1.2%. The all-time row merges the
    monthly sketches, so the plays are scanned once.
    """
    valid_plays = drop_nulls(filter_plays(events), ["artist"]).filter(
        has_text(col("userid"))
    )
    monthly = valid_plays.groupBy(
        "artist", trunc("log_date", "month").alias("month")
    ).agg(
        count("*").alias("n_plays"),
        hll_sketch_agg("userid", precision_bits).alias("listeners"),
    )
    periods = array(substring(col("month").cast("string"), 1, 7), lit("all"))
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("artist", "period")
        .agg(
            F.sum("n_plays").alias("n_plays"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("approx_listeners"),
        )
    )


def find_frequent_songs(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the songs with more than `min_share` of all plays, using a Misra-Gries sketch.

    There are no false negatives. Counts are overestimated by at most a tenth of `min_share` of
    all plays, so songs just below the threshold may also be returned.
    """
    max_tracked = math.ceil(30 / min_share)
    max_results = math.ceil(2 / min_share)
    # The sketch takes one string per song; the length prefix separates the artist from the title.
    song_key = concat(length("artist").cast("string"), lit(":"), "artist", "song")
    sketch = (
        drop_nulls(filter_plays(events), ["artist", "song"])
        .select(
            song_key.alias("packed"),
            (spark_partition_id() % _MERGE_GROUPS).alias("part"),
        )
        .groupBy("part")
        .agg(
            count("*").alias("n_plays"),
            expr(f"approx_top_k_accumulate(packed, {max_tracked})").alias("sketch"),
        )
        # Group by a constant so that empty input yields no rows; an empty merge would fail.
        .groupBy(lit("all"))
        .agg(
            F.sum("n_plays").alias("total_plays"),
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    heavy_hitters = sketch.selectExpr(
        "total_plays", f"inline(approx_top_k_estimate(sketch, {max_results}))"
    ).filter(col("count") > min_share * col("total_plays"))
    parts = split("item", ":", 2)
    artist_length = parts[0].cast("int")
    artist_and_song = parts[1]
    return heavy_hitters.select(
        left(artist_and_song, artist_length).alias("artist"),
        substr(artist_and_song, artist_length + 1).alias("song"),
        col("count").alias("approx_plays"),
        "total_plays",
    )
