"""Listener segmentation by clustering on time-of-day listening patterns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, floor

from stridebeat.functions.times import utc_hour
from stridebeat.operators.clustering import with_cluster
from stridebeat.scratch import materialize
from stridebeat.star.transforms import filter_listener_plays

# Six-hour buckets of the UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def compute_day_part_shares(events: DataFrame) -> DataFrame:
    """Compute each listener's distinct play count and share of plays in each day part."""
    day_part_index = floor(utc_hour(col("ts")) / 6)
    shares = [
        (count_if(day_part_index == index) / count("*")).alias(name)
        for index, name in enumerate(DAY_PARTS)
    ]
    distinct_plays = filter_listener_plays(events).select("userid", "ts").distinct()
    return distinct_plays.groupBy("userid").agg(count("*").alias("n_plays"), *shares)


def segment_listeners(events: DataFrame, n_segments: int = 8) -> DataFrame:
    """Add each listener's k-means `segment` to the output of `compute_day_part_shares`."""
    shares = materialize(compute_day_part_shares(events))
    return with_cluster(shares, array(*DAY_PARTS), "segment", n_segments)
