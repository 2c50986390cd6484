"""Predefined listening queries over the events in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stridebeat.listening import (
    audience,
    flow,
    recommendations,
    reports,
    segments,
    sketches,
)
from stridebeat.sinks.tables import create_scratch_database
from stridebeat.sources.datasets import read_dataset


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "log_events")


def top_songs_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs of each week."""
    return reports.get_weekly_top_songs(_read_events(spark, data_dir))


def plays_by_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listening totals by level, weekday and hour."""
    return reports.rollup_plays_by_time(_read_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per listening session."""
    return reports.summarize_sessions(_read_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's free and paid periods."""
    return reports.build_level_periods(_read_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly cohort's retention rate in later weeks."""
    return reports.compute_weekly_retention(_read_events(spark, data_dir))


def audience_kpis_refresh(
    spark: SparkSession, data_dir: str, cut: date = date(2024, 12, 1)
) -> DataFrame:
    """Build the audience KPI table from events delivered before `cut`, then load the rest."""
    events = _read_events(spark, data_dir)
    database = create_scratch_database(spark)
    audience.refresh_audience(events, database, last_day=cut - timedelta(days=1))
    return spark.table(audience.refresh_audience(events, database, first_day=cut))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free-to-paid conversion funnel for each weekly cohort."""
    return reports.compute_weekly_funnel(_read_events(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs most often played right after each song."""
    return flow.get_top_next_songs(_read_events(spark, data_dir))


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank over song-to-song transitions."""
    return flow.compute_song_pagerank(_read_events(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct listeners per month and over all time."""
    return sketches.estimate_artist_listeners(_read_events(spark, data_dir))


def approx_frequent_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs with more than 0.5% of all plays, with approximate counts."""
    return sketches.find_frequent_songs(_read_events(spark, data_dir))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into up to eight segments by the time of day they listen."""
    return segments.segment_listeners(_read_events(spark, data_dir))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed songs per listener using collaborative filtering."""
    return recommendations.recommend_songs(_read_events(spark, data_dir))
