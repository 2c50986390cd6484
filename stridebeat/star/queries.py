"""Predefined star-schema queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stridebeat import schemas
from stridebeat.operators.custom import run_sql
from stridebeat.operators.frames import union_all
from stridebeat.session import run_concurrently
from stridebeat.sinks.loads import APPEND, TRUNCATE_INSERT, load_dimension, load_fact
from stridebeat.sinks.tables import TableSpec, create_table, create_scratch_database
from stridebeat.sources.datasets import read_dataset
from stridebeat.star import matching, transforms
from stridebeat.star.current_users import merge_current_users
from stridebeat.star.model import HOURLY, PLAY_KEY
from stridebeat.star.reconciliation import reconcile_facts

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)

# Deduplicate the dimension to one row per artist first; otherwise the join would fan out and
# overcount the plays of artists with multiple names or locations.
ARTIST_REPORT = """
    SELECT artist_id, name, n_plays, n_paid_plays, n_listeners, n_songs
    FROM (
        SELECT artist_id,
               count(*) AS n_plays,
               count_if(level = 'paid') AS n_paid_plays,
               count(DISTINCT nullif(user_id, '')) AS n_listeners,
               count(DISTINCT song_id) AS n_songs
        FROM songplays
        GROUP BY artist_id
    ) AS audience
    JOIN (SELECT artist_id, min(name) AS name FROM artists GROUP BY artist_id) AS names
    USING (artist_id)
"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "log_events")


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "song_catalog")


def _split_by_delivery_date(events: DataFrame, *cutoffs: date) -> list[DataFrame]:
    """Split events into consecutive batches by delivery date; each cutoff starts a new batch."""
    batches = []
    for cutoff in cutoffs:
        batches.append(events.filter(col("log_date") < cutoff))
        events = events.filter(col("log_date") >= cutoff)
    return [*batches, events]


def songplays_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly fact table, including plays with no catalogue match."""
    return transforms.all_songplays(_events(spark, data_dir), _songs(spark, data_dir))


def songplays_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse fact table: distinct matched plays with sequential IDs from 0."""
    candidates = transforms.build_candidates_with_ids(
        _events(spark, data_dir), _songs(spark, data_dir)
    )
    return transforms.filter_complete_songplays(candidates)


def users_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse user dimension."""
    return transforms.build_active_users(_events(spark, data_dir))


def users_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly user dimension."""
    return transforms.build_listening_users(_events(spark, data_dir))


def songs_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension."""
    return transforms.build_song_dimension(_songs(spark, data_dir))


def artists_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension."""
    return transforms.build_artist_dimension(_songs(spark, data_dir))


def time_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse time dimension, with one row per second that has an event."""
    return transforms.build_warehouse_time_dimension(_events(spark, data_dir))


def time_from_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly time dimension, with one row per fact row."""
    return transforms.build_hourly_time_dimension(songplays_all(spark, data_dir))


def song_match_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each played song does or does not match a catalogue record."""
    return matching.diagnose_matches(_events(spark, data_dir), _songs(spark, data_dir))


def recover_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover catalogue IDs for plays unmatched because of rounding, case or padding."""
    return matching.recover_matches(_events(spark, data_dir), _songs(spark, data_dir))


def songplays_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily play counts with the row counts of the hourly and warehouse fact tables."""
    return reconcile_facts(_events(spark, data_dir), _songs(spark, data_dir))


def star_sql_artist_report(
    spark: SparkSession, data_dir: str, sql: str = ARTIST_REPORT
) -> DataFrame:
    """Run SQL over the warehouse `songplays` and `artists`; defaults to the artist report."""
    songs = _songs(spark, data_dir)
    candidates = transforms.build_songplay_candidates(_events(spark, data_dir), songs)
    inputs = {
        "songplays": transforms.filter_complete_songplays(candidates),
        "artists": transforms.build_artist_dimension(songs),
    }
    return run_sql(spark, sql, inputs)


def load_fact_append(
    spark: SparkSession, data_dir: str, cut: date = DECEMBER
) -> DataFrame:
    """Append two batches to a narrow fact table: by position, then by name without `location`."""
    column_names = ["start_time", "userid", "level", "song_id", "sessionid", "location"]
    spec = TableSpec(
        "songplays", schemas.select_fields(HOURLY["songplays"].schema, *column_names)
    )
    table = create_table(spark, create_scratch_database(spark), spec)
    songs = _songs(spark, data_dir)
    first_batch, second_batch = (
        transforms.all_songplays(events, songs)
        for events in _split_by_delivery_date(_events(spark, data_dir), cut)
    )
    insert_columns = column_names[:-1]
    load_fact(
        first_batch.select(column_names),
        table,
        skip_existing_on=PLAY_KEY,
        time_column="start_time",
    )
    load_fact(
        second_batch.select(insert_columns),
        table,
        insert_columns,
        PLAY_KEY,
        time_column="start_time",
    )
    return spark.table(table)


def load_dimension_modes(
    spark: SparkSession, data_dir: str, cut: date = DECEMBER
) -> DataFrame:
    """Load two batches into the user dimension in each load mode and union the results."""
    batches = _split_by_delivery_date(_events(spark, data_dir), cut)

    def load_with_mode(mode: str) -> DataFrame:
        table = create_table(spark, create_scratch_database(spark), HOURLY["users"])
        for events in batches:
            load_dimension(transforms.build_listening_users(events), table, mode)
        return spark.table(table).select(lit(mode).alias("mode"), "*")

    return union_all(
        run_concurrently(
            spark,
            lambda: load_with_mode(APPEND),
            lambda: load_with_mode(TRUNCATE_INSERT),
        )
    )


def users_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge events in monthly batches and return the current record for each user."""
    database = create_scratch_database(spark)
    for events in _split_by_delivery_date(_events(spark, data_dir), DECEMBER, JANUARY):
        users_table = merge_current_users(events, database)
    return users_table.read()
