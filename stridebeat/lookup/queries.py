"""Predefined lookup queries over the CSV log lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridebeat.lookup import tables
from stridebeat.lookup.logs import CONSOLIDATED, FILE_ORDER, parse_log_lines
from stridebeat.lookup.model import (
    LOOKUP_TABLES,
    SONGS_BY_SESSION,
    SONGS_BY_TITLE,
    SONGS_BY_USER,
)
from stridebeat.operators.frames import (
    get_input_bytes,
    repartition_small_scan,
    union_all,
)
from stridebeat.scratch import materialize, temporary_results
from stridebeat.session import run_concurrently
from stridebeat.sinks.keyed import KeyedTableSpec, KeyedTable, estimate_bucket_count
from stridebeat.sinks.rejects import quarantine
from stridebeat.sinks.tables import create_scratch_database
from stridebeat.sources.datasets import read_dataset
from stridebeat.sources.files import Records


def _load_logs(spark: SparkSession, data_dir: str) -> Records:
    lines = repartition_small_scan(read_dataset(spark, data_dir, "event_csv_lines"))
    return Records.of(materialize(parse_log_lines(lines)))


def _load_keyed_table(
    spark: SparkSession, data_dir: str, spec: KeyedTableSpec
) -> KeyedTable:
    """Load all logs into a keyed table in a scratch database."""
    database = create_scratch_database(spark)
    with temporary_results(spark):
        logs = _load_logs(spark, data_dir)
        table, _ = run_concurrently(
            spark,
            lambda: tables.load_lookup_table(logs, database, spec),
            lambda: quarantine(logs, database, CONSOLIDATED),
        )
    return table


def songs_by_session_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the table of plays keyed by session and position."""
    return _load_keyed_table(spark, data_dir, SONGS_BY_SESSION).read()


def songs_by_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the table of plays keyed by user, session and position."""
    return _load_keyed_table(spark, data_dir, SONGS_BY_USER).read()


def songs_by_song_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the table of listeners keyed by song title and user."""
    return _load_keyed_table(spark, data_dir, SONGS_BY_TITLE).read()


def song_by_session_item(
    spark: SparkSession, data_dir: str, session_id: int = 338, item: int = 4
) -> DataFrame:
    """Load `songs_by_session_id` and look up the song at a given position in a session."""
    database = _load_keyed_table(spark, data_dir, SONGS_BY_SESSION).database
    return tables.get_song_by_session_item(spark, database, session_id, item)


def session_playlist(
    spark: SparkSession, data_dir: str, user_id: int = 10, session_id: int = 182
) -> DataFrame:
    """Load `songs_by_user_id` and look up the songs in a user's session, in play order."""
    database = _load_keyed_table(spark, data_dir, SONGS_BY_USER).database
    return tables.get_session_playlist(spark, database, user_id, session_id)


def song_listeners(
    spark: SparkSession, data_dir: str, title: str = "Velmora Tesk Undari"
) -> DataFrame:
    """Load `songs_by_song_title` and look up the users who played `title`."""
    return tables.get_song_listeners(
        spark, _load_keyed_table(spark, data_dir, SONGS_BY_TITLE).database, title
    )


def upsert_by_key(
    spark: SparkSession, data_dir: str, corrections_prefix: str = "event_data/resent/"
) -> DataFrame:
    """Load the daily logs, upsert the corrections and return the outcome for each key."""
    typed_plays = tables.cast_to_table_schema(
        _load_logs(spark, data_dir), SONGS_BY_USER
    ).accepted
    is_correction = col("file_path").startswith(corrections_prefix)
    n_buckets = estimate_bucket_count(get_input_bytes(typed_plays))
    table = KeyedTable(spark, create_scratch_database(spark), SONGS_BY_USER, n_buckets)
    table.upsert(typed_plays.filter(~is_correction), FILE_ORDER)
    outcomes = table.preview(typed_plays.filter(is_correction))
    table.upsert(typed_plays.filter(is_correction), FILE_ORDER)
    key_columns = list(SONGS_BY_USER.key)
    merged = (
        table.read().join(outcomes, key_columns, "left").fillna({"outcome": "kept"})
    )
    return merged.select(*key_columns, "artist", "song_title", "outcome")


def lookup_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key conflicts and partition sizes for each lookup table."""
    logs = _load_logs(spark, data_dir)
    return union_all(
        tables.build_key_report(logs, spec) for spec in LOOKUP_TABLES.values()
    )
