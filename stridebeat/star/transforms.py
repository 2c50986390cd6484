"""Build facts and dimensions from staged events and songs. Values are not cleaned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from stridebeat.functions.keys import hash_key
from stridebeat.functions.text import has_text
from stridebeat.functions.times import calendar_parts, epoch_ms_to_timestamp
from stridebeat.operators.frames import drop_nulls
from stridebeat.operators.joins import spread_join
from stridebeat.operators.ranking import with_identity
from stridebeat.star.model import HOURLY, WAREHOUSE

# The page that identifies a song play, and the pages accessible without logging in.
PLAY_PAGE = "NextSong"
VISITOR_PAGES = ("Login", "Home", "About", "Help")

# The only join key between plays and the catalogue: title, artist name and exact duration.
SONG_KEY = ["song", "artist", "length"]
SONG_IDS = ["song_id", "artist_id"]


def filter_plays(events: DataFrame) -> DataFrame:
    """Return only song play events."""
    return events.filter(col("page") == PLAY_PAGE)


def rename_song_join_keys(songs: DataFrame) -> DataFrame:
    """Rename the catalogue's join key columns to match the event schema."""
    column_mapping = {"title": "song", "artist_name": "artist", "duration": "length"}
    return songs.withColumnsRenamed(column_mapping)


def _build_song_lookup(songs: DataFrame) -> DataFrame:
    return rename_song_join_keys(songs).select(*SONG_KEY, *SONG_IDS)


def _join_plays_to_songs(
    events: DataFrame, song_lookup: DataFrame, how: str
) -> DataFrame:
    joined = spread_join(filter_plays(events), song_lookup, SONG_KEY, how)
    return joined.withColumn("start_time", epoch_ms_to_timestamp(col("ts")))


def _build_hourly_facts(events: DataFrame, song_lookup: DataFrame) -> DataFrame:
    facts = drop_nulls(
        _join_plays_to_songs(drop_nulls(events, ["ts"]), song_lookup, "left"),
        ["start_time"],
    )
    return facts.withColumn(
        "songplay_id", hash_key(col("sessionid"), col("start_time"))
    )


def all_songplays(
    events: DataFrame, songs: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the hourly facts by left joining timestamped plays to the catalogue.

    Each play yields one row per matching song, or one row with null IDs if unmatched.
    `songplay_id` hashes the session ID and start time (to the second), so it is not unique, and it
    is null without a session ID. `keep` lists event columns to append after the fact columns.
    """
    return _build_hourly_facts(events, _build_song_lookup(songs)).select(
        *HOURLY["songplays"].schema.names, *keep
    )


def build_weighted_songplays(
    events: DataFrame, songs: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Return selected hourly fact columns, with each row representing `n_copies` identical rows.

    The catalogue is pre-aggregated by join key and the requested ID columns, so checks stay cheap
    even when join fan-out would make the full fact table very large.
    """
    id_columns = [name for name in SONG_IDS if name in column_names]
    song_counts = (
        _build_song_lookup(songs)
        .groupBy(*SONG_KEY, *id_columns)
        .agg(count("*").alias("n_copies"))
    )
    return (
        _build_hourly_facts(events, song_counts)
        .fillna({"n_copies": 1})
        .select(*column_names, "n_copies")
    )


def build_songplay_candidates(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return distinct matched plays, before validation of the warehouse's required columns."""
    # Deduplicate the lookup first to avoid producing rows that the final distinct would drop.
    matched = _join_plays_to_songs(
        events, _build_song_lookup(songs).distinct(), "inner"
    ).withColumnsRenamed(
        {"userid": "user_id", "sessionid": "session_id", "useragent": "user_agent"}
    )
    return matched.select(WAREHOUSE["songplays"].schema.names[1:]).distinct()


def filter_complete_songplays(candidates: DataFrame) -> DataFrame:
    """Return candidates with no nulls in the warehouse's required columns."""
    return drop_nulls(candidates, WAREHOUSE["songplays"].required)


def first_missing_column() -> Column:
    """Return an expression for the name of the first null required column, or null if none."""
    required = WAREHOUSE["songplays"].required
    return coalesce(*[when(col(name).isNull(), name) for name in required])


def filter_incomplete_songplays(candidates: DataFrame) -> DataFrame:
    """Return candidates with null required columns, naming the first in `missing_column`."""
    flagged = candidates.withColumn("missing_column", first_missing_column())
    return drop_nulls(flagged, ["missing_column"])


def build_candidates_with_ids(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Materialize songplay candidates and assign complete rows a gapless `songplay_id` from 0."""
    is_complete = first_missing_column().isNull()
    return with_identity(
        build_songplay_candidates(events, songs), "songplay_id", only=is_complete
    )


def _select_distinct_users(events: DataFrame) -> DataFrame:
    return events.select(
        "userid",
        col("firstname").alias("first_name"),
        col("lastname").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def build_active_users(events: DataFrame) -> DataFrame:
    """Build the warehouse user dimension: distinct user records from pages that require login."""
    logged_in_events = events.filter(~col("page").isin(*VISITOR_PAGES))
    return _select_distinct_users(logged_in_events).withColumnRenamed(
        "userid", "user_id"
    )


def build_listening_users(events: DataFrame) -> DataFrame:
    """Build the hourly user dimension: distinct user records from song play events."""
    return _select_distinct_users(filter_plays(events))


def filter_listener_plays(events: DataFrame) -> DataFrame:
    """Return plays that have both a timestamp and a user ID."""
    return filter_plays(events).filter(col("ts").isNotNull() & has_text(col("userid")))


def build_song_dimension(songs: DataFrame) -> DataFrame:
    """Return distinct song records; a `song_id` can have multiple versions."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def build_artist_dimension(songs: DataFrame) -> DataFrame:
    """Return distinct artist records; an `artist_id` can have multiple versions."""
    attributes = ("name", "location", "latitude", "longitude")
    return songs.select(
        "artist_id", *[col(f"artist_{name}").alias(name) for name in attributes]
    ).distinct()


def build_hourly_time_dimension(df: DataFrame) -> DataFrame:
    """Derive calendar fields from each row's `start_time`, keeping duplicates."""
    return df.select("start_time", *calendar_parts(col("start_time")))


def build_warehouse_time_dimension(events: DataFrame) -> DataFrame:
    """Build the warehouse time dimension, with one row per second that has an event."""
    start_times = events.select(
        epoch_ms_to_timestamp(col("ts")).alias("start_time")
    ).distinct()
    return build_hourly_time_dimension(start_times)
