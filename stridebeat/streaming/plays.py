"""Tables updated incrementally as listening event files arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, year

from stridebeat import schemas, storage
from stridebeat.functions.text import has_text
from stridebeat.functions.times import hour_start
from stridebeat.operators.frames import drop_nulls
from stridebeat.operators.joins import null_safe_anti_join
from stridebeat.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP, columns
from stridebeat.sinks.keyed import KeyedTableSpec, KeyedTable, estimate_bucket_count
from stridebeat.sinks.tables import TableSpec, create_table, replace_partitions
from stridebeat.star.model import HOURLY
from stridebeat.star.staging import EVENT_PATHS
from stridebeat.star.transforms import SONG_KEY, all_songplays, filter_plays
from stridebeat.streaming.history import HistoryStore
from stridebeat.streaming.runner import (
    WatchedFolder,
    MicroBatch,
    StreamSource,
    append_available,
    process_available,
)
from stridebeat.streaming.totals import RunningTotals

HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    columns(
        hour_start=TIMESTAMP,
        level=TEXT,
        n_plays=BIGINT,
        seconds_played=DOUBLE,
        month=TEXT,
    ),
    partition_by="month",
)

TITLE_LISTENERS = KeyedTableSpec(
    "title_listeners",
    columns(
        song_title=TEXT, userid=TEXT, first_name=TEXT, last_name=TEXT, last_ts=BIGINT
    ),
    partition_key=("song_title",),
    clustering=("userid",),
    version=("last_ts", "last_name", "first_name"),
)

# Rows that match on these columns are duplicates of the same play.
_PLAY_DEDUP_KEY = ["ts", "userid", "sessionid", "iteminsession", "level", "length"]

# The event columns that each stream reads.
SONGPLAYS_INPUT = (
    "page",
    "ts",
    *SONG_KEY,
    "userid",
    "level",
    "sessionid",
    "location",
    "useragent",
)
HOURLY_PLAYS_INPUT = ("page", *_PLAY_DEDUP_KEY)
TITLE_LISTENERS_INPUT = ("artist", "song", "userid", "firstname", "lastname", "ts")


def _build_event_source(
    events: WatchedFolder, input_columns: Sequence[str]
) -> StreamSource:
    return StreamSource("events", events, schemas.EVENT, input_columns, EVENT_PATHS)


def append_songplays(
    events: WatchedFolder, songs: DataFrame, database: str, checkpoint: str
) -> DataFrame:
    """Join plays from new event files to `songs` and append them to the hourly fact table."""
    spark = songs.sparkSession
    create_table(spark, database, HOURLY["songplays"])
    source = _build_event_source(events, SONGPLAYS_INPUT)
    transform = partial(all_songplays, songs=songs)
    return append_available(spark, source, transform, database, "songplays", checkpoint)


def update_hourly_plays(
    spark: SparkSession, events: WatchedFolder, database: str, checkpoint: str
) -> DataFrame:
    """Update the play totals per hour and level, deduplicating redelivered plays.

    Plays are aggregated by event time, however late they arrive. The table is partitioned by
    `month` because a day has only a few dozen rows. Each batch overwrites only the partitions that
    have new plays.
    """
    table = create_table(spark, database, HOURLY_PLAYS)
    history = HistoryStore(storage.join(checkpoint, "plays"), "ts")
    totals = RunningTotals(
        storage.join(checkpoint, "totals"), "month", ["hour_start", "level"]
    )

    def update_totals(batch: MicroBatch, df: DataFrame) -> None:
        plays_df = (
            drop_nulls(filter_plays(df), ["ts"]).select(_PLAY_DEDUP_KEY).distinct()
        )
        batch_df, history_df = history.record(plays_df, batch.number)
        increments_df = null_safe_anti_join(
            batch_df, history_df, _PLAY_DEDUP_KEY
        ).select(
            hour_start(col("ts")).alias("hour_start"),
            "level",
            lit(1).alias("n_plays"),
            coalesce("length", lit(0.0)).alias("seconds_played"),
        )
        updated_totals = totals.add(
            increments_df.withColumn("month", _month_partition(col("hour_start"))),
            batch.number,
        )
        replace_partitions(updated_totals, table)

    source = _build_event_source(events, HOURLY_PLAYS_INPUT)
    process_available(
        spark, [source], database, HOURLY_PLAYS.name, checkpoint, update_totals
    )
    return spark.table(table).drop("month")


def _month_partition(time: Column) -> Column:
    """Return `yyyy-MM`, or `other` for out-of-range timestamps to bound the partition count."""
    is_in_range = year(time).between(1970, 2099)
    return when(is_in_range, time.cast("string").substr(1, 7)).otherwise("other")


def upsert_title_listeners(
    spark: SparkSession,
    events: WatchedFolder,
    database: str,
    checkpoint: str,
    buckets: int | None = None,
) -> KeyedTable:
    """Upsert new events into `title_listeners`, keeping the latest record per title and user.

    `buckets` sets the bucket count of a new table. By default, it is estimated from the current
    size of the input folder.
    """
    buckets = buckets or estimate_bucket_count(
        storage.folder_bytes(spark, events.folder)
    )
    table = KeyedTable(spark, database, TITLE_LISTENERS, buckets)
    is_play = has_text(col("artist")) & has_text(col("song")) & has_text(col("userid"))

    def upsert_batch(_: MicroBatch, df: DataFrame) -> None:
        table.upsert(
            df.filter(is_play).drop("artist").toDF(*TITLE_LISTENERS.schema.names)
        )

    source = _build_event_source(events, TITLE_LISTENERS_INPUT)
    process_available(
        spark, [source], database, TITLE_LISTENERS.name, checkpoint, upsert_batch
    )
    return table
