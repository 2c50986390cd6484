"""Commands that load the song-play star schema and stream listening events."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stridebeat import schemas, storage
from stridebeat.cli.options import (
    CHECKPOINT_OPTION,
    DATABASE_OPTIONS,
    FILE_OPTIONS,
    PATHS_FILE_OPTION,
    RUN_TIME_OPTION,
    STAGING_OPTIONS,
    STRICT_OPTION,
    CommandRegistry,
    get_input_files,
    get_template_context,
    optional,
    required,
)
from stridebeat.listening.audience import refresh_audience
from stridebeat.plans import backfill, event_log, refresh, warehouse
from stridebeat.sources.files import FileSet
from stridebeat.star import staging
from stridebeat.star.model import VARIANTS
from stridebeat.streaming import plays
from stridebeat.streaming.runner import WatchedFolder

command = CommandRegistry()

_RAW_SOURCE_OPTIONS = (
    *DATABASE_OPTIONS,
    required("--logs", "the folder of JSON event logs"),
    required("--songs", "the folder of JSON song files"),
    optional("--log-prefix", "read only log paths that start like this", default=""),
    optional("--song-prefix", "read only song paths that start like this", default=""),
    PATHS_FILE_OPTION,
    STRICT_OPTION,
)
_STREAM_OPTIONS = (
    *DATABASE_OPTIONS,
    required("--events", "the folder of arriving event files"),
    optional(
        "--format", "of the event files", choices=["json", "parquet"], default="json"
    ),
    CHECKPOINT_OPTION,
)
_CATALOGUE_OPTION = required("--songs", "the Parquet song catalogue")


def _read_song_catalogue(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.SONG).parquet(args.songs, recursiveFileLookup=True)


def _get_raw_sources(args: Namespace) -> tuple[FileSet, FileSet]:
    return FileSet(args.logs, args.log_prefix), FileSet(args.songs, args.song_prefix)


def _get_stream_source(args: Namespace) -> WatchedFolder:
    return WatchedFolder(args.events, args.format)


@command(
    "reset",
    *DATABASE_OPTIONS,
    required("--variant", "which star schema", choices=list(VARIANTS)),
)
def _reset(spark, args):
    """Drop and recreate the seven star-schema tables."""
    return warehouse.reset_with_report(spark, args.database, args.variant)


@command("stage-events", *STAGING_OPTIONS, PATHS_FILE_OPTION)
def _stage_events(spark, args):
    """Load JSON event logs into `staging_events`."""
    files = get_input_files(args)
    staging.stage_events(
        spark, files, args.database, args.paths_file, args.mode, args.strict
    )


@command("stage-songs", *STAGING_OPTIONS)
def _stage_songs(spark, args):
    """Load JSON song files into `staging_songs`."""
    staging.stage_songs(
        spark, get_input_files(args), args.database, args.mode, args.strict
    )


@command("warehouse", *_RAW_SOURCE_OPTIONS)
def _warehouse(spark, args):
    """Rebuild the star schema from raw JSON in one batch."""
    sources = _get_raw_sources(args)
    return warehouse.load_warehouse(
        spark, *sources, args.database, args.paths_file, args.strict
    )


@command(
    "refresh",
    *_RAW_SOURCE_OPTIONS,
    RUN_TIME_OPTION,
    optional(
        "--extend-time",
        "append to `time` instead of rebuilding it",
        action="store_true",
    ),
)
def _refresh(spark, args):
    """Append new plays to the hourly star schema and overwrite its dimension tables."""
    sources = _get_raw_sources(args)
    context = get_template_context(args)
    return refresh.refresh_star_schema(
        spark,
        *sources,
        args.database,
        context,
        args.paths_file,
        args.strict,
        args.extend_time,
    )


@command(
    "backfill",
    *DATABASE_OPTIONS,
    required("--logs", "the folder of JSON event logs, filed as YYYY/MM/YYYY-MM-DD*"),
    _CATALOGUE_OPTION,
    required("--first-day", "the first delivery day", type=date.fromisoformat),
    required("--last-day", "the last delivery day", type=date.fromisoformat),
)
def _backfill(spark, args):
    """Backfill the fact table for a range of delivery dates."""
    songs = _read_song_catalogue(spark, args)
    backfill.backfill_from_logs(
        args.logs, songs, args.database, args.first_day, args.last_day
    )


@command("load-events", *DATABASE_OPTIONS, *FILE_OPTIONS, PATHS_FILE_OPTION)
def _load_events(spark, args):
    """Load JSON log lines into `event_log` and quarantine the malformed ones."""
    event_log.load_event_log(
        spark, get_input_files(args), args.database, args.paths_file
    )


@command("replay-rejects", *DATABASE_OPTIONS, PATHS_FILE_OPTION)
def _replay_rejects(spark, args):
    """Repair quarantined log lines and move them into `event_log`."""
    event_log.replay_rejects(spark, args.database, args.paths_file)
    return (
        event_log.read_events_with_rejects(spark, args.database)
        .groupBy("outcome")
        .count()
    )


@command(
    "audience",
    *DATABASE_OPTIONS,
    required("--events", "the Parquet events, with their delivery day as log_date"),
    optional(
        "--first-day",
        "the first delivery day",
        type=date.fromisoformat,
        default=date.min,
    ),
    optional(
        "--last-day", "the last delivery day", type=date.fromisoformat, default=date.max
    ),
)
def _audience(spark, args):
    """Incrementally update the daily, weekly and four-week active listeners in `audience_kpis`."""
    events_path = storage.escape_glob(storage.require_folder(spark, args.events))
    events = spark.read.schema(schemas.DELIVERED_EVENT).parquet(events_path)
    refresh_audience(events, args.database, args.first_day, args.last_day)


@command("stream-songplays", *_STREAM_OPTIONS, _CATALOGUE_OPTION)
def _stream_songplays(spark, args):
    """Append plays from new event files to the fact table."""
    plays.append_songplays(
        _get_stream_source(args),
        _read_song_catalogue(spark, args),
        args.database,
        args.checkpoint,
    )


@command("stream-hourly-plays", *_STREAM_OPTIONS)
def _stream_hourly_plays(spark, args):
    """Update the hourly play totals from new event files."""
    plays.update_hourly_plays(
        spark, _get_stream_source(args), args.database, args.checkpoint
    )


@command(
    "stream-listeners",
    *_STREAM_OPTIONS,
    optional("--buckets", "of a new table", type=int),
)
def _stream_listeners(spark, args):
    """Upsert listeners from new event files into the listeners-by-title table."""
    source = _get_stream_source(args)
    plays.upsert_title_listeners(
        spark, source, args.database, args.checkpoint, args.buckets
    )
