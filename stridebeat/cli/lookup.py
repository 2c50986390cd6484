"""Commands that load the daily CSV logs and query the lookup tables."""

from stridebeat.cli.options import (
    DATABASE_OPTIONS,
    STAGING_OPTIONS,
    CommandRegistry,
    get_input_files,
    optional,
    required,
)
from stridebeat.lookup import tables
from stridebeat.lookup.logs import stage_typed_logs
from stridebeat.plans import lookup as jobs

command = CommandRegistry()

_LOGS_OPTION = required("--logs", "the folder of daily CSV logs")
_SESSION_OPTION = required("--session", "the session id", type=int)


@command("stage-csv", *STAGING_OPTIONS)
def _stage_csv(spark, args):
    """Load daily CSV logs into the typed table `csv_events`."""
    stage_typed_logs(
        spark, get_input_files(args), args.database, args.mode, args.strict
    )


@command(
    "consolidate",
    *DATABASE_OPTIONS,
    _LOGS_OPTION,
    optional("--folder", "where the export goes")
)
def _consolidate(spark, args):
    """Merge the plays from all CSV logs into one quoted CSV dataset."""
    print(
        jobs.consolidate_logs(spark, args.logs, args.database, args.folder),
        "rows written",
    )


@command("lookup-load", *DATABASE_OPTIONS, _LOGS_OPTION)
def _load(spark, args):
    """Load the CSV logs into the three lookup tables."""
    return jobs.load_lookup_tables(spark, args.logs, args.database)


@command("lookup-drop", *DATABASE_OPTIONS)
def _drop(spark, args):
    """Drop the three lookup tables."""
    jobs.drop_lookup_tables(spark, args.database)


@command(
    "song-at",
    *DATABASE_OPTIONS,
    _SESSION_OPTION,
    required("--item", "the position in it", type=int)
)
def _song_at(spark, args):
    """Look up the song at a given position in a session."""
    return tables.get_song_by_session_item(
        spark, args.database, args.session, args.item
    )


@command(
    "playlist",
    *DATABASE_OPTIONS,
    _SESSION_OPTION,
    required("--user", "the listener id", type=int)
)
def _playlist(spark, args):
    """Look up the songs played in a listener's session."""
    return tables.get_session_playlist(spark, args.database, args.user, args.session)


@command("listeners", *DATABASE_OPTIONS, required("--title", "the exact song title"))
def _listeners(spark, args):
    """Look up all listeners who have played a given song title."""
    return tables.get_song_listeners(spark, args.database, args.title)
