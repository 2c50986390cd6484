"""Predefined quality reports for a data directory. Pass a report to its gate to enforce it."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stridebeat import schemas
from stridebeat.functions.times import utc_date
from stridebeat.lake.model import LANDING_TABLES, ZoneTable
from stridebeat.lake.sizes import count_zone_rows
from stridebeat.lookup.logs import parse_log_lines
from stridebeat.operators.frames import repartition_small_scan, union_all
from stridebeat.quality import checks, monitors
from stridebeat.quality.checks import SqlTestCase
from stridebeat.quality.profiles import detect_schema_drift
from stridebeat.scratch import materialize
from stridebeat.session import run_concurrently
from stridebeat.sinks.loads import load_dimension, publish_table
from stridebeat.sinks.tables import create_table, create_scratch_database
from stridebeat.sources.datasets import read_dataset, read_landing, register_dataset
from stridebeat.sources.files import Records, files_as_lines
from stridebeat.sources.json_records import parse_json_lines
from stridebeat.star import transforms
from stridebeat.star.model import HOURLY, WAREHOUSE
from stridebeat.star.staging import EVENT_PATHS

# Expected row count of each lake table for a delivery to be accepted.
EXPECTED_LAKE_ROWS = {
    "customer_landing": 956,
    "accelerometer_landing": 81273,
    "step_trainer_landing": 28680,
    "customer_trusted": 482,
    "accelerometer_trusted": 40981,
    "step_trainer_trusted": 14460,
    "customer_curated": 482,
    "machine_learning_curated": 43681,
}

STAGING_CASES = (
    SqlTestCase(
        "events_without_time", "SELECT count(*) FROM staging_events WHERE ts IS NULL", 0
    ),
    SqlTestCase(
        "plays_without_user",
        """SELECT count(*) FROM staging_events
           WHERE page = 'NextSong' AND (userid IS NULL OR userid = '')""",
        0,
    ),
    SqlTestCase(
        "distinct_levels", "SELECT count(DISTINCT level) FROM staging_events", 2
    ),
    SqlTestCase(
        "plays_unmatched",
        """SELECT coalesce(sum(n_plays), 0)
           FROM (SELECT song, artist, length, count(*) AS n_plays
                 FROM staging_events WHERE page = 'NextSong' GROUP BY ALL) AS played
           ANTI JOIN (SELECT DISTINCT title, artist_name, duration FROM staging_songs) AS known
           ON song = title AND artist = artist_name AND length = duration""",
        0,
    ),
    SqlTestCase(
        "songs_without_id",
        "SELECT count(*) FROM staging_songs WHERE song_id IS NULL",
        0,
    ),
    SqlTestCase(
        "negative_durations", "SELECT count(*) FROM staging_songs WHERE duration < 0", 0
    ),
    SqlTestCase("max_num_songs", "SELECT max(num_songs) FROM staging_songs", 1),
)


def _read_staging_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    events = read_dataset(spark, data_dir, "log_events")
    return events, read_dataset(spark, data_dir, "song_catalog")


def check_not_empty(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (
        "staging_events",
        "staging_songs",
        "users",
        "time",
        "songs",
    ),
) -> DataFrame:
    """Check for empty tables in a star schema where only `users` and `songs` have been loaded."""
    events, songs = _read_staging_data(spark, data_dir)
    database = create_scratch_database(spark)
    register_dataset(spark, data_dir, "log_events", database, "staging_events")
    register_dataset(spark, data_dir, "song_catalog", database, "staging_songs")
    table_names = {
        name: create_table(spark, database, spec) for name, spec in HOURLY.items()
    }
    run_concurrently(
        spark,
        lambda: load_dimension(
            transforms.build_listening_users(events), table_names["users"]
        ),
        lambda: load_dimension(
            transforms.build_song_dimension(songs), table_names["songs"]
        ),
    )
    return checks.check_not_empty(spark, database, tables)


def check_sql_expectations(
    spark: SparkSession, data_dir: str, cases: Sequence[SqlTestCase] = STAGING_CASES
) -> DataFrame:
    """Run SQL test cases against `staging_events` and `staging_songs`."""
    events, songs = _read_staging_data(spark, data_dir)
    return checks.check_sql_cases(
        spark, cases, {"staging_events": events, "staging_songs": songs}
    )


def check_row_counts(
    spark: SparkSession, data_dir: str, expected: Mapping[str, int] = EXPECTED_LAKE_ROWS
) -> DataFrame:
    """Compare the exact row count of each lake table with its expected count."""
    return checks.compare_row_counts(
        count_zone_rows(*read_landing(spark, data_dir)), expected
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging byte-length and fact NOT NULL violations before a warehouse load."""
    events, songs = _read_staging_data(spark, data_dir)
    # The fact table's string columns come from staging, where lengths are already checked.
    not_null_spec = replace(WAREHOUSE["songplays"], max_bytes={})
    return union_all(
        [
            checks.check_constraints(events, WAREHOUSE["staging_events"]),
            checks.check_constraints(songs, WAREHOUSE["staging_songs"]),
            checks.check_constraints(
                transforms.build_songplay_candidates(events, songs), not_null_spec
            ),
        ]
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in the declared keys of the hourly star schema."""
    events, songs = _read_staging_data(spark, data_dir)
    tables = {
        "users": transforms.build_listening_users(events),
        "songs": transforms.build_song_dimension(songs),
        "artists": transforms.build_artist_dimension(songs),
        "songplays": transforms.build_weighted_songplays(
            events, songs, ["songplay_id"]
        ),
    }
    return union_all(
        checks.check_unique_key(df, HOURLY[name]) for name, df in tables.items()
    )


def check_dimension_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly fact rows that each dimension join would drop or duplicate."""
    events, songs = _read_staging_data(spark, data_dir)
    join_keys = ["userid", "song_id", "artist_id", "start_time"]
    fact_keys_df = materialize(
        transforms.build_weighted_songplays(events, songs, join_keys)
    )
    dimensions = {
        "users": transforms.build_listening_users(events),
        "songs": transforms.build_song_dimension(songs),
        "artists": transforms.build_artist_dimension(songs),
        # The time dimension has one row per fact row.
        "time": fact_keys_df.select("start_time", "n_copies"),
    }
    return union_all(
        checks.check_dimension_join(fact_keys_df, df, HOURLY[name])
        for name, df in dimensions.items()
    )


def _read_landing_lines(
    spark: SparkSession, data_dir: str, table: ZoneTable
) -> DataFrame:
    lines = read_dataset(spark, data_dir, "landing_json_lines")
    return repartition_small_scan(
        lines.filter(col("file_path").startswith(f"{table.folder}/"))
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the landing files and their declared schemas."""
    return union_all(
        detect_schema_drift(
            _read_landing_lines(spark, data_dir, table), table.schema
        ).select(lit(table.name).alias("table_name"), "*")
        for table in LANDING_TABLES
    )


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all raw records that a load would reject and return their locations and reasons."""

    def read_raw(feed: str) -> DataFrame:
        return repartition_small_scan(read_dataset(spark, data_dir, feed))

    song_lines = files_as_lines(read_raw("song_json_files"))
    parsed_feeds = [
        (
            "log_json_lines",
            parse_json_lines(read_raw("log_json_lines"), schemas.EVENT, EVENT_PATHS),
        ),
        ("song_json_files", parse_json_lines(song_lines, schemas.SONG)),
        ("event_csv_lines", parse_log_lines(read_raw("event_csv_lines"))),
    ]
    for table in LANDING_TABLES:
        lines = _read_landing_lines(spark, data_dir, table)
        parsed_feeds.append(
            ("landing_json_lines", parse_json_lines(lines, table.schema))
        )
    rejected_df = union_all(
        Records.of(parsed_df).rejected.select(lit(feed).alias("feed"), "*")
        for feed, parsed_df in parsed_feeds
    )
    table = publish_table(
        rejected_df.hint("rebalance"), create_scratch_database(spark), "load_errors"
    )
    return spark.table(table).drop("raw")


def log_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily log volume, duplicates, late-arriving events and missing timestamps."""
    return monitors.build_delivery_report(read_dataset(spark, data_dir, "log_events"))


def load_anomaly_alerts(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute daily row and null counts for each feed and flag anomalies.

    Events are grouped by delivery date. Sensor readings have none, so they use event time.
    Every feed is expected to have data through `as_of`, by default the latest date in any feed.
    """

    def to_event_date(ts_column: str):
        return when(col(ts_column) > 0, utc_date(col(ts_column)))

    date_exprs = {
        "log_events": col("log_date"),
        "accelerometer_landing": to_event_date("timestamp"),
        "step_trainer_landing": to_event_date("sensorreadingtime"),
    }
    feeds = {
        feed: (read_dataset(spark, data_dir, feed), day)
        for feed, day in date_exprs.items()
    }
    return monitors.flag_anomalies(monitors.compute_daily_metrics(feeds, as_of=as_of))


# Maps each check to the quality gate that raises if its report contains failures.
QUALITY_GATES = {
    "check_not_empty": checks.require_not_empty,
    "check_sql_expectations": checks.require_sql_cases,
    "check_row_counts": checks.require_row_counts,
    "check_constraints": checks.require_constraints,
    "check_unique_keys": checks.require_unique_keys,
    "check_dimension_joins": checks.require_dimension_joins,
}
