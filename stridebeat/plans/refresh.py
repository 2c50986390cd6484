"""Scheduled refresh of the hourly star schema."""

import uuid
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridebeat.functions.times import epoch_ms_to_timestamp
from stridebeat.operators.frames import create_literal_df
from stridebeat.plans.warehouse import create_star_schema
from stridebeat.quality.checks import check_not_empty, require_not_empty
from stridebeat.scratch import temporary_results
from stridebeat.session import run_concurrently
from stridebeat.sinks.loads import (
    TRUNCATE_INSERT,
    load_dimension,
    load_fact,
    stage_records,
)
from stridebeat.sinks.rejects import quarantine
from stridebeat.sinks.tables import read_batch
from stridebeat.sources.files import FileSet
from stridebeat.star import transforms
from stridebeat.star.model import HOURLY, PLAY_KEY, STAR_TABLES
from stridebeat.star.staging import read_events, stage_songs


def refresh_star_schema(
    spark: SparkSession,
    logs: FileSet | str,
    songs: FileSet | str,
    database: str,
    context: Mapping[str, object] | None = None,
    paths_file: str | None = None,
    strict: bool = False,
    extend_time: bool = False,
) -> DataFrame:
    """Restage both feeds, append new plays to the fact table, and reload the four dimensions.

    `context` fills placeholders in the source prefixes, so a run can read just its own period.
    An interrupted run is safe to retry: plays are never duplicated. Returns the row count of each
    star table, and raises `DataQualityError` if any is empty.

    `time` has one row per fact, so the cost of a full refresh grows with the entire history. With
    `extend_time` it is loaded incrementally from the new facts, with the same result, and fully
    refreshed only if a row count mismatch with `songplays` indicates an incomplete earlier run.
    """
    if context is not None:
        logs, songs = (FileSet.of(source).for_runs(context) for source in (logs, songs))
    tables = create_star_schema(spark, database, "hourly")
    run_concurrently(
        spark,
        lambda: _stage_logs(spark, logs, database, paths_file, strict),
        lambda: stage_songs(spark, songs, database, strict=strict),
    )
    events_df = spark.table(tables["staging_events"])
    songs_df = spark.table(tables["staging_songs"])

    def reload_dimension(name: str, df: DataFrame) -> None:
        load_dimension(df, tables[name], TRUNCATE_INSERT)

    def get_row_count(name: str) -> int:
        return spark.table(tables[name]).count()

    def load_time_dimension() -> None:
        if can_extend_time:
            new_facts_df = read_batch(spark, tables["songplays"], run_id)
            load_dimension(
                transforms.build_hourly_time_dimension(new_facts_df), tables["time"]
            )
        else:
            reload_dimension(
                "time",
                transforms.build_hourly_time_dimension(
                    spark.table(tables["songplays"])
                ),
            )

    run_id = uuid.uuid4().hex
    can_extend_time = extend_time and get_row_count("time") == get_row_count(
        "songplays"
    )
    load_fact(
        transforms.all_songplays(events_df, songs_df),
        tables["songplays"],
        skip_existing_on=PLAY_KEY,
        time_column="start_time",
        batch_name=run_id,
    )
    run_concurrently(
        spark,
        lambda: reload_dimension("users", transforms.build_listening_users(events_df)),
        lambda: reload_dimension("songs", transforms.build_song_dimension(songs_df)),
        lambda: reload_dimension(
            "artists", transforms.build_artist_dimension(songs_df)
        ),
        load_time_dimension,
    )

    # Collect the counts eagerly, because the next run modifies the tables.
    checks_df = check_not_empty(spark, database, STAR_TABLES)
    report_df = create_literal_df(spark, sorted(checks_df.collect()), checks_df.schema)
    require_not_empty(report_df)
    return report_df.select("table_name", "n_rows", "passed")


def _stage_logs(
    spark: SparkSession,
    logs: FileSet | str,
    database: str,
    paths_file: str | None,
    strict: bool,
) -> None:
    """Overwrite staged events and quarantine plays that lack the valid timestamp facts require."""
    with temporary_results(spark):
        records = read_events(spark, logs, paths_file)
        has_invalid_timestamp = epoch_ms_to_timestamp(col("ts")).isNull()
        rejected_df = transforms.filter_plays(records.accepted).filter(
            has_invalid_timestamp
        )
        quarantine(replace(records, rejected=rejected_df), database, "untimed_plays")
        stage_records(records, database, HOURLY["staging_events"], strict=strict)
