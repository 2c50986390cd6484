"""Commands that build, stream into and purge the sensor data lake."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import SparkSession

from stridebeat.cli.options import (
    CHECKPOINT_OPTION,
    DATABASE_OPTIONS,
    FILE_OPTIONS,
    CommandRegistry,
    get_input_files,
    optional,
    required,
)
from stridebeat.lake.model import (
    CUSTOMER_LANDING,
    PHONE_LANDING,
    TRAINER_LANDING,
    ZoneTable,
)
from stridebeat.lake.zones import Lake
from stridebeat.plans import lake as jobs
from stridebeat.plans.purge import purge_withdrawn
from stridebeat.plans.sql_jobs import read_sql_jobs, run_sql_job
from stridebeat.scratch import materialize
from stridebeat.sources.inference import infer_json_fields, read_json_inferred
from stridebeat.streaming import zones as streams

command = CommandRegistry()

_LAKE_OPTIONS = (
    *DATABASE_OPTIONS,
    required("--root", "the lake's root folder"),
    optional(
        "--run-id", "the name under which this run's writes are logged in rule_results"
    ),
)
_CONSENT_LAKE_OPTIONS = (
    *_LAKE_OPTIONS,
    optional(
        "--omit-withdrawn",
        "leave out those who have withdrawn consent",
        action="store_true",
    ),
)
_TABLE_OPTION = optional("--table", "build only this one", choices=list(jobs.ZONE_JOBS))


def _create_lake(spark: SparkSession, args: Namespace) -> Lake:
    lake = Lake(spark, args.root, args.database)
    return replace(lake, run_id=args.run_id or lake.run_id)


def _create_consent_lake(spark: SparkSession, args: Namespace) -> Lake:
    return replace(_create_lake(spark, args), omits_withdrawn=args.omit_withdrawn)


def _run_sensor_stream(
    job: Callable, spark: SparkSession, args: Namespace, *feeds: ZoneTable
) -> None:
    """Run a sensor streaming job with the lake's landing folders as its sources."""
    lake = _create_consent_lake(spark, args)
    sources = [streams.get_watched_landing_folder(lake, feed) for feed in feeds]
    job(lake, *sources, materialize(lake.read(CUSTOMER_LANDING)), args.checkpoint)


@command("fields", *FILE_OPTIONS)
def _fields(spark, args):
    """List the fields and types inferred from JSON Lines files."""
    return infer_json_fields(spark, get_input_files(args)).orderBy("field_name")


@command(
    "read-json",
    *FILE_OPTIONS,
    optional("--output", "a new folder for all rows as Parquet")
)
def _read_json(spark, args):
    """Read JSON Lines files with an inferred schema, one column per field."""
    df = read_json_inferred(spark, get_input_files(args))
    if args.output:
        df.write.parquet(args.output)
    return df


@command("landing", *_LAKE_OPTIONS)
def _landing(spark, args):
    """Register the three landing tables and profile their columns."""
    return jobs.register_landing_zone(_create_lake(spark, args))


@command("lake", *_CONSENT_LAKE_OPTIONS, _TABLE_OPTION)
def _build(spark, args):
    """Build the trusted and curated zones from the landing zone."""
    if args.table is None:
        return jobs.build_lake(_create_consent_lake(spark, args))
    jobs.ZONE_JOBS[args.table](_create_consent_lake(spark, args))
    return None


@command(
    "zone-jobs",
    *_LAKE_OPTIONS,
    required("--jobs", "a JSON list of {name, folder, sql, inputs}")
)
def _zone_jobs(spark, args):
    """Run custom SQL zone jobs in order, validating, writing and publishing each result."""
    lake = _create_lake(spark, args)
    for job in read_sql_jobs(spark, args.jobs):
        run_sql_job(lake, job)


@command("widen-customers", *_CONSENT_LAKE_OPTIONS)
def _widen_customers(spark, args):
    """Rebuild `customer_trusted`, evolving its schema to include undeclared landing fields."""
    jobs.publish_widened_customers(_create_consent_lake(spark, args))


@command("purge", *_LAKE_OPTIONS)
def _purge(spark, args):
    """Remove customers who have withdrawn consent from the published zones."""
    return purge_withdrawn(_create_lake(spark, args))


@command("stream-customers", *_LAKE_OPTIONS, CHECKPOINT_OPTION)
def _stream_customers(spark, args):
    """Append consenting customers from new landing files to the trusted zone."""
    streams.append_trusted_customers(_create_lake(spark, args), args.checkpoint)


@command("stream-phone", *_CONSENT_LAKE_OPTIONS, CHECKPOINT_OPTION)
def _stream_phone(spark, args):
    """Append new phone readings of consenting customers to the trusted zone."""
    _run_sensor_stream(
        streams.append_trusted_phone_readings, spark, args, PHONE_LANDING
    )


@command("stream-trainer", *_CONSENT_LAKE_OPTIONS, CHECKPOINT_OPTION)
def _stream_trainer(spark, args):
    """Append new trainer readings of consenting customers to the trusted zone."""
    _run_sensor_stream(
        streams.append_trusted_trainer_readings, spark, args, TRAINER_LANDING
    )


@command("stream-pairs", *_CONSENT_LAKE_OPTIONS, CHECKPOINT_OPTION)
def _stream_pairs(spark, args):
    """Append newly matched pairs of trainer and phone readings to the curated zone."""
    _run_sensor_stream(
        streams.append_sensor_pairs, spark, args, PHONE_LANDING, TRAINER_LANDING
    )
