"""Standalone data lake zone jobs, and the full build of the consent-gated zones."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from stridebeat import storage
from stridebeat.lake import cleansing, model, transforms
from stridebeat.lake.model import ZoneTable
from stridebeat.lake.zones import Lake
from stridebeat.operators.frames import create_literal_df, union_all
from stridebeat.quality.checks import count_rows
from stridebeat.quality.profiles import profile_columns
from stridebeat.scratch import temporary_results
from stridebeat.session import run_concurrently
from stridebeat.sinks.loads import REPLACE, publish_table
from stridebeat.sinks.rejects import quarantine, rejects_of
from stridebeat.sources.inference import read_json_widened
from stridebeat.sources.json_records import read_json


def register_landing_zone(lake: Lake) -> DataFrame:
    """Register the three landing folders as catalog tables and return their column profiles."""
    return union_all(
        profile_columns(lake.spark.table(lake.register(table)), table.name)
        for table in model.LANDING_TABLES
    )


def publish_cleansed_customers(lake: Lake) -> DataFrame:
    """Overwrite `customer_cleansed` with one current row per customer, regardless of consent.

    Records without a usable email are written to `customer_cleansed_rejects`.
    """
    target = model.CUSTOMER_CLEANSED
    customers_df = lake.read(model.CUSTOMER_LANDING)
    cleansed_df = lake.publish(target, cleansing.cleanse_customers(customers_df))
    rejected_df = cleansing.get_customers_without_email(customers_df).hint("rebalance")
    publish_table(rejected_df, lake.database, rejects_of(target.name), REPLACE)
    return cleansed_df


def publish_trusted_customers(lake: Lake) -> DataFrame:
    """Overwrite `customer_trusted` with the landing records that have research consent."""
    return lake.publish(
        model.CUSTOMER_TRUSTED, lake.admitted(lake.read(model.CUSTOMER_LANDING))
    )


def publish_widened_customers(lake: Lake) -> DataFrame:
    """Like `publish_trusted_customers`, but evolve the schema to keep undeclared fields.

    Their types are inferred from the landing files, and each is added to the catalog table.
    """
    files = lake.files(model.CUSTOMER_LANDING)
    customers_df = read_json_widened(lake.spark, files, model.CUSTOMER_LANDING.schema)
    return lake.publish(model.CUSTOMER_TRUSTED, lake.admitted(customers_df))


def publish_trusted_phone_readings(lake: Lake) -> DataFrame:
    """Overwrite `accelerometer_trusted` with the phone readings of trusted customers."""
    readings_df = transforms.trusted_phone_readings(
        lake.read(model.PHONE_LANDING), lake.read(model.CUSTOMER_TRUSTED)
    )
    return lake.publish(model.PHONE_TRUSTED, readings_df)


def publish_trusted_trainer_readings(lake: Lake) -> DataFrame:
    """Overwrite `step_trainer_trusted` with trainer readings joined to trusted customers."""
    readings_df = transforms.owned_trainer_readings(
        lake.read(model.TRAINER_LANDING), lake.read(model.CUSTOMER_TRUSTED)
    )
    return lake.publish(model.TRAINER_TRUSTED, readings_df)


def publish_curated_customers(lake: Lake) -> DataFrame:
    """Overwrite `customer_curated` with the trusted customers who have phone readings."""
    customers_df = transforms.build_curated_customers(
        lake.read(model.CUSTOMER_TRUSTED), lake.read(model.PHONE_LANDING)
    )
    return lake.publish(model.CUSTOMER_CURATED, customers_df)


def publish_training_table(lake: Lake) -> DataFrame:
    """Overwrite `machine_learning_curated` with trainer and phone readings matched by timestamp."""
    trainer_df = transforms.owned_trainer_readings(
        lake.read(model.TRAINER_LANDING), lake.read(model.CUSTOMER_TRUSTED)
    )
    training_df = transforms.build_training_rows(
        trainer_df, lake.read(model.PHONE_TRUSTED)
    )
    return lake.publish(model.TRAINING_CURATED, training_df)


ZONE_JOBS = {
    model.CUSTOMER_CLEANSED.name: publish_cleansed_customers,
    model.CUSTOMER_TRUSTED.name: publish_trusted_customers,
    model.PHONE_TRUSTED.name: publish_trusted_phone_readings,
    model.TRAINER_TRUSTED.name: publish_trusted_trainer_readings,
    model.CUSTOMER_CURATED.name: publish_curated_customers,
    model.TRAINING_CURATED.name: publish_training_table,
}


@dataclass(frozen=True)
class _MaterializedLake(Lake):
    """A lake that reads landing tables from materialized DataFrames to avoid reparsing them."""

    landing: Mapping[str, DataFrame] = field(default_factory=dict)

    def read(self, table: ZoneTable) -> DataFrame:
        return (
            self.landing[table.name]
            if table.name in self.landing
            else super().read(table)
        )


def build_lake(lake: Lake) -> DataFrame:
    """Register the landing tables, then rebuild the trusted and curated zones from them.

    Each landing folder is parsed once, so all jobs see the same snapshot even as new files arrive.
    Malformed lines are written to `<table>_rejects`. Every output is overwritten, so an
    interrupted build is safe to rerun. A missing landing folder fails the build before any write.
    Returns the zone, column count and row count of all eight tables.
    """
    spark = lake.spark
    for table in model.LANDING_TABLES:
        storage.require_folder(spark, lake.folder(table))

    def ingest(table: ZoneTable) -> tuple[str, DataFrame]:
        lake.register(table)
        records = read_json(spark, lake.files(table), table.schema)
        quarantine(records, lake.database, table.name, keep_others=False)
        return table.name, records.rows

    with temporary_results(spark):
        landing = run_concurrently(
            spark, *[partial(ingest, table) for table in model.LANDING_TABLES]
        )
        snapshot = _MaterializedLake(**vars(lake), landing=dict(landing))
        publish_trusted_customers(snapshot)
        run_concurrently(
            spark,
            lambda: (
                publish_trusted_phone_readings(snapshot),
                publish_training_table(snapshot),
            ),
            lambda: publish_trusted_trainer_readings(snapshot),
            lambda: publish_curated_customers(snapshot),
        )
        tables = model.LANDING_TABLES + model.TRUSTED_TABLES + model.CURATED_TABLES
        table_dfs = {table.name: snapshot.read(table) for table in tables}
        counts = dict(count_rows(table_dfs).collect())
    return create_literal_df(
        spark,
        [
            (t.zone, t.name, len(table_dfs[t.name].columns), counts[t.name])
            for t in tables
        ],
        "zone string, table_name string, n_columns int, n_rows bigint",
    )
