"""Predefined lake queries over a data directory. Queries that publish tables use a temporary lake."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridebeat.functions.sql_text import identifier
from stridebeat.functions.times import utc_date
from stridebeat.lake import consent, model, serials, sizes, transforms
from stridebeat.lake.zones import Lake
from stridebeat.operators.custom import RowRule
from stridebeat.plans import lake as jobs
from stridebeat.plans.purge import purge_withdrawn
from stridebeat.plans.sql_jobs import SqlJob, run_sql_job
from stridebeat.quality.rules import RESULTS_TABLE, STANDARD_RULES, Rule
from stridebeat.scratch import materialize, new_scratch_path
from stridebeat.session import run_concurrently
from stridebeat.sinks.exports import append_json, read_json_export
from stridebeat.sinks.tables import database_folder, create_scratch_database
from stridebeat.sources.datasets import read_dataset, read_landing, register_dataset

TRAINER_USAGE_JOBS = (
    SqlJob(
        "trainer_holders",
        "trainer_holders/trusted",
        """SELECT serialnumber, count(DISTINCT email) AS n_holders
           FROM customers
           WHERE serialnumber IS NOT NULL AND sharewithresearchasofdate <> 0
           GROUP BY serialnumber""",
        {"customers": "customer_landing"},
    ),
    # Aggregate before the join so that even the busiest trainer contributes only one row per day.
    SqlJob(
        "trainer_daily",
        "trainer_daily/curated",
        """SELECT serialnumber, reading_date, n_holders, n_readings, mean_distance
           FROM (SELECT serialnumber,
                        date_from_unix_date(try_cast(floor(sensorreadingtime / 86400000) AS int))
                            AS reading_date,
                        count(*) AS n_readings,
                        avg(distancefromobject) FILTER (WHERE distancefromobject >= 0)
                            AS mean_distance
                 FROM readings
                 GROUP BY ALL)
           JOIN holders USING (serialnumber)""",
        {"holders": "trainer_holders", "readings": "step_trainer_landing"},
    ),
)


def _create_temp_lake(spark: SparkSession, data_dir: str, **settings) -> Lake:
    """Create a temporary lake whose landing tables point to the datasets in `data_dir`."""
    database = create_scratch_database(spark)
    for table in model.LANDING_TABLES:
        register_dataset(spark, data_dir, table.name, database)
    return Lake(spark, database_folder(spark, database), database, **settings)


def _publish_trusted_zone(lake: Lake) -> None:
    jobs.publish_trusted_customers(lake)
    run_concurrently(
        lake.spark,
        lambda: jobs.publish_trusted_phone_readings(lake),
        lambda: jobs.publish_trusted_trainer_readings(lake),
    )


def customer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer records with research consent."""
    return jobs.publish_trusted_customers(_create_temp_lake(spark, data_dir))


def accelerometer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the phone readings of consenting customers."""
    lake = _create_temp_lake(spark, data_dir)
    jobs.publish_trusted_customers(lake)
    return jobs.publish_trusted_phone_readings(lake)


def accelerometer_current_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the phone readings of customers who granted consent and have not withdrawn it."""
    lake = _create_temp_lake(spark, data_dir, omits_withdrawn=True)
    jobs.publish_trusted_customers(lake)
    return jobs.publish_trusted_phone_readings(lake)


def step_trainer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trainer readings joined to consenting customers on serial number."""
    lake = _create_temp_lake(spark, data_dir)
    jobs.publish_trusted_customers(lake)
    return jobs.publish_trusted_trainer_readings(lake)


def customer_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the consenting customers who have phone readings."""
    lake = _create_temp_lake(spark, data_dir)
    jobs.publish_trusted_customers(lake)
    return jobs.publish_curated_customers(lake)


def machine_learning_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training table of trainer and phone readings joined on timestamp."""
    lake = _create_temp_lake(spark, data_dir)
    jobs.publish_trusted_customers(lake)
    jobs.publish_trusted_phone_readings(lake)
    return jobs.publish_training_table(lake)


def training_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows per day that pair one customer's trainer with another's phone."""
    return sizes.count_mismatched_training_rows(*read_landing(spark, data_dir))


def evaluate_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Publish the trusted zone with the given data quality rules and return the logged results."""
    lake = _create_temp_lake(spark, data_dir, rules=rules)
    _publish_trusted_zone(lake)
    results = spark.table(identifier(lake.database, RESULTS_TABLE))
    return results.drop("run_id", "context", "evaluated_at")


def zone_job_from_sql(
    spark: SparkSession, data_dir: str, sql_jobs: Sequence[SqlJob] = TRAINER_USAGE_JOBS
) -> DataFrame:
    """Run SQL zone jobs in order and return the last job's table (daily trainer usage by default)."""
    lake = _create_temp_lake(spark, data_dir)
    for job in sql_jobs:
        run_sql_job(lake, job)
    return lake.read_named(sql_jobs[-1].name)


def customer_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish standardized customer records, deduplicated to the latest per customer."""
    return jobs.publish_cleansed_customers(_create_temp_lake(spark, data_dir))


def consent_withdrawal_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trusted zone, purge withdrawn customers, and report what was removed."""
    lake = _create_temp_lake(spark, data_dir, rules=())
    _publish_trusted_zone(lake)
    return purge_withdrawn(lake)


def step_trainer_of_curated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trainer readings of consenting customers who also have phone readings."""
    customers, phone, trainer = read_landing(spark, data_dir)
    curated = transforms.build_curated_customers(
        transforms.trusted_customers(customers), phone
    )
    return transforms.owned_trainer_readings(trainer, materialize(curated))


def filter_rows_sharing(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, RowRule] = consent.AUDIENCE_RULES,
) -> DataFrame:
    """Return the customer records that may be shared with each audience."""
    shareable = consent.explode_by_audience(
        read_dataset(spark, data_dir, "customer_landing"), rules
    )
    return shareable.select("audience", "email", "serialnumber", "lastupdatedate")


def consent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phone readings per user and consent status."""
    return consent.audit_reading_consent(
        read_dataset(spark, data_dir, "customer_landing"),
        read_dataset(spark, data_dir, "accelerometer_landing"),
    )


def consent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's periods with and without research consent."""
    return consent.build_research_consent_periods(
        read_dataset(spark, data_dir, "customer_landing")
    )


def duplicate_serial_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report serial numbers shared by multiple customers and their fan-out in the trusted trainer table."""
    return serials.find_shared_serials(
        read_dataset(spark, data_dir, "customer_landing"),
        read_dataset(spark, data_dir, "step_trainer_landing"),
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers whose trainer readings can be misattributed due to shared serial numbers."""
    return serials.build_identity_groups(
        read_dataset(spark, data_dir, "customer_landing")
    )


def serial_owner_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trainer's likely owner from phone readings with matching timestamps."""
    return serials.infer_trainer_owners(*read_landing(spark, data_dir))


def zone_json_export(
    spark: SparkSession, data_dir: str, compress_before: date = date(2024, 12, 1)
) -> DataFrame:
    """Export trainer readings as date-partitioned JSON and read them back.

    Readings dated before `compress_before` are gzipped; the rest are uncompressed.
    """
    readings = read_dataset(spark, data_dir, "step_trainer_landing").withColumn(
        "reading_date", utc_date(col("sensorreadingtime"))
    )
    should_compress = (col("reading_date") < compress_before).eqNullSafe(True)
    export_path = new_scratch_path(spark)
    append_json(
        readings.filter(should_compress),
        export_path,
        "gzip",
        partition_by=["reading_date"],
    )
    append_json(
        readings.filter(~should_compress), export_path, partition_by=["reading_date"]
    )
    return read_json_export(spark, export_path, readings.schema)
