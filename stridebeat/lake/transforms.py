"""Transformations from the landing zone to the trusted and curated zones.

Consent is evaluated per record, so a customer's readings are duplicated for each of their
consenting records. `stridebeat.plans.purge` handles withdrawn consent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridebeat import schemas
from stridebeat.lake.consent import has_research_consent
from stridebeat.lake.model import (
    OWNED_TRAINER_READING_SCHEMA,
    OWNER_COLUMNS,
    TRAINING_ROW_SCHEMA,
)
from stridebeat.operators.joins import spread_join


def trusted_customers(customers: DataFrame) -> DataFrame:
    """Return the customer records with research consent."""
    return customers.filter(has_research_consent())


def trusted_phone_readings(phone: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return each phone reading once per trusted customer record matching its user."""
    users = trusted.select(col("email").alias("user"))
    return spread_join(phone, users, ["user"]).select(schemas.PHONE_READING.names)


def build_curated_customers(trusted: DataFrame, phone: DataFrame) -> DataFrame:
    """Return the distinct trusted records whose email has at least one phone reading."""
    users = phone.select(col("user").alias("email"))
    with_readings = spread_join(trusted, users, ["email"], "left_semi")
    return with_readings.select(schemas.CUSTOMER.names).distinct()


def owned_trainer_readings(trainer: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each trainer reading to every record in `customers` with the same serial number."""
    owners = customers.select("serialnumber", *OWNER_COLUMNS)
    return spread_join(trainer, owners, ["serialnumber"]).select(
        OWNED_TRAINER_READING_SCHEMA.names
    )


def build_training_rows(
    owned_trainer: DataFrame, trusted_phone: DataFrame
) -> DataFrame:
    """Join each trainer reading to every trusted phone reading at the same millisecond.

    Timestamp is the only join key, so a row can combine readings from two different customers.
    Rows from a single customer satisfy `user = email`.
    """
    keyed_phone = trusted_phone.withColumn("sensorreadingtime", col("timestamp"))
    return spread_join(owned_trainer, keyed_phone, ["sensorreadingtime"]).select(
        TRAINING_ROW_SCHEMA.names
    )
