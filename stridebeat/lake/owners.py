"""Skew-aware joins of trainer and phone readings that belong to the same owner.

Normally a trainer reading is replicated once per owner and joined to phone readings on email.
For a skewed serial number (one with many owners), that fan-out would explode the row count. Its
readings get a null email instead, and are joined to the owners' phone readings on serial number.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from stridebeat.operators.cooccurrence import LARGE_GROUP_SIZE
from stridebeat.operators.joins import spread_join
from stridebeat.scratch import materialize


def rename_phone_join_keys(phone: DataFrame) -> DataFrame:
    """Rename the phone readings' user and timestamp columns to match the trainer join keys."""
    return phone.withColumnsRenamed({"user": "email", "timestamp": "sensorreadingtime"})


def flag_skewed_serials(
    owners: DataFrame, skew_threshold: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Add an `is_crowded` skew flag to distinct (`email`, `serialnumber`) pairs and materialize them."""
    is_skewed = (count("*") > skew_threshold).alias("is_crowded")
    skew_flags = owners.groupBy("serialnumber").agg(is_skewed)
    return materialize(spread_join(owners, skew_flags, ["serialnumber"], unique=True))


def with_owner_email(trainer: DataFrame, flagged_owners: DataFrame) -> DataFrame:
    """Inner-join trainer readings to their owners' `email`, producing one row per reading and owner.

    Readings from a skewed serial number appear only once, with a null email.
    """
    email = when(~col("is_crowded"), col("email")).alias("email")
    owner_emails = flagged_owners.select("serialnumber", email).distinct()
    return spread_join(trainer, owner_emails, ["serialnumber"])


def join_by_owner(
    owned_trainer: DataFrame,
    keyed_phone: DataFrame,
    skewed_owners: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame] = spread_join,
) -> DataFrame:
    """Join `with_owner_email` readings to their owners' phone readings at the same millisecond.

    `skewed_owners` lists the owners of the readings with a null email. Pre-aggregated inputs can
    use a plain join as `join_fn`, which avoids recomputing them to detect hot keys.
    """
    pairs = join_fn(owned_trainer, keyed_phone, ["sensorreadingtime", "email"])
    if skewed_owners.isEmpty():
        return pairs
    skewed_phone = spread_join(
        keyed_phone, skewed_owners.select("email", "serialnumber"), ["email"]
    )
    skewed_trainer = owned_trainer.filter(col("email").isNull()).drop("email")
    return pairs.unionByName(
        join_fn(skewed_trainer, skewed_phone, ["sensorreadingtime", "serialnumber"])
    )
