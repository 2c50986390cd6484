"""Detect shared trainer serial numbers, group the affected customers and infer the likely owners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from stridebeat.functions.text import has_text, null_if_empty
from stridebeat.lake.consent import get_consenting_emails, has_research_consent
from stridebeat.operators.cooccurrence import Meetings, top_k_cooccurrences
from stridebeat.operators.frames import drop_nulls
from stridebeat.operators.graphs import connected_components
from stridebeat.operators.joins import spread_join
from stridebeat.scratch import materialize
from stridebeat.session import run_concurrently


def find_shared_serials(customers: DataFrame, trainer: DataFrame) -> DataFrame:
    """Find serial numbers shared by multiple emails and count the trusted trainer rows each produces."""
    shared_serials = (
        drop_nulls(customers, ["serialnumber"])
        .groupBy("serialnumber")
        .agg(
            count_distinct("email").alias("n_customers"),
            count("*").alias("n_records"),
            count_if(has_research_consent()).alias("n_trusted_records"),
        )
        .filter(col("n_customers") > 1)
    )
    reading_counts = trainer.groupBy("serialnumber").agg(count("*").alias("n_readings"))
    return (
        shared_serials.join(reading_counts, "serialnumber", "left")
        .fillna({"n_readings": 0})
        .withColumn("n_trusted_rows", col("n_readings") * col("n_trusted_records"))
    )


def build_identity_groups(customers: DataFrame) -> DataFrame:
    """Group emails that are connected, directly or transitively, by shared serial numbers.

    Each email gets its group's smallest email as `group_id`, along with the group's customer and
    serial number counts.
    """
    email_serials = materialize(
        customers.filter(has_text(col("email")))
        .select("email", null_if_empty(col("serialnumber")).alias("serialnumber"))
        .distinct()
    )
    # Link each owner of a serial to its smallest email to connect them without generating all pairs.
    min_emails = email_serials.groupBy("serialnumber").agg(F.min("email").alias("dst"))
    edges = spread_join(email_serials, min_emails, ["serialnumber"], unique=True)
    components = connected_components(edges.withColumnRenamed("email", "src"))
    labels = components.withColumnRenamed("node", "email")
    with_component = materialize(
        spread_join(email_serials, labels, ["email"], "left", unique=True).withColumn(
            "component", coalesce("component", "email")
        )
    )
    groups = with_component.groupBy("component").agg(
        F.min("email").alias("group_id"),
        count_distinct("email").alias("n_customers"),
        count_distinct("serialnumber").alias("n_serials"),
    )
    members = with_component.select("email", "component").distinct()
    return spread_join(members, groups, ["component"], unique=True).drop("component")


def infer_trainer_owners(
    customers: DataFrame, phone: DataFrame, trainer: DataFrame
) -> DataFrame:
    """Match each trainer to the consenting customer whose phone shares the most timestamps with it.

    `on_record` is true if a customer record already has that email and serial number.
    """
    trainer_timestamps = (
        drop_nulls(trainer, ["serialnumber"])
        .filter(col("sensorreadingtime") > 0)
        .select(
            col("sensorreadingtime").alias("group"), col("serialnumber").alias("item")
        )
    )
    valid_phone = phone.filter(col("timestamp") > 0).withColumnRenamed("user", "email")
    phone_timestamps = spread_join(
        valid_phone, get_consenting_emails(customers), ["email"], "left_semi"
    ).select(col("timestamp").alias("group"), col("email").alias("partner"))
    distinct_timestamps = run_concurrently(
        customers.sparkSession,
        lambda: materialize(trainer_timestamps.distinct()),
        lambda: materialize(phone_timestamps.distinct()),
    )
    best_matches = top_k_cooccurrences(Meetings(*distinct_timestamps), k=1).select(
        col("item").alias("serialnumber"),
        col("partner").alias("email"),
        "n_shared",
        col("n_partners").alias("n_candidates"),
    )
    known_owners = customers.select(
        "serialnumber", "email", lit(True).alias("on_record")
    ).distinct()
    return best_matches.join(known_owners, ["serialnumber", "email"], "left").fillna(
        {"on_record": False}
    )
