"""Current and historical customer consent status."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, struct, when

from stridebeat.functions.sql_text import identifier
from stridebeat.functions.times import HOUR_MS
from stridebeat.operators.custom import RowRule, filter_rows
from stridebeat.operators.frames import drop_nulls, union_all
from stridebeat.operators.joins import spread_join
from stridebeat.operators.timelines import collapse_to_periods


def is_consent_granted(share_date: Column) -> Column:
    """Return whether a share date grants consent (non-null and non-zero). The result is never null."""
    return share_date.isNotNull() & (share_date != 0)


def has_research_consent() -> Column:
    """Return whether a customer record grants research consent."""
    return is_consent_granted(col("sharewithresearchasofdate"))


AUDIENCE_RULES: Mapping[str, RowRule] = {
    "research": lambda row: is_consent_granted(row["sharewithresearchasofdate"]),
    "friends": lambda row: is_consent_granted(row["sharewithfriendsasofdate"]),
    "public_research": lambda row: (
        is_consent_granted(row["sharewithresearchasofdate"])
        & is_consent_granted(row["sharewithpublicasofdate"])
    ),
}


def explode_by_audience(
    customers: DataFrame, rules: Mapping[str, RowRule] = AUDIENCE_RULES
) -> DataFrame:
    """Return each customer record once per `audience` whose rule it satisfies."""
    return union_all(
        filter_rows(customers, rule).select(lit(audience).alias("audience"), "*")
        for audience, rule in rules.items()
    )


def get_consenting_emails(customers: DataFrame) -> DataFrame:
    """Return the distinct emails with at least one record that grants research consent."""
    emails = customers.filter(has_research_consent()).select("email")
    return drop_nulls(emails, emails.columns).distinct()


def get_trainer_owners(customers: DataFrame) -> DataFrame:
    """Return the distinct (`email`, `serialnumber`) pairs from records with research consent."""
    pairs = customers.filter(has_research_consent()).select("email", "serialnumber")
    return drop_nulls(pairs, pairs.columns).distinct()


def summarize_consent_history(customers: DataFrame) -> DataFrame:
    """Return `first_consent` (null if never granted), `last_update` and `refuses_now` per email.

    `refuses_now` is true if any of the email's latest records lacks consent. Records with a null
    update time are treated as the oldest.
    """
    latest = F.max(struct("lastupdatedate", (~has_research_consent()).alias("refuses")))
    consent_date = when(has_research_consent(), col("sharewithresearchasofdate"))
    return (
        drop_nulls(customers, ["email"])
        .groupBy("email")
        .agg(
            F.min(consent_date).alias("first_consent"),
            latest["lastupdatedate"].alias("last_update"),
            latest["refuses"].alias("refuses_now"),
        )
    )


def get_consent_withdrawals(customers: DataFrame) -> DataFrame:
    """Return the emails that withdrew consent, with their last update time as `withdrawn_at`."""
    return (
        summarize_consent_history(customers)
        .filter(col("first_consent").isNotNull() & col("refuses_now"))
        .select("email", col("last_update").alias("withdrawn_at"))
    )


def exclude_withdrawn_customers(customers: DataFrame) -> DataFrame:
    """Drop all records for emails that have withdrawn consent."""
    remaining_customers = spread_join(
        customers, get_consent_withdrawals(customers), ["email"], "left_anti"
    )
    return remaining_customers.select(*map(identifier, customers.columns))


def build_research_consent_periods(customers: DataFrame) -> DataFrame:
    """Build each email's periods with and without research consent from record update times.

    If records with the same update time conflict, refusal takes precedence. Records with a null
    update time are dropped.
    """
    versions = (
        drop_nulls(customers, ["email", "lastupdatedate"])
        .groupBy("email", "lastupdatedate")
        .agg(bool_and(has_research_consent()).alias("consents"))
    )
    return collapse_to_periods(
        versions, "email", "lastupdatedate", "consents", cell_width=HOUR_MS
    )


def audit_reading_consent(customers: DataFrame, phone: DataFrame) -> DataFrame:
    """Count phone readings per user and consent status, based on the user's consent history."""
    history = summarize_consent_history(customers).withColumnRenamed("email", "user")
    status = (
        when(col("refuses_now").isNull(), "unknown_user")
        .when(col("first_consent").isNull(), "never_consented")
        .when(col("refuses_now"), "withdrawn")
        .when(col("timestamp").isNull(), "no_time")
        .when(col("timestamp") < col("first_consent"), "before_consent")
        .otherwise("covered")
    )
    return (
        spread_join(
            phone.select("user", "timestamp"), history, ["user"], "left", unique=True
        )
        .groupBy("user", status.alias("status"))
        .agg(count("*").alias("n_readings"))
    )
