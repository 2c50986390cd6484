"""Standardize and deduplicate landing zone records, keeping the latest row per customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, struct, when, year

from stridebeat.functions.text import fold_spelling, has_text, null_if_empty
from stridebeat.lake.consent import has_research_consent

# Deduplication keeps the record that sorts last by these columns; nulls sort first.
_DEDUP_ORDER_COLUMNS = (
    "lastupdatedate",
    "serialnumber",
    "phone",
    "birthday",
    "customername",
)

_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_MIN_BIRTH_YEAR = 1900


def _has_email() -> Column:
    return has_text(fold_spelling(col("email")))


def get_customers_without_email(customers: DataFrame) -> DataFrame:
    """Return the records whose email is null, empty or only spaces."""
    return customers.filter(~_has_email())


def parse_birthday(text: Column) -> Column:
    """Parse a yyyy-MM-dd or dd/MM/yyyy date, returning null if it is invalid or before 1900."""
    iso_text = regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    parsed_date = when(iso_text.rlike(_ISO_DATE_PATTERN), iso_text.try_cast("date"))
    return when(year(parsed_date) >= _MIN_BIRTH_YEAR, parsed_date)


def cleanse_customers(customers: DataFrame) -> DataFrame:
    """Return the latest record per email, ignoring surrounding spaces and ASCII case.

    Empty strings become null. `research_consent` is true only if every record with the latest
    update time has consent, so a tie never overrides an opt-out.
    """
    consent_sort_key = struct(
        "lastupdatedate", (~has_research_consent()).alias("refuses")
    )
    latest_record = col("current")

    def clean_field(name: str) -> Column:
        return null_if_empty(latest_record[name]).alias(name)

    return (
        customers.filter(_has_email())
        .groupBy(fold_spelling(col("email")).alias("email"))
        .agg(
            F.max(struct(*_DEDUP_ORDER_COLUMNS)).alias("current"),
            (~F.max(consent_sort_key)["refuses"]).alias("research_consent"),
            count("*").alias("n_records"),
        )
        .select(
            "email",
            clean_field("customername"),
            clean_field("phone"),
            parse_birthday(latest_record["birthday"]).alias("birthday"),
            clean_field("serialnumber"),
            "current.lastupdatedate",
            "research_consent",
            "n_records",
        )
    )
