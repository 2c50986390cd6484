"""Remove customers who have withdrawn research consent from the published zones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from stridebeat.lake import model
from stridebeat.lake.consent import get_consent_withdrawals
from stridebeat.lake.model import ZoneTable
from stridebeat.lake.zones import Lake
from stridebeat.operators.frames import union_all
from stridebeat.operators.joins import spread_join
from stridebeat.quality.checks import raise_on_failure
from stridebeat.scratch import materialize, temporary_results
from stridebeat.session import run_concurrently

_REPORTED_TABLES = {
    "n_customer_rows": model.CUSTOMER_TRUSTED,
    "n_accelerometer_rows": model.PHONE_TRUSTED,
    "n_trainer_rows": model.TRAINER_TRUSTED,
}


def purge_withdrawn(lake: Lake) -> DataFrame:
    """Delete withdrawn customers' rows from published tables by email, and verify the result.

    Only tables with matching rows are rewritten, so a second purge writes nothing. Other
    customers keep their rows, even those who share a withdrawn customer's trainer. Returns each
    withdrawn email with the number of rows deleted from the three trusted tables. Only this
    report is retained in the scratch folder, until an enclosing `temporary_results` block exits.
    """
    with temporary_results(lake.spark) as retain:
        return retain(_purge(lake))


def _purge(lake: Lake) -> DataFrame:
    withdrawn_df = materialize(
        get_consent_withdrawals(lake.read(model.CUSTOMER_LANDING))
    )
    published_tables = [
        table for table in model.CONSENT_GATED_TABLES if lake.has(table)
    ]
    if not published_tables:
        raise FileNotFoundError(f"no table has been published in {lake.root}")
    counts_df = materialize(_count_rows_by_email(lake, published_tables, withdrawn_df))
    affected_names = {
        row.table_name for row in counts_df.select("table_name").distinct().collect()
    }
    affected_tables = [
        table for table in published_tables if table.name in affected_names
    ]

    def purge_table(table: ZoneTable) -> None:
        retained_df = existing_df = lake.read(table)
        for column in _get_email_columns(table):
            emails_df = withdrawn_df.select(col("email").alias(column))
            retained_df = spread_join(retained_df, emails_df, [column], "left_anti")
        lake.publish(table, retained_df.to(existing_df.schema))

    if affected_tables:
        run_concurrently(
            lake.spark, *[partial(purge_table, table) for table in affected_tables]
        )
        remaining_df = _count_rows_by_email(lake, affected_tables, withdrawn_df)
        raise_on_failure(
            remaining_df,
            col("n_rows") > 0,
            col("table_name"),
            "withdrawn customers remain in",
        )

    def count_deleted_rows(table: ZoneTable):
        return F.sum(when(col("table_name") == table.name, col("n_rows")).otherwise(0))

    return (
        withdrawn_df.join(counts_df, "email", "left")
        .groupBy("email", "withdrawn_at")
        .agg(
            *[
                count_deleted_rows(table).alias(name)
                for name, table in _REPORTED_TABLES.items()
            ]
        )
    )


def _get_email_columns(table: ZoneTable) -> list[str]:
    return [name for name in ("email", "user") if name in table.schema.names]


def _count_rows_by_email(
    lake: Lake, tables: list[ZoneTable], emails_df: DataFrame
) -> DataFrame:
    """Count occurrences of each email in `emails_df` per table, aggregating before the join."""
    counts_df = union_all(
        lake.read(table)
        .select(explode(array(*_get_email_columns(table))).alias("email"))
        .groupBy("email")
        .agg(lit(table.name).alias("table_name"), count("*").alias("n_rows"))
        for table in tables
    )
    return counts_df.join(emails_df.select("email"), "email")
