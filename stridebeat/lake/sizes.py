"""Compute exact zone table row counts from the landing tables, without building the zones.

A join's cardinality is the sum, over its join keys, of the product of both sides' row counts. This
takes linear time even when the join itself would explode, so it can be checked before a build.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from stridebeat.functions.times import utc_date
from stridebeat.lake import model
from stridebeat.lake.consent import get_trainer_owners
from stridebeat.lake.owners import (
    join_by_owner,
    rename_phone_join_keys,
    flag_skewed_serials,
    with_owner_email,
)
from stridebeat.lake.transforms import build_curated_customers, trusted_customers
from stridebeat.operators.frames import drop_nulls
from stridebeat.operators.joins import spread_join
from stridebeat.quality.checks import count_rows


def _get_weighted_readings(
    trusted: DataFrame, phone: DataFrame, trainer: DataFrame
) -> DataFrame:
    """Return each trusted reading's `time` and its join fan-out as `n_phone` or `n_trainer`."""

    def add_weight(
        readings: DataFrame, join_key: str, time_col: str, weight_col: str
    ) -> DataFrame:
        record_counts = trusted.groupBy(join_key).agg(F.count("*").alias(weight_col))
        joined = spread_join(readings, record_counts, [join_key], unique=True)
        return joined.select(col(time_col).alias("time"), weight_col)

    weighted_phone = add_weight(
        phone.withColumnRenamed("user", "email"), "email", "timestamp", "n_phone"
    )
    weighted_trainer = add_weight(
        trainer, "serialnumber", "sensorreadingtime", "n_trainer"
    )
    return weighted_phone.unionByName(weighted_trainer, allowMissingColumns=True)


def _count_rows_per_timestamp(
    trusted: DataFrame, phone: DataFrame, trainer: DataFrame
) -> DataFrame:
    return (
        _get_weighted_readings(trusted, phone, trainer)
        .groupBy("time")
        .agg(F.sum("n_phone").alias("n_phone"), F.sum("n_trainer").alias("n_trainer"))
    )


def count_zone_rows(
    customers: DataFrame, phone: DataFrame, trainer: DataFrame
) -> DataFrame:
    """Return `table_name` and `n_rows` for the eight landing, trusted and curated tables."""
    trusted = trusted_customers(customers)

    def sum_row_counts(count: Column, table: model.ZoneTable) -> Column:
        n_rows = coalesce(F.sum(count), lit(0))
        return struct(lit(table.name).alias("table_name"), n_rows.alias("n_rows"))

    counts_by_timestamp = _count_rows_per_timestamp(trusted, phone, trainer)
    n_pairs = when(col("time").isNotNull(), col("n_phone") * col("n_trainer"))
    join_row_counts = counts_by_timestamp.agg(
        array(
            sum_row_counts(col("n_phone"), model.PHONE_TRUSTED),
            sum_row_counts(col("n_trainer"), model.TRAINER_TRUSTED),
            sum_row_counts(n_pairs, model.TRAINING_CURATED),
        ).alias("totals")
    ).select(inline("totals"))
    tables_to_count = {
        model.CUSTOMER_LANDING.name: customers,
        model.PHONE_LANDING.name: phone,
        model.TRAINER_LANDING.name: trainer,
        model.CUSTOMER_TRUSTED.name: trusted,
        model.CUSTOMER_CURATED.name: build_curated_customers(trusted, phone),
    }
    return count_rows(tables_to_count).unionByName(join_row_counts)


def _count_same_owner_rows(
    trusted: DataFrame, phone: DataFrame, trainer: DataFrame
) -> DataFrame:
    """Count training rows whose trainer and phone have the same owner, per owner and `reading_date`."""

    def count_by(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias(count_col))

    owner_keys = ["email", "serialnumber"]
    owners = flag_skewed_serials(get_trainer_owners(trusted))
    pairs = join_by_owner(
        count_by(
            with_owner_email(trainer, owners),
            "n_trainer",
            "sensorreadingtime",
            *owner_keys
        ),
        count_by(
            rename_phone_join_keys(phone), "n_phone", "sensorreadingtime", "email"
        ),
        owners.filter("is_crowded"),
        DataFrame.join,
    )
    record_counts = spread_join(
        count_by(trusted, "n_with_serial", *owner_keys),
        count_by(trusted, "n_records", "email"),
        ["email"],
        unique=True,
    )
    daily_counts = pairs.groupBy(
        *owner_keys, utc_date(col("sensorreadingtime")).alias("reading_date")
    ).agg(F.sum(col("n_phone") * col("n_trainer")).alias("n_pairs"))
    return daily_counts.join(record_counts, owner_keys).selectExpr(
        "reading_date", "n_pairs * n_with_serial * n_records AS n_same_person"
    )


def count_mismatched_training_rows(
    customers: DataFrame, phone: DataFrame, trainer: DataFrame
) -> DataFrame:
    """Count the training rows per day that pair readings from two different customers."""
    trusted = trusted_customers(customers)
    pair_counts = _count_rows_per_timestamp(trusted, phone, trainer).select(
        "time", (col("n_phone") * col("n_trainer")).alias("n_rows")
    )
    return (
        drop_nulls(pair_counts, ["time", "n_rows"])
        .select(utc_date(col("time")).alias("reading_date"), "n_rows")
        .unionByName(
            _count_same_owner_rows(trusted, phone, trainer), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy("reading_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_same_person").alias("n_same_person"),
        )
        .withColumn("n_mixed", col("n_rows") - col("n_same_person"))
    )
