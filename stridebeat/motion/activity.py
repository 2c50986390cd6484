"""Workouts, daily activity and sensor drift.

If the consenting customers can be broadcast, readings are filtered by consent before any shuffle.
Otherwise they are aggregated first, so the join with customers has only a few rows per person.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from stridebeat.functions.times import MINUTE_MS, floor_div, utc_date
from stridebeat.lake.consent import get_consenting_emails
from stridebeat.lake.transforms import trusted_customers
from stridebeat.operators.frames import drop_nulls
from stridebeat.operators.joins import fits_broadcast
from stridebeat.operators.timelines import sessionize

AXES = ("x", "y", "z")

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def _prefilter_readings(readings: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join the readings to `keys` if it can be broadcast; otherwise return them unchanged."""
    return (
        readings.join(keys, keys.columns, "semi") if fits_broadcast(keys) else readings
    )


def sessionize_workouts(
    customers: DataFrame, trainer: DataFrame, max_gap_ms: int = MINUTE_MS
) -> DataFrame:
    """Deduplicate consenting customers' trainer readings and sessionize them into workouts."""
    serials = trusted_customers(customers).select("serialnumber").distinct()
    valid_readings = drop_nulls(trainer, ["serialnumber", "sensorreadingtime"])
    readings = _prefilter_readings(valid_readings, serials).distinct()
    # A negative distance means that the sensor did not detect a foot.
    distance = when(col("distancefromobject") >= 0, col("distancefromobject"))
    sessions = sessionize(
        readings,
        "serialnumber",
        "sensorreadingtime",
        max_gap_ms,
        {
            "n_readings": (F.sum, lit(1)),
            "min_distance": (F.min, distance),
            "max_distance": (F.max, distance),
        },
    )
    return sessions.withColumnRenamed("burst_no", "workout_no").join(
        serials, "serialnumber", "semi"
    )


def aggregate_daily_motion(customers: DataFrame, phone: DataFrame) -> DataFrame:
    """Aggregate distinct readings, active minutes and magnitude per consenting customer and day."""
    emails = get_consenting_emails(customers)
    valid_readings = drop_nulls(phone, ["user", *AXES]).filter(col("timestamp") > 0)
    readings = _prefilter_readings(valid_readings, emails.toDF("user")).distinct()
    x, y, z = (col(axis).cast("double") for axis in AXES)
    magnitude = sqrt(x * x + y * y + z * z)
    daily_stats = readings.groupBy(
        col("user").alias("email"), utc_date(col("timestamp")).alias("reading_date")
    ).agg(
        count("*").alias("n_readings"),
        count_distinct(floor_div(col("timestamp"), MINUTE_MS)).alias("active_minutes"),
        avg(magnitude).alias("mean_magnitude"),
        F.max(magnitude).alias("max_magnitude"),
    )
    return daily_stats.join(emails, "email", "semi")


def estimate_daily_quantiles(
    phone: DataFrame, trainer: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate daily quantiles of every sensor measure, within a rank error of 1 / `accuracy`."""

    def unpivot_measures(
        readings: DataFrame, time_col: str, *measure_cols: str
    ) -> DataFrame:
        dated_readings = readings.filter(col(time_col) > 0).select(
            utc_date(col(time_col)).alias("reading_date"),
            *[col(name).cast("double") for name in measure_cols],
        )
        return dated_readings.unpivot(
            "reading_date", list(measure_cols), "measure", "value"
        )

    measurements = unpivot_measures(phone, "timestamp", *AXES).unionByName(
        unpivot_measures(trainer, "sensorreadingtime", "distancefromobject")
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), accuracy)
    return (
        drop_nulls(measurements, ["value"])
        .groupBy("measure", "reading_date")
        .agg(
            count("*").alias("n_values"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )
