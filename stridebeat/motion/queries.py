"""Predefined sensor queries over the landing tables in a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stridebeat.functions.times import SECOND_MS
from stridebeat.lake.consent import get_trainer_owners
from stridebeat.motion import activity, distance_model, pairing
from stridebeat.sources.datasets import read_dataset, read_landing


def trainer_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workouts on consenting customers' trainers, split at gaps of over a minute."""
    return activity.sessionize_workouts(
        read_dataset(spark, data_dir, "customer_landing"),
        read_dataset(spark, data_dir, "step_trainer_landing"),
    )


def customer_daily_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity metrics for each consenting customer."""
    return activity.aggregate_daily_motion(
        read_dataset(spark, data_dir, "customer_landing"),
        read_dataset(spark, data_dir, "accelerometer_landing"),
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of each sensor measure to detect drift and faulty devices."""
    return activity.estimate_daily_quantiles(
        read_dataset(spark, data_dir, "accelerometer_landing"),
        read_dataset(spark, data_dir, "step_trainer_landing"),
    )


def sensor_nearest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trainer reading to its owner's nearest phone reading within 250 milliseconds."""
    customers, phone, trainer = read_landing(spark, data_dir)
    return pairing.pair_nearest_readings(get_trainer_owners(customers), phone, trainer)


def step_distance_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 12, 20, tzinfo=timezone.utc),
) -> DataFrame:
    """Train on paired readings before `train_before` and predict the distance for the rest."""
    customers, phone, trainer = read_landing(spark, data_dir)
    cutoff_ms = int(train_before.timestamp() * SECOND_MS)
    return distance_model.score_later_examples(
        get_trainer_owners(customers), phone, trainer, cutoff_ms
    )
