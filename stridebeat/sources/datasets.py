"""Parquet inputs for the built-in queries: one `<name>.parquet` per feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stridebeat import schemas, storage
from stridebeat.sources.external import register_files

DATASETS = {
    "log_events": schemas.DELIVERED_EVENT,
    "song_catalog": schemas.SONG,
    "customer_landing": schemas.CUSTOMER,
    "accelerometer_landing": schemas.PHONE_READING,
    "step_trainer_landing": schemas.TRAINER_READING,
    "log_json_lines": schemas.RAW_LINE,
    "song_json_files": schemas.RAW_FILE,
    "landing_json_lines": schemas.RAW_LINE,
    "event_csv_lines": schemas.RAW_LINE,
}


def _dataset_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from the data directory using its declared schema."""
    return spark.read.schema(DATASETS[name]).parquet(
        storage.escape_glob(_dataset_path(data_dir, name))
    )


def read_landing(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the customer, accelerometer and step trainer landing datasets."""
    return (
        read_dataset(spark, data_dir, "customer_landing"),
        read_dataset(spark, data_dir, "accelerometer_landing"),
        read_dataset(spark, data_dir, "step_trainer_landing"),
    )


def register_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str,
    database: str,
    table: str | None = None,
) -> str:
    """Register a dataset as an external catalog table without copying it."""
    return register_files(
        spark,
        database,
        table or name,
        _dataset_path(data_dir, name),
        DATASETS[name],
        "parquet",
    )
