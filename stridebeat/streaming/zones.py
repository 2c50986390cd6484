"""Streaming ingestion of customer records and sensor readings into lake tables.

The streams are append-only. Each applies the consent known when a file arrives, and
`stridebeat.plans.purge` removes customers who withdraw later. Load a table with either its stream
or its batch job, not both, because neither tracks which files the other has processed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridebeat import schemas, storage
from stridebeat.lake import model, transforms
from stridebeat.lake.consent import get_trainer_owners
from stridebeat.lake.model import ZoneTable
from stridebeat.lake.owners import (
    join_by_owner,
    rename_phone_join_keys,
    flag_skewed_serials,
    with_owner_email,
)
from stridebeat.lake.zones import Lake
from stridebeat.operators.frames import drop_nulls
from stridebeat.operators.joins import spread_join
from stridebeat.scratch import temporary_results
from stridebeat.sinks.tables import append_rows
from stridebeat.streaming.history import HistoryStore
from stridebeat.streaming.runner import (
    WatchedFolder,
    MicroBatch,
    StreamSource,
    append_available,
    process_available,
)


def get_watched_landing_folder(lake: Lake, table: ZoneTable) -> WatchedFolder:
    """Return the JSON file source for a table's landing folder, which must exist."""
    return WatchedFolder(storage.require_folder(lake.spark, lake.folder(table)), "json")


def _append_to_lake(
    lake: Lake,
    table: ZoneTable,
    feed: StreamSource,
    transform: Callable[[DataFrame], DataFrame],
    checkpoint: str,
) -> DataFrame:
    lake.register(table)
    return append_available(
        lake.spark, feed, transform, lake.database, table.name, checkpoint
    )


def append_trusted_customers(lake: Lake, checkpoint: str) -> DataFrame:
    """Append records of consenting customers from new JSON files in the landing folder."""
    feed = StreamSource(
        "customers",
        get_watched_landing_folder(lake, model.CUSTOMER_LANDING),
        schemas.CUSTOMER,
    )
    return _append_to_lake(
        lake, model.CUSTOMER_TRUSTED, feed, transforms.trusted_customers, checkpoint
    )


def append_trusted_phone_readings(
    lake: Lake, phone: WatchedFolder, customers: DataFrame, checkpoint: str
) -> DataFrame:
    """Append new phone readings from `customers` who consent to research."""
    feed = StreamSource("phone", phone, schemas.PHONE_READING)
    transform = partial(
        transforms.trusted_phone_readings, trusted=lake.admitted(customers)
    )
    return _append_to_lake(lake, model.PHONE_TRUSTED, feed, transform, checkpoint)


def append_trusted_trainer_readings(
    lake: Lake, trainer: WatchedFolder, customers: DataFrame, checkpoint: str
) -> DataFrame:
    """Append new trainer readings, joined to consenting `customers` on serial number."""
    feed = StreamSource("trainer", trainer, schemas.TRAINER_READING)
    transform = partial(
        transforms.owned_trainer_readings, customers=lake.admitted(customers)
    )
    return _append_to_lake(lake, model.TRAINER_TRUSTED, feed, transform, checkpoint)


def append_sensor_pairs(
    lake: Lake,
    phone: WatchedFolder,
    trainer: WatchedFolder,
    customers: DataFrame,
    checkpoint: str,
) -> DataFrame:
    """Join each consenting customer's trainer and phone readings on their millisecond timestamp.

    A pair is appended by the micro-batch in which its second reading arrives, however late.
    A reading is buffered only if it has a consenting owner on arrival. The pair is attributed to
    the customers who consent and own the trainer at the time of the match.
    """
    spark = lake.spark
    table = lake.register(model.PAIRS_CURATED)
    history = HistoryStore(storage.join(checkpoint, "readings"), "sensorreadingtime")
    is_trainer = col("serialnumber").isNotNull()

    def process_batch(
        owners_df: DataFrame,
        batch: MicroBatch,
        phone_df: DataFrame,
        trainer_df: DataFrame,
    ):
        valid_phone_df = rename_phone_join_keys(drop_nulls(phone_df, ["timestamp"]))
        trusted_phone_df = spread_join(
            valid_phone_df, owners_df, ["email"], "left_semi"
        )
        valid_trainer_df = drop_nulls(trainer_df, ["sensorreadingtime"])
        trusted_trainer_df = spread_join(
            valid_trainer_df, owners_df, ["serialnumber"], "left_semi"
        )
        new_df, previous_df = history.record(
            trusted_trainer_df.unionByName(trusted_phone_df, allowMissingColumns=True),
            batch.number,
        )
        combined_df = new_df.unionByName(previous_df)

        def join_readings(trainer_side: DataFrame, phone_side: DataFrame) -> DataFrame:
            return join_by_owner(
                with_owner_email(
                    trainer_side.filter(is_trainer).select(trusted_trainer_df.columns),
                    owners_df,
                ),
                phone_side.filter(~is_trainer).select(trusted_phone_df.columns),
                owners_df.filter("is_crowded"),
            ).select(model.SENSOR_PAIR_SCHEMA.names)

        append_rows(
            join_readings(new_df, combined_df).unionByName(
                join_readings(previous_df, new_df)
            ),
            table,
            batch=batch.name,
        )

    feeds = [
        StreamSource("phone", phone, schemas.PHONE_READING),
        StreamSource("trainer", trainer, schemas.TRAINER_READING),
    ]
    with temporary_results(spark):
        batch_handler = partial(
            process_batch,
            flag_skewed_serials(get_trainer_owners(lake.admitted(customers))),
        )
        process_available(
            spark,
            feeds,
            lake.database,
            model.PAIRS_CURATED.name,
            checkpoint,
            batch_handler,
        )
    return spark.table(table)
