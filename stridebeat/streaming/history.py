"""History of the rows a stream has processed, stored as Parquet partitioned by event day.

Readings and events can arrive weeks late and must still be joined and deduplicated against
earlier rows. A watermark would drop them, and without one Spark's state store would hold the full
history on the executors. Instead, history is persisted to shared storage, and each batch reads
only the day partitions it has rows for. Batches write round-robin to a fixed set of subpartitions
per day, so partition and file counts do not grow with the number of batches.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod

from stridebeat import schemas, storage
from stridebeat.functions.times import DAY_MS, floor_div
from stridebeat.scratch import materialize

# Days map to partitions modulo this value, so outlier timestamps cannot create unbounded partitions.
_DAY_FOLDERS = 4096

_LAYOUT = schemas.columns(
    batch_no=schemas.BIGINT, day_slot=schemas.BIGINT, turn=schemas.INT
)


def read_partitions(
    folder: str, partition_column: str, values: Iterable, like: DataFrame
) -> DataFrame:
    """Read the currently existing top-level partitions for `values`, using the schema of `like`."""
    spark = like.sparkSession
    partition_names = {f"{partition_column}={value}" for value in values}
    paths = [
        path
        for path in storage.entries(spark, folder)
        if storage.basename(path) in partition_names
    ]
    if not paths:
        return like.limit(0)
    reader = spark.read.schema(like.schema).options(basePath=folder)
    return reader.parquet(*map(storage.escape_glob, paths))


@dataclass(frozen=True)
class HistoryStore:
    """Row history in `folder`, partitioned by day on `time_column` (non-null epoch milliseconds)."""

    folder: str
    time_column: str
    max_stragglers: int = 2_000_000
    folders_per_day: int = 16

    def record(self, df: DataFrame, batch_no: int) -> tuple[DataFrame, DataFrame]:
        """Write a batch idempotently, overwriting any earlier attempt at the same batch.

        Returns the materialized batch and rows from earlier batches, including at least all those
        that share a timestamp with a row in this batch.
        """
        day_slot = pmod(floor_div(col(self.time_column), DAY_MS), lit(_DAY_FOLDERS))
        subpartition = batch_no % self.folders_per_day
        layout_columns = {
            "batch_no": lit(batch_no),
            "day_slot": day_slot,
            "turn": lit(subpartition),
        }
        batch_df = materialize(
            df.withColumns(layout_columns).to(schemas.merge_schemas(df.schema, _LAYOUT))
        )
        # Safe to collect: at most one row per day partition.
        day_counts = dict(batch_df.groupBy("day_slot").count().collect())
        is_earlier_batch = col("batch_no") < batch_no
        history_df = read_partitions(
            self.folder, "day_slot", day_counts, like=batch_df
        ).filter(is_earlier_batch)
        (
            batch_df.unionByName(history_df.filter(col("turn") == subpartition))
            .hint("rebalance", "day_slot")
            .write.partitionBy("day_slot", "turn")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.folder, mode="overwrite")
        )
        stored_df = read_partitions(
            self.folder, "day_slot", day_counts if batch_no else [], like=batch_df
        )
        history_df = self._narrowed_to(
            batch_df, day_counts, stored_df.filter(is_earlier_batch)
        )
        return batch_df.select(df.columns), history_df.select(df.columns)

    def _narrowed_to(
        self, batch_df: DataFrame, day_counts: dict[int, int], history_df: DataFrame
    ) -> DataFrame:
        """Filter history to the batch's timestamps on the days where the batch has the fewest rows.

        Late-arriving data touches many old partitions with a few rows each. A broadcast semi join
        on those timestamps lets Spark scan these partitions without shuffling them.
        """
        sorted_days = sorted(day_counts, key=day_counts.get)
        cumulative_counts = accumulate(map(day_counts.get, sorted_days))
        sparse_days = [
            day
            for day, total in zip(sorted_days, cumulative_counts)
            if total <= self.max_stragglers
        ]
        is_sparse = col("day_slot").isin(sparse_days)
        timestamps_df = broadcast(batch_df.filter(is_sparse).select(self.time_column))
        matched_df = history_df.filter(is_sparse).join(
            timestamps_df, self.time_column, "semi"
        )
        return history_df.filter(~is_sparse).unionByName(matched_df)
