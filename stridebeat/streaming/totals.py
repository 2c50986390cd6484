"""Running totals for a stream, stored as Parquet partitioned by period.

Each batch reads and overwrites only the partitions it affects. Every total records the last batch
that updated it, so a replay does not add again to partitions that an earlier attempt committed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stridebeat.scratch import materialize
from stridebeat.streaming.history import read_partitions


@dataclass(frozen=True)
class RunningTotals:
    """Running totals per `key`, stored in `folder` and partitioned by the `period` column.

    Period values must be non-null and usable as folder names without escaping.
    """

    folder: str
    period: str
    key: Sequence[str]

    def add(self, increments_df: DataFrame, batch_no: int) -> DataFrame:
        """Add each non-grouping column to its total and return all totals in the affected periods."""
        group_columns = [self.period, *self.key]
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in group_columns
        ]
        batch_no_column = lit(batch_no).cast("long").alias("batch_no")
        batch_totals = materialize(
            increments_df.groupBy(group_columns).agg(*sum_exprs, batch_no_column)
        )
        # Safe to collect: one row per partition.
        periods = [
            period
            for (period,) in batch_totals.select(self.period).distinct().collect()
        ]
        stored_totals = read_partitions(
            self.folder, self.period, periods, like=batch_totals
        )
        already_applied = stored_totals.filter(col("batch_no") == batch_no)
        updated_totals = materialize(
            batch_totals.join(already_applied, self.period, "left_anti")
            .unionByName(stored_totals)
            .groupBy(group_columns)
            .agg(*sum_exprs, F.max("batch_no").alias("batch_no"))
        ).hint("rebalance", self.period)
        writer = updated_totals.write.partitionBy(self.period).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder, mode="overwrite")
        return updated_totals.drop("batch_no")
