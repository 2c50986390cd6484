"""Run file streams until all available input has been processed.

Spark's checkpoint records which files belong to each batch, and replays an incomplete batch with
the same files and batch number. Every handler here writes idempotently, so a replay leaves
completed writes unchanged. This provides exactly-once semantics.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from stridebeat import schemas, storage
from stridebeat.functions.sql_text import identifier
from stridebeat.scratch import temporary_results
from stridebeat.sinks.rejects import rejects_of
from stridebeat.sinks.tables import TableSpec, append_rows, create_table
from stridebeat.sources.files import with_file_metadata, materialize_line_scan
from stridebeat.sources.json_records import parse_json_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WatchedFolder:
    """A folder monitored recursively for new files. A backlog is read in size-limited batches.

    The stream tracks processed file names for `max_age_days`, and ignores files older than that
    relative to the newest file. Lower it only if files arrive with a recent modification time.
    """

    folder: str
    file_format: Literal["parquet", "json"] = "parquet"
    max_batch_bytes: int = 2**40
    max_age_days: int = 36_500


@dataclass(frozen=True)
class StreamSource:
    """A streaming file source with a declared schema and an optional `columns` projection.

    JSON lines are parsed as strictly as in a batch load, by `paths` if given or else by key name.
    """

    name: str
    arrivals: WatchedFolder
    schema: StructType
    columns: Sequence[str] = ("*",)
    paths: Sequence[str] | None = None

    @property
    def is_raw(self) -> bool:
        """Whether the files contain raw text that needs parsing."""
        return self.arrivals.file_format == "json"

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream of rows or raw lines, packed into one struct named after the source."""
        reader = spark.readStream.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.arrivals.max_batch_bytes,
            maxFileAge=f"{self.arrivals.max_age_days}d",
        )
        folder = storage.escape_glob(self.arrivals.folder)
        if self.is_raw:
            df = with_file_metadata(reader.text(folder, lineSep="\n"))
        elif self.arrivals.file_format == "parquet":
            df = reader.schema(self.schema).parquet(folder).select(*self.columns)
        else:
            raise ValueError(f"cannot stream {self.arrivals.file_format} files")
        return df.select(struct("*").alias(self.name))


@dataclass(frozen=True)
class MicroBatch:
    """Micro-batch identifiers. `name` is stable across replays and unique across streams."""

    number: int
    name: str


def process_available(
    spark: SparkSession,
    feeds: Sequence[StreamSource],
    database: str,
    target: str,
    checkpoint: str,
    handle: Callable[..., None],
) -> None:
    """Process all available files, calling `handle(batch, *dfs)` with one DataFrame per source.

    All sources run in one query, so a single checkpoint orders their input. Malformed JSON lines
    are written to `<target>_rejects` and do not stop the stream.
    """
    rejects_spec = TableSpec(rejects_of(target), schemas.REJECTED_RECORD)

    def extract_source_rows(
        feed: StreamSource, batch_df: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        source_df = batch_df.filter(col(feed.name).isNotNull()).select(f"{feed.name}.*")
        if not feed.is_raw:
            return source_df
        records = materialize_line_scan(
            parse_json_lines(source_df, feed.schema, feed.paths), feed.arrivals.folder
        )
        rejects_table = create_table(spark, database, rejects_spec)
        append_rows(
            records.rejected.hint("rebalance"),
            rejects_table,
            batch=f"{batch.name}-{feed.name}",
        )
        spark.catalog.refreshTable(rejects_table)
        return records.rows.select(*feed.columns)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        log.info("processing batch %d for %s", batch_no, target)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = MicroBatch(batch_no, f"{query_id}-{batch_no}")
        with temporary_results(spark):
            handle(
                batch, *[extract_source_rows(feed, batch_df, batch) for feed in feeds]
            )

    stream_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (feed.stream(spark) for feed in feeds),
    )
    (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", storage.join(checkpoint, "progress"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    # Micro-batches run in a separate session, so refresh the table to pick up their files.
    spark.catalog.refreshTable(identifier(database, target))


def append_available(
    spark: SparkSession,
    feed: StreamSource,
    transform: Callable[[DataFrame], DataFrame],
    database: str,
    target: str,
    checkpoint: str,
) -> DataFrame:
    """Apply a row-wise `transform` to new files, append the result, and return the full table."""
    table = identifier(database, target)

    def append_batch(batch: MicroBatch, df: DataFrame) -> None:
        append_rows(transform(df), table, batch=batch.name)

    process_available(spark, [feed], database, target, checkpoint, append_batch)
    return spark.table(table)
