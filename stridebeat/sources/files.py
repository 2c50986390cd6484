"""Select raw files, scan them as text, and track each record's file path and line number."""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    url_decode,
    when,
)

from stridebeat import schemas, storage
from stridebeat.functions.sql_text import identifier
from stridebeat.operators.frames import create_literal_df
from stridebeat.operators.joins import broadcast_if_small
from stridebeat.scratch import materialize, new_scoped_path
from stridebeat.session import get_shuffle_partitions

# About 100 TB in 128 MB splits. A larger split index falls back to a shuffle join.
_MAX_BROADCAST_SPLITS = 1_000_000

# Spark keeps a scan's full file listing on the driver, so larger trees need multiple scans.
FILES_PER_SCAN = 500_000


@dataclass(frozen=True)
class FileSet:
    """The files at any depth under `root` whose relative path starts with `prefix`.

    As with `str.startswith`, the prefix may be a tuple of alternatives. It is matched literally
    and need not end at a folder boundary. Files outside it are never read. A prefix that matches
    nothing gives an empty set, but a missing root is an error.
    """

    root: str
    prefix: str | tuple[str, ...] = ""

    @staticmethod
    def of(source: "FileSet | str") -> "FileSet":
        """Convert a folder path to a `FileSet`, or return an existing `FileSet` unchanged."""
        return source if isinstance(source, FileSet) else FileSet(source)

    def for_runs(self, *contexts: Mapping[str, object]) -> "FileSet":
        """Return a `FileSet` with placeholders such as `{year}` rendered for each run context."""
        rendered_prefixes = {
            prefix.format_map(context)
            for prefix in self._prefixes
            for context in contexts
        }
        return FileSet(self.root, tuple(sorted(rendered_prefixes)))

    def patterns(self, spark: SparkSession) -> list[str]:
        """Return non-overlapping glob patterns for Spark readers, each with at least one match."""
        storage.require_folder(spark, self.root)
        if "" in self._prefixes:
            return [storage.escape_glob(self.root)]
        disjoint_prefixes: list[str] = []
        for prefix in sorted(self._prefixes):
            if not disjoint_prefixes or not prefix.startswith(disjoint_prefixes[-1]):
                disjoint_prefixes.append(prefix)
        escaped_paths = [
            storage.escape_glob(storage.join(self.root, prefix))
            for prefix in disjoint_prefixes
        ]
        patterns = [
            path if path.endswith("/") else path + "*" for path in escaped_paths
        ]
        return [pattern for pattern in patterns if storage.glob_exists(spark, pattern)]

    def parts(self, spark: SparkSession, max_files: int) -> Iterator[list[str]]:
        """Split the set by folder into disjoint batches of globs, about `max_files` files each."""
        batch, n_files = [], 0
        for pattern in self.patterns(spark):
            if not storage.glob_exists(spark, pattern.rstrip("/") + "/"):
                batch.append(pattern)
                continue
            for path, n_subtree_files in _split_into_subtrees(
                spark, storage.matches(spark, pattern), max_files
            ):
                if batch and n_files + n_subtree_files > max_files:
                    yield batch
                    batch, n_files = [], 0
                batch.append(storage.escape_glob(path))
                n_files += n_subtree_files
        yield batch

    @property
    def _prefixes(self) -> tuple[str, ...]:
        return (self.prefix,) if isinstance(self.prefix, str) else self.prefix


def _split_into_subtrees(
    spark: SparkSession, paths: list[str], max_files: int
) -> Iterator[tuple[str, int]]:
    """Yield paths with estimated file counts, recursively splitting large trees into subtrees."""
    for path in paths:
        fan_outs = storage.sample_fan_outs(spark, path)
        if len(fan_outs) > 1 and math.prod(fan_outs) > max_files:
            yield from _split_into_subtrees(
                spark, storage.entries(spark, path), max_files
            )
        else:
            yield path, math.prod(fan_outs)


def run_context(run_time: datetime) -> dict[str, object]:
    """Return a run's placeholder values as zero-padded UTC fields. Naive times are assumed UTC."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(timezone.utc)
    formats = {
        "year": "%Y",
        "month": "%m",
        "day": "%d",
        "hour": "%H",
        "date": "%Y-%m-%d",
    }
    return {"run_time": run_time} | {
        name: run_time.strftime(fmt) for name, fmt in formats.items()
    }


@dataclass(frozen=True)
class Records:
    """The accepted and rejected records of a parsed feed, excluding blank records and headers.

    `accepted` has `file_path`, `line_no` if requested, and the typed columns. `rejected` has
    the columns of `schemas.REJECTED_RECORD`. `files` lists each `file_path` read under the
    `source` folder. If the accepted `rows` are materialized, `folder` is their Parquet location.
    """

    PLACE: ClassVar[tuple[str, ...]] = ("file_path", "line_no")

    accepted: DataFrame
    rejected: DataFrame
    files: DataFrame
    source: str = ""
    folder: str | None = None

    @staticmethod
    def of(parsed_df: DataFrame) -> "Records":
        """Split parsed lines with `file_path` and `line_no` into accepted and rejected records."""
        files = parsed_df.select("file_path").distinct()
        return Records(
            _accepted(parsed_df, *Records.PLACE), _select_rejected(parsed_df), files
        )

    @property
    def rows(self) -> DataFrame:
        """The accepted records without `file_path` and `line_no`."""
        return self.accepted.drop(*self.PLACE)

    def require_clean(self) -> None:
        """Raise `MalformedRecordError` if any record was rejected."""
        first_rejected = self.rejected.orderBy(*self.PLACE).drop("raw").first()
        if first_rejected is not None:
            column_suffix = (
                f" in column {first_rejected.column_name}"
                if first_rejected.column_name
                else ""
            )
            raise MalformedRecordError(
                f"{first_rejected.file_path}, line {first_rejected.line_no}: {first_rejected.reason} error{column_suffix}"
            )


class MalformedRecordError(ValueError):
    """Raised when a strict load encounters an invalid record."""


def _accepted(parsed_df: DataFrame, *location_cols: Column | str) -> DataFrame:
    return parsed_df.filter(col("is_accepted")).select(*location_cols, "record.*")


def _select_rejected(parsed_df: DataFrame) -> DataFrame:
    is_rejected = ~col("is_accepted") & col("reason").isNotNull()
    return parsed_df.filter(is_rejected).select(schemas.REJECTED_RECORD.names)


def _relative_path(spark: SparkSession, root: str, uri: str = "file_uri") -> Column:
    """Convert the `uri` column to a decoded `file_path` relative to `root`."""
    root_pattern = rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{storage.depth(spark, root)}}}/"
    encoded_path = regexp_replace(uri, root_pattern, "")
    return url_decode(F.replace(encoded_path, lit("+"), lit("%2B"))).alias("file_path")


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Select `file_uri`, `split_start` and `line` from a batch or streaming text scan."""
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return text.select(
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_block_start").alias("split_start"),
        line.alias("line"),
    )


def scan_lines(spark: SparkSession, files: FileSet) -> DataFrame:
    """Read lines from plain or compressed UTF-8 files. Large plain files are read in splits."""
    patterns = files.patterns(spark)
    if not patterns:
        return create_literal_df(
            spark, [], "file_uri string, split_start bigint, line string"
        )
    return with_file_metadata(
        spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True)
    )


def scan_whole_files(spark: SparkSession, files: FileSet) -> Iterator[DataFrame]:
    """Read each uncompressed, single-record UTF-8 file as one `line` with `line_no` 1.

    Yields one DataFrame per batch of files. Each batch is listed lazily.
    """
    for patterns in files.parts(spark, FILES_PER_SCAN):
        yield _read_whole_files(spark, files.root, patterns)


def _read_whole_files(spark: SparkSession, root: str, patterns: list[str]) -> DataFrame:
    if not patterns:
        return create_literal_df(spark, [], schemas.RAW_LINE)
    # Use binaryFile: the text source sets up a Hadoop job context for every file, however small.
    binary_df = spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)
    text_df = binary_df.select(
        _relative_path(spark, root, "_metadata.file_path"),
        col("content").cast("string").alias("body"),
    )
    # Coalesce because Spark plans a task per 32 small files, and task startup outweighs the read.
    n_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return files_as_lines(text_df.coalesce(n_partitions))


def files_as_lines(files: DataFrame) -> DataFrame:
    """Convert `(file_path, body)` rows to `(file_path, line_no, line)` with `line_no` set to 1."""
    return files.select(
        "file_path", lit(1).cast("bigint").alias("line_no"), col("body").alias("line")
    )


def _materialize_parsed_lines(scans: Iterable[DataFrame]) -> tuple[DataFrame, str]:
    """Write parsed lines to Parquet and return them with the path of the accepted partition."""
    output_path = None
    for parsed_df in scans:
        output_path = output_path or new_scoped_path(parsed_df.sparkSession)
        metadata_cols = [
            name for name in parsed_df.columns if name not in ("record", "is_accepted")
        ]
        flat_df = parsed_df.select(
            "record.*",
            struct(*metadata_cols).alias("_line"),
            col("is_accepted").alias("_accepted"),
        )
        flat_df.write.parquet(output_path, mode="append", partitionBy="_accepted")
    materialized_df = flat_df.sparkSession.read.schema(flat_df.schema).parquet(
        storage.escape_glob(output_path)
    )
    record = struct(*map(identifier, flat_df.columns[:-2])).alias("record")
    results_df = materialized_df.select(
        "_line.*", col("_accepted").alias("is_accepted"), record
    )
    return results_df, storage.join(output_path, "_accepted=true")


def materialize_file_scans(scans: Iterable[DataFrame], root: str) -> Records:
    """Materialize the parsed scans from `scan_whole_files` sequentially."""
    materialized_df, accepted_path = _materialize_parsed_lines(scans)
    source = storage.qualify_path(materialized_df.sparkSession, root)
    return replace(Records.of(materialized_df), source=source, folder=accepted_path)


def materialize_line_scan(
    parsed_df: DataFrame, root: str, line_numbers: bool = False, header: bool = False
) -> Records:
    """Materialize a parsed line scan so that files are read only once, and compute line numbers.

    Rows are numbered in read order. A line number is the row's position in its split plus the
    line count of the file's earlier splits, so no file has to pass through a single task. Accepted
    rows only get line numbers if `line_numbers` or `header` (which drops line 1) is set.
    """
    file_path = _relative_path(parsed_df.sparkSession, root)
    materialized_df, accepted_path = _materialize_parsed_lines(
        [parsed_df.withColumn("_row", monotonically_increasing_id())]
    )
    split_key = ["file_uri", "split_start"]
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_uri").orderBy("split_start")
    )
    splits_df = (
        materialized_df.groupBy(split_key)
        .agg(count("*").alias("n_lines"), F.max("_row").alias("last_row"))
        .select(
            *split_key, file_path, (cumulative_lines - col("last_row")).alias("_shift")
        )
    )
    needs_line_numbers = line_numbers or header
    index_df = broadcast_if_small(
        materialize(splits_df) if needs_line_numbers else splits_df,
        _MAX_BROADCAST_SPLITS,
    )
    numbered_df = materialized_df.join(index_df, split_key).withColumn(
        "line_no", col("_row") + col("_shift")
    )
    if header:
        numbered_df = numbered_df.filter(col("line_no") > 1)
    return Records(
        (
            _accepted(numbered_df, *Records.PLACE)
            if needs_line_numbers
            else _accepted(materialized_df, file_path)
        ),
        _select_rejected(numbered_df),
        index_df.select("file_path"),
        storage.qualify_path(parsed_df.sparkSession, root),
        None if header else accepted_path,
    )
