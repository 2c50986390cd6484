"""Find and remove substrings of at least `min_length` bytes that are duplicated in the corpus.

A global suffix array would require sorting every byte. Instead, suffixes are partitioned so that
those with a long common prefix share a bucket (see `segments`):

1. Count segments per bucket using only their locations. Singleton buckets have no duplicates.
2. Shuffle the bytes of the remaining segments by bucket, then use a suffix array and its
   longest-previous-factor array to find positions that duplicate an earlier one.
3. Split buckets of more than `max_bucket` segments into shards. The first occurrences in each
   shard are sorted again in finer buckets until no bucket needs sharding, so no task has to hold
   an entire skewed bucket.

Hashes are only used for bucketing; matches are found by comparing bytes, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stridebeat.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    is_run_start,
    to_numpy,
)
from stridebeat.llm.batches import (
    Batches,
    map_batches,
    add_package_to_workers,
    text_bytes,
    split_text_batches,
)
from stridebeat.llm.corpus import DOCUMENT_KEY, with_document_key, with_text
from stridebeat.llm.repeats.buckets import PLACE, SEGMENT_SCHEMA, DuplicateWindowFinder
from stridebeat.llm.repeats.segments import SEGMENT_FIELDS, find_segments
from stridebeat.operators.frames import union_all
from stridebeat.operators.joins import spread_join
from stridebeat.scratch import materialize, short_lived_shuffles, temporary_results

MIN_LENGTH = 200
MAX_BUCKET_SIZE = 1024

_NARROWING = 16
_SEGMENT_BATCH_SIZE = 2**15


def with_duplicate_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add a `repeats` column with the maximal byte spans (`start`, `end`) of duplicated text.

    A byte is in a span if it lies in a window of `min_length` UTF-8 bytes that also occurs at an
    earlier position, or at any other position if `keep_first` is false. Positions are ordered by
    `doc_id` (nulls last), then by offset. Matches may overlap but never cross document boundaries.
    Different texts with the same id are separate documents, ordered by hash. Rows with the same id
    and text count as one document and get the same spans. Null and short texts have no spans.
    """
    joined_df = _join_duplicate_spans(docs, min_length, keep_first, max_bucket)
    enriched_row = col("row").withField("repeats", col("repeats"))
    return joined_df.select(enriched_row.alias("row")).select("row.*")


def remove_duplicate_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by `with_duplicate_spans` from `text`, preserving rows and columns.

    Partially covered characters are removed entirely. Text may become empty; null stays null.
    """
    joined_df = _join_duplicate_spans(docs, min_length, keep_first, MAX_BUCKET_SIZE)
    remaining_text = bytes_outside_spans(
        "row.text", "repeats", whole_characters=True
    ).cast("string")
    updated_row = col("row").withField(
        "text", when(col("row.text").isNotNull(), remaining_text)
    )
    return with_text(
        joined_df.select(updated_row.alias("row")).select("row.*"), col("text")
    )


def bytes_outside_spans(
    text: Column | str, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Return the UTF-8 bytes outside sorted, non-overlapping spans, treating null text as empty."""
    add_package_to_workers(SparkSession.active())

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        starts, ends = (
            to_numpy(bound).tolist() for bound in span_lists.flatten().flatten()
        )
        offsets = counts_to_offsets(to_numpy(span_lists.value_lengths())).tolist()
        results = []
        for data, lo, hi in zip(texts, offsets, offsets[1:]):
            data = data.as_py()
            gaps = zip([0, *ends[lo:hi]], [*starts[lo:hi], len(data)])
            parts = [data[start:end] for start, end in gaps]
            if whole_characters and hi > lo:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            results.append(b"".join(parts))
        return pa.array(results, pa.binary())

    return remove_spans.asNondeterministic()(text_bytes(text), spans)


def _join_duplicate_spans(
    docs: DataFrame, min_length: int, keep_first: bool, max_bucket: int
) -> DataFrame:
    """Return each document as a `row` struct with its duplicate spans in `repeats`."""
    if min_length < 1 or max_bucket < 2:
        raise ValueError("min_length must be at least 1, and max_bucket at least 2")
    spark = docs.sparkSession
    texts_df = with_document_key(docs).select(
        *DOCUMENT_KEY, text_bytes("row.text").alias("text")
    )
    with temporary_results(spark) as retain_result, short_lived_shuffles(spark):
        windows_df = _find_duplicate_windows(
            texts_df, min_length, keep_first, max_bucket
        )
        spans_df = retain_result(_merge_spans(windows_df, min_length))
    joined_df = with_document_key(docs).join(spans_df, DOCUMENT_KEY, "left")
    return joined_df.select("row", coalesce("repeats", array()).alias("repeats"))


def _find_duplicate_windows(
    texts_df: DataFrame, min_length: int, keep_first: bool, max_bucket: int
) -> DataFrame:
    """Return the start location (`PLACE`) and `n_windows` of each run of windows to remove."""
    schema = ", ".join(f"{name} long" for name in (*DOCUMENT_KEY, *SEGMENT_FIELDS))
    locations_df = materialize(
        map_batches(texts_df, partial(_locate_segments, min_length), schema)
    )
    candidates_df = (
        _filter_shared_buckets(locations_df.drop("copies"), max_bucket)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "n_windows", "bucket", "lead", "n_shards")))
        .toDF(*DOCUMENT_KEY, "wanted")
    )
    sources_df = texts_df.join(materialize(candidates_df), DOCUMENT_KEY)
    segments_df = map_batches(
        sources_df,
        partial(_extract_segment_bytes, min_length),
        f"{SEGMENT_SCHEMA}, n_shards long",
    )

    duplicate_dfs = [_find_periodic_windows(locations_df, keep_first)]
    width = min_length
    for iteration in count(1):
        width = max(1, width // _NARROWING)
        shard = xxhash64("bucket", pmod(xxhash64(*PLACE), col("n_shards")))
        sharded_df = (
            segments_df.withColumn("shard", shard).drop("bucket").repartition("shard")
        )
        finder = DuplicateWindowFinder(min_length, keep_first, width, iteration)
        result_df = materialize(
            map_batches(
                sharded_df.sortWithinPartitions("shard"), finder, SEGMENT_SCHEMA
            )
        )
        duplicate_dfs.append(
            result_df.filter(col("bucket").isNull()).select(*PLACE, "n_windows")
        )
        unresolved_df = result_df.filter(col("bucket").isNotNull())
        if unresolved_df.isEmpty():
            return union_all(duplicate_dfs)
        segments_df = _filter_shared_buckets(unresolved_df, max_bucket)


def _locate_segments(min_length: int, batches: Batches) -> Iterator[dict]:
    for batch in split_text_batches(batches):
        indexed_tables = [
            (row, table)
            for row, text in enumerate(to_numpy(batch["text"]))
            for table in find_segments(text, min_length)
        ]
        if indexed_tables:
            rows, tables = zip(*indexed_tables)
            rows = np.repeat(rows, [len(table) for table in tables])
            key_columns = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
            yield key_columns | dict(zip(SEGMENT_FIELDS, np.concatenate(tables).T))


def _filter_shared_buckets(segments_df: DataFrame, max_bucket: int) -> DataFrame:
    """Drop segments in singleton buckets and add each remaining bucket's `n_shards`."""
    buckets_df = segments_df.groupBy("bucket").count().filter(col("count") > 1)
    buckets_df = buckets_df.select(
        "bucket", ceil(col("count") / max_bucket).alias("n_shards")
    )
    return spread_join(segments_df, materialize(buckets_df), ["bucket"], unique=True)


def _extract_segment_bytes(min_length: int, batches: Batches) -> Iterator[dict]:
    for batch in split_text_batches(batches):
        batch = batch.filter(
            is_run_start(*[to_numpy(batch[name]) for name in DOCUMENT_KEY])
        )
        texts = to_numpy(batch["text"])
        candidates = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        segment_to_text = parent_indices(to_numpy(batch["wanted"].value_lengths()))
        for offset in range(0, len(candidates), _SEGMENT_BATCH_SIZE):
            chunk = candidates[offset : offset + _SEGMENT_BATCH_SIZE]
            rows = segment_to_text[offset : offset + _SEGMENT_BATCH_SIZE]
            starts = to_numpy(chunk["start"])
            ends = starts + to_numpy(chunk["n_windows"]) + min_length - 1
            bounds = zip(texts[rows], starts.tolist(), ends.tolist())
            yield {
                **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
                **dict(zip(chunk.column_names, chunk.columns)),
                "data": [text[start:end] for text, start, end in bounds],
            }


def _find_periodic_windows(locations_df: DataFrame, keep_first: bool) -> DataFrame:
    """Return the duplicate windows of segments that repeat consecutively."""
    n_retained = col("n_windows") * int(keep_first)
    return locations_df.filter(col("copies") > 1).select(
        *DOCUMENT_KEY,
        (col("start") + n_retained).alias("start"),
        (col("n_windows") * col("copies") - n_retained).alias("n_windows"),
    )


def _merge_spans(windows_df: DataFrame, min_length: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into sorted, maximal byte spans."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows_df.withColumn("end", col("start") + col("n_windows") + min_length - 1)
        .withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("repeats"))
    )
