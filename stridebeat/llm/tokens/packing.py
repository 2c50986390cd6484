"""Best-fit packing of documents into training sequences, planned from a length histogram.

The planner uses best-fit decreasing, but places all chunks of the same length at once and treats
equally filled sequences as one group (following Krell et al., 2021). The plan size is bounded by
the capacity alone. Chunks are then assigned to slots by their rank among chunks of equal length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from stridebeat.llm.arrays import parent_indices, concat_ranges
from stridebeat.llm.batches import Batches, clean_text, map_batches, split_text_batches
from stridebeat.llm.tokens.encoding import DocumentEncoder, pack_ids_as_binary
from stridebeat.operators.frames import create_literal_df
from stridebeat.scratch import materialize
from stridebeat.session import get_shuffle_partitions

SEQUENCE_CAPACITY = 4096

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class SlotRange(NamedTuple):
    """A range of `n_slots` slots for chunks of the same length, starting at `first_rank`.

    The chunks fill consecutive sequences from `first_sequence`, with `per_sequence` chunks in each,
    starting at `offset`.
    """

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    offset: int


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize documents, splitting only those over `capacity` tokens into chunks of that size.

    Each chunk has `doc_id`, a 0-based index `piece`, its `start` in the document, `length` and
    `ids` (little-endian uint32). Null or empty text yields only the end-of-document token. Rows
    with a null or duplicate `doc_id` are processed like any other.
    """
    texts = docs.select(col("doc_id").cast("long"), clean_text("text").alias("text"))
    return map_batches(texts, partial(_chunk_batches, encoder, capacity), _CHUNK_SCHEMA)


def _chunk_batches(
    encoder: DocumentEncoder, capacity: int, batches: Batches
) -> Iterator[dict]:
    for batch in split_text_batches(batches):
        ids, n_tokens = encoder(batch["text"])
        n_chunks = -(-n_tokens // capacity)
        rows = parent_indices(n_chunks)
        chunk_indices = concat_ranges(0, n_chunks)
        lengths = np.minimum(n_tokens[rows] - chunk_indices * capacity, capacity)
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids": pack_ids_as_binary(ids, lengths),
        }


def plan_slots(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_CAPACITY
) -> list[SlotRange]:
    """Compute a best-fit decreasing packing plan from a histogram of chunk lengths.

    Each length splits at most two groups of sequences, and a sequence holds at most
    sqrt(2 * capacity) distinct lengths. This bounds the plan size regardless of the chunk count.
    """
    # Groups are (free space, first sequence, number of sequences); unused sequences form one too.
    groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, n_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_chunks:
            free_space, first_sequence, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            # Adding a chunk makes a sequence an even tighter fit for the next, until it is full.
            per_sequence = min(free_space // length, n_chunks - rank)
            n_used = min(n_sequences, (n_chunks - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(
                    groups, (free_space, first_sequence + n_used, n_sequences - n_used)
                )
    return plan


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each chunk a `sequence_id`, contiguous from 0, and an `offset` in that sequence.

    Expects rows like those of `chunk_documents`; other columns are preserved. Chunks of the same
    length, including duplicate rows, get distinct slots. Raises ValueError if a `length` is null
    or not between 1 and `capacity`.
    """
    spark = chunks.sparkSession
    # Rank within salted partitions to avoid skew, as most chunks can have the same length.
    salt = pmod(xxhash64("doc_id", "piece"), lit(get_shuffle_partitions(spark)))
    salted = materialize(chunks).select(
        "length", salt.alias("salt"), struct("*").alias("row")
    )
    partition_counts = materialize(salted.groupBy("length", "salt").count())
    histogram = dict(
        partition_counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan = create_literal_df(spark, plan_slots(histogram, capacity), schema).alias(
        "plan"
    )

    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets = partition_counts.select(
        "length", "salt", (cumulative_count - col("count")).alias("base")
    )
    rank_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = salted.join(rank_offsets, ["length", "salt"]).select(
        "row", (col("base") + row_number().over(rank_window) - 1).alias("rank")
    )
    slot = col("rank") - col("first_rank")
    join_condition = (
        (col("row.length") == col("plan.length"))
        & (slot >= 0)
        & (slot < col("n_slots"))
    )
    sequence_id = col("first_sequence") + call_function(
        "div", slot, col("per_sequence")
    )
    offset = col("plan.offset") + slot % col("per_sequence") * col("plan.length")
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked.join(broadcast(plan), join_condition)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its chunks' `doc_ids` and `lengths`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
