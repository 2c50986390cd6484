"""Near-duplicate document detection and grouping by Hamming distance of SimHash fingerprints.

If two fingerprints differ in at most `d` bits and are split into `d + 3` blocks, at least three
blocks are equal (Manku, Jain and Das Sarma, 2007). Each combination of three blocks is therefore
used as a join key, and only the resulting candidate pairs are compared. Exact duplicates are
collapsed into one fingerprint before the join.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from stridebeat.llm.arrays import to_numpy
from stridebeat.llm.batches import map_texts, text_bytes
from stridebeat.llm.corpus import DOCUMENT_KEY, with_document_key
from stridebeat.operators.frames import create_literal_df, union_all
from stridebeat.operators.graphs import connected_components
from stridebeat.operators.joins import spread_join
from stridebeat.scratch import materialize, short_lived_shuffles, temporary_results

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 64

_SEED = 42
_EQUAL_BLOCKS = 3
_ALL_BITS = -1
_SHINGLE_BATCH_SIZE = 2**16 - 1
_BUCKET_KEY = ["free_bits", "blocks"]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's 64-bit SimHash: the bits set in over half its XXH64 shingle hashes.

    A-Z is lowercased and words are split on ASCII whitespace. Every occurrence of a shingle is
    counted. A text shorter than `shingle_words` forms one shingle; null or blank text returns zero.
    """
    return map_texts(
        text_bytes(text), partial(_compute_fingerprints, shingle_words), "long"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    votes = np.zeros((len(texts), 64), np.int64)
    for bit_votes, text in zip(votes, to_numpy(texts)):
        words = text.lower().split()
        shifted = [
            islice(words, n, None) for n in range(min(shingle_words, len(words)))
        ]
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        ):
            bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hash_batch
            )
    return pa.array(np.packbits(votes > 0, axis=1).view("<i8").ravel())


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs `src` < `dst` of `fingerprint` values within Hamming distance `max_distance`.

    A bucket holds fingerprints that are equal outside a mask of free bits. Buckets larger than
    `max_bucket_size` are subdivided before pairing, by splitting their free bits into blocks
    again until they are small enough. No pairs are lost, but the result may contain duplicates.
    """
    spark = fingerprints.sparkSession
    # With only `max_distance` free bits, all members match and splitting cannot narrow the mask.
    max_bucket_size = max(max_bucket_size, 2**max_distance)
    initial_masks = explode(
        lit(sorted(_build_free_bit_masks(_ALL_BITS, max_distance))).cast("array<long>")
    )
    members = fingerprints.select("fingerprint", initial_masks.alias("free_bits"))
    pairs = []
    while True:
        blocks = col("fingerprint").bitwiseAND(bitwise_not("free_bits"))
        members = materialize(members.withColumn("blocks", blocks))
        bucket_sizes = materialize(
            members.groupBy(*_BUCKET_KEY).count().filter(col("count") > 1)
        )
        members = materialize(
            spread_join(members, bucket_sizes, _BUCKET_KEY, unique=True)
        )
        is_small = col("count") <= max_bucket_size
        pairs.append(_verify_candidate_pairs(members.filter(is_small), max_distance))
        # Safe to collect: the number of possible masks depends only on the distance, not the data.
        (oversized_bucket_masks,) = (
            bucket_sizes.filter(~is_small).agg(collect_set("free_bits")).first()
        )
        if not oversized_bucket_masks:
            return union_all(pairs)
        submasks = [
            (mask, submask)
            for mask in oversized_bucket_masks
            for submask in _build_free_bit_masks(mask, max_distance)
        ]
        submasks = create_literal_df(spark, submasks, "free_bits long, narrower long")
        members = (
            members.filter(~is_small)
            .join(broadcast(submasks), "free_bits")
            .select("fingerprint", col("narrower").alias("free_bits"))
            .distinct()
        )


def _build_free_bit_masks(mask: int, max_distance: int) -> set[int]:
    """Split `mask` into blocks round-robin; return all unions of `max_distance` blocks, signed."""
    bits = [
        -(2**63) if position == 63 else 2**position
        for position in range(64)
        if mask >> position & 1
    ]
    n_blocks = min(max_distance + _EQUAL_BLOCKS, len(bits))
    blocks = [sum(bits[start::n_blocks]) for start in range(n_blocks)]
    return {sum(free_blocks) for free_blocks in combinations(blocks, max_distance)}


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    src, dst = (
        members.select(*_BUCKET_KEY, col("fingerprint").alias(name))
        for name in ("src", "dst")
    )
    is_within_distance = bit_count(col("src").bitwiseXOR(col("dst"))) <= max_distance
    candidates = src.join(dst, _BUCKET_KEY)
    return candidates.filter((col("src") < col("dst")) & is_within_distance).select(
        "src", "dst"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the connected component's smallest id.

    There is one row per input row, including null and duplicate ids; a group with only null ids
    has a null `component_id`. Texts without words all have fingerprint zero and so form a group.
    """
    spark = docs.sparkSession
    with temporary_results(spark) as keep_result, short_lived_shuffles(spark):
        fingerprints = _materialize_fingerprints(docs, shingle_words)
        components = materialize(
            _find_fingerprint_components(fingerprints, max_distance)
        )
        component_ids = components.groupBy("component").agg(
            F.min("first")["doc_id"].alias("component_id")
        )
        components = components.select("fingerprint", "component")
        groups = spread_join(components, component_ids, ["component"], unique=True)
        fingerprints = fingerprints.select("doc_id", "fingerprint")
        grouped = spread_join(fingerprints, groups, ["fingerprint"], unique=True)
        return keep_result(grouped.select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `find_near_duplicate_groups` group.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    spark = docs.sparkSession
    with temporary_results(spark) as keep_result, short_lived_shuffles(spark):
        components = _find_fingerprint_components(
            _materialize_fingerprints(docs, shingle_words), max_distance
        )
        canonical_keys = components.groupBy("component").agg(
            F.min("first").alias("first")
        )
        canonical_keys = keep_result(
            canonical_keys.select("first.*").select(DOCUMENT_KEY)
        )
    canonical_docs = with_document_key(docs).join(
        canonical_keys, DOCUMENT_KEY, "left_semi"
    )
    return canonical_docs.dropDuplicates(DOCUMENT_KEY).select("row.*")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("row.text", shingle_words).alias("fingerprint")
    return materialize(
        with_document_key(docs).select(*DOCUMENT_KEY, "row.doc_id", fingerprint_col)
    )


def _find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` document and its `component` label."""
    first_doc = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(first_doc)
    )
    labels = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    )
    labelled = distinct_fingerprints.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return labelled.withColumn("component", coalesce("component", "fingerprint"))
