import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stridebeat.llm import queries, simhash
from stridebeat.llm.corpus import read_table
from stridebeat.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        "u8",
    )
    return sum(
        2**bit for bit in range(64) if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(rows):
    """Return `(doc_id, fingerprint, component_id)` for each row by comparing all pairs."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= 2:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    min_doc_ids = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[min(components[fp])] = min(
                doc_id, min_doc_ids.get(min(components[fp]), doc_id)
            )
    return [
        (row[0], fp, min_doc_ids.get(min(components[fp])))
        for row, fp in zip(rows, fingerprints)
    ]


def collect_unsigned(groups_df):
    return [
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in groups_df.collect()
    ]


def test_simhash_groups_query_matches_brute_force(spark, sample_data):
    docs = (
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_components(docs)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_data), expected)


@pytest.mark.parametrize("max_distance, max_bucket", [(2, 4), (3, 64)])
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    varying_bits = [0, 5, 25, 30, 50, 55, 62, 63, *rng.sample(range(64), 4)]
    skewed_fingerprints = {
        sum(2**bit for bit in set(rng.sample(varying_bits, 4))) - 2**63
        for _ in range(300)
    }
    fingerprints = sorted(
        skewed_fingerprints | {rng.getrandbits(63) for _ in range(100)}
    )
    df = create_literal_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert_same_rows(
        simhash.find_near_duplicate_pairs(df, max_distance, max_bucket).distinct(),
        expected,
    )


def test_transitive_near_duplicates_keep_smallest_doc_id(spark, no_broadcast):
    words = generate_text(4000).split()
    rows = [(100 - i, " ".join(words[i:])) for i in range(40)] + [
        (7, generate_text(200, 1))
    ]
    component_ids = {
        (component_id,) for _, _, component_id in reference_components(rows)
    }
    assert len(component_ids) < len({reference_fingerprint(text) for _, text in rows})
    assert_same_rows(
        simhash.drop_near_duplicates(make_documents(spark, rows)).select("doc_id"),
        component_ids,
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    assert_same_rows(
        collect_unsigned(simhash.find_near_duplicate_groups(docs_df)),
        reference_components(EDGE_CASE_ROWS),
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(doc_id, "mine") for doc_id in (None, -8, 1, 2, 5, 7, 7, 2**40)]
    assert_same_rows(deduped_df.select("doc_id", "fingerprint"), expected)


def test_fingerprint_matches_reference_when_shingles_exceed_batch_size(spark):
    text = generate_text(70_000)
    (fp,) = (
        make_documents(spark, [(1, text)]).select(simhash.fingerprint("text")).first()
    )
    assert fp % 2**64 == reference_fingerprint(text)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).count() == 0
