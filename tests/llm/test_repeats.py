import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridebeat.llm import queries
from stridebeat.llm.corpus import read_table
from stridebeat.llm.repeats import dedup
from stridebeat.llm.repeats.segments import find_segments
from stridebeat.llm.repeats.suffixes import longest_previous_factors, sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    fail_first_attempt,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, data_dir
from tests.support import settings as spark_settings


def reference_spans(texts, window_size, keep_first):
    """Return each text's duplicate spans, in input order, by counting every byte window."""
    texts = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    result = []
    for text, doc_windows in zip(texts, windows):
        mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if window in seen or (counts[window] > 1 and not keep_first):
                mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        result.append([match.span() for match in re.finditer(b"x+", mask)])
    return result


def collect_spans(spans_df):
    return [
        (row.doc_id, [tuple(span) for span in row.repeats])
        for row in spans_df.collect()
    ]


@given(st.text("ab\x00ÿ", min_size=8, max_size=40), st.integers(1, 8))
@settings(deadline=None)
def test_longest_previous_factors_match_brute_force(text, depth):
    data = text.encode()
    starts = np.arange(len(data) - depth + 1)
    lengths, sources = longest_previous_factors(*sort_suffixes(data, starts, depth))

    def common_prefix_length(a, b):
        return len(os.path.commonprefix([data[a : a + depth], data[b : b + depth]]))

    for start, length, source in zip(starts, lengths, sources):
        assert length == max(
            (common_prefix_length(start, earlier) for earlier in range(start)),
            default=0,
        )
        assert source < start and (
            length == 0 or common_prefix_length(start, source) == length
        )


@given(st.text("ab", max_size=120), st.integers(1, 14))
@settings(deadline=None)
def test_segments_cover_each_window_once_and_equal_windows_share_bucket(
    text, window_size
):
    data, starts, assignments = text.encode(), [], {}
    for segments in find_segments(data, window_size):
        for bucket, start, n_windows, lead, n_copies in segments.tolist():
            for i in range(n_windows * n_copies):
                assignment = bucket, lead - i % n_windows
                assert (
                    assignments.setdefault(
                        data[start + i : start + i + window_size], assignment
                    )
                    == assignment
                )
                starts.append(start + i)
    assert starts == list(range(len(data) - window_size + 1))


@pytest.mark.parametrize("keep_first", [True, False])
def test_sharded_sort_of_skewed_buckets_matches_reference(spark, keep_first):
    rng = random.Random(1)
    passage = generate_text(25, "shared")

    def random_text(length_limit):
        return "".join(rng.choices("abé", k=rng.randrange(length_limit)))

    texts = [random_text(50) + passage + random_text(50) for _ in range(150)] + [
        generate_text(30, 2)
    ] * 40
    texts += [random_text(9) + random_text(7) * 30 + random_text(9) for _ in range(30)]
    rng.shuffle(texts)
    docs_df = make_documents(spark, list(enumerate(texts)))
    with spark_settings(spark, execution_arrow_maxRecordsPerBatch="37"):
        spans_df = dedup.with_duplicate_spans(docs_df, 64, keep_first, max_bucket=8)
    assert_same_rows(
        collect_spans(spans_df), enumerate(reference_spans(texts, 64, keep_first))
    )


def test_repeated_passages_query_removes_all_occurrences(spark):
    data_path = data_dir("sf0.001")
    docs = read_table(spark, data_path, "documents").collect()
    expected = []
    for doc, spans in zip(
        docs, reference_spans([doc.text for doc in docs], 200, keep_first=False)
    ):
        deduped = bytearray(doc.text.encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        n_bytes = len(doc.text.encode())
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append(
            (doc.doc_id, n_bytes, n_bytes - len(deduped), len(spans), digest)
        )
    assert_same_rows(queries.repeated_passages(spark, data_path), expected)


def test_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    # In UTF-8, é and è share their first byte, and é and © share their last byte.
    passage = generate_text(60)
    rows = [
        (2, f"two é{passage}é end"),
        (1, f"one ©{passage}è"),
        (3, passage[:199]),
        (4, None),
    ]
    deduped_df = dedup.remove_duplicate_spans(
        fail_first_attempt(make_documents(spark, rows))
    )
    assert_same_rows(deduped_df, [(2, "two  end"), *rows[1:]])


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    distinct_rows = sorted(
        set(EDGE_CASE_ROWS), key=lambda row: (row[0] is None, row[0] or 0)
    )
    spans = dict(
        zip(
            distinct_rows,
            reference_spans([text for _, text in distinct_rows], 200, keep_first=True),
        )
    )
    expected = [(row[0], spans[row]) for row in EDGE_CASE_ROWS]
    assert_same_rows(collect_spans(dedup.with_duplicate_spans(docs_df)), expected)

    deduped_df = dedup.remove_duplicate_spans(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    subset_df = deduped_df.filter(f"doc_id IN (2, 6, {2**40})").select(
        "text", "n_chars", "repeats"
    )
    assert_same_rows(
        subset_df, [(None, None, "mine"), ("", 0, "mine"), ("x", 1, "mine")]
    )


def test_empty_input_returns_no_duplicate_spans(spark):
    assert dedup.with_duplicate_spans(make_documents(spark, [])).count() == 0
