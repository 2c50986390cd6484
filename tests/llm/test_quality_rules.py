import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr

from stridebeat.llm import queries
from stridebeat.llm.arrays import row_sums
from stridebeat.llm.corpus import read_table
from stridebeat.llm.quality import rules
from stridebeat.llm.quality.crf import LineCrf
from stridebeat.llm.quality.lines import extract_line_features
from stridebeat.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_result(doc_id, text):
    counts = reference_counts(text)
    return doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]


@given(st.lists(st.text("ab#é \n\r\t ", max_size=40), min_size=1, max_size=6))
@settings(deadline=None)
def test_counts_match_python_reference(texts):
    line_features = extract_line_features(pa.array(texts))
    counts = zip(
        *[
            row_sums(line_features.counts[name], line_features.offsets)
            for name in COUNT_COLUMNS
        ]
    )
    assert list(counts) == [reference_counts(text) for text in texts]


def chain_score(model, features, labels):
    transition_score = sum(model.transitions[a, b] for a, b in pairwise(labels))
    return (features @ model.weights) @ np.array(labels) + transition_score


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for length in range(1, 9):
        model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(length, 3))
        best_labels = max(
            product([0, 1], repeat=length),
            key=lambda y: chain_score(model, features, y),
        )
        assert tuple(model.decode(features, np.array([0, 0, length]))) == best_labels


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(2, 5, 3))
    labels = rng.integers(0, 2, (2, 5))
    initial_params = rng.normal(size=7)

    def build_model(params):
        return LineCrf(params[:3], params[3:].reshape(2, 2))

    def log_likelihood(params):
        return sum(
            chain_score(build_model(params), x, y)
            - np.logaddexp.reduce(
                [
                    chain_score(build_model(params), x, z)
                    for z in product([0, 1], repeat=5)
                ]
            )
            for x, y in zip(features, labels)
        )

    numerical_gradient = [
        (log_likelihood(initial_params + step) - log_likelihood(initial_params)) / 1e-6
        for step in np.eye(7) * 1e-6
    ]
    assert np.allclose(
        build_model(initial_params).gradient(features, labels),
        numerical_gradient,
        atol=1e-4,
    )


def test_filters_by_content_share_and_labels_ambiguous_lines_from_context(spark):
    menu = "\n".join(f"HOME | SHOP {i} | CART >> | LOG IN | HELP ###" for i in range(6))
    article = f"{menu}\nRead more\n{menu}\n{generate_text(540)}\nRead more, page 20\n{generate_text(54, 1)}"
    docs = make_documents(
        spark,
        [(1, article), (2, f"{generate_text(54)}\n{generate_text(300, 2).upper()}")],
    )
    accepted_row, rejected_row = sorted(rules.score_document_quality(docs).collect())
    assert accepted_row.kept and accepted_row.boilerplate_lines == list(range(13))
    assert (
        not rejected_row.kept
        and not rejected_row.base_failed
        and 0 < rejected_row.content_share < 0.5
    )


def test_held_out_predictions_match_labels(spark, sample_data):
    docs, labels_df = (
        read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    model = rules.train_line_model(docs, labels_df.filter("doc_id % 2 = 0"))
    scored_df = rules.score_document_quality(docs, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates_df = (
        scored_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(expr("int(kept)")))
    )
    pass_rate_by_label = dict(pass_rates_df.collect())
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.05


def test_query_computes_document_counts_without_shuffle(spark, sample_data):
    docs = read_table(spark, sample_data, "documents").collect()
    scored_df = queries.line_quality(spark, sample_data)
    expected = [reference_quality_result(doc.doc_id, doc.text) for doc in docs]
    assert_same_rows(
        scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert "Exchange" not in physical_plan(scored_df)


def test_edge_case_rows_are_scored_independently(spark):
    docs = make_edge_case_documents(spark)
    scored_df = rules.score_document_quality(docs).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_same_rows(
        scored_df, [reference_quality_result(*row) for row in EDGE_CASE_ROWS]
    )
    filtered_df = rules.filter_low_quality_docs(docs)
    assert filtered_df.schema == docs.schema
    expected = [row for row in EDGE_CASE_ROWS if not reference_quality_result(*row)[-1]]
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)


def test_falls_back_to_prior_model_without_both_label_classes(spark):
    labels_df = create_literal_df(
        spark, [(1, 1), (6, None), (None, 0)], "doc_id long, quality int"
    )
    assert (
        rules.train_line_model(make_edge_case_documents(spark), labels_df)
        is rules.PRIOR_MODEL
    )
    assert (
        rules.train_line_model(make_documents(spark, []), labels_df)
        is rules.PRIOR_MODEL
    )
    assert rules.score_document_quality(make_documents(spark, [])).count() == 0
