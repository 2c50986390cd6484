"""PII redaction tests. All addresses, numbers, names, keys and passwords are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, size

from stridebeat.llm import queries
from stridebeat.llm.corpus import read_table
from stridebeat.llm.pii import redaction
from stridebeat.llm.pii.candidates import find_rule_spans
from stridebeat.llm.pii.examples import ANNOTATED_SCHEMA, generate_synthetic_examples
from stridebeat.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import assert_same_rows, physical_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        12 <= len(luhn_terms) <= 19
        and sum(x // 10 + x % 10 for x in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@pytest.fixture(scope="module")
def model(spark):
    return redaction.default_span_model(spark)


def test_rule_spans_match_reference_regexes(spark, model):
    fragments = "a@b.c _ @ . - + ( ) 1 0 256 007 1.2.3.4 4111111111111111 +49 555 😀 é x".split()
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=14)) for _ in range(3000)
    ]
    rows = redaction.with_personal_data(
        make_documents(spark, enumerate(texts)), model
    ).collect()
    for row in rows:
        rule_spans = [
            span[:3] for span in row.personal_data if span.kind in REFERENCE_RULES
        ]
        assert rule_spans == reference_spans(row.text), row.text
    assert {span.kind for row in rows for span in row.personal_data} >= set(
        REFERENCE_RULES
    )


def test_query_returns_all_rule_spans_without_python_udfs_or_shuffles(
    spark, sample_data
):
    docs = read_table(spark, sample_data, "documents")
    pii_df = queries.personal_data(spark, sample_data)
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(pii_df))
    rows = pii_df.join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        spans = reference_spans(row.text)
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        )
        assert all(format_spans([span]) in row.spans.split(",") for span in spans)
        assert re.search("[0-9@]", row.text) or row.spans == ""


def test_recall_precision_and_calibration_on_held_out_examples(spark, model):
    rows = redaction.with_personal_data(
        generate_synthetic_examples(spark, 1500, seed=1), model
    ).collect()
    ground_truth = {(row.text, *span) for row in rows for span in row.spans}
    predictions = [(row.text, span) for row in rows for span in row.personal_data]
    predicted_offsets = {(text, span.start, span.end) for text, span in predictions}
    assert sum(
        (text, *offsets) in predicted_offsets for text, _, *offsets in ground_truth
    ) >= 0.95 * len(ground_truth)
    model_spans = [
        (text, span) for text, span in predictions if span.kind not in REFERENCE_RULES
    ]
    n_correct = sum((text, *span[:3]) in ground_truth for text, span in model_spans)
    assert n_correct >= 0.93 * len(model_spans)
    assert sum(span.probability for _, span in model_spans) == pytest.approx(
        n_correct, rel=0.05
    )


def test_redaction_depends_on_context(spark, model):
    hex_string = "3f9a1c0b7d5e2f4a6b8c0d1e2f3a4b5c6d7e8f90"
    cases = {
        f'so token = "{hex_string}" is set': 'so token = "[SECRET]" is set',
        f"fixed in commit {hex_string} today": None,
        "She was born on 1984-03-12 there": "She was born on [BIRTH_DATE] there",
        "It was released 1984-03-12 there": None,
        "Please call (202) 555-0143.": "Please call [LOCAL_NUMBER].",
        "We met Mr. Orlan Veskit at noon": "We met Mr. [NAME] at noon",
        "We met in Upper Veskit at 12:30:45": None,
        "😀 4111111111111111 5500005555555559 é": "😀 [PAYMENT_NUMBER] [PAYMENT_NUMBER] é",
        "a 1.2.3.4@example.org b +1 202 555 0143": "a [EMAIL] b [PHONE]",
    }
    redacted_df = redaction.redact(make_documents(spark, enumerate(cases)), model)
    assert_same_rows(
        redacted_df, enumerate(after or before for before, after in cases.items())
    )


def test_handles_long_repetitive_text_and_many_matches(spark, model):
    long_texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 150_000,
    ]
    counts_df = make_documents(spark, enumerate(long_texts)).select(
        "doc_id", size(find_rule_spans(col("text")))
    )
    assert_same_rows(counts_df, enumerate([0, 0, 0, 1]))
    many_matches_df = make_documents(spark, [(1, "é😀 someone@example.org, " * 20_000)])
    assert (
        redaction.redact(many_matches_df, model).first().text
        == "é😀 [EMAIL], " * 20_000
    )


def test_redaction_preserves_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    redacted_df = redaction.redact(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text", "spans"),
        [(*row, "mine") for row in EDGE_CASE_ROWS],
    )
    pii_df = redaction.with_personal_data(docs, model).select("personal_data")
    assert_same_rows(pii_df, [([],)] * len(EDGE_CASE_ROWS))
    assert redaction.redact(make_documents(spark, []), model).count() == 0


def test_applies_only_rules_without_annotations(spark):
    model = redaction.train_span_model(create_literal_df(spark, [], ANNOTATED_SCHEMA))
    docs = make_documents(spark, [(1, "SSN: 123-45-6789 from 10.0.0.1")])
    assert redaction.redact(docs, model).first().text == "SSN: 123-45-6789 from [IP]"
