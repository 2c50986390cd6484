"""Detect and redact PII, using rules for unambiguous cases and gradient-boosted trees otherwise.

Generators produce overlapping candidate spans, the trees score their format and context, and a
per-kind threshold is applied to the calibrated probability. Detection runs as a single SQL
projection per document, with no Python worker, shuffle or join.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    xxhash64,
)

from stridebeat.llm.corpus import with_text
from stridebeat.llm.pii import boosting
from stridebeat.llm.pii.candidates import (
    CANDIDATE_GENERATORS,
    PII_KINDS,
    RULES,
    find_candidate_spans,
    find_rule_spans,
)
from stridebeat.llm.pii.examples import generate_synthetic_examples
from stridebeat.llm.pii.expressions import let, replace_spans, prefix_scan

_SPAN_FIELDS = ("kind", "start", "end")
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def train_span_model(
    annotated_df: DataFrame, precision: float = 0.95, max_candidates: int = 20_000
) -> SpanModel:
    """Train the model on rows of `text` and ground-truth `spans` (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches an annotated span. At most `max_candidates` are
    sampled by hash. Candidates from two thirds of the texts train the trees; the rest are held out
    for calibration and for tuning each kind's threshold to the target `precision`. A kind that
    cannot reach the target is never selected, so without annotations only the rules apply.
    """
    candidates_df = annotated_df.select(
        xxhash64("text").alias("source"),
        transform("spans", lambda span: _fields(span, *_SPAN_FIELDS)).alias("truth"),
        inline(find_candidate_spans(col("text"))),
    )
    rows = (
        candidates_df.orderBy(xxhash64("source", *_SPAN_FIELDS))
        .limit(max_candidates)
        .select(
            "kind",
            "features",
            coalesce(array_contains("truth", struct(*_SPAN_FIELDS)), lit(False)),
            col("source") % _CALIBRATION_FOLDS == 0,
        )
        .collect()
    )
    if len({row[-1] for row in rows}) < 2:
        return SpanModel(
            [], 0.0, 0.0, {generator.kind: 1.0 for generator in CANDIDATE_GENERATORS}
        )
    kinds, features, labels, held_out = map(np.array, zip(*rows))
    trees = boosting.fit_trees(features[~held_out], labels[~held_out])
    kinds, labels = kinds[held_out], labels[held_out]
    scores = boosting.predict_margins(trees, features[held_out])
    slope, intercept = boosting.fit_platt_scaling(scores, labels)
    probs = boosting.sigmoid(slope * scores + intercept)
    thresholds = {
        kind: boosting.find_precision_threshold(
            probs[kinds == kind], labels[kinds == kind], precision
        )
        for kind in (generator.kind for generator in CANDIDATE_GENERATORS)
    }
    return SpanModel(trees, slope, intercept, thresholds)


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> SpanModel:
    """Train a model on synthetic sentences. The result is deterministic and cached per session."""
    return train_span_model(generate_synthetic_examples(spark))


def with_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `personal_data` column listing the spans to redact from each row's full `text`.

    Each span has `kind`, `start`, `end` (code points, end exclusive) and `probability`. Spans are
    sorted by start, then in `PII_KINDS` order. Matches of `RULES` are always included, with
    probability 1. Selected candidates are included unless nested in another span. Null and empty
    texts have no spans, and duplicate rows get identical results.
    """
    enriched_row = col("row").withField("personal_data", col("spans"))
    return _detect_spans(docs, model).select(enriched_row.alias("row")).select("row.*")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span from `with_personal_data` with `[KIND]`, preserving rows and columns.

    Overlapping spans produce adjacent placeholders. Null text stays null.
    """

    def build_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    text = replace_spans(col("row.text"), col("spans"), build_placeholder)
    redacted_df = _detect_spans(docs, model).select(
        col("row").withField("text", text).alias("row")
    )
    return with_text(redacted_df.select("row.*"), col("text"))


def _detect_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each document as a `row` struct with its detected PII `spans`."""
    text = coalesce("text", lit(""))
    candidates_df = docs.select(
        struct("*").alias("row"),
        find_rule_spans(text).alias("ruled"),
        find_candidate_spans(text).alias("proposed"),
    )
    margin = boosting.margin_sql(model.trees, "one.features")
    scored_spans = expr(f"""transform(proposed, one -> named_struct(
            'kind', one.kind, 'start', one.start, 'end', one.end, 'probability',
            1 / (1 + exp(-({model.slope!r}D * {margin} + {model.intercept!r}D)))))""")
    thresholds = create_map(
        *[lit(x) for entry in model.thresholds.items() for x in entry]
    )
    model_spans = F.filter(
        scored_spans, lambda span: span["probability"] > thresholds[span["kind"]]
    )
    rule_spans = transform(
        "ruled", lambda span: span.withField("probability", lit(1.0))
    )
    spans = _drop_nested_candidates(concat(rule_spans, model_spans))
    # The optimizer does not inline expressions out of a generator, so spans are computed only once.
    return candidates_df.select("row", explode(array(spans)).alias("spans"))


def _drop_nested_candidates(spans: Column) -> Column:
    """Drop candidates nested in another span and sort the remaining spans by start and kind."""

    def kind_rank(span: Column) -> Column:
        return array_position(lit(PII_KINDS), span["kind"])

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_spans(running_max_ends: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                extends_coverage = span["end"] > coalesce(
                    get(running_max_ends, i - 1), lit(0)
                )
                return (kind_rank(span) <= len(RULES)) | extends_coverage

            return F.filter(sorted_spans, should_keep)

        return let(
            prefix_scan(sorted_spans["end"], lambda a, b: greatest(a, b)), filter_spans
        )

    longest_first = _sort_spans(
        spans, lambda span: (span["start"], -span["end"], kind_rank(span))
    )
    return _sort_spans(
        let(longest_first, drop_nested), lambda span: (span["start"], kind_rank(span))
    )


def _sort_spans(spans: Column, key) -> Column:
    keyed_spans = transform(spans, lambda span: struct(*key(span), span.alias("span")))
    return sort_array(keyed_spans)["span"]


def _fields(span: Column, *names: str) -> Column:
    return struct(*[span[name].alias(name) for name in names])
