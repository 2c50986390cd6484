"""Filter out documents that are too short, repetitive or mostly boilerplate.

A conditional random field labels each line as content or boilerplate, so neighbouring lines help
resolve ambiguous ones. Scoring takes a single pass over the documents, with no shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from stridebeat.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    parent_indices,
    row_sums,
)
from stridebeat.llm.batches import (
    Batches,
    clean_text,
    map_batches,
    map_texts,
    split_text_batches,
)
from stridebeat.llm.quality.crf import LineCrf
from stridebeat.llm.quality.lines import LineFeatures, extract_line_features
from stridebeat.operators.frames import drop_nulls

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

# Prior weight of each line feature before training. Positive weights favour content.
_PRIOR_WEIGHTS = {
    "bias": 0.5,
    "size": 3.0,
    "non_letters": -4.0,
    "capitals": -5.0,
    "digits": -3.0,
    "symbols": -12.0,
    "letterless_words": -5.0,
    "short_words": 1.0,
    "stutter": -5.0,
    "repeated_words": -1.5,
    "repeated_line": -2.0,
    "ends_sentence": 1.5,
}
PRIOR_MODEL = LineCrf(
    np.array([*_PRIOR_WEIGHTS.values()]), np.array([[0.0, -1.0], [-1.0, 0.0]])
)

_CHAIN_LINES = 32
_SLICE_BYTES = 2 * 2**20
_QUALITY_METRICS_SCHEMA = """struct<
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>>"""


def train_line_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 20_000,
) -> LineCrf:
    """Train the line model on the documents labelled in `labels_df` (`doc_id`, `quality` 0 or 1).

    Lines inherit their document's label. Documents are concatenated in hash order so the model
    also learns transitions between high- and low-quality passages. The sample is capped by
    `max_documents` and `max_lines`. Null labels are ignored and conflicts resolve to the lower
    label. Returns `PRIOR_MODEL` unless the sample contains lines of both classes.
    """
    sample_df = (
        drop_nulls(labels_df, ["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    examples_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .select(xxhash64("doc_id", "text").alias("order"), "label", clean_text("text"))
        .toDF("order", "label", "text")
    )
    schema = "order long, line long, label int, features array<double>"
    lines = map_batches(examples_df, _extract_labelled_lines, schema)
    lines = lines.orderBy("order", "line").limit(max_lines).collect()
    sequence_length = max(1, min(_CHAIN_LINES, len(lines)))
    lines = lines[: len(lines) // sequence_length * sequence_length]
    if len({line.label for line in lines}) < 2:
        return PRIOR_MODEL
    label_sequences = np.array([line.label for line in lines]).reshape(
        -1, sequence_length
    )
    features = np.array([line.features for line in lines]).reshape(
        *label_sequences.shape, -1
    )
    return PRIOR_MODEL.refit(features, label_sequences)


def _extract_labelled_lines(batches: Batches) -> Iterator[dict]:
    for batch in split_text_batches(batches, limit=_SLICE_BYTES):
        lines = extract_line_features(batch["text"])
        line_to_text = parent_indices(np.diff(lines.offsets))
        yield {
            "order": batch["order"].take(line_to_text),
            "line": lines.numbers,
            "label": batch["label"].take(line_to_text),
            "features": list(_build_feature_matrix(lines)),
        }


def _build_feature_matrix(lines: LineFeatures) -> np.ndarray:
    return np.column_stack([lines.features[name] for name in _PRIOR_WEIGHTS])


def score_text_quality(
    text: Column | str,
    model: LineCrf = PRIOR_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> Column:
    """Return a struct of quality metrics and flags for a text, split into words on ASCII whitespace.

    - `n_words`, `word_chars`: number of words, and of code points in those words.
    - `n_symbols`: number of characters from `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words in a trigram that occurs more than once in the text.
    - `base_failed`: the text has fewer than 50 words, or more than half of them are repeated.
    - `boilerplate_lines`: zero-based numbers of the lines classified as boilerplate.
    - `content_share`: fraction of `word_chars` in the remaining lines.
    - `kept`: the base rules pass and the content share is at least `min_content_share`.

    Null, empty and blank texts have zero counts and are not kept.
    """
    compute_metrics = partial(_compute_quality_metrics, model, min_content_share)
    return map_texts(
        clean_text(text), compute_metrics, _QUALITY_METRICS_SCHEMA, _SLICE_BYTES
    )


def _compute_quality_metrics(
    model: LineCrf, min_content_share: float, texts: pa.Array
) -> pa.Array:
    lines = extract_line_features(texts)
    is_content = model.decode(_build_feature_matrix(lines), lines.offsets)
    metrics = {
        name: row_sums(count, lines.offsets) for name, count in lines.counts.items()
    }
    content_chars = row_sums(lines.counts["word_chars"] * is_content, lines.offsets)
    content_share = content_chars / np.maximum(metrics["word_chars"], 1)
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
    boilerplate = to_list_array(
        lines.numbers[~is_content], counts_to_offsets(~is_content)[lines.offsets]
    )
    metrics |= {
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": boilerplate,
    }
    return pa.record_batch(metrics).to_struct_array()


def score_document_quality(
    docs: DataFrame,
    model: LineCrf = PRIOR_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Return `doc_id` and the `score_text_quality` fields per row, keeping null and duplicate ids."""
    metrics = score_text_quality("text", model, min_content_share)
    return docs.select("doc_id", metrics.alias("verdict")).select("doc_id", "verdict.*")


def filter_low_quality_docs(
    docs: DataFrame,
    model: LineCrf = PRIOR_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Return the rows that pass `score_text_quality`, unchanged. Rows are scored independently."""
    return docs.filter(score_text_quality("text", model, min_content_share)["kept"])
