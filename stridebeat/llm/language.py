"""Word-based language identification with character n-gram backoff for unseen words.

A word in any language's vocabulary is scored by its log frequency in each. Any other word gets the
mean score of its known n-grams at the longest length that has a match (Jauhiainen, Lindén and
Jauhiainen, 2016). Words are lower-cased runs of letters and combining marks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from stridebeat.llm.arrays import (
    to_string_array,
    parent_indices,
    get_string_buffers,
    to_numpy,
)
from stridebeat.llm.batches import (
    SLICE_BYTES,
    Batches,
    clean_text,
    map_batches,
    map_texts,
    split_text_batches,
)
from stridebeat.llm.words import Words
from stridebeat.operators.joins import spread_join
from stridebeat.scratch import materialize, short_lived_shuffles, temporary_results

UNDETERMINED = "und"

_WHOLE_WORD_LENGTH = 0
_COUNTS_SCHEMA = "lang string, length int, feature string, n long"
# Smoothing: a feature unseen in a language gets `min_frequency` divided by this factor.
_UNSEEN_DISCOUNT = 10


@dataclass(frozen=True)
class LanguageModel:
    """Feature lookup tables keyed by n-gram length, where length 0 means whole words.

    Each table lists a `feature`, the indices of the `languages` that contain it and its `gains`
    in each: the log ratio of its frequency to that of an unseen feature.
    """

    languages: list[str]
    tables: dict[int, pa.Table]

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted `lang` and its confidence `score` for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            tokens = Words.of(texts)
            words = _split_on_non_letters(tokens.vocabulary)
            totals = tokens.sums(words.sums(self._score_words(words.vocabulary)))
            n_words = np.maximum(tokens.sums(words.counts), 1)
            # Words in a text are far from independent, so scale the evidence by sqrt(n_words).
            odds = np.exp(
                (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(n_words)[:, None]
            )
            has_letter = to_numpy(pc.match_substring_regex(texts, r"\pL"))
            predictions[has_letter] = np.array(self.languages, object)[
                totals.argmax(axis=1)
            ][has_letter]
            confidence = has_letter / odds.sum(axis=1)
        return pa.record_batch(
            {"lang": predictions, "score": confidence}
        ).to_struct_array()

    def _score_words(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for length in (_WHOLE_WORD_LENGTH, *range(max(self.tables), 0, -1)):
            features, word_indices = _extract_ngrams(words.take(unscored), length)
            table = self.tables[length]
            row_indices = pc.index_in(features, value_set=table["feature"])
            word_indices = word_indices[to_numpy(row_indices.is_valid())]
            matched = table.select(["languages", "gains"]).take(row_indices.drop_null())
            flat_indices = np.repeat(
                word_indices, to_numpy(pc.list_value_length(matched["gains"]))
            )
            flat_indices = flat_indices * len(self.languages) + to_numpy(
                pc.list_flatten(matched["languages"])
            )
            gains = to_numpy(pc.list_flatten(matched["gains"]))
            sums = np.bincount(flat_indices, gains, len(unscored) * len(self.languages))
            n_matched = np.bincount(word_indices, minlength=len(unscored))
            scores[unscored] = (
                sums.reshape(-1, len(self.languages)) / n_matched.clip(1)[:, None]
            )
            unscored = unscored[n_matched == 0]
        return scores


def train_language_model(
    docs: DataFrame,
    max_length: int = 4,
    min_frequency: float = 1e-6,
    max_entries: int = 10_000_000,
) -> LanguageModel:
    """Train a model from the word and n-gram counts of every `text` with a non-null `lang`.

    Rows are not deduplicated. A feature is kept if its relative frequency within its language and
    n-gram length is at least `min_frequency`, which bounds the model size per language regardless
    of corpus size. The model is broadcast, so exceeding `max_entries` raises ValueError.
    """
    spark = docs.sparkSession
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), clean_text("text").alias("text")
    )
    with temporary_results(spark), short_lived_shuffles(spark):
        word_counts = _sum_feature_counts(
            map_batches(labelled, _count_words, _COUNTS_SCHEMA)
        )
        ngram_counts = _sum_feature_counts(
            map_batches(word_counts, partial(_count_ngrams, max_length), _COUNTS_SCHEMA)
        )
        counts = word_counts.union(ngram_counts)
        totals = materialize(
            counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
        )
        frequency_ratio = col("n") / col("total") / min_frequency
        entries = (
            spread_join(counts, totals, ["lang", "length"], unique=True)
            .filter(frequency_ratio >= 1)
            .select(
                "lang",
                "length",
                "feature",
                log(frequency_ratio * _UNSEEN_DISCOUNT).alias("gain"),
            )
        )
        if entries.count() > max_entries:
            raise ValueError(
                f"the model has over {max_entries} entries; raise min_frequency"
            )
        return _build_model(entries.toArrow(), max_length)


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return materialize(
        counts.groupBy("lang", "length", "feature").agg(F.sum("n").alias("n"))
    )


def _build_model(entries: pa.Table, max_length: int) -> LanguageModel:
    languages = pc.unique(entries["lang"]).sort()
    entries = entries.append_column(
        "language", pc.index_in(entries["lang"], value_set=languages)
    )
    tables = {
        length: entries.filter(pc.field("length") == length)
        .group_by("feature", use_threads=False)
        .aggregate([("language", "list"), ("gain", "list")])
        .rename_columns({"language_list": "languages", "gain_list": "gains"})
        .combine_chunks()
        for length in range(max_length + 1)
    }
    return LanguageModel(languages.to_pylist(), tables)


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the whole text's most likely `lang` and a confidence `score` in [0, 1].

    Ties go to the first language in sort order. The result is `und` with score 0 if the text is
    null or has no letters, or if the model has no languages.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    # Scores use memory per word and language, so use smaller slices when there are many languages.
    max_bytes = SLICE_BYTES * 4 // max(4, len(model.languages))
    result_type = "struct<lang string, score double>"
    return map_texts(
        clean_text(text),
        lambda texts: broadcast_model.value.identify(texts),
        result_type,
        max_bytes,
    )


def _split_on_non_letters(tokens: pa.Array) -> Words:
    return Words.from_lists(
        pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    )


def _extract_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of the space-padded words and each n-gram's word index."""
    if length == _WHOLE_WORD_LENGTH or not len(words):
        return words, np.arange(len(words))
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    data, _ = get_string_buffers(padded)
    characters = to_string_array(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    )
    word_indices = parent_indices(to_numpy(pc.utf8_length(padded)))
    n_starts = max(0, len(characters) - length + 1)
    shifted = [characters[shift:][:n_starts] for shift in range(length)]
    is_within_word = word_indices[:n_starts] == word_indices[length - 1 :]
    ngrams = pc.binary_join_element_wise(*shifted, "")
    return ngrams.filter(is_within_word), word_indices[:n_starts][is_within_word]


def _count_words(batches: Batches) -> Iterator[dict]:
    for lang, batch in _split_by_language(split_text_batches(batches)):
        tokens = Words.of(batch["text"])
        words = _split_on_non_letters(tokens.vocabulary)
        counts = np.bincount(
            words.codes, np.repeat(np.bincount(tokens.codes), words.counts)
        )
        yield _build_count_batch(lang, _WHOLE_WORD_LENGTH, words.vocabulary, counts)


def _count_ngrams(max_length: int, batches: Batches) -> Iterator[dict]:
    for lang, batch in _split_by_language(split_text_batches(batches, "feature")):
        for length in range(1, max_length + 1):
            ngrams, word_indices = _extract_ngrams(batch["feature"], length)
            encoded = ngrams.dictionary_encode()
            counts = np.bincount(
                to_numpy(encoded.indices), to_numpy(batch["n"])[word_indices]
            )
            yield _build_count_batch(lang, length, encoded.dictionary, counts)


def _split_by_language(batches: Batches) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _build_count_batch(
    lang: pa.Scalar, length: int, features: pa.Array, counts: np.ndarray
) -> dict:
    return {
        "lang": pa.repeat(lang, len(features)),
        "length": np.full(len(features), length),
        "feature": features,
        "n": counts.astype(np.int64),
    }
