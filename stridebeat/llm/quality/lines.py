"""Extract per-line counts and features from a batch of texts, skipping lines with no words."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stridebeat.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    row_sums,
    is_run_start,
    to_numpy,
)
from stridebeat.llm.words import Words

SYMBOLS = "#*$%&|<>"
_SENTENCE_ENDS = ".?!:\"'”’»)。？！"
_CHARACTER_CLASSES = {
    "letters": str.isalpha,
    "capitals": str.isupper,
    "digits": str.isdigit,
    "symbols": SYMBOLS.__contains__,
    "sentence_ends": _SENTENCE_ENDS.__contains__,
}
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class LineFeatures:
    """Per-line counts and features. Text `n` occupies the slice `offsets[n]:offsets[n + 1]`."""

    offsets: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: dict[str, np.ndarray]


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute the features of each line.

    `numbers` holds zero-based line numbers in the original text, counting skipped lines.
    """
    lines = pc.split_pattern(texts, "\n")
    lines_per_text = to_numpy(lines.value_lengths())
    line_to_text = parent_indices(lines_per_text)
    line_offsets = counts_to_offsets(lines_per_text)
    words = Words.of(lines.flatten())
    nonblank_indices = np.flatnonzero(words.counts)
    words = Words(
        words.vocabulary, words.codes, counts_to_offsets(words.counts[nonblank_indices])
    )
    line_to_text = line_to_text[nonblank_indices]
    word_to_text = np.repeat(line_to_text, words.counts)

    line_codes = to_numpy(
        lines.flatten().take(nonblank_indices).dictionary_encode().indices
    )
    lengths, class_counts, ends_sentence = _compute_word_features(words.vocabulary)
    n_words = words.counts
    n_chars = words.sums(lengths)
    counts = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": words.sums(class_counts["symbols"]),
        "n_dup_lines": pd.Index(line_to_text << 32 | line_codes).duplicated(),
        "n_repeat_words": row_sums(
            _in_repeated_window(words.codes, word_to_text), words.offsets
        ),
    }
    n_letters = words.sums(class_counts["letters"])
    features = {
        "bias": np.ones(len(nonblank_indices)),
        "size": np.log1p(np.minimum(n_words, 200)) / 5,
        "non_letters": 1 - n_letters / n_chars,
        "capitals": words.sums(class_counts["capitals"]) / (n_letters + 5),
        "digits": words.sums(class_counts["digits"]) / n_chars,
        "symbols": counts["n_symbols"] / n_chars,
        "letterless_words": words.sums(class_counts["letters"] == 0) / n_words,
        "short_words": words.sums((lengths <= 3) & (class_counts["letters"] > 0))
        / n_words,
        "stutter": row_sums(~is_run_start(words.codes, word_to_text), words.offsets)
        / n_words,
        "repeated_words": counts["n_repeat_words"] / n_words,
        "repeated_line": counts["n_dup_lines"],
        "ends_sentence": ends_sentence[words.codes[words.offsets[1:] - 1]],
    }
    line_numbers = nonblank_indices - line_offsets[line_to_text]
    return LineFeatures(
        np.searchsorted(nonblank_indices, line_offsets), line_numbers, counts, features
    )


def _compute_word_features(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """Return each word's length, character class counts and end-of-sentence flag."""
    lengths = to_numpy(pc.utf8_length(vocabulary))
    offsets = counts_to_offsets(lengths)
    code_points = np.frombuffer(
        "".join(to_numpy(vocabulary)).encode("utf-32-le"), np.uint32
    )
    char_codes, alphabet = pd.factorize(code_points)
    class_masks = {
        name: np.array([predicate(chr(code_point)) for code_point in alphabet], bool)[
            char_codes
        ]
        for name, predicate in _CHARACTER_CLASSES.items()
    }
    ends_sentence = class_masks.pop("sentence_ends")[offsets[1:] - 1]
    return (
        lengths,
        {name: row_sums(mask, offsets) for name, mask in class_masks.items()},
        ends_sentence,
    )


def _in_repeated_window(codes: np.ndarray, word_to_text: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(
        word_to_text[_WINDOW_WORDS - 1 :] == word_to_text[: 1 - _WINDOW_WORDS]
    )
    ngram_ids = word_to_text[starts]
    for step in range(_WINDOW_WORDS):
        # An n-gram can only repeat if its prefix does, so prune candidates after each word.
        ngram_ids, _ = pd.factorize(ngram_ids << 32 | codes[starts + step])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return is_covered
