"""Dictionary-encode the words in a batch of texts so each distinct word is processed once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stridebeat.llm.arrays import to_list_array, counts_to_offsets, row_sums, to_numpy

_WORDS_PER_CALL = 4096


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `n` is `vocabulary[codes[offsets[n]:offsets[n + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of words, dropping empty strings."""
        strings = lists.flatten()
        is_word = to_numpy(pc.binary_length(strings)) > 0
        encoded = strings.filter(is_word).dictionary_encode()
        offsets = counts_to_offsets(is_word)[
            counts_to_offsets(to_numpy(lists.value_lengths()))
        ]
        return cls(
            encoded.dictionary.cast(pa.string()), to_numpy(encoded.indices), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given one value per vocabulary entry."""
        return row_sums(word_values[self.codes], self.offsets)

    def joined(self, word_values: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists for each text's words, given one list per vocabulary entry."""
        lists = word_values.take(self.codes)
        return to_list_array(lists.values, to_numpy(lists.offsets)[self.offsets])


class WordCache:
    """Memoize an expensive per-word function across batch slices, using about `max_bytes`."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        """Return the values for an array of distinct words, computing only the cache misses."""
        vocab_idx = pc.index_in(self._words, value_set=vocabulary)
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[to_numpy(vocab_idx.drop_null())] = np.flatnonzero(
            to_numpy(vocab_idx.is_valid())
        )
        new_words = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        new_values = [
            self._compute(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, *new_values])
        values = self._values.take(cache_idx)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = vocabulary, values
        return values
