"""Batch text encoding with a `tokenizers` vocabulary inside a Spark task."""

import os
import re
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stridebeat.llm.arrays import (
    to_list_array,
    to_string_array,
    counts_to_offsets,
    row_sums,
    get_string_buffers,
    to_numpy,
)
from stridebeat.llm.words import WordCache, Words

ID_LISTS = pa.list_(pa.int32())

_WHITE_SPACE_PROBE = " One two\tthree,\nfour's\r\n5 6\x0bseven\x0c.  . eight "
_PUNCTUATION = ".,;:!?"
_PUNCTUATION_PROBE = "One, two. café?! s; Ä:"
_LATIN_1_LEAD = "é".encode()[0]
_WORDS_PER_ROW = 64


class DocumentEncoder:
    """Encodes texts as token ids without special tokens, and appends `end_id` to each.

    The tokenizer file is read on the driver and serialised with the tasks.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_bytes()
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids as little-endian uint32, and the token count per text."""
        id_lists = _get_text_encoder(self._definition)(texts)
        counts = to_numpy(id_lists.value_lengths()).astype(np.int64)
        ids = np.insert(
            to_numpy(id_lists.flatten()), counts_to_offsets(counts)[1:], self._end_id
        )
        return ids.astype("<u4"), counts + 1


def pack_ids_as_binary(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split `ids` into consecutive slices of sizes `counts`, each packed as one binary value."""
    offsets = (counts_to_offsets(counts) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode each text as token ids, using `get_task_threads()` threads."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(get_task_threads()))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def get_task_threads() -> int:
    """Return `spark.task.cpus`, but at least two. Libraries would otherwise use every core."""
    task_context = TaskContext.get()
    return max(2, task_context.cpus() if task_context else 0)


class _TextEncoder:
    """A per-worker encoder that skips redundant tokenization where this cannot change the ids.

    If the tokenizer drops whitespace, each distinct word is encoded once. If it also marks word
    ends, words are batched into one text, as per-call overhead exceeds the cost of a word.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._can_cut(string.whitespace, _WHITE_SPACE_PROBE, r"\s+")
        self._parts_punctuation = self._can_cut(_PUNCTUATION, _PUNCTUATION_PROBE, r"\b")
        self._ends_word = _build_word_end_mask(self._tokenizer)
        self._encode_words = WordCache(
            self._in_rows if self._ends_word.any() else self._each
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._each(texts)
        words = Words.of(texts)
        if not self._parts_punctuation:
            return words.joined(self._encode_words(words.vocabulary))
        parts = _split_trailing_punctuation(words.vocabulary)
        return words.joined(parts.joined(self._encode_words(parts.vocabulary)))

    def _can_cut(self, delimiters: str, probe: str, split_pattern: str) -> bool:
        """Check that no added token contains a delimiter and splitting `probe` keeps its ids."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(set(token.content) & set(delimiters) for token in added_tokens):
            return False
        unsplit_ids, split_ids = (
            self._each(pa.array(texts))
            for texts in ([probe], re.split(split_pattern, probe))
        )
        return unsplit_ids.flatten() == split_ids.flatten()

    def _each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            encode_batch(self._tokenizer, to_numpy(texts).tolist()), ID_LISTS
        )

    def _in_rows(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words in space-joined rows, then split the ids after word-end tokens.

        Each such word yields at least one word-end token. A row with more of them than words is
        ambiguous, so its words are encoded individually, as are non-alphabetic words.
        """
        alpha_indices = np.flatnonzero(to_numpy(pc.utf8_is_alpha(words)))
        row_offsets = np.append(
            np.arange(0, len(alpha_indices), _WORDS_PER_ROW), len(alpha_indices)
        )
        rows = self._each(
            pc.binary_join(to_list_array(words.take(alpha_indices), row_offsets), " ")
        )
        n_word_ends = row_sums(
            self._ends_word[to_numpy(rows.values)], to_numpy(rows.offsets)
        )
        is_unambiguous = n_word_ends == np.diff(row_offsets)
        ids = rows.filter(is_unambiguous).flatten()
        ids_per_word = to_list_array(
            ids, np.append(0, 1 + np.flatnonzero(self._ends_word[to_numpy(ids)]))
        )
        batched_indices = alpha_indices[np.repeat(is_unambiguous, np.diff(row_offsets))]
        fallback_indices = np.setdiff1d(
            np.arange(len(words)), batched_indices, assume_unique=True
        )
        id_lists = pa.concat_arrays(
            [ids_per_word, self._each(words.take(fallback_indices))]
        )
        return id_lists.take(
            np.argsort(np.append(batched_indices, fallback_indices), kind="stable")
        )


def _split_trailing_punctuation(words: pa.Array) -> Words:
    """Split trailing punctuation from each alphabetic stem that ends in a Latin-1 letter."""
    data, offsets = get_string_buffers(words)
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    stem_ends = offsets[:-1] + to_numpy(pc.binary_length(stems))
    is_latin = (data[stem_ends - 1] < 0x80) | (
        data.take(stem_ends - 2, mode="clip") == _LATIN_1_LEAD
    )
    split_offsets = np.repeat(offsets, 2)[1:]
    split_offsets[1::2] = np.where(
        to_numpy(pc.utf8_is_alpha(stems)) & is_latin, stem_ends, offsets[1:]
    )
    return Words.from_lists(
        to_list_array(
            to_string_array(data, split_offsets), np.arange(0, len(split_offsets), 2)
        )
    )


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Build a mask of the ids that end a word; all false unless every byte has a word-end token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet()):
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return ends_word


_get_text_encoder = lru_cache(maxsize=1)(_TextEncoder)
