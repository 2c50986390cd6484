"""SentencePiece encoding and decoding of columns, using the `tokenizers` library.

Both run in a single pass without a shuffle. Where the model allows it, a worker encodes each
distinct word once. Every encoding is checked for parity against the `sentencepiece` library.
"""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from stridebeat.llm.arrays import (
    to_list_array,
    to_string_array,
    counts_to_offsets,
    slice_by_size,
    get_string_buffers,
    to_numpy,
)
from stridebeat.llm.batches import clean_text, map_texts, add_package_to_workers
from stridebeat.llm.tokens.encoding import ID_LISTS, encode_batch, get_task_threads
from stridebeat.llm.tokens.piece_model import CONTROL, SPACE_MARKER, PieceModel
from stridebeat.llm.words import WordCache, Words

_ID_BATCH_SIZE = 2**18
_SPACE = ord(" ")
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}".encode()


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        self._by_word = model.encodes_by_word()
        self._is_printed = np.array(
            [piece.kind != CONTROL for piece in model.pieces] + [False]
        )
        byte_ids = model.byte_ids()
        self._byte_of = np.zeros(len(self._is_printed), np.uint8)
        self._byte_of[list(byte_ids.values())] = list(byte_ids)
        self._replacement_ids = (
            [byte_ids[byte] for byte in _REPLACEMENT_CHAR] if byte_ids else []
        )
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(
            model_proto=content, num_threads=get_task_threads()
        )
        self._encode_words = WordCache(self._encode_verified)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text as a struct of token `ids` and a `parity` flag."""
        if not self._by_word:
            return self._encode_verified(texts)
        words = Words.from_lists(_split_after_words(texts))
        ids, word_parity = self._encode_words(words.vocabulary).flatten()
        text_parity = words.sums(~to_numpy(word_parity)) == 0
        return pa.StructArray.from_arrays(
            [words.joined(ids), text_parity], ["ids", "parity"]
        )

    def _encode_verified(self, strings: pa.Array) -> pa.StructArray:
        texts = to_numpy(strings).tolist()
        ids = encode_batch(self._tokenizer, texts)
        parity = np.ones(len(texts), bool)
        for row, expected in enumerate(self._original.encode(texts) if texts else []):
            if ids[row] != expected:
                ids[row], parity[row] = expected, False
        return pa.StructArray.from_arrays(
            [pa.array(ids, ID_LISTS), parity], ["ids", "parity"]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        texts = []
        counts = to_numpy(id_lists.value_lengths().fill_null(0))
        for batch_slice in slice_by_size(counts, _ID_BATCH_SIZE):
            ids = to_numpy(id_lists[batch_slice].flatten().fill_null(-1))
            rows = self._printable(ids, counts_to_offsets(counts[batch_slice])[1:-1])
            texts += self._tokenizer.decode_batch([row.tolist() for row in rows], False)
        return pa.array(texts, pa.string(), mask=to_numpy(id_lists.is_null()))

    def _printable(
        self, ids: np.ndarray, row_boundaries: np.ndarray
    ) -> list[np.ndarray]:
        """Split ids into rows, drop control and invalid ids, and replace invalid UTF-8 with U+FFFD.

        Otherwise one invalid byte would make `tokenizers` fail to decode its entire run of byte
        pieces. This happens when ids are truncated in the middle of a character.
        """
        # The last entry of both lookup tables is a sentinel for out-of-range ids.
        ids = ids.clip(-1, len(self._is_printed) - 1)
        is_invalid_byte = _find_invalid_utf8_bytes(self._byte_of[ids], row_boundaries)
        repeats = np.where(
            is_invalid_byte, len(_REPLACEMENT_CHAR), self._is_printed[ids]
        )
        clean_ids = np.repeat(ids, repeats)
        clean_ids[np.repeat(is_invalid_byte, repeats)] = np.tile(
            self._replacement_ids, is_invalid_byte.sum()
        )
        return np.split(clean_ids, counts_to_offsets(repeats)[row_boundaries])


def _find_invalid_utf8_bytes(
    data: np.ndarray, row_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that are invalid UTF-8. Characters cannot span row boundaries."""
    delimited = np.insert(data, row_boundaries, _SPACE)
    reencoded = (
        delimited.tobytes().decode(errors="surrogateescape").encode(errors="replace")
    )
    return np.delete(
        np.frombuffer(reencoded, np.uint8) != delimited,
        row_boundaries + np.arange(len(row_boundaries)),
    )


def _split_after_words(texts: pa.Array) -> pa.ListArray:
    """Split on, and drop, each space that follows a word and does not end the text."""
    data, offsets = get_string_buffers(texts)
    split_indices = np.flatnonzero(data == _SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    # A literal space marker in the text counts as a space, so never split after its last byte.
    follows_word = ~is_boundary[split_indices] & ~np.isin(
        data[split_indices - 1], [_SPACE, SPACE_MARKER.encode()[-1]]
    )
    split_indices = split_indices[follows_word & ~is_boundary[split_indices + 1]]
    n_splits_before = np.searchsorted(split_indices, offsets)
    word_offsets = np.insert(
        split_indices - np.arange(len(split_indices)),
        n_splits_before,
        offsets - n_splits_before,
    )
    words = to_string_array(np.delete(data, split_indices), word_offsets)
    return to_list_array(words, n_splits_before + np.arange(len(offsets)))


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(content)


def encode_pieces(text: Column | str, model_file: str) -> Column:
    """Encode the full text as a struct of `ids` and `parity`, true if both libraries agree.

    On a mismatch, the ids from `sentencepiece` are used. Null or empty text yields no ids, and
    control piece names in the input are treated as ordinary text.
    """
    content = Path(model_file).read_bytes()
    result_type = "struct<ids array<int>, parity boolean>"
    return map_texts(
        clean_text(text), lambda texts: _get_codec(content).encode(texts), result_type
    )


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids to text. A null array returns null.

    Control, null and invalid ids are skipped, and each invalid UTF-8 byte decodes to U+FFFD.
    """
    add_package_to_workers(SparkSession.active())
    content = Path(model_file).read_bytes()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_codec(content).decode, batches)

    return decode(ids)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Return `doc_id`, `ids`, `parity` and `round_trip` per row, including null and duplicate ids.

    `round_trip` is true if decoding the ids reproduces the text, treating null as empty. It is
    false where normalisation is lossy, such as when the text contains a literal space marker.
    """
    content = Path(model_file).read_bytes()

    def encode_and_check_round_trip(texts: pa.Array) -> pa.Array:
        ids, parity = _get_codec(content).encode(texts).flatten()
        round_trip = pc.equal(_get_codec(content).decode(ids), texts)
        fields = {"ids": ids, "parity": parity, "round_trip": round_trip}
        return pa.record_batch(fields).to_struct_array()

    result_type = "struct<ids array<int>, parity boolean, round_trip boolean>"
    encoded = map_texts(clean_text("text"), encode_and_check_round_trip, result_type)
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")
