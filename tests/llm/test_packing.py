import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridebeat.llm import queries
from stridebeat.llm.corpus import read_table, get_tokenizer_path
from stridebeat.llm.settings import WORD_TOKENIZER_FILE, get_packing_encoder
from stridebeat.llm.tokens import packing
from stridebeat.llm.tokens.encoding import DocumentEncoder
from stridebeat.llm.words import WordCache
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    unpack_token_ids,
    make_edge_case_documents,
)
from tests.support import assert_same_rows

TOKENIZER = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def reference_best_fit(lengths, capacity):
    """Pack chunks one at a time with best-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths.remove(max(candidates))
        sequence_lengths.append(max(candidates, default=0) + length)
    return sorted(sequence_lengths)


def contiguous_sequence_lengths(placements):
    """Assert `(sequence_id, offset, length)` rows are contiguous; return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(map(tuple, placements)):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = DocumentEncoder(get_tokenizer_path(name), end_id=7)
    edge_case_text = st.text("aJsΣİ1'., \n\t\x0b\x1c\x85 ̌́😀")

    @given(
        st.lists(
            edge_case_text | st.text() | st.just("a<|endoftext|> b"),
            min_size=1,
            max_size=4,
        )
    )
    @settings(deadline=None)
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        ids, counts = encoder(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


def test_batched_encoding_preserves_token_ids_per_word():
    # A dotted capital I normalizes to a letter plus a combining mark, which splits the word and
    # merges with adjacent punctuation.
    letters = [
        chr(code_point)
        for code_point in range(0x41, 0x3D0)
        if chr(code_point).isalpha()
    ]
    words = [
        f"ab{letter}{suffix}"
        for letter in letters
        for suffix in ("", ".", "c,", ").", "'s!")
    ]
    text = " ".join([*words, "...", "1."])
    ids, _ = get_packing_encoder()(pa.array([text]))
    assert ids.tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids + [1]


def test_word_cache_reuses_results_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int32())

    cache = WordCache(compute_lengths, max_bytes=100)
    for words in (["a", "bb"], ["ccc", "a"], ["d" * 200, "bb"], ["a"]):
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "d" * 200, "a"]


@given(st.lists(st.integers(1, 24), max_size=120))
@settings(deadline=None)
def test_histogram_plan_matches_reference_best_fit(lengths):
    placements = [
        (
            s.first_sequence + i // s.per_sequence,
            s.offset + i % s.per_sequence * s.length,
            s.length,
        )
        for s in packing.plan_slots(Counter(lengths), 24)
        for i in range(s.n_slots)
    ]
    assert contiguous_sequence_lengths(placements) == reference_best_fit(lengths, 24)


def test_plan_size_is_bounded_for_large_counts():
    plan = packing.plan_slots({length: 10**12 // length for length in range(1, 4097)})
    assert len(plan) < 50_000


def test_query_packs_every_chunk(spark, sample_data):
    docs = (
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_pieces(docs, 4096)
    ]
    packed_df = queries.packed_pieces(spark, sample_data)
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    sequence_lengths = contiguous_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert sequence_lengths == reference_best_fit(
        [chunk[3] for chunk in expected], 4096
    )


def test_packs_edge_case_rows_and_skewed_chunk_lengths(spark, no_broadcast):
    skewed_rows = [(doc_id, "the same length") for doc_id in range(100, 1100)]
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, skewed_rows), allowMissingColumns=True
    )
    packed_df = packing.pack_chunks(
        packing.chunk_documents(docs, get_packing_encoder(), 128), 128
    )
    expected = list(reference_pieces(EDGE_CASE_ROWS + skewed_rows, 128))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    sequence_lengths = contiguous_sequence_lengths(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    assert sequence_lengths == reference_best_fit([chunk[3] for chunk in expected], 128)

    sequences = packing.assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert b"".join(sequence.ids for sequence in sequences) == b"".join(
        chunk.ids for chunk in chunks
    )
    assert all(
        len(unpack_token_ids(sequence.ids)) == sum(sequence.lengths)
        for sequence in sequences
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    empty_df = packing.chunk_documents(make_documents(spark, []), get_packing_encoder())
    assert packing.pack_chunks(empty_df).count() == 0
    chunks_df = packing.chunk_documents(
        make_documents(spark, [(1, "a b c")]), get_packing_encoder()
    )
    with pytest.raises(ValueError, match="between 1 and 3"):
        packing.pack_chunks(chunks_df, 3)
