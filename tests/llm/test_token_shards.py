import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from stridebeat.llm import queries
from stridebeat.llm.corpus import read_table, get_tokenizer_path
from stridebeat.llm.settings import WORD_TOKENIZER_FILE, get_storage_encoder
from stridebeat.llm.tokens import range_coder, shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    unpack_token_ids,
    make_edge_case_documents,
)
from tests.support import assert_same_rows

TOKENIZER = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))


def reference_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]


def bits_per_symbol(symbols, alphabet_size):
    """Assert that the symbols round-trip and return the encoded size in bits per symbol."""
    encoded = range_coder.encode(np.asarray(symbols), alphabet_size)
    assert np.array_equal(
        range_coder.decode(encoded, len(symbols), alphabet_size), symbols
    )
    return 8 * len(encoded) / len(symbols)


@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=60),
    st.sampled_from([6, 300, 70_000]),
)
@settings(deadline=None, max_examples=40)
def test_short_blocks_round_trip(symbols, alphabet_size):
    bits_per_symbol(symbols, alphabet_size)


def test_independent_symbols_compress_close_to_entropy():
    probabilities = 1 / np.arange(1, 1001)
    probabilities /= probabilities.sum()
    symbols = np.random.default_rng(0).choice(1000, 300_001, p=probabilities)
    assert (
        bits_per_symbol(symbols, 1000)
        < 1.04 * -(probabilities * np.log2(probabilities)).sum()
    )


@pytest.mark.parametrize("order", [1, 2])
def test_symbols_predictable_from_context_compress_well(order):
    symbols = [1, 2]
    for _ in range(200_000):
        symbols.append((3 * symbols[-1] + 11 * symbols[-2] * (order - 1) + 1) % 101)
    assert len(set(symbols)) > 90
    assert bits_per_symbol(symbols, 101) < 1.2


def test_constant_sequence_compresses_and_round_trips():
    assert bits_per_symbol([0] * 50_000, 1) < 0.2
    assert bits_per_symbol([255] * 50_000, 256) < 0.2


def test_detects_corrupt_block():
    ids = np.array([5, 70_000, 5, 2], "<u4")
    block = shards.pack_block(pa.array([9, None]), np.array([3, 1]), ids)
    doc_ids, n_tokens, decoded = shards.unpack_block(block)
    assert (
        doc_ids.to_pylist() == [9, None]
        and list(n_tokens) == [3, 1]
        and all(decoded == ids)
    )
    # Simulate corruption with bit flips and truncation.
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*flipped_blocks, block[:-1], block[:5], b""]:
        with pytest.raises(shards.CorruptBlockError):
            shards.unpack_block(corrupt_block)


def test_stored_tokens_query_reads_all_token_ids_in_order(spark, sample_data):
    docs = read_table(spark, sample_data, "documents").orderBy("doc_id").collect()
    ids = [np.array(reference_token_ids(doc.text), "<u4") for doc in docs]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        [doc.doc_id for doc in docs], offsets, map(len, ids), map(zlib.crc32, ids)
    )
    assert_same_rows(queries.stored_tokens(spark, sample_data), expected)


def test_edge_case_rows_round_trip_with_task_retries(spark, tmp_path):
    output_dir = str(tmp_path / "the 100% [shards]")
    encoder = get_storage_encoder()

    def flaky_encoder(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")
        return encoder(texts)

    shards.write_token_shards(
        make_edge_case_documents(spark), output_dir, flaky_encoder
    )
    stored_rows = shards.read_token_shards(spark, output_dir).orderBy("start").collect()
    expected = [(doc_id, reference_token_ids(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows], expected
    )
    assert [row.doc_id for row in stored_rows] == [
        -8,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        2**40,
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


def test_empty_input_creates_empty_output_and_rejects_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    shards.write_token_shards(
        make_documents(spark, []), output_dir, get_storage_encoder()
    )
    assert shards.read_token_shards(spark, output_dir).count() == 0
    with pytest.raises(FileExistsError):
        shards.write_token_shards(
            make_documents(spark, []), output_dir, get_storage_encoder()
        )
