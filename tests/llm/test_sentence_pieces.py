import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stridebeat.llm import queries
from stridebeat.llm.corpus import read_table, get_tokenizer_path
from stridebeat.llm.settings import SENTENCEPIECE_MODEL_FILE
from stridebeat.llm.tokens import piece_model
from stridebeat.llm.tokens.pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_documents,
    encode_pieces,
)
from stridebeat.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import assert_same_rows

MODEL_FILE = get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
BPE_MODEL = Path(MODEL_FILE).read_bytes()
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=BPE_MODEL)


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(*extra_pieces, trims_spaces=True, adds_prefix=True):
    """Build a serialised unigram model with byte fallback and synthetic pieces and scores."""
    pieces = [("<unk>", 0, piece_model.UNKNOWN), ("<s>", 0, piece_model.CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, piece_model.BYTE) for byte in range(256)]
    subwords = [
        "▁",
        "a",
        "b",
        "s",
        "▁a",
        "ab",
        "ba",
        "▁ab",
        "aab",
        "bas",
        *extra_pieces,
    ]
    pieces += [
        (subword, -((i + 2) ** 0.37), piece_model.NORMAL)
        for i, subword in enumerate(subwords)
    ]
    piece_fields = [
        field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for text, score, piece_type in pieces
    ]
    trainer_spec = field(2, b"\x18\x01\x98\x02\x01")
    return b"".join(
        [
            *piece_fields,
            trainer_spec,
            field(3, bytes([24, adds_prefix, 32, trims_spaces])),
        ]
    )


@pytest.mark.parametrize(
    "content",
    [
        BPE_MODEL,
        build_unigram_model(),
        build_unigram_model(trims_spaces=False),
        build_unigram_model("b▁a"),
        build_unigram_model(adds_prefix=False),
    ],
    ids=["bpe", "unigram", "spaces kept", "piece across words", "no prefix"],
)
def test_encode_and_decode_match_sentencepiece(content):
    codec = SentencePieceCodec(content)
    reference = SentencePieceProcessor(model_proto=content)
    sample_texts = pa.array(["ab a bas", "Abba sab, <s> é 数😀\n", " a  b ", ""])
    assert all(codec.encode(sample_texts).field("parity").to_pylist())

    @given(st.lists(st.text("abs  \n\tÁé<>😀▁") | st.text(), min_size=1, max_size=5))
    @settings(deadline=None)
    def assert_matches_reference(texts):
        ids = codec.encode(pa.array(texts)).field("ids")
        assert ids.to_pylist() == reference.encode(texts)
        assert codec.decode(ids).to_pylist() == [
            reference.decode(sequence) for sequence in ids.to_pylist()
        ]

    assert_matches_reference()


@pytest.mark.parametrize(
    "content", [BPE_MODEL, build_unigram_model()], ids=["bpe", "unigram"]
)
def test_decoding_partial_utf8_sequence_preserves_adjacent_characters(content):
    reference = SentencePieceProcessor(model_proto=content)
    ids = reference.encode("ab\n𓀀𓀁\n\t𓀂 ba")
    windows = [
        ids[start:end] for end in range(len(ids) + 1) for start in range(end + 1)
    ]
    with_bos_inserted = [
        [*ids[:i], reference.bos_id(), *ids[i:]] for i in range(len(ids))
    ]
    sequences = windows + with_bos_inserted
    assert SentencePieceCodec(content).decode(pa.array(sequences)).to_pylist() == [
        *map(reference.decode, sequences)
    ]


def test_sentence_pieces_query_matches_reference_and_round_trips(spark, sample_data):
    docs = read_table(spark, sample_data, "documents").collect()
    encoded = REFERENCE_PROCESSOR.encode([doc.text for doc in docs])
    expected = [
        (doc.doc_id, len(ids), ids, True, True) for doc, ids in zip(docs, encoded)
    ]
    assert_same_rows(queries.sentence_pieces(spark, sample_data), expected)


def test_handles_edge_case_rows(spark):
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    encoded_df = encode_documents(make_edge_case_documents(spark), MODEL_FILE)
    expected = [
        (doc_id, REFERENCE_PROCESSOR.encode(text), "▁" not in text)
        for doc_id, text in texts
    ]
    assert_same_rows(encoded_df.drop("parity"), expected)
    assert encode_documents(make_documents(spark, []), MODEL_FILE).count() == 0


def test_encodes_and_decodes_columns(spark):
    ids_col = encode_pieces("text", MODEL_FILE)["ids"]
    decoded_df = make_documents(spark, [(1, " Grüße,\n世界 ")]).select(
        decode_pieces(ids_col, MODEL_FILE)
    )
    assert decoded_df.first()[0] == " Grüße,\n世界 "
    edge_case_ids = [
        ([1, *REFERENCE_PROCESSOR.encode("a b"), None, -4, 10**6, 2],),
        ([],),
        (None,),
    ]
    decoded_df = create_literal_df(spark, edge_case_ids, "ids array<int>").select(
        decode_pieces("ids", MODEL_FILE)
    )
    assert_same_rows(decoded_df, [("a b",), ("",), (None,)])


def test_rejects_truncated_model_file():
    with pytest.raises(ValueError, match="not a whole"):
        piece_model.PieceModel.parse(BPE_MODEL[:-3])
