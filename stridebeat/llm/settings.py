"""The production models and vocabularies, shared by the queries and the corpus pipeline."""

from pyspark.sql import SparkSession

from stridebeat.llm.corpus import has_table, read_table, get_tokenizer_path
from stridebeat.llm.quality.crf import LineCrf
from stridebeat.llm.quality.rules import PRIOR_MODEL, train_line_model
from stridebeat.llm.tokens.encoding import DocumentEncoder

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def get_line_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the line model on the labelled documents in `data_dir`, or return the prior if none."""
    if not has_table(spark, data_dir, "labels"):
        return PRIOR_MODEL
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_line_model(docs, labels)


def get_packing_encoder() -> DocumentEncoder:
    """Return the encoder for training sequences, with end-of-document token id 1."""
    return DocumentEncoder(get_tokenizer_path(WORD_TOKENIZER_FILE), end_id=1)


def get_storage_encoder() -> DocumentEncoder:
    """Return the encoder for token files, with end-of-document token id 2."""
    return DocumentEncoder(get_tokenizer_path(WORD_TOKENIZER_FILE), end_id=2)
