"""Corpus table helpers and the key that identifies a document across shuffles.

Operators read `doc_id` (an integer) and `text`. Other columns are ignored or passed through
regardless of name, except that a column added by an operator overwrites one of the same name.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from stridebeat import storage

DOCUMENT_KEY = ["doc", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table from `data_dir`."""
    return spark.read.parquet(
        storage.escape_glob(storage.join(data_dir, f"{name}.parquet"))
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in `data_dir`."""
    return storage.exists(spark, storage.join(data_dir, f"{name}.parquet"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the non-null `DOCUMENT_KEY` columns and the original row as the struct `row`.

    The key sorts like `doc_id`, nulls last, and distinguishes different texts that share an id.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("doc"),
        xxhash64("doc_id", "text").alias("variant"),
        struct("*").alias("row"),
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
