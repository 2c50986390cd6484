"""Queries that run each corpus operator with production settings on a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from stridebeat.llm import language, search, simhash
from stridebeat.llm.batches import text_bytes
from stridebeat.llm.corpus import read_table, get_tokenizer_path
from stridebeat.llm.pii import redaction
from stridebeat.llm.pii.candidates import RULES
from stridebeat.llm.quality import rules
from stridebeat.llm.repeats import dedup
from stridebeat.llm.settings import (
    SENTENCEPIECE_MODEL_FILE,
    get_line_model,
    get_packing_encoder,
    get_storage_encoder,
)
from stridebeat.llm.tokens import packing, pieces, shards
from stridebeat.llm.warc import archives
from stridebeat.scratch import new_scratch_path


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, boilerplate lines and `kept` flag."""
    docs = read_table(spark, data_dir, "documents")
    return rules.score_document_quality(docs, get_line_model(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the text left after removing duplicate spans.

    All occurrences are removed, including the first.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = dedup.with_duplicate_spans(docs, keep_first=False).select(
        "doc_id",
        length(text_bytes("text")).cast("long").alias("n_bytes"),
        size("repeats").cast("long").alias("n_spans"),
        dedup.bytes_outside_spans("text", "repeats").alias("kept"),
    )
    n_removed = (col("n_bytes") - length("kept")).alias("n_removed")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_bytes", n_removed, "n_spans", digest)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = language.train_language_model(docs.filter(~held_out))
    prediction = language.identify_language("text", model)
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select("doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return their positions and checksums."""
    chunks_df = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), get_packing_encoder()
    )
    return packing.pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token shards and return each document's location and checksum."""
    output_dir = new_scratch_path(spark)
    shards.write_token_shards(
        read_table(spark, data_dir, "documents"), output_dir, get_storage_encoder()
    )
    tokens_df = shards.read_token_shards(spark, output_dir)
    return tokens_df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", search.quantise("embedding", 64).alias("vector")
    )
    index = search.build_block_index(vectors_df)
    return search.search_top_k(index, vectors_df.filter(col("vec_id") % 20 == 0), k=20)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with cross-library parity and round-trip checks."""
    docs = read_table(spark, data_dir, "documents")
    encoded_df = pieces.encode_documents(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "ids", "parity", "round_trip")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = redaction.with_personal_data(docs, redaction.default_span_model(spark))
    rule_kinds = [rule.kind for rule in RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return pii_df.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ],
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans("personal_data").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files with revisit records, then read back each page's record."""
    files = archives.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark)
    )
    records_df = archives.read_archives(files)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
