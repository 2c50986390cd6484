"""Convert raw documents into packed training sequences in five materialized stages.

    spark-submit --py-files stridebeat.zip corpus_pipeline.py DATA OUTPUT [--stages FOLDER]

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data folder. All stages but the last
preserve their input columns, including extra ones, and keep `n_chars` in sync with `text`.
Only `doc_id` and `text` are read, so any other column may be null. Empty input gives empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from stridebeat import storage
from stridebeat.llm import settings, simhash
from stridebeat.llm.corpus import read_table
from stridebeat.llm.pii import redaction
from stridebeat.llm.quality import rules
from stridebeat.llm.repeats import dedup
from stridebeat.llm.tokens import packing
from stridebeat.scratch import materialize, short_lived_shuffles, temporary_results
from stridebeat.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and mostly boilerplate texts, treating duplicates identically."""
    return rules.filter_low_quality_docs(docs, settings.get_line_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per SimHash cluster; null and empty texts share a cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 200-byte spans, keeping the first occurrence. Rows are kept even if empty."""
    return dedup.remove_duplicate_spans(docs, min_length=200)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, preserving all rows and null values."""
    return redaction.redact(docs, redaction.default_span_model(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with token ids and sequence positions; null text yields only EOS."""
    chunks = packing.chunk_documents(docs, settings.get_packing_encoder())
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each stage's output."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_results(spark) as keep_result, short_lived_shuffles(spark):
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep_result(last_stage(spark, docs, sf_dir))


def run_resumable(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output to `folder` and skip completed stages.

    Output is written to a temporary path and renamed on success, so a failed job resumes after
    its last completed stage. Use a separate folder for each input dataset.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = storage.join(folder, name)
        if not storage.exists(spark, checkpoint_path):
            temp_path = storage.join(folder, f"draft-{name}-{uuid.uuid4().hex}")
            with temporary_results(spark), short_lived_shuffles(spark):
                stage(spark, docs, sf_dir).write.parquet(temp_path)
            storage.move(spark, temp_path, checkpoint_path)
        docs = spark.read.parquet(storage.escape_glob(checkpoint_path))
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--stages", help="a folder that keeps each stage, for a rerun to resume"
    )
    args = parser.parse_args()
    spark = get_session("corpus-pipeline")
    with temporary_results(spark):
        if args.stages:
            chunks = run_resumable(spark, args.data, args.stages)
        else:
            chunks = run(spark, args.data)
        packing.assemble_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
