"""CLI with one command per corpus operator. Each reads `--input` and writes a new `--output` folder."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridebeat import storage
from stridebeat.cli.options import CommandRegistry, optional, required
from stridebeat.llm import language, search, simhash
from stridebeat.llm.pii import redaction
from stridebeat.llm.quality import rules
from stridebeat.llm.repeats import dedup
from stridebeat.llm.tokens import packing, pieces, shards
from stridebeat.llm.tokens.encoding import DocumentEncoder
from stridebeat.llm.warc import archives
from stridebeat.scratch import temporary_results
from stridebeat.session import get_session

command = CommandRegistry()

_OUTPUT_OPTION = required("--output", "a new folder for the result")
_DOCUMENT_OPTIONS = (
    required("--input", "Parquet files with doc_id and text"),
    _OUTPUT_OPTION,
)
_VECTOR_OPTIONS = (
    required("--input", "Parquet files with vec_id and embedding"),
    _OUTPUT_OPTION,
    optional("--scale", "a component x becomes floor(scale * x)", type=int, default=64),
)
_ENCODER_OPTIONS = (
    required("--tokenizer", "a vocabulary file of the tokenizers library"),
    required("--end-id", "the id that ends each document", type=int),
)
_SENTENCEPIECE_MODEL_OPTION = required("--model", "a SentencePiece model file")


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(storage.escape_glob(storage.require_folder(spark, path)))


def _read_vectors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    vector = search.quantise("embedding", args.scale)
    return _read_parquet(spark, args.input).select("vec_id", vector.alias("vector"))


@command(
    "filter-quality",
    *_DOCUMENT_OPTIONS,
    optional(
        "--labels", "Parquet files with doc_id and quality, to fit the line model to"
    ),
    optional(
        "--min-content-share",
        "from 0 to 1",
        type=float,
        default=rules.MIN_CONTENT_SHARE,
    ),
)
def _filter_quality(spark, args):
    """Keep the documents that are long enough, not repetitive and mostly content."""
    docs = _read_parquet(spark, args.input)
    model = rules.PRIOR_MODEL
    if args.labels:
        model = rules.train_line_model(docs, _read_parquet(spark, args.labels))
    return rules.filter_low_quality_docs(docs, model, args.min_content_share)


@command(
    "drop-near-duplicates",
    *_DOCUMENT_OPTIONS,
    optional(
        "--shingle-words", "words in a shingle", type=int, default=simhash.SHINGLE_WORDS
    ),
    optional(
        "--max-distance", "bits that may differ", type=int, default=simhash.MAX_DISTANCE
    ),
)
def _drop_near_duplicates(spark, args):
    """Deduplicate documents by SimHash, keeping the smallest id in each near-duplicate cluster."""
    docs = _read_parquet(spark, args.input)
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


@command(
    "drop-repeats",
    *_DOCUMENT_OPTIONS,
    optional(
        "--min-length",
        "bytes in the shortest passage",
        type=int,
        default=dedup.MIN_LENGTH,
    ),
    optional("--all-copies", "cut out the first copy too", action="store_true"),
)
def _drop_repeats(spark, args):
    """Remove duplicate text spans, keeping the first occurrence by default."""
    return dedup.remove_duplicate_spans(
        _read_parquet(spark, args.input), args.min_length, not args.all_copies
    )


@command(
    "identify-language",
    *_DOCUMENT_OPTIONS,
    required("--examples", "Parquet with text and lang"),
)
def _identify_language(spark, args):
    """Train on the examples and add a `language` column with the predicted language and score."""
    model = language.train_language_model(_read_parquet(spark, args.examples))
    prediction = language.identify_language("text", model)
    return _read_parquet(spark, args.input).withColumn("language", prediction)


@command(
    "redact",
    *_DOCUMENT_OPTIONS,
    optional("--examples", "Parquet with text and its true spans"),
)
def _redact(spark, args):
    """Replace PII with placeholders such as [EMAIL]."""
    if args.examples:
        model = redaction.train_span_model(_read_parquet(spark, args.examples))
    else:
        model = redaction.default_span_model(spark)
    return redaction.redact(_read_parquet(spark, args.input), model)


@command(
    "pack",
    *_DOCUMENT_OPTIONS,
    *_ENCODER_OPTIONS,
    optional(
        "--capacity", "ids in a sequence", type=int, default=packing.SEQUENCE_CAPACITY
    ),
)
def _pack(spark, args):
    """Pack the documents into training sequences, one sequence per row."""
    encoder = DocumentEncoder(args.tokenizer, args.end_id)
    chunks = packing.chunk_documents(
        _read_parquet(spark, args.input), encoder, args.capacity
    )
    return packing.assemble_sequences(packing.pack_chunks(chunks, args.capacity))


@command("write-tokens", *_DOCUMENT_OPTIONS, *_ENCODER_OPTIONS)
def _write_tokens(spark, args):
    """Tokenize the documents and write the token ids as range-coded shards."""
    encoder = DocumentEncoder(args.tokenizer, args.end_id)
    shards.write_token_shards(_read_parquet(spark, args.input), args.output, encoder)


@command("read-tokens", required("--input", "a folder of token files"), _OUTPUT_OPTION)
def _read_tokens(spark, args):
    """Verify and decode token shards, one document per row."""
    return shards.read_token_shards(spark, args.input)


@command("encode-pieces", *_DOCUMENT_OPTIONS, _SENTENCEPIECE_MODEL_OPTION)
def _encode_pieces(spark, args):
    """Encode each document as SentencePiece ids and flag whether both libraries agree on them."""
    encoded = pieces.encode_pieces("text", args.model).alias("encoded")
    return (
        _read_parquet(spark, args.input)
        .select("doc_id", encoded)
        .select("doc_id", "encoded.*")
    )


@command(
    "decode-pieces",
    required("--input", "Parquet with doc_id and ids"),
    _OUTPUT_OPTION,
    _SENTENCEPIECE_MODEL_OPTION,
)
def _decode_pieces(spark, args):
    """Decode SentencePiece ids back into text."""
    text = pieces.decode_pieces("ids", args.model)
    return _read_parquet(spark, args.input).select("doc_id", text.alias("text"))


@command("index-vectors", *_VECTOR_OPTIONS)
def _index_vectors(spark, args):
    """Build the block index that `search` reads."""
    return search.build_block_index(_read_vectors(spark, args))


@command(
    "search",
    *_VECTOR_OPTIONS,
    required("--index", "the output of index-vectors"),
    optional("--top", "matches per query", type=int, default=20),
)
def _search(spark, args):
    """Find the top-k indexed vectors by inner product for each query, excluding its own id."""
    return search.search_top_k(
        _read_parquet(spark, args.index), _read_vectors(spark, args), args.top
    )


@command(
    "write-warc",
    required("--input", "Parquet files with page_id, url and html"),
    _OUTPUT_OPTION,
)
def _write_warc(spark, args):
    """Write pages as WARC files, with a revisit record for each duplicate payload."""
    archives.write_archives(_read_parquet(spark, args.input), args.output)


@command(
    "read-warc",
    required("--input", "a folder with .warc.gz files at any depth"),
    _OUTPUT_OPTION,
    optional("--types", "keep only these record types, such as response", nargs="+"),
)
def _read_warc(spark, args):
    """Verify WARC files and extract their records, one record per row."""
    records = archives.read_archives(archives.list_archives(spark, args.input))
    return (
        records.filter(col("record_type").isin(args.types)) if args.types else records
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if an input is missing or the output exists."""
    parser = argparse.ArgumentParser(prog="stridebeat.llm", description=__doc__)
    command.add_to(parser.add_subparsers(required=True, metavar="COMMAND"))
    args = parser.parse_args(argv)
    spark = get_session()
    try:
        storage.require_folder(spark, args.input)
        if storage.exists(spark, args.output):
            raise FileExistsError(f"{args.output} exists already")
        with temporary_results(spark):
            if (result_df := args.handler(spark, args)) is not None:
                result_df.write.parquet(args.output)
    except (FileNotFoundError, FileExistsError) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0
