"""Range-coded token shards: token ids in `doc_id` order, in independently decodable blocks.

A folder contains `shard-*.tokens` files and a Parquet `index` of their blocks, written last.
A shard is a sequence of blocks, and documents never span blocks. Block layout (little-endian):

    magic, CRC-32 of the rest of the block
    document count, alphabet size in bytes, payload size in bytes, CRC-32 of the uint32 token ids
    per document: doc_id (int64), has_id flag (byte), token count (uint32)
    alphabet: a zlib-compressed bitmap of the token ids present
    payload: the token ids' ranks in the alphabet, encoded by `range_coder` with a fresh model
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64

from stridebeat import storage
from stridebeat.llm import task_files
from stridebeat.llm.arrays import counts_to_offsets, to_numpy
from stridebeat.llm.batches import Batches, clean_text, map_batches, split_text_batches
from stridebeat.llm.tokens import range_coder
from stridebeat.llm.tokens.encoding import DocumentEncoder, pack_ids_as_binary
from stridebeat.operators.frames import create_literal_df
from stridebeat.scratch import materialize, short_lived_shuffles, temporary_results
from stridebeat.session import get_shuffle_partitions

_MAGIC = b"SBT1"
_BLOCK_PREFIX = struct.Struct("<4sI")
_HEADER = struct.Struct("<4I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCK_SCHEMA = "file string, offset long, n_bytes long, n_documents long, n_tokens long, start long"


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum verification."""


def pack_block(doc_ids: pa.Array, n_tokens: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize documents into a block. `ids` holds their concatenated token ids."""
    documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["n_tokens"] = (
        to_numpy(doc_ids.fill_null(0)),
        n_tokens,
    )
    documents["has_id"] = to_numpy(doc_ids.is_valid())
    is_present = np.bincount(ids) > 0
    alphabet = zlib.compress(np.packbits(is_present).tobytes())
    ranks = np.cumsum(is_present, dtype=np.int32) - 1
    payload = range_coder.encode(ranks[ids], int(is_present.sum()))
    header = _HEADER.pack(len(documents), len(alphabet), len(payload), zlib.crc32(ids))
    body = b"".join([header, documents.tobytes(), alphabet, payload])
    return _BLOCK_PREFIX.pack(_MAGIC, zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a block into document ids, token counts and token ids.

    Verifies the checksums of both the stored bytes and the decoded token ids.
    """
    body = block[_BLOCK_PREFIX.size :]
    if not body or not block.startswith(_BLOCK_PREFIX.pack(_MAGIC, zlib.crc32(body))):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    n_documents, alphabet_size, payload_size, ids_checksum = _HEADER.unpack_from(body)
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
    bitmap = zlib.decompress(body[-alphabet_size - payload_size : -payload_size])
    alphabet = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))).astype(
        "<u4"
    )
    n_tokens = documents["n_tokens"].astype(np.int64)
    ids = alphabet[
        range_coder.decode(body[-payload_size:], int(n_tokens.sum()), len(alphabet))
    ]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return (
        pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
        n_tokens,
        ids,
    )


def write_token_shards(docs: DataFrame, folder: str, encoder: DocumentEncoder) -> None:
    """Tokenize every row and write the token ids, sorted by `doc_id`, to a new shared folder.

    Null or empty text encodes to just the end-of-document token. Null `doc_id`s sort last, ties
    are broken by a hash of the text, and duplicate rows are preserved. Empty input produces an
    empty index.
    """
    spark = docs.sparkSession
    folder = task_files.create_job_folder(spark, folder)
    texts = docs.select(col("doc_id").cast("long"), clean_text("text").alias("text"))
    # The hash lets range partitioning split rows with a null doc_id, which avoids skew.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with temporary_results(spark), short_lived_shuffles(spark):
        blocks = materialize(
            map_batches(
                sorted_df, partial(_write_shard, folder, encoder), _BLOCK_SCHEMA
            )
        )
        # Safe to collect: one row per task, regardless of the number of documents.
        shards = sorted(blocks.groupBy("file").sum("n_tokens").collect())
        token_offsets = accumulate((n_tokens for _, n_tokens in shards), initial=0)
        shard_offsets = [
            (shard.file, offset) for shard, offset in zip(shards, token_offsets)
        ]
        shard_offsets = create_literal_df(
            spark, shard_offsets, "file string, shift long"
        )
        index = blocks.join(broadcast(shard_offsets), "file")
        index = index.withColumn("start", col("start") + col("shift")).drop("shift")
        index.write.parquet(storage.join(folder, "index"))


def _write_shard(
    folder: str, encoder: DocumentEncoder, batches: Batches
) -> Iterator[dict]:
    if (first_batch := next(batches, None)) is None:
        return
    path = task_files.get_task_path(folder, ".tokens")
    token_offset = 0
    with task_files.create(path) as stream:
        for batch in split_text_batches(chain([first_batch], batches)):
            ids, n_tokens = encoder(batch["text"])
            byte_offset = stream.tell()
            n_bytes = stream.write(pack_block(batch["doc_id"], n_tokens, ids))
            yield {
                "file": [path.rpartition("/")[2]],
                "offset": [byte_offset],
                "n_bytes": [n_bytes],
                "n_documents": [len(batch)],
                "n_tokens": [len(ids)],
                "start": [token_offset],
            }
            token_offset += len(ids)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of token shards into one row per document.

    The columns are `doc_id`, `start` (global token offset), `n_tokens` and `ids` (uint32).
    Work is distributed across tasks by block. A corrupt block fails the read.
    """
    index = spark.read.parquet(storage.escape_glob(storage.join(folder, "index")))
    return map_batches(
        index.repartitionByRange(get_shuffle_partitions(spark), "start"),
        partial(_read_blocks, storage.qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_blocks(folder: str, batches: Batches) -> Iterator[dict]:
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with task_files.open_file(storage.join(folder, block["file"])) as stream:
            doc_ids, n_tokens, ids = unpack_block(
                stream.read_at(block["n_bytes"], block["offset"])
            )
        yield {
            "doc_id": doc_ids,
            "start": block["start"] + counts_to_offsets(n_tokens)[:-1],
            "n_tokens": n_tokens,
            "ids": pack_ids_as_binary(ids, n_tokens),
        }
