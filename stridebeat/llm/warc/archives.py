"""Write pages as deduplicated WARC files, and read WARC files into a DataFrame."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex

from stridebeat import storage
from stridebeat.llm import task_files
from stridebeat.llm.arrays import to_numpy
from stridebeat.llm.batches import (
    SLICE_BYTES,
    Batches,
    clean_text,
    map_batches,
    text_bytes,
    split_text_batches,
)
from stridebeat.llm.warc.records import Record, digest, gzip_record, read_records
from stridebeat.operators.joins import spread_join
from stridebeat.scratch import materialize, short_lived_shuffles, temporary_results

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_RECORD_COLUMNS = {
    "path": "string",
    "offset": "long",
    "record_type": "string",
    "record_id": "string",
    "url": "string",
    "page_id": "long",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new shared folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is written as a response record and the others as revisit records. Null HTML is treated as
    empty, a null or empty URL becomes `about:blank`, and other URLs are percent-encoded as needed.
    Revisits never reference a page with a null id. Duplicate rows produce identical records.

    Returns each file's `path` and `n_records`. Empty input writes no files.
    """
    spark = pages.sparkSession
    folder = task_files.create_job_folder(spark, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        col("page_id").cast("long"),
        clean_text("url").alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    with temporary_results(spark) as keep_result, short_lived_shuffles(spark):
        revisits = materialize(
            _find_revisits(pages.filter(length("payload") >= min_revisit_bytes))
        )
        # Include page_id in the join key to avoid skew from heavily duplicated payloads.
        keyed_pages = pages.withColumn("page", struct("page_id", "content"))
        records = keyed_pages.join(revisits, "page", "left").drop("page", "content")
        write_partition = partial(_write_file, folder, date)
        return keep_result(
            map_batches(records, write_partition, "path string, n_records long")
        )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each duplicate `page` to the smallest page id with the same content (`refers_to`)."""
    page_hashes = materialize(pages.select("page_id", "content"))
    canonical_pages = (
        page_hashes.groupBy("content")
        .agg(F.min("page_id").alias("refers_to"), count("*").alias("n_pages"))
        .filter((col("n_pages") > 1) & col("refers_to").isNotNull())
    )
    return (
        spread_join(page_hashes, canonical_pages, ["content"], unique=True)
        .filter(~col("page_id").eqNullSafe(col("refers_to")))
        .select(struct("page_id", "content").alias("page"), "refers_to")
        .distinct()
    )


def _write_file(folder: str, date: str, batches: Batches) -> Iterator[dict]:
    if (first_batch := next(batches, None)) is None:
        return
    path = task_files.get_task_path(folder, ".warc.gz")
    n_records = 0
    with task_files.create(path) as stream:
        for batch in split_text_batches(chain([first_batch], batches), "payload"):
            metadata_rows = batch.drop_columns("payload").to_pylist()
            for payload, metadata in zip(to_numpy(batch["payload"]), metadata_rows):
                stream.write(_build_page_record(date, payload, **metadata))
            n_records += len(batch)
    yield {"path": [path], "n_records": [n_records]}


def _build_page_record(
    date: str, payload: bytes, page_id: int | None, url: str, refers_to: int | None
) -> bytes:
    payload_digest = digest(payload)

    def build_record_id(page_key: int | str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key}/{payload_digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(f"/{url}" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URL_SAFE_CHARS) or "about:blank",
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header_bytes = _HTTP_HEADER_TEMPLATE % len(payload) + b"\r\n\r\n"
    if refers_to is None:
        return gzip_record(headers, http_header_bytes + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(refers_to),
        "Refers-To-Page-ID": refers_to,
    }
    return gzip_record(headers, http_header_bytes)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.gz` file in a folder."""
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return reader.load(storage.escape_glob(folder), "binaryFile").select("path")


def read_archives(files: DataFrame) -> DataFrame:
    """Read the files in the `path` column into one row per record, streaming each in one task.

    The columns are `path`, `offset` (of the gzip member), `record_type`, `record_id`, `url`,
    `page_id`, `refers_to` (the referenced page id), `payload_bytes`, `payload_digest` and
    `payload`. Revisit records have a null payload but report the original's size and digest.
    Missing headers become null. A corrupt record fails the read.
    """
    paths = files.select("path").repartitionByRange(max(files.count(), 1), "path")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    return map_batches(paths, _read_files, schema)


def _read_files(batches: Batches) -> Iterator[dict]:
    rows, n_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with pa.BufferedInputStream(task_files.open_file(path), SLICE_BYTES) as stream:
            for record in read_records(stream):
                rows.append((path, *_extract_record_values(record)))
                n_bytes += len(record.payload) + sum(map(len, record.headers.values()))
                if n_bytes >= SLICE_BYTES:
                    yield dict(zip(_RECORD_COLUMNS, zip(*rows)))
                    rows, n_bytes = [], 0
    if rows:
        yield dict(zip(_RECORD_COLUMNS, zip(*rows)))


def _extract_record_values(record: Record) -> tuple:
    get_header = record.headers.get
    is_revisit = get_header("warc-type") == "revisit"
    payload_digest = get_header("warc-payload-digest") or (
        "" if is_revisit else digest(record.payload)
    )
    return (
        record.offset,
        get_header("warc-type"),
        get_header("warc-record-id"),
        get_header("warc-target-uri"),
        _parse_int(get_header("page-id")),
        _parse_int(get_header("refers-to-page-id")),
        (
            _parse_int(record.http_headers.get("content-length"))
            if is_revisit
            else len(record.payload)
        ),
        payload_digest.partition(":")[2] or None,
        None if is_revisit else record.payload,
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
