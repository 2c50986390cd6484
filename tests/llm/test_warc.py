import gzip
import hashlib
from base64 import b32encode
from io import BytesIO
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridebeat.llm import duckdb_sql, queries
from stridebeat.llm.warc import archives
from stridebeat.llm.warc.records import (
    CorruptArchiveError,
    digest,
    gzip_record,
    read_records,
)
from stridebeat.operators.frames import create_literal_df
from tests.llm.corpora import (
    assert_matches_table_sql,
    fail_first_attempt,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
HTTP_RECORD_HEADERS = {
    "WARC-Type": "response",
    "Content-Type": "application/http; msgtype=response",
}


@given(
    st.lists(
        st.binary(max_size=60) | st.just(b"\r\n\r\nWARC/1.1\r\n\x1f\x8b"), max_size=5
    ),
    st.integers(1, 400),
)
@settings(deadline=None)
def test_records_round_trip_for_any_chunk_size(blocks, chunk_size):
    members = [gzip_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(BytesIO(b"".join(members)), chunk_size))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [0, *accumulate(map(len, members))][
        :-1
    ]


def make_corrupt_archives():
    """Return synthetic corrupt archives, keyed by expected error message pattern."""
    valid_record = gzip_record(
        HTTP_RECORD_HEADERS | {"WARC-Payload-Digest": digest(b"body")},
        b"HTTP/1.1 200\r\n\r\nbody",
    )
    content = gzip.decompress(valid_record)
    bad_digest_record = gzip_record(
        HTTP_RECORD_HEADERS | {"WARC-Payload-Digest": digest(b"")}, b"HTTP\r\n\r\nbody"
    )
    return {
        "ends inside": valid_record + valid_record[:-1],
        "incorrect data check": valid_record[:-8] + bytes(4) + valid_record[-4:],
        "incorrect header": valid_record + b"trailing text",
        "warc-block-digest": gzip.compress(content.replace(b"body", b"bodY")),
        "warc-payload-digest": bad_digest_record,
        "Content-Length": gzip.compress(content + content),
        "version line": gzip.compress(b"<html>"),
    }


@pytest.mark.parametrize("reason", make_corrupt_archives())
def test_detects_corrupt_archive(reason):
    with pytest.raises(CorruptArchiveError, match=reason):
        list(read_records(BytesIO(make_corrupt_archives()[reason])))


def test_archived_pages_query_matches_duckdb(spark, sample_data):
    records_df = queries.archived_pages(spark, sample_data)
    assert_matches_table_sql(
        records_df, duckdb_sql.ARCHIVED_PAGES, sample_data, "pages"
    )


def test_handles_edge_case_rows_with_task_retries(spark, no_broadcast, tmp_path):
    output_dir = str(tmp_path / "the archives")
    long_page = generate_text(200_000)
    rows = [
        (3, "a:é x\r\nPage-ID: 9", "é\r\n\r\n"),
        (4, None, "é\r\n\r\n"),
        (4, None, "é\r\n\r\n"),
        (None, "", "é\r\n\r\n"),
        (-5, "a:b", None),
        (6, "a:b", ""),
        (None, "a:b", long_page),
    ]
    pages_df = with_conflicting_columns(
        fail_first_attempt(create_literal_df(spark, rows, PAGE_SCHEMA).repartition(3))
    )
    archives.write_archives(pages_df, output_dir)
    records_df = archives.read_archives(archives.list_archives(spark, output_dir))
    assert_same_rows(
        records_df.select(
            "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"
        ),
        [
            (
                3,
                "a:%C3%A9%20x%0D%0APage-ID:%209",
                "response",
                None,
                6,
                b"\xc3\xa9\r\n\r\n",
            ),
            *[
                (page_id, "about:blank", "revisit", 3, 6, None)
                for page_id in (4, 4, None)
            ],
            (-5, "a:b", "response", None, 0, b""),
            (6, "a:b", "revisit", -5, 0, None),
            (None, "a:b", "response", None, len(long_page), long_page.encode()),
        ],
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = create_literal_df(
        spark, [(i, "a:b", "x" * (i // 2 + 1)) for i in range(4)], PAGE_SCHEMA
    )
    files_df = archives.write_archives(
        pages_df, str(tmp_path / "archives"), min_revisit_bytes=2
    )
    records_df = archives.read_archives(files_df).select("page_id", "refers_to")
    assert_same_rows(records_df, [(0, None), (1, None), (2, None), (3, 2)])


def test_reads_third_party_archives(spark, tmp_path):
    hex_digest = hashlib.sha256(b"hi").hexdigest()
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\nWARC-Block-Digest: sha256:{hex_digest}"
    )
    content = f"{header}\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n".encode()
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(content))
    (record,) = archives.read_archives(
        archives.list_archives(spark, str(tmp_path))
    ).collect()
    assert (record.record_type, record.page_id, record.payload) == (
        "warcinfo",
        None,
        b"hi",
    )
    assert record.payload_digest == b32encode(hashlib.sha1(b"hi").digest()).decode()


def test_empty_input_writes_no_files(spark, tmp_path):
    files_df = archives.write_archives(
        create_literal_df(spark, [], PAGE_SCHEMA), str(tmp_path / "archives")
    )
    assert files_df.count() == 0 and archives.read_archives(files_df).count() == 0
