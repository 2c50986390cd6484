"""Tests for the keyed lookup tables. Log lines are synthetic; some are deliberately malformed."""

import pytest

from stridebeat import schemas
from stridebeat.lookup import duckdb_sql as sql
from stridebeat.lookup import queries, tables
from stridebeat.lookup.logs import read_exported_plays, stage_typed_logs
from stridebeat.lookup.model import LOOKUP_TABLES
from stridebeat.plans.lookup import (
    consolidate_logs,
    drop_lookup_tables,
    load_lookup_tables,
)
from stridebeat.sources.files import MalformedRecordError
from tests.support import (
    assert_matches_sql,
    sorted_rows,
    query_name,
    sql_rows,
    write_files,
)

PLAY = {
    "artist": "Ash",
    "song": "Tune",
    "length": "1.5",
    "userid": "7",
    "sessionid": "1",
}


def make_csv_log(*events):
    columns = schemas.CSV_EVENT.names
    lines = [
        ",".join({**PLAY, **event}.get(column, "") for column in columns)
        for event in events
    ]
    return "\n".join([",".join(columns), *lines])


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.songs_by_session_id, sql.SONGS_BY_SESSION_ID),
        (queries.songs_by_user_id, sql.SONGS_BY_USER_ID),
        (queries.songs_by_song_title, sql.SONGS_BY_SONG_TITLE),
        (queries.upsert_by_key, sql.UPSERT_BY_KEY),
        (queries.lookup_key_report, sql.LOOKUP_KEY_REPORT),
    ],
    ids=query_name,
)
def test_query_matches_reference_sql(spark, data, query, expected):
    assert_matches_sql(query(spark, data), expected, data)


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.song_by_session_item, sql.SONG_BY_SESSION_ITEM),
        (queries.session_playlist, sql.SESSION_PLAYLIST),
        (queries.song_listeners, sql.SONG_LISTENERS),
    ],
    ids=query_name,
)
def test_lookup_matches_reference_sql_in_order(spark, data, query, expected):
    actual = [tuple(row) for row in query(spark, data).collect()]
    assert actual and actual == sql_rows(expected, data)


def test_load_query_and_drop_lookup_tables(spark, database, tmp_path):
    files = {
        "a.csv": make_csv_log(
            {"iteminsession": "10", "song": "Last"},
            {"iteminsession": "2", "song": "Wrong"},
            {"iteminsession": "3", "artist": ""},
            {"iteminsession": "10", "userid": "guest", "length": "3:20"},
            {"iteminsession": "4,extra"},
        ),
        "resent/a.csv": make_csv_log({"iteminsession": "02", "firstname": "Ida"}),
        "header only.csv": make_csv_log(),
    }
    root = write_files(tmp_path / "logs", files)
    for _ in range(2):
        assert sorted_rows(load_lookup_tables(spark, root, database)) == [
            ("consolidated", 4, None, 1),
            ("songs_by_session_id", 2, 1, 1),
            ("songs_by_song_title", 3, 3, 1),
            ("songs_by_user_id", 2, 1, 1),
        ]
    assert sorted_rows(tables.get_song_by_session_item(spark, database, 1, 10)) == [
        ("Ash", "Last", 1.5)
    ]
    playlist = tables.get_session_playlist(spark, database, 7, 1).collect()
    assert [row.song_title for row in playlist] == ["Tune", "Last"]
    assert sorted_rows(tables.get_song_listeners(spark, database, "Tune")) == [
        ("Ida", "", "Tune")
    ]
    rejected = spark.table(f"{database}.songs_by_user_id_rejects").first()
    assert rejected[:4] == ("a.csv", 5, "type", "userid") and rejected.raw.endswith(
        ",guest"
    )

    drop_lookup_tables(spark, database)
    remaining_tables = {table.name for table in spark.catalog.listTables(database)}
    assert "consolidated" in remaining_tables and not remaining_tables & set(
        LOOKUP_TABLES
    )
    with pytest.raises(FileNotFoundError, match="songs_by_session_id"):
        tables.get_song_by_session_item(spark, database, 1, 10)


def test_rejects_accumulate_across_loads(spark, database, tmp_path):
    for month in ("2024-11", "2024-12"):
        csv_log = make_csv_log(
            {"iteminsession": "1", "userid": "guest"}, {"iteminsession": "2,extra"}
        )
        root = write_files(tmp_path / month, {"a.csv": csv_log})
        report = load_lookup_tables(spark, root, database)
    assert [n_rejected for *_, n_rejected in sorted_rows(report)] == [2, 0, 2, 2]


def test_consolidate_logs_writes_camel_case_header_and_returns_row_count(
    spark, database, tmp_path
):
    root = write_files(
        tmp_path / "logs", {"a.csv": make_csv_log({"artist": " "}, {"artist": '""'})}
    )
    assert consolidate_logs(spark, root, database, str(tmp_path / "export")) == 1
    (path,) = (tmp_path / "export").rglob("*.csv")
    assert path.read_text().splitlines() == [
        '"artist","firstName","gender","itemInSession","lastName","length","level","location",'
        '"sessionId","song","userId"',
        '" ","","","","","1.5","","","1","Tune","7"',
    ]
    assert read_exported_plays(spark, database).first().firstname == ""


def test_stage_typed_logs_quarantines_invalid_numbers_or_fails_if_strict(
    spark, database, tmp_path
):
    root = write_files(
        tmp_path / "logs", {"a.csv": make_csv_log({"ts": "1.73080E+12"}, {"ts": "1.5"})}
    )
    table = stage_typed_logs(spark, root, database)
    with pytest.raises(
        MalformedRecordError, match="a.csv, line 3: type error in column ts"
    ):
        stage_typed_logs(spark, root, database, strict=True)
    staged = spark.table(table).select("file_path", "ts", "userid", "page")
    assert sorted_rows(staged) == [("a.csv", 1_730_800_000_000, 7, None)]
