"""Tests for the star schema. Raw records are synthetic, and some are deliberately malformed."""

import json
from datetime import date, datetime

import pytest

from stridebeat import schemas
from stridebeat.plans import event_log, refresh
from stridebeat.plans.backfill import backfill_days, backfill_from_logs
from stridebeat.plans.refresh import refresh_star_schema
from stridebeat.plans.warehouse import (
    load_warehouse,
    reset_star_schema,
    reset_with_report,
)
from stridebeat.quality.checks import DataQualityError
from stridebeat.sinks.loads import APPEND, publish_table
from stridebeat.sinks.tables import append_rows
from stridebeat.sources.datasets import read_dataset
from stridebeat.sources.files import FileSet, MalformedRecordError, run_context
from stridebeat.star import duckdb_sql as sql
from stridebeat.star import queries
from stridebeat.star.current_users import merge_current_users
from stridebeat.star.staging import EVENT_PATHS, stage_events, stage_songs
from stridebeat.star.transforms import build_hourly_time_dimension
from tests.support import (
    assert_matches_sql,
    inject_task_failure,
    unregister_tables,
    make_df,
    sorted_rows,
    physical_plan,
    query_name,
    sql_rows,
    write_files,
)

SONG = {
    "title": "Tune",
    "artist_name": "Ash",
    "duration": 1.5,
    "song_id": "S1",
    "artist_id": "A1",
}
PLAY = {"page": "NextSong", "song": "Tune", "artist": "Ash", "length": 1.5}


def make_json_log(*events):
    return "\n".join(
        json.dumps({**PLAY, "userId": 7, "sessionId": 1, **e}) for e in events
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.songplays_all, sql.SONGPLAYS_ALL),
        (queries.users_active, sql.USERS_ACTIVE),
        (queries.users_listening, sql.USERS_LISTENING),
        (queries.songs_dim, sql.SONGS_DIM),
        (queries.artists_dim, sql.ARTISTS_DIM),
        (queries.time_from_events, sql.TIME_FROM_EVENTS),
        (queries.time_from_songplays, sql.TIME_FROM_SONGPLAYS),
        (queries.song_match_diagnosis, sql.SONG_MATCH_DIAGNOSIS),
        (queries.recover_unmatched_plays, sql.RECOVER_UNMATCHED_PLAYS),
        (queries.star_sql_artist_report, sql.STAR_SQL_ARTIST_REPORT),
        (queries.load_fact_append, sql.LOAD_FACT_APPEND),
        (queries.load_dimension_modes, sql.LOAD_DIMENSION_MODES),
        (queries.users_current_merge, sql.USERS_CURRENT_MERGE),
        (queries.songplays_reconciliation, sql.SONGPLAYS_RECONCILIATION),
    ],
    ids=query_name,
)
def test_query_matches_reference_sql(spark, data, query, expected):
    assert_matches_sql(query(spark, data), expected, data)


def test_warehouse_facts_have_contiguous_surrogate_keys(spark, data):
    facts_df = queries.songplays_matched(spark, data)
    assert_matches_sql(facts_df.drop("songplay_id"), sql.COMPLETE_SONGPLAYS, data)
    assert sorted_rows(facts_df.select("songplay_id")) == [
        (n,) for n in range(facts_df.count())
    ]


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data):
    plan = physical_plan(queries.time_from_songplays(spark, sample_data))
    assert "EqualTo(page,NextSong)" in plan
    assert "useragent" not in plan and "Python" not in plan


def test_reconciliation_accounts_for_every_play(spark, awkward_data):
    for day in queries.songplays_reconciliation(spark, awkward_data).collect():
        n_rows = day.n_plays + day.n_extra_matches
        assert day.n_hourly_rows == (n_rows if day.play_date else 0)
        assert (
            day.n_warehouse_rows
            == n_rows - day.n_unmatched - day.n_repeats - day.n_incomplete
        )


def test_reset_report(spark, database, awkward_data):
    ((n_events, n_songs),) = sql_rows(
        "SELECT (SELECT count(*) FROM log_events), count(*) FROM song_catalog",
        awkward_data,
    )
    events_df = read_dataset(spark, awkward_data, "log_events").drop("log_date")
    songs_df = read_dataset(spark, awkward_data, "song_catalog")
    report = []
    for variant in ("warehouse", "hourly"):
        tables = reset_star_schema(spark, database, variant)
        append_rows(events_df, tables["staging_events"])
        append_rows(songs_df, tables["staging_songs"], songs_df.columns)
        report += reset_with_report(spark, database, variant).collect()
    expected = [
        (variant, *table_stats, 0)
        for variant, song_column, user_column in (
            ("warehouse", "artist_id", "user_id"),
            ("hourly", "num_songs", "userid"),
        )
        for table_stats in (
            ("staging_events", 18, "artist", n_events),
            ("staging_songs", 10, song_column, n_songs),
            ("songplays", 9, "songplay_id", 0),
            ("users", 5, user_column, 0),
            ("songs", 5, "song_id", 0),
            ("artists", 5, "artist_id", 0),
            ("time", 7, "start_time", 0),
        )
    ]
    assert sorted_rows(report) == sorted(expected)


def test_reset_switches_variant_and_preserves_unrelated_tables(spark, database):
    unrelated_table = publish_table(spark.range(2), database, "notes")
    reset_star_schema(spark, database, "warehouse")
    tables = reset_star_schema(spark, database, "hourly")
    assert spark.table(tables["users"]).columns[0] == "userid"
    assert spark.table(unrelated_table).count() == 2
    with pytest.raises(ValueError, match="daily"):
        reset_star_schema(spark, database, "daily")


@pytest.mark.parametrize(
    "stage, record",
    [(stage_events, make_json_log({})), (stage_songs, json.dumps(SONG))],
)
def test_staging_modes_quarantine_and_strictness(
    spark, database, tmp_path, stage, record
):
    root = write_files(
        tmp_path / "raw", {"a/good.json": record, "bad.json": "{cut off"}
    )
    table = stage(spark, root, database)
    rejects_table = table[:-1] + "_rejects`"
    stage(spark, root, database, mode=APPEND)
    assert (spark.table(table).count(), spark.table(rejects_table).count()) == (2, 1)
    with pytest.raises(MalformedRecordError, match="bad.json, line 1"):
        stage(spark, root, database, strict=True)
    assert spark.table(table).count() == 2
    assert sorted_rows(spark.table(rejects_table)) == [
        ("bad.json", 1, "syntax", None, "{cut off", f"file:{root}", "undated")
    ]
    stage(spark, FileSet(root, "a/"), database, strict=True)
    assert (spark.table(table).count(), spark.table(rejects_table).count()) == (1, 1)
    stage(
        spark,
        write_files(tmp_path / "raw", {"bad.json": record}),
        database,
        strict=True,
    )
    assert (spark.table(table).count(), spark.table(rejects_table).count()) == (2, 0)


def test_rerun_preserves_rejects_of_other_periods_without_duplicates(
    spark, database, tmp_path
):
    days = [date(2024, 11, 1), date(2024, 11, 2), date(2024, 12, 1)]
    lines = make_json_log({"ts": 1000}, {"ts": None}, {"ts": "soon"})
    files = {f"logs/{day:%Y/%m}/{day}.json": lines for day in days}
    root = write_files(tmp_path / "raw", files | {"songs/a.json": json.dumps(SONG)})
    for day in (*days, days[0]):
        backfill_from_logs(
            f"{root}/logs", make_df(spark, schemas.SONG), database, day, day
        )
    for logs in (
        FileSet(root, "logs/2024/11/"),
        f"{root}/logs/2024/12",
        f"{root}/logs/2024/11",
    ):
        refresh_star_schema(spark, logs, f"{root}/songs", database)
    for name in ("songplays_by_day", "staging_events", "untimed_plays"):
        reject_counts_df = (
            spark.table(f"{database}.{name}_rejects").groupBy("period").count()
        )
        assert sorted_rows(reject_counts_df) == [("2024-11", 2), ("2024-12", 1)]


def test_reject_replay_records_each_line_once_after_failure_and_reload(
    spark, database, tmp_path, monkeypatch
):
    lines = (
        make_json_log({"ts": 1}, {"ts": "soon", "length": [], "status": 200})
        + "\n\n{cut off"
    )
    root = write_files(
        tmp_path / "logs", {"2024/11/a.json": lines, "2024/12/a.json": "[]"}
    )

    def collect_line_outcomes():
        df = event_log.read_events_with_rejects(spark, database)
        return sorted_rows(
            df.select("period", "line_no", "outcome", "n_nulled", "ts", "status")
        )

    for month in ("2024/11/", "2024/12/"):
        event_log.load_event_log(spark, FileSet(root, month), database)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(event_log.tables, "replace_partitions", lambda *_, **__: 1 / 0)
        event_log.replay_rejects(spark, database)
    unregister_tables(spark, database)
    event_log.replay_rejects(spark, database)
    expected = [
        ("2024-11", 1, "loaded", 0, 1, None),
        ("2024-11", 2, "repaired", 2, None, 200),
        ("2024-11", 4, "quarantined", 0, None, None),
        ("2024-12", 1, "quarantined", 0, None, None),
    ]
    assert collect_line_outcomes() == expected
    event_log.load_event_log(spark, root, database)
    assert collect_line_outcomes() == expected


def test_loaded_lines_are_skipped_by_anti_join_without_broadcast(
    spark, database, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_append(df, table, *columns):
        if "outcome" in df.columns:
            plans.append(physical_plan(df))
        append_rows(df, table, *columns)

    monkeypatch.setattr(event_log.tables, "append_rows", capture_plan_and_append)
    bad_lines_by_file = {"a.json": {1, 63, 64, 128}, "b.json": {2, 65, 127, 140}}
    for n_lines in (130, 200):
        files = {
            name: make_json_log(
                *(
                    {"ts": "soon" if n in bad_lines else n}
                    for n in range(1, n_lines + 1)
                )
            )
            for name, bad_lines in bad_lines_by_file.items()
        }
        event_log.load_event_log(spark, write_files(tmp_path / "logs", files), database)
    event_log.replay_rejects(spark, database)
    lines_df = event_log.read_events_with_rejects(spark, database)
    assert sorted_rows(lines_df.select("file_path", "line_no", "outcome")) == [
        (name, n, "repaired" if n in bad_lines else "loaded")
        for name, bad_lines in bad_lines_by_file.items()
        for n in range(1, 201)
    ]
    anti_joins = [
        node for plan in plans for node in plan.splitlines() if "LeftAnti" in node
    ]
    assert len(anti_joins) == 2 and not any("Broadcast" in node for node in anti_joins)


def test_jsonpaths_file_controls_column_mapping(spark, database, tmp_path):
    paths = json.dumps({"jsonpaths": ["$['band']['name']", *EVENT_PATHS[1:]]})
    root = write_files(
        tmp_path,
        {"logs/a.json": make_json_log({"band": {"name": "Elm"}}), "map.json": paths},
    )
    table = stage_events(spark, f"{root}/logs", database, f"{root}/map.json")
    assert sorted_rows(spark.table(table).select("artist", "userid")) == [("Elm", "7")]


def test_warehouse_load_is_idempotent_and_preserves_data_on_bad_input(
    spark, database, tmp_path
):
    events = [{"ts": 1000}, {"ts": 1999}, {"ts": 2000, "length": 1.50001}, {"ts": None}]
    events += [{"ts": 3000, "page": "Home", "userId": 8}, {"ts": "soon"}]
    files = {
        "logs/a.json": make_json_log(*events),
        "songs/a.json": json.dumps(SONG, indent=1),
    }
    root = write_files(tmp_path / "raw", files)
    for _ in range(2):
        assert sorted_rows(
            load_warehouse(spark, f"{root}/logs", f"{root}/songs", database)
        ) == [
            ("artists", 1, 0),
            ("songplays", 1, 1),
            ("songs", 1, 0),
            ("staging_events", 5, 1),
            ("staging_songs", 1, 0),
            ("time", 4, 0),
            ("users", 1, 0),
        ]
    with pytest.raises(MalformedRecordError, match="line 6"):
        load_warehouse(spark, f"{root}/logs", f"{root}/songs", database, strict=True)
    with pytest.raises(FileNotFoundError):
        load_warehouse(spark, f"{root}/logs", f"{root}/typo", database)
    assert sorted_rows(spark.table(f"{database}.songplays")) == [
        (0, datetime(1970, 1, 1, 0, 0, 1), "7", None, "S1", "A1", 1, None, None)
    ]
    assert (
        spark.table(f"{database}.songplays_rejects").first().missing_column
        == "start_time"
    )
    assert spark.table(f"{database}.staging_songs").first().artist_id == "A1"


@pytest.mark.parametrize("extend_time", [False, True])
def test_refresh_retry_after_dimension_load_failure_does_not_duplicate_facts(
    spark, database, tmp_path, monkeypatch, extend_time
):
    files = {
        "logs/2024/11/a.json": make_json_log({"ts": 1000}, {"ts": 1000}, {"ts": None}),
        "logs/2024/12/a.json": make_json_log(
            {"ts": 1500}, {"ts": 2000, "sessionId": None, "userId": 8}
        ),
        "songs/a.json": json.dumps(SONG),
    }
    root = write_files(tmp_path / "raw", files)

    def run_refresh(month):
        logs = FileSet(root, "logs/{year}/{month}/")
        context = run_context(datetime(2024, month, 5))
        songs_path = f"{root}/songs"
        report_df = refresh_star_schema(
            spark, logs, songs_path, database, context, extend_time=extend_time
        )
        return {row.table_name: row.n_rows for row in report_df.collect()}

    with pytest.raises(DataQualityError, match="empty table: songplays$"):
        run_refresh(10)
    assert run_refresh(11) == {
        "songplays": 2,
        "users": 1,
        "songs": 1,
        "artists": 1,
        "time": 2,
    }
    assert spark.table(f"{database}.untimed_plays_rejects").count() == 1
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "load_dimension", lambda *_: 1 / 0)
        run_refresh(12)
    assert run_refresh(12) == {
        "songplays": 3,
        "users": 2,
        "songs": 1,
        "artists": 1,
        "time": 3,
    }


def test_incremental_time_dimension_matches_full_build_without_rewrite(
    spark, database, tmp_path
):
    previous_files = set()
    for second in (1, 2):
        files = {
            f"logs/{second}.json": make_json_log({"ts": second * 1000}),
            "songs/a.json": json.dumps(SONG),
        }
        root = write_files(tmp_path / "raw", files)
        refresh_star_schema(
            spark, f"{root}/logs", f"{root}/songs", database, extend_time=True
        )
        time_df = spark.table(f"{database}.time")
        assert previous_files < set(time_df.inputFiles())
        previous_files = set(time_df.inputFiles())
    assert sorted_rows(time_df) == sorted_rows(
        build_hourly_time_dimension(spark.table(f"{database}.songplays"))
    )
    assert time_df.count() == 2


def test_backfill_overwrites_only_its_date_range_and_recovers_from_failure(
    spark, database
):
    days = [date(2024, 11, day) for day in (1, 2, 3, 4)]
    songs_df = make_df(spark, schemas.SONG, SONG)

    def make_events(*log_dates):
        rows = [{**PLAY, "ts": 0, "log_date": day} for day in log_dates]
        return make_df(spark, schemas.DELIVERED_EVENT, *rows)

    table = backfill_days(make_events(*days), make_df(spark, schemas.SONG), database)
    with pytest.raises(Exception, match="broken on purpose"):
        backfill_days(
            inject_task_failure(make_events(*days)),
            songs_df,
            database,
            days[1],
            days[2],
        )
    assert spark.table(table).count() == 4
    for _ in range(2):
        backfill_days(
            make_events(days[0], days[1], days[3]), songs_df, database, days[1], days[2]
        )
        stored_rows = sorted_rows(spark.table(table).select("log_date", "song_id"))
        assert stored_rows == [(days[0], None), (days[1], "S1"), (days[3], None)]
    with pytest.raises(ValueError, match="range"):
        backfill_days(make_events(), songs_df, database, days[2], days[1])


def test_backfill_from_logs_reads_only_files_in_date_range(spark, database, tmp_path):
    files = {
        "2024/11/2024-11-29-events.json": "junk that is never read",
        "2024/11/2024-11-30-events-000.json": make_json_log({"ts": 1}),
        "2024/11/2024-11-30-events-001.json": make_json_log({"ts": 2}, {"ts": "soon"}),
        "2024/12/2024-12-02-events.json": make_json_log({"ts": 3}),
    }
    root = write_files(tmp_path / "logs", files)
    songs_df = make_df(spark, schemas.SONG, SONG)
    start_date = date(2024, 11, 30)
    end_date = date(2024, 12, 2)
    table = backfill_from_logs(root, songs_df, database, start_date, end_date)
    with pytest.raises(FileNotFoundError, match="no logs"):
        backfill_from_logs(f"{root}/2024", songs_df, database, start_date, end_date)
    assert sorted_rows(spark.table(table).groupBy("log_date", "song_id").count()) == [
        (start_date, "S1", 2),
        (end_date, "S1", 1),
    ]
    assert spark.table(f"{database}.songplays_by_day_rejects").count() == 1


def test_late_event_does_not_overwrite_newer_user_row(spark, database):
    for ts, level in ((2, "free"), (1, "paid"), (2, None)):
        event = {**PLAY, "userid": "7", "ts": ts, "level": level}
        users_table = merge_current_users(
            make_df(spark, schemas.EVENT, event), database
        )
    assert sorted_rows(users_table.read().select("userid", "level", "last_ts")) == [
        ("7", "free", 2)
    ]
