"""Tests for the command-line interface. All raw records are synthetic."""

import json
from shlex import split

import pytest

from stridebeat.cli import main
from tests.support import unregister_tables, sorted_rows, write_files

PLAY = {"page": "NextSong", "ts": 1, "artist": "Ash", "song": "Tune", "userId": 7}
CUSTOMER = {
    "email": "ann@example.test",
    "serialNumber": "s1",
    "shareWithResearchAsOfDate": 1,
}

RAW_FILES = {
    "logs/2024/12/2024-12-01.json": json.dumps(PLAY),
    "songs/a.json": "{}",
    "csv/a.csv": "header\nAsh,,Ida,,4,,1.5,,,,,,338,Tune,,,7",
    "customer/landing/a.json": json.dumps(CUSTOMER),
    "accelerometer/landing/a.json": '{"user": "ann@example.test", "timeStamp": 5}',
    "step_trainer/landing/a.json": '{"serialNumber": "s1", "sensorReadingTime": 5}',
}


@pytest.fixture
def run(spark, database, tmp_path, awkward_data):
    """Yield a CLI runner that uses the raw files and test database and returns the exit code."""
    paths = {
        "raw": write_files(tmp_path / "raw", RAW_FILES),
        "state": tmp_path / "state",
        "catalogue": f"{awkward_data}/song_catalog.parquet",
    }
    original_database = spark.catalog.currentDatabase()
    yield lambda line: main(
        [arg.format(**paths) for arg in split(line)] + ["--database", database]
    )
    spark.catalog.setCurrentDatabase(original_database)


@pytest.mark.parametrize(
    "line, table",
    [
        ("stage-events --files {raw} --prefix logs/ --strict", "staging_events"),
        ("stage-songs --files {raw}/songs --mode append", "staging_songs"),
        (
            "stage-json --files {raw} --prefix logs/{{year}}/ --run-time 2024-12-01"
            " --table own --columns 'song string, userid bigint'",
            "own",
        ),
        ("load-events --files {raw}/logs", "event_log"),
        ("lake --root {raw} --table customer_cleansed", "customer_cleansed"),
        ("stage-csv --files {raw}/csv", "csv_events"),
        ("warehouse --logs {raw}/logs --songs {raw}/songs", "users"),
        (
            "backfill --logs {raw}/logs --songs {catalogue}"
            " --first-day 2024-12-01 --last-day 2024-12-02",
            "songplays_by_day",
        ),
        ("landing --root {raw}", "step_trainer_landing"),
        ("lake --root {raw} --table customer_trusted", "customer_trusted"),
        ("widen-customers --root {raw} --omit-withdrawn", "customer_trusted"),
        ("consolidate --logs {raw}/csv", "consolidated"),
        (
            "stream-songplays --events {raw}/logs --songs {catalogue} --checkpoint {state}",
            "songplays",
        ),
        (
            "stream-hourly-plays --events {raw}/logs --checkpoint {state}",
            "hourly_plays",
        ),
        (
            "stream-listeners --events {raw}/logs --checkpoint {state}",
            "title_listeners",
        ),
        ("stream-customers --root {raw} --checkpoint {state}", "customer_trusted"),
        ("stream-phone --root {raw} --checkpoint {state}", "accelerometer_trusted"),
        ("stream-trainer --root {raw} --checkpoint {state}", "step_trainer_trusted"),
        ("stream-pairs --root {raw} --checkpoint {state}", "sensor_pairs_curated"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_populates_target_table(spark, database, run, line, table):
    assert run(line) == 0
    assert spark.table(f"{database}.{table}").count() == 1


def test_lookups_print_rows_and_fail_after_tables_are_dropped(run, capsys):
    assert run("lookup-load --logs {raw}/csv") == 0
    for line in ("song-at --item 4", "playlist --user 7"):
        assert run(f"{line} --session 338") == 0
        assert "Tune" in capsys.readouterr().out
    assert (run("listeners --title Tune"), run("lookup-drop")) == (0, 0)
    assert run("listeners --title Tune") == 1
    assert "no table songs_by_song_title" in capsys.readouterr().err


def test_failed_quality_check_returns_nonzero_exit_code(spark, database, run, capsys):
    refresh_command = (
        "refresh --logs {raw}/logs --songs {raw}/songs --log-prefix {{year}}/{{month}}/"
    )
    assert run(f"{refresh_command} --run-time 2024-11-05T10:00") == 1
    assert "empty table: songplays" in capsys.readouterr().err
    assert run(f"{refresh_command} --run-time 2024-12-05T10:00") == 0
    assert spark.table(f"{database}.songplays").count() == 1
    assert run("reset --variant hourly") == 0
    assert spark.table(f"{database}.songplays").count() == 0


@pytest.mark.parametrize(
    "line, table",
    [
        ("stream-phone", "accelerometer_trusted"),
        ("stream-trainer", "step_trainer_trusted"),
        ("stream-pairs", "sensor_pairs_curated"),
    ],
)
def test_sensor_stream_can_exclude_customers_who_withdrew_consent(
    spark, database, run, tmp_path, line, table
):
    withdrawal_record = json.dumps({"email": CUSTOMER["email"], "lastUpdateDate": 2})
    write_files(tmp_path / "raw", {"customer/landing/b.json": withdrawal_record})
    assert run(line + " --root {raw} --checkpoint {state} --omit-withdrawn") == 0
    assert spark.table(f"{database}.{table}").count() == 0


def test_job_can_be_composed_from_sql_steps(spark, database, run, capsys):
    def run_step(line):
        """Run a step with an empty catalog, simulating a new session without a metastore."""
        unregister_tables(spark, database)
        return run(f"{line} --variant hourly")

    assert run("stage-events --files {raw}/logs") == 0
    plays_sql = "SELECT song, userid FROM staging_events"
    users_sql = "SELECT userid, firstname, lastname, gender, level FROM staging_events"
    load_fact_command = (
        f"load-fact --table songplays --sql '{plays_sql}' --columns song_id userid"
    )
    for _ in range(2):
        assert run_step(f"{load_fact_command} --skip-existing-on userid") == 0
        assert run_step(f"load-dimension --table users --sql '{users_sql}'") == 0
    assert sorted_rows(spark.table("songplays").select("userid", "song_id")) == [
        ("7", "Tune")
    ]
    assert run_step("compact --table users --target-bytes 1000000") == 0
    assert run_step("sort --table users --order-by userid") == 0
    assert run_step("check-row-counts --expect songplays=1 users=2") == 0
    assert run_step("check-not-empty --tables users songplays") == 0
    for line, expected_error in (
        ("check-row-counts --expect users=3", "row count in: users"),
        ("check-not-empty --tables users time songs", "empty table: time\n"),
        ("check-unique-keys", "repeated keys in: users"),
        ("check-constraints", "songplays.start_time (not_null)"),
    ):
        assert run_step(line) == 1
        captured = capsys.readouterr()
        assert expected_error in captured.err and "table_name" in captured.out
    assert (
        run_step(
            f"load-dimension --table users --sql '{users_sql}' --mode truncate-insert"
        )
        == 0
    )
    assert run_step("check-unique-keys") == 0
    assert (
        run_step("drop --tables users"),
        run_step("check-not-empty --tables users"),
    ) == (0, 1)


def test_sql_zone_jobs_run_in_order(spark, database, run, tmp_path):
    jobs = [
        {
            "name": name,
            "folder": f"{name}/curated",
            "sql": "FROM t",
            "inputs": {"t": source},
        }
        for name, source in (("first", "step_trainer_landing"), ("second", "first"))
    ]
    write_files(tmp_path / "raw", {"jobs.json": json.dumps(jobs)})
    assert run("zone-jobs --root {raw} --jobs {raw}/jobs.json --run-id monday") == 0
    assert sorted_rows(spark.table(f"{database}.second")) == [(5, "s1", None)]
    assert {
        row.run_id for row in spark.table(f"{database}.rule_results").collect()
    } == {"monday"}


def test_read_json_infers_schema(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", RAW_FILES)
    output_dir = str(tmp_path / "rows")
    assert (
        main(
            [
                "read-json",
                "--files",
                raw_dir,
                "--prefix",
                "step_",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).first().asDict() == {
        "sensorreadingtime": 5,
        "serialnumber": "s1",
    }


def test_sql_and_check_sql_commands_can_query_lake_tables(run, tmp_path, capsys):
    assert run("sql --root {raw} --sql 'SELECT email FROM customer_landing;'") == 0
    assert CUSTOMER["email"] in capsys.readouterr().out
    cases = [
        {
            "name": "readings",
            "sql": "SELECT count(*) FROM accelerometer_landing",
            "expected": 1,
        },
        {
            "name": "phone",
            "sql": "SELECT phone FROM customer_landing",
            "expected": None,
        },
        {
            "name": "serial",
            "sql": "SELECT serialnumber FROM customer_landing",
            "expected": "s2",
        },
    ]
    write_files(tmp_path / "raw", {"cases.json": json.dumps(cases)})
    assert run("check-sql --root {raw} --cases {raw}/cases.json") == 1
    captured = capsys.readouterr()
    assert "failed SQL cases: serial\n" in captured.err and "s1" in captured.out
    assert run("check-sql --cases {raw}/typo.json") == 1


def test_query_command_writes_output_and_enforces_check(
    spark, awkward_data, tmp_path, capsys
):
    query_args = ["query", "check_unique_keys", "--data", awkward_data]
    output_dir = str(tmp_path / "keys")
    assert main(query_args) == 0
    assert "key_value" in capsys.readouterr().out
    assert main([*query_args, "--output", output_dir, "--enforce"]) == 1
    assert "repeated keys in: artists" in capsys.readouterr().err
    assert spark.read.parquet(output_dir).count() > 0


def test_list_queries_prints_descriptions(spark, capsys):
    assert main(["list-queries"]) == 0
    assert "songs_dim: The song dimension.\n" in capsys.readouterr().out


@pytest.mark.parametrize("words", [["no_such_query"], ["songs_dim", "--enforce"]])
def test_query_command_rejects_invalid_arguments(spark, words):
    with pytest.raises(SystemExit):
        main(["query", *words, "--data", "anywhere"])
