"""Tests that streaming jobs match batch results regardless of arrival order or failures."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from stridebeat import schemas
from stridebeat.functions.times import HOUR_MS
from stridebeat.lake import duckdb_sql as lake_sql
from stridebeat.lake.model import (
    CUSTOMER_TRUSTED,
    LANDING_TABLES,
    PHONE_LANDING,
    TRAINER_LANDING,
)
from stridebeat.lake.zones import Lake
from stridebeat.motion.duckdb_sql import SENSOR_PAIRS
from stridebeat.operators.frames import create_literal_df
from stridebeat.plans.purge import purge_withdrawn
from stridebeat.sources.datasets import DATASETS, read_dataset
from stridebeat.star.duckdb_sql import SONGPLAYS_ALL
from stridebeat.streaming import plays, runner, zones
from stridebeat.streaming.history import HistoryStore
from stridebeat.streaming.runner import WatchedFolder
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_input_files,
    make_df,
    sorted_rows,
    write_files,
)

TABLES = make_edge_case_tables()


@pytest.fixture
def lake(spark, database, tmp_path):
    for table in LANDING_TABLES:
        (tmp_path / "lake" / table.folder).mkdir(parents=True)
    return Lake(spark, str(tmp_path / "lake"), database)


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job after a micro-batch is written but before it commits."""
    process_available = runner.process_available

    def process_and_fail(*args):
        *stream_args, batch_handler = args
        process_available(
            *stream_args, lambda *batch_args: (batch_handler(*batch_args), 1 / 0)
        )

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="zero"
        ):
            for module in (runner, plays, zones):
                patch.setattr(module, "process_available", process_and_fail)
            job()

    return run


@pytest.fixture
def replay(spark, tmp_path, crash):
    """Return a runner that feeds a job the randomly ordered edge-case rows in two halves.

    The job crashes and restarts on the second half, then runs once more with no new input.
    """

    def run(job, *table_names):
        sources = [WatchedFolder(str(tmp_path / name)) for name in table_names]
        for half in (0, 1):
            for name, source in zip(table_names, sources):
                rows = random.Random(0).sample(TABLES[name], len(TABLES[name]))[half::2]
                make_df(spark, DATASETS[name], *rows).write.parquet(
                    f"{source.folder}/{half}"
                )
            if half:
                crash(lambda: job(*sources))
            job(*sources)
        return job(*sources)

    return run


def test_songplays(spark, database, checkpoint, replay, awkward_data):
    songs_df = read_dataset(spark, awkward_data, "song_catalog")
    facts_df = replay(
        lambda source: plays.append_songplays(source, songs_df, database, checkpoint),
        "log_events",
    )
    assert_matches_sql(facts_df, SONGPLAYS_ALL, awkward_data)


def test_hourly_plays(spark, database, checkpoint, replay):
    dedup_columns = ("ts", "level", "length", "userid", "sessionid", "iteminsession")
    distinct_plays = {
        tuple(event[column] for column in dedup_columns)
        for event in TABLES["log_events"]
        if event["page"] == "NextSong" and event["ts"] is not None
    }
    lengths = defaultdict(list)
    for ts, level, length, *_ in distinct_plays:
        lengths[datetime(1970, 1, 1) + timedelta(hours=ts // HOUR_MS), level].append(
            length or 0.0
        )
    totals_df = replay(
        lambda source: plays.update_hourly_plays(spark, source, database, checkpoint),
        "log_events",
    )
    assert_same_rows(
        totals_df, [(*key, len(group), sum(group)) for key, group in lengths.items()]
    )


def test_title_listeners(spark, database, checkpoint, replay):
    versions = defaultdict(list)
    for event in TABLES["log_events"]:
        if event["artist"] and event["song"] and event["userid"]:
            version = event["ts"], event["lastname"], event["firstname"]
            versions[event["song"], event["userid"]].append(version)
    table = replay(
        lambda source: plays.upsert_title_listeners(
            spark, source, database, checkpoint
        ),
        "log_events",
    )
    assert_same_rows(
        table.read(),
        [(*key, *reversed(sorted_rows(group)[-1])) for key, group in versions.items()],
    )


@pytest.mark.parametrize(
    "job, feeds, expected",
    [
        (
            zones.append_trusted_phone_readings,
            ["accelerometer"],
            lake_sql.ACCELEROMETER_TRUSTED,
        ),
        (
            zones.append_trusted_trainer_readings,
            ["step_trainer"],
            lake_sql.STEP_TRAINER_TRUSTED,
        ),
        (zones.append_sensor_pairs, ["accelerometer", "step_trainer"], SENSOR_PAIRS),
    ],
    ids=["phone", "trainer", "pairs"],
)
def test_sensor_streams(
    spark, lake, checkpoint, replay, awkward_data, job, feeds, expected
):
    customers_df = read_dataset(spark, awkward_data, "customer_landing")
    table_names = [f"{feed}_landing" for feed in feeds]
    stored_df = replay(
        lambda *sources: job(lake, *sources, customers_df, checkpoint), *table_names
    )
    assert_matches_sql(stored_df, expected, awkward_data)


def test_customer_stream_ingests_files_once_and_quarantines_malformed_lines(
    spark, lake, checkpoint, crash, tmp_path
):
    # Synthetic records; the truncated line is deliberately malformed.
    opted_in = '{"EMAIL": "ann@example.test", "shareWithResearchAsOfDate": 5}'
    opted_out = '{"email": "ann@example.test", "shareWithResearchAsOfDate": 0}'
    assert zones.append_trusted_customers(lake, checkpoint).count() == 0
    write_files(
        tmp_path / "lake", {"customer/landing/11/a.json": f"{opted_in}\n\n{{cut off"}
    )
    crash(lambda: zones.append_trusted_customers(lake, checkpoint))
    write_files(
        tmp_path / "lake", {"customer/landing/b.json": f"{opted_out}\n{opted_in}"}
    )
    trusted_df = zones.append_trusted_customers(lake, checkpoint)
    assert sorted_rows(trusted_df.select("email")) == [("ann@example.test",)] * 2
    assert sorted_rows(spark.table(f"{lake.database}.customer_trusted_rejects")) == [
        ("11/a.json", 3, "syntax", None, "{cut off")
    ]


def test_raw_sensor_files_get_same_validation_as_batch(
    spark, lake, checkpoint, tmp_path
):
    # Synthetic records; the second line of each file is deliberately malformed.
    files = {
        "accelerometer/landing/p.json": '{"USER": "ann", "timeStamp": 5, "x": 1}\n{"x": "1"}',
        "step_trainer/landing/t.json": '{"serialNumber": "s1", "sensorReadingTime": 5}\njunk',
    }
    write_files(tmp_path / "lake", files)
    owner = {"email": "ann", "serialnumber": "s1", "sharewithresearchasofdate": 1}
    sources = [
        zones.get_watched_landing_folder(lake, table)
        for table in (PHONE_LANDING, TRAINER_LANDING)
    ]
    pairs_df = zones.append_sensor_pairs(
        lake, *sources, make_df(spark, schemas.CUSTOMER, owner), checkpoint
    )
    assert sorted_rows(pairs_df) == [("ann", "s1", 5, None, 1.0, None, None)]
    assert sorted_rows(
        spark.table(f"{lake.database}.sensor_pairs_curated_rejects").drop("raw")
    ) == [
        ("p.json", 2, "type", "x"),
        ("t.json", 2, "syntax", None),
    ]


@pytest.mark.parametrize(
    "holders_then, holders_now", [(32, 34), (33, 34), (32, 30), (33, 30)]
)
def test_unmatched_reading_is_buffered_once_and_joined_to_current_trainer_owners(
    spark, lake, checkpoint, tmp_path, holders_then, holders_now
):
    sources = [
        zones.get_watched_landing_folder(lake, table)
        for table in (PHONE_LANDING, TRAINER_LANDING)
    ]

    def ingest_file(n_owners, path, content):
        write_files(tmp_path / "lake", {path: content})
        customers_df = spark.range(40).selectExpr(
            "string(id) AS email",
            f"IF(id < {n_owners}, 's1', 's2') AS serialnumber",
            "1 AS sharewithresearchasofdate",
        )
        return zones.append_sensor_pairs(lake, *sources, customers_df, checkpoint)

    trainer_reading = '{"serialNumber": "s1", "sensorReadingTime": 5}'
    assert (
        ingest_file(
            holders_then, "step_trainer/landing/a.json", trainer_reading
        ).count()
        == 0
    )
    assert spark.read.parquet(f"{checkpoint}/readings").count() == 1
    phone_readings = "\n".join(
        json.dumps({"user": str(n), "timestamp": 5}) for n in range(40)
    )
    pairs_df = ingest_file(holders_now, "accelerometer/landing/a.json", phone_readings)
    assert_same_rows(
        pairs_df,
        [(str(n), "s1", 5, None, None, None, None) for n in range(holders_now)],
    )


def test_zone_files_match_table_when_stream_resumes_after_purge(
    spark, lake, checkpoint, tmp_path
):
    def ingest_customers(file_stem, *records):
        # Synthetic records.
        keys = ("email", "lastUpdateDate", "shareWithResearchAsOfDate")
        lines = "\n".join(json.dumps(dict(zip(keys, record))) for record in records)
        write_files(tmp_path / "lake", {f"customer/landing/{file_stem}.json": lines})
        return zones.append_trusted_customers(lake, checkpoint)

    ingest_customers("a", ("ann", 1, 1), ("bo", 1, 1), ("bo", 2, 0))
    purge_withdrawn(lake)
    trusted_df = ingest_customers("b", ("cy", 1, 1))
    for stored_df in (trusted_df, spark.read.json(lake.folder(CUSTOMER_TRUSTED))):
        assert sorted_rows(stored_df.select("email")) == [("ann",), ("cy",)]


def test_backlog_is_read_in_bounded_batches(spark, database, checkpoint, tmp_path):
    play = '{"page": "NextSong", "ts": 5, "length": 2.5}'
    folder = write_files(tmp_path / "events", {f"{n}.json": play for n in range(3)})
    totals_df = plays.update_hourly_plays(
        spark, WatchedFolder(folder, "json", 1), database, checkpoint
    )
    assert sorted_rows(totals_df) == [(datetime(1970, 1, 1), None, 1, 2.5)]
    assert len(list((tmp_path / "checkpoint/progress/commits").glob("[0-9]"))) == 3
    assert len(list((tmp_path / "checkpoint/totals").rglob("*.parquet"))) == 1


def test_batch_rewrites_only_month_partitions_with_new_plays(
    spark, database, checkpoint, crash, tmp_path
):
    february_ts = 31 * 24 * HOUR_MS
    out_of_range_ts = 2**62

    def prepare_job(file_name, *timestamps):
        lines = [json.dumps({"page": "NextSong", "ts": ts}) for ts in timestamps]
        source = WatchedFolder(
            write_files(tmp_path / "events", {file_name: "\n".join(lines)}), "json"
        )
        return lambda: plays.update_hourly_plays(spark, source, database, checkpoint)

    files_before = get_input_files(prepare_job("a.json", 5, february_ts)())
    update_job = prepare_job(
        "b.json", 5, february_ts + 1, february_ts + HOUR_MS, out_of_range_ts
    )
    crash(update_job)
    totals_df = update_job()
    assert {path.parent.name for path in get_input_files(totals_df) & files_before} == {
        "month=1970-01"
    }
    assert sorted_rows(totals_df.select("hour_start", "n_plays")) == [
        (None, 1),
        (datetime(1970, 1, 1), 1),
        (datetime(1970, 2, 1), 2),
        (datetime(1970, 2, 1, 1), 1),
    ]
    files_after = get_input_files(totals_df)
    assert get_input_files(prepare_job("c.json", 5)()) == files_after


def test_history_retains_all_rows_with_bounded_file_count(spark, tmp_path):
    history = HistoryStore(str(tmp_path), "ts", folders_per_day=2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        _, previous_df = history.record(
            create_literal_df(spark, [(5,)], "ts bigint"), batch_id
        )
        assert previous_df.count() == batch_id
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_history_read_is_pruned_to_batch_days_and_late_timestamps(spark, tmp_path):
    history = HistoryStore(str(tmp_path), "ts", max_stragglers=2)
    day_ms = 24 * HOUR_MS

    def record_batch(batch_id, *timestamps):
        return history.record(
            create_literal_df(spark, [(ts,) for ts in timestamps], "ts bigint"),
            batch_id,
        )

    record_batch(0, 1, day_ms, day_ms + 1, 2 * day_ms)
    new_df, previous_df = record_batch(1, day_ms, 2 * day_ms + 1, 2 * day_ms + 2)
    assert sorted_rows(new_df) == [(day_ms,), (2 * day_ms + 1,), (2 * day_ms + 2,)]
    assert sorted_rows(previous_df) == [(day_ms,), (2 * day_ms,)]
    assert not any("day_slot=0/" in path for path in previous_df.inputFiles())
