"""Tests for the sensor data lake. All customers and raw records here are synthetic."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stridebeat import schemas
from stridebeat.cli import main
from stridebeat.lake import duckdb_sql as sql
from stridebeat.lake import model, queries
from stridebeat.lake.cleansing import parse_birthday
from stridebeat.lake.consent import get_trainer_owners
from stridebeat.lake.owners import (
    join_by_owner,
    rename_phone_join_keys,
    flag_skewed_serials,
    with_owner_email,
)
from stridebeat.lake.zones import Lake
from stridebeat.motion.duckdb_sql import SENSOR_PAIRS
from stridebeat.plans import lake as jobs
from stridebeat.plans.purge import purge_withdrawn
from stridebeat.plans.sql_jobs import SqlJob, run_sql_job
from stridebeat.quality.checks import DataQualityError
from stridebeat.quality.rules import RESULTS_TABLE, Rule
from stridebeat.sinks.tables import drop_tables, create_scratch_database
from stridebeat.sources.datasets import read_landing
from tests.support import (
    assert_matches_sql,
    inject_task_failure,
    expect_task_failure,
    unregister_tables,
    make_df,
    sorted_rows,
    query_name,
    write_files,
)


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.customer_trusted, sql.CUSTOMER_TRUSTED),
        (queries.accelerometer_trusted, sql.ACCELEROMETER_TRUSTED),
        (queries.step_trainer_trusted, sql.STEP_TRAINER_TRUSTED),
        (queries.customer_curated, sql.CUSTOMER_CURATED),
        (queries.machine_learning_curated, sql.MACHINE_LEARNING_CURATED),
        (queries.training_pair_audit, sql.TRAINING_PAIR_AUDIT),
        (queries.evaluate_rules, sql.EVALUATE_RULES),
        (queries.zone_job_from_sql, sql.TRAINER_DAILY),
        (queries.customer_cleansing, sql.CLEANSED_CUSTOMERS),
        (queries.consent_withdrawal_purge, sql.CONSENT_WITHDRAWAL_PURGE),
        (
            queries.step_trainer_of_curated_customers,
            sql.STEP_TRAINER_OF_CURATED_CUSTOMERS,
        ),
        (queries.filter_rows_sharing, sql.FILTER_ROWS_SHARING),
        (queries.consent_audit, sql.CONSENT_AUDIT),
        (queries.duplicate_serial_numbers, sql.DUPLICATE_SERIAL_NUMBERS),
        (queries.customer_identity_groups, sql.CUSTOMER_IDENTITY_GROUPS),
        (queries.serial_owner_recovery, sql.SERIAL_OWNER_RECOVERY),
        (queries.zone_json_export, sql.ZONE_JSON_EXPORT),
        (queries.consent_periods, sql.CONSENT_PERIODS),
        (queries.accelerometer_current_consent, sql.ACCELEROMETER_CURRENT_CONSENT),
    ],
    ids=query_name,
)
def test_query_matches_reference_sql(spark, data, query, expected):
    assert_matches_sql(query(spark, data), expected, data)


@pytest.mark.parametrize("crowd_size", [0, 2, 100])
def test_readings_join_once_per_owner_at_any_skew_threshold(
    spark, awkward_data, crowd_size
):
    customers, phone, trainer = read_landing(spark, awkward_data)
    owners = flag_skewed_serials(get_trainer_owners(customers), crowd_size)
    pairs = join_by_owner(
        with_owner_email(trainer, owners),
        rename_phone_join_keys(phone),
        owners.filter("is_crowded"),
    )
    assert_matches_sql(
        pairs.select(model.SENSOR_PAIR_SCHEMA.names), SENSOR_PAIRS, awkward_data
    )


def customer(name, serial, consent_date, updated=1):
    dates = {"shareWithResearchAsOfDate": consent_date, "lastUpdateDate": updated}
    return json.dumps(
        {"email": f"{name}@example.test", "serialNumber": serial, **dates}
    )


@pytest.fixture
def lake(spark, database, tmp_path):
    """Ann and Bo consent and share a trainer; Cy does neither. All readings share a timestamp."""
    customers = [
        customer("ann", "s1", 5),
        customer("bo", "s1", 5),
        customer("cy", "s2", 0),
    ]
    phone_readings = [
        json.dumps({"USER": f"{name}@example.test", "timeStamp": 10, "x": 0.5})
        for name in ("ann", "bo", "cy")
    ]
    trainer_readings = [
        json.dumps({"sensorReadingTime": 10, "serialNumber": s}) for s in ("s1", "s2")
    ]
    files = {
        "customer/landing/2024-11/a.json": "\n".join([*customers, "", "{cut off"]),
        "accelerometer/landing/a.json": "\n".join(phone_readings),
        "step_trainer/landing/a.json.gz": "\n".join(trainer_readings),
    }
    return Lake(spark, write_files(tmp_path / "lake", files), database)


def test_build_writes_all_zones_and_can_be_rerun(spark, lake, tmp_path):
    for _ in range(2):
        assert sorted_rows(jobs.build_lake(lake)) == [
            ("curated", "customer_curated", 10, 2),
            ("curated", "machine_learning_curated", 16, 4),
            ("landing", "accelerometer_landing", 5, 3),
            ("landing", "customer_landing", 10, 3),
            ("landing", "step_trainer_landing", 3, 2),
            ("trusted", "accelerometer_trusted", 5, 2),
            ("trusted", "customer_trusted", 10, 2),
            ("trusted", "step_trainer_trusted", 11, 2),
        ]
    assert list((tmp_path / "lake/customer/trusted").rglob("*.json.gz"))
    training_files = (tmp_path / "lake/step_trainer/curated").rglob("*.json")
    training_json = "".join(path.read_text() for path in training_files)
    assert training_json.count("\n") == 4 and "cy@" not in training_json
    assert sorted_rows(
        spark.table(f"{lake.database}.customer_landing_rejects").drop("source")
    ) == [("customer/landing/2024-11/a.json", 5, "syntax", None, "{cut off", "2024-11")]
    rule_results = spark.table(f"{lake.database}.{RESULTS_TABLE}")
    assert sorted_rows(rule_results.groupBy("metric", "passed").count()) == [
        ("column_count", True, 10),
        ("null_count", None, 104),
        ("row_count", None, 10),
    ]


def test_missing_landing_folder_fails_build_without_changing_files(
    spark, lake, tmp_path
):
    jobs.build_lake(lake)
    (tmp_path / "lake/accelerometer/landing").rename(tmp_path / "elsewhere")
    files_before = set((tmp_path / "lake").rglob("*"))
    command = ["lake", "--root", lake.root, "--database", lake.database]
    assert main([*command, "--table", "accelerometer_trusted"]) == 1
    unregister_tables(spark, lake.database)
    assert main(command) == 1
    assert set((tmp_path / "lake").rglob("*")) == files_before


def test_table_is_readable_only_after_successful_write_until_dropped(spark, lake):
    def assert_table_missing():
        assert not spark.catalog.tableExists(lake.name(model.CUSTOMER_TRUSTED))
        with pytest.raises(FileNotFoundError, match="customer_trusted"):
            jobs.publish_curated_customers(lake)

    with expect_task_failure():
        lake.publish(
            model.CUSTOMER_TRUSTED,
            inject_task_failure(make_df(spark, schemas.CUSTOMER, {})),
        )
    assert_table_missing()
    lake.publish(model.CUSTOMER_TRUSTED, make_df(spark, schemas.CUSTOMER))
    unregister_tables(spark, lake.database)
    assert lake.read(model.CUSTOMER_TRUSTED).count() == 0
    drop_tables(spark, lake.database, ["customer_trusted"])
    assert_table_missing()


def test_sql_job_overwrites_data_and_schema_only_on_success(lake):
    def run_job(query, source="customer_landing"):
        return run_sql_job(
            lake, SqlJob("own", "own/curated", query, {"people": source})
        )

    with pytest.raises(FileNotFoundError, match="typo"):
        run_job("FROM people", "typo")
    assert run_job("SELECT email AS value FROM people").count() == 3
    run_job(
        "SELECT DISTINCT TIMESTAMP_NTZ '2024-11-01 00:00:00.000001' AS value FROM people"
    )
    with expect_task_failure():
        run_job("SELECT string(raise_error('broken on purpose')) AS other FROM people")
    assert sorted_rows(lake.read_named("own")) == [
        (datetime(2024, 11, 1, microsecond=1),)
    ]


def test_sql_job_records_custom_rule_results_without_blocking_write(lake):
    threshold_rule = Rule(
        "largest", lambda df: {"n": F.max("n")}, lambda observed: observed > 9
    )
    job = SqlJob(
        "own", "own/curated", "SELECT count(*) AS n FROM c", {"c": "customer_landing"}
    )
    assert sorted_rows(run_sql_job(lake, job, [threshold_rule])) == [(3,)]
    rule_results = lake.read_named(RESULTS_TABLE).select("metric", "observed", "passed")
    assert sorted_rows(rule_results) == [("largest", 3, False)]


@pytest.mark.parametrize(
    "name, folder",
    [
        ("own", "../own"),
        ("own", "customer"),
        ("own", ""),
        ("customer_landing", "customer/landing"),
    ],
)
def test_sql_job_cannot_overwrite_other_data(lake, name, folder):
    with pytest.raises(ValueError):
        run_sql_job(lake, SqlJob(name, folder, "SELECT 1", {}))


def test_parse_birthday_accepts_only_valid_dates_in_supported_formats(spark):
    leap_day = date(2000, 2, 29)
    expected = {
        "2000-02-29": leap_day,
        "29/02/2000": leap_day,
        "1900-01-01": date(1900, 1, 1),
    }
    expected |= dict.fromkeys(
        ["1900-02-29", "31/12/1899", "2000-2-9", "2000-02-29\n", "", None]
    )
    customers = make_df(
        spark, schemas.CUSTOMER, *[{"birthday": text} for text in expected]
    )
    parsed = customers.select("birthday", parse_birthday(col("birthday")))
    assert dict(parsed.collect()) == expected


def test_zone_jobs_run_standalone_without_shared_catalog(spark, lake):
    with pytest.raises(FileNotFoundError, match="customer_trusted"):
        jobs.publish_trusted_phone_readings(lake)
    for job in jobs.ZONE_JOBS.values():
        published = job(Lake(spark, lake.root, create_scratch_database(spark)))
    assert published.count() == 4


def test_failed_publish_preserves_existing_rows(lake):
    trusted = jobs.publish_trusted_customers(lake)
    with pytest.raises(Exception, match="broken on purpose"):
        lake.publish(model.CUSTOMER_TRUSTED, inject_task_failure(trusted))
    assert lake.read(model.CUSTOMER_TRUSTED).count() == 2


def test_failing_or_invalid_rule_does_not_block_write(spark, lake, caplog):
    failing_rule = Rule(
        "row_count", lambda df: {"*": count("*")}, lambda observed: observed > 9
    )
    invalid_rule = Rule("typo", lambda df: {"*": count("no_such_column")})
    for n_rows, rule in enumerate([failing_rule, invalid_rule], start=1):
        lake_with_rule = Lake(spark, lake.root, lake.database, [rule])
        customers = make_df(spark, schemas.CUSTOMER, *[{}] * n_rows)
        assert (
            lake_with_rule.publish(model.CUSTOMER_TRUSTED, customers).count() == n_rows
        )
    rule_results = spark.table(f"{lake.database}.{RESULTS_TABLE}").drop(
        "run_id", "evaluated_at"
    )
    assert sorted_rows(rule_results) == [
        ("customer/trusted", "customer_trusted", "row_count", "*", 1, False)
    ]
    assert "could not publish rule outcomes" in caplog.text


def test_purge_removes_withdrawn_customers_and_preserves_others(
    lake, tmp_path, monkeypatch
):
    jobs.build_lake(lake)
    withdrawal = customer("bo", "s1", None, updated=2)
    write_files(tmp_path / "lake", {"customer/landing/b.json": withdrawal})
    with monkeypatch.context() as patch, pytest.raises(
        DataQualityError, match="customer_trusted"
    ):
        patch.setattr(Lake, "publish", lambda *_: None)
        purge_withdrawn(lake)

    assert sorted_rows(purge_withdrawn(lake)) == [("bo@example.test", 2, 1, 1, 1)]
    for table in model.TRUSTED_TABLES + model.CURATED_TABLES:
        (line,) = lake.spark.read.text(
            lake.folder(table), recursiveFileLookup=True
        ).collect()
        assert "ann@" in line.value and "bo@" not in line.value
    files_before = set((tmp_path / "lake").rglob("*"))
    assert sorted_rows(purge_withdrawn(lake)) == [("bo@example.test", 2, 0, 0, 0)]
    assert set((tmp_path / "lake").rglob("*")) == files_before


def test_build_excluding_withdrawn_customers_leaves_nothing_to_purge(lake, tmp_path):
    write_files(
        tmp_path / "lake",
        {"customer/landing/b.json": customer("bo", "s1", 0, updated=2)},
    )
    table_sizes = jobs.build_lake(replace(lake, omits_withdrawn=True))
    assert {row.n_rows for row in table_sizes.collect() if row.zone != "landing"} == {1}
    assert sorted_rows(purge_withdrawn(lake)) == [("bo@example.test", 2, 0, 0, 0)]


def test_undeclared_fields_evolve_trusted_schema_and_persist_after_purge(
    lake, tmp_path
):
    consenting_customer = {"email": "di@example.test", "shareWithResearchAsOfDate": 5}
    records = [
        {**consenting_customer, "heightCm": 170, "app.v": {"os": ["x"]}, "tag": 1},
        {"HEIGHTCM": 171.5, "tag": "no consent"},
        {**consenting_customer, "registrationDate": "malformed on purpose"},
    ]
    jobs.publish_trusted_customers(lake)
    write_files(
        tmp_path / "lake",
        {"customer/landing/b.json": "\n".join(map(json.dumps, records))},
    )
    widened = jobs.publish_widened_customers(lake)
    assert widened.dtypes[10:] == [
        ("app.v", "string"),
        ("heightcm", "double"),
        ("tag", "string"),
    ]
    assert widened.count() == 3

    write_files(
        tmp_path / "lake",
        {"customer/landing/c.json": customer("bo", "s1", 0, updated=2)},
    )
    purge_withdrawn(lake)
    remaining_rows = lake.read(model.CUSTOMER_TRUSTED).collect()
    assert sorted((row.email, *row[10:]) for row in remaining_rows) == [
        ("ann@example.test", None, None, None),
        ("di@example.test", '{"os":["x"]}', 170.0, "1"),
    ]
