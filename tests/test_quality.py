import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, expr, lit

from stridebeat import schemas
from stridebeat.operators.frames import create_literal_df
from stridebeat.quality import checks, monitors, queries
from stridebeat.quality import duckdb_sql as sql
from stridebeat.quality.checks import DataQualityError, SqlTestCase
from stridebeat.quality.profiles import profile_columns
from stridebeat.quality.rules import HAS_COLUMNS, NULL_COUNTS, ROW_COUNT, evaluate_rules
from stridebeat.sinks.loads import publish_table
from stridebeat.sinks.tables import TableSpec
from tests.support import (
    assert_matches_sql,
    inject_task_failure,
    sorted_rows,
    query_name,
    sql_rows,
)

CODES = TableSpec(
    "codes",
    schemas.columns(code=schemas.TEXT),
    key="code",
    required=("code",),
    max_bytes={"code": 2},
)


def codes(spark, *values):
    return create_literal_df(spark, [(value,) for value in values], CODES.schema)


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.check_not_empty, sql.CHECK_NOT_EMPTY),
        (queries.check_sql_expectations, sql.CHECK_SQL_EXPECTATIONS),
        (queries.check_row_counts, sql.CHECK_ROW_COUNTS),
        (queries.check_constraints, sql.CHECK_CONSTRAINTS),
        (queries.check_unique_keys, sql.CHECK_UNIQUE_KEYS),
        (queries.check_dimension_joins, sql.CHECK_DIMENSION_JOINS),
        (queries.landing_schema_drift, sql.LANDING_SCHEMA_DRIFT),
        (queries.load_error_report, sql.LOAD_ERROR_REPORT),
        (queries.log_delivery_report, sql.LOG_DELIVERY_REPORT),
    ],
    ids=query_name,
)
def test_query_matches_reference_sql(spark, data, query, expected):
    assert_matches_sql(query(spark, data), expected, data)


def test_row_count_checks_report_failing_tables(spark, database):
    for name, n_rows in {"full": 2, "void": 0, "bare": 0}.items():
        publish_table(spark.range(n_rows), database, name)
    checks.require_not_empty(checks.check_not_empty(spark, database, ["full"]))
    with pytest.raises(DataQualityError, match="empty table: void$") as exc_info:
        checks.require_not_empty(
            checks.check_not_empty(spark, database, ["full", "void", "bare"])
        )
    assert exc_info.value.report.count() == 3

    checks.require_row_counts(
        checks.check_row_counts(spark, database, {"full": 2, "void": 0})
    )
    report = checks.check_row_counts(spark, database, {"full": 3, "void": 0, "bare": 1})
    with pytest.raises(DataQualityError, match=": bare, full$"):
        checks.require_row_counts(report)


def test_sql_cases_use_null_safe_equality(spark):
    inputs = {"numbers": spark.range(3)}
    passing = [
        SqlTestCase("size", "SELECT count(*) FROM numbers; ", 3),
        SqlTestCase("no_row", "SELECT id FROM numbers WHERE id > 5 -- none", None),
    ]
    checks.require_sql_cases(checks.check_sql_cases(spark, passing, inputs))
    failing = SqlTestCase("greatest", "SELECT max(id) FROM numbers WHERE id > 5", 1)
    with pytest.raises(DataQualityError, match=": greatest$"):
        checks.require_sql_cases(
            checks.check_sql_cases(spark, [*passing, failing], inputs)
        )


def test_constraints_check_byte_length_and_treat_empty_string_as_not_null(spark):
    checks.require_constraints(checks.check_constraints(codes(spark, "é", ""), CODES))
    report = checks.check_constraints(codes(spark, "é ", None, "ok"), CODES)
    assert sorted_rows(report.select("rule", "n_checked", "n_violations")) == [
        ("max_bytes", 3, 1),
        ("not_null", 3, 1),
    ]
    with pytest.raises(
        DataQualityError, match=r"code \(max_bytes\), codes.code \(not_null\)"
    ):
        checks.require_constraints(report)


def test_unique_key_check_ignores_null_keys(spark):
    checks.require_unique_keys(
        checks.check_unique_key(codes(spark, None, None, "a", "A"), CODES)
    )
    with pytest.raises(DataQualityError, match=": codes$"):
        checks.require_unique_keys(checks.check_unique_key(codes(spark, "", ""), CODES))


def test_dimension_join_check_fails_on_orphans_and_fan_out_but_allows_null_keys(spark):
    def check_join(*dim_keys):
        return checks.check_dimension_join(
            codes(spark, "a", None), codes(spark, *dim_keys), CODES
        )

    checks.require_dimension_joins(check_join("a", "b", "b", None, None))
    for failing_report in (check_join("b"), check_join("a", "a")):
        with pytest.raises(DataQualityError, match=": codes$"):
            checks.require_dimension_joins(failing_report)


def test_rules_and_profiles_report_zero_counts_for_empty_table(spark):
    results = evaluate_rules(
        codes(spark), "codes", [HAS_COLUMNS, ROW_COUNT, NULL_COUNTS]
    )
    assert sorted_rows(results.drop("table_name")) == [
        ("column_count", "*", 1, True),
        ("null_count", "code", 0, None),
        ("row_count", "*", 0, None),
    ]
    profile = profile_columns(codes(spark), "codes")
    assert sorted_rows(profile) == [("codes", "code", "string", 0, 0, 0)]


def test_profiles_count_distinct_values_exactly(spark):
    profile = profile_columns(codes(spark, "a", "a", "A", "", None), "codes")
    assert sorted_rows(profile) == [("codes", "code", "string", 5, 4, 3)]


def test_column_count_rule_does_not_scan_rows(spark):
    assert (
        evaluate_rules(inject_task_failure(codes(spark, "a")), "codes", [HAS_COLUMNS])
        .first()
        .passed
    )


def test_flags_injected_anomalies_but_not_weekly_seasonality(spark):
    rng, monday = random.Random(0), date(2024, 11, 4)
    daily_counts = []
    for offset in range(56):
        n_rows = round(rng.gauss(1, 0.03) * (3000 if offset % 7 > 4 else 1000))
        daily_counts.append([monday + timedelta(offset), n_rows, n_rows // 100])
    outage = daily_counts[10]
    volume_spike = daily_counts[22]
    null_spike = daily_counts[31]
    outage[1:] = 0, 0
    volume_spike[1:] = 3000, 30
    null_spike[2] = 200
    bad_date_counts = [(None, 5, 5), (date(1970, 1, 21), 1, 0)]
    df = (
        create_literal_df(
            spark, daily_counts + bad_date_counts, "day date, n_rows int, n_nulls int"
        )
        .selectExpr(
            "day", "n_nulls", "posexplode(array_repeat(1, n_rows)) AS (n, value)"
        )
        .selectExpr("day", "IF(n < n_nulls, NULL, value) AS value")
    )
    alerts = monitors.flag_anomalies(
        monitors.compute_daily_metrics({"feed": (df, col("day"))})
    )
    assert alerts.select("day").distinct().count() == len(
        daily_counts + bad_date_counts
    )
    assert sorted_rows(
        alerts.filter("is_anomaly").selectExpr("day", "column_name", "score > 0")
    ) == [
        (outage[0], "*", False),
        (volume_spike[0], "*", True),
        (null_spike[0], "value", True),
    ]
    unscored_df = alerts.filter("is_anomaly IS NULL").select("day", "status").distinct()
    assert sorted_rows(unscored_df) == [
        (None, "undated"),
        (date(1970, 1, 21), "stray_date"),
    ]


def test_flags_every_day_of_long_or_ongoing_outage_and_no_healthy_days(spark):
    rng, monday = random.Random(0), date(2024, 1, 1)
    outages = {
        "month": range(30, 61),
        "two months": range(30, 90),
        "running": range(40, 120),
        "trickle": range(30, 90),
        "never": range(120),
    }

    def make_feed(name):
        outage_scale = 0.01 if name == "trickle" else 0
        baseline = [
            rng.gauss(1, 0.02) * (900 if n % 7 > 4 else 300) for n in range(120)
        ]
        daily_counts = [
            (n, round(x * (outage_scale if n in outages[name] else 1)))
            for n, x in enumerate(baseline)
        ]
        df = create_literal_df(spark, daily_counts, "n int, n_rows int")
        day = date_add(lit(monday), "n")
        return df.selectExpr("explode(array_repeat(n, n_rows)) AS n"), day

    feeds = {name: make_feed(name) for name in outages}
    for as_of, overdue in ((None, []), (monday + timedelta(121), [120, 121])):
        alerts = monitors.flag_anomalies(
            monitors.compute_daily_metrics(feeds, as_of=as_of)
        )
        assert sorted_rows(alerts.filter("is_anomaly").select("feed", "day")) == sorted(
            (name, monday + timedelta(n))
            for name in outages
            for n in [*outages[name], *overdue]
        )


def test_series_with_insufficient_history_is_not_scored(spark):
    feed = spark.range(3), expr("date_add(DATE '2024-11-01', int(id))")
    alerts = monitors.flag_anomalies(monitors.compute_daily_metrics({"new": feed}))
    assert sorted_rows(alerts.select("is_anomaly", "status").distinct()) == [
        (None, "not_scored")
    ]


def test_alert_row_counts_reconcile_with_source_feeds(spark, data):
    row_counts = queries.load_anomaly_alerts(spark, data).filter("metric = 'row_count'")
    totals = sorted_rows(row_counts.groupBy("feed").sum("observed"))
    assert len(totals) == 3
    assert all(
        sql_rows(f"SELECT count(*) FROM {feed}", data) == [(n,)] for feed, n in totals
    )
