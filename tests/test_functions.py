import hashlib
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, lit

from stridebeat import schemas
from stridebeat.functions import text, times
from stridebeat.functions.keys import hash_key, row_digest
from stridebeat.functions.sql_text import identifier, quote_literal
from stridebeat.operators.frames import create_literal_df


def evaluate(spark, function, values, data_type):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_timestamps_are_truncated_toward_zero(spark):
    epoch = datetime(1970, 1, 1)
    values = [1_541_289_600_796, 999, -999, -1000, None]
    assert evaluate(spark, times.epoch_ms_to_timestamp, values, "bigint") == [
        datetime(2018, 11, 4),
        epoch,
        epoch,
        epoch - timedelta(seconds=1),
        None,
    ]


@pytest.mark.parametrize(
    "function",
    [times.epoch_ms_to_timestamp, times.hour_start, times.utc_date, times.week_start],
)
def test_out_of_range_timestamps_return_null(spark, function):
    assert evaluate(spark, function, [2**63 - 1, -(2**63)], "bigint") == [None, None]


def test_date_hour_and_week_round_down(spark):
    assert evaluate(spark, times.utc_date, [-1, 0], "bigint") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    assert evaluate(spark, times.utc_hour, [-1, times.HOUR_MS], "bigint") == [23, 1]
    assert evaluate(spark, times.hour_start, [-1], "bigint") == [
        datetime(1969, 12, 31, 23)
    ]
    sunday_end_ms = 4 * times.DAY_MS - 1
    monday_start_ms = 4 * times.DAY_MS
    assert evaluate(
        spark, times.week_start, [sunday_end_ms, monday_start_ms], "bigint"
    ) == [
        date(1969, 12, 29),
        date(1970, 1, 5),
    ]


def test_calendar_uses_iso_weeks_and_counts_weekdays_from_sunday(spark):
    timestamps = [datetime(2024, 12, 31, 23), datetime(2024, 3, 10, 2, 30)]
    parts = evaluate(
        spark, lambda c: array(*times.calendar_parts(c)), timestamps, "timestamp_ntz"
    )
    assert parts == [[23, 31, 1, 12, 2024, 2], [2, 10, 10, 3, 2024, 0]]


def test_hash_key_propagates_nulls_and_ignores_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    keys = evaluate(
        spark, lambda c: hash_key(lit(139), c), [dst_gap_time, None], "timestamp_ntz"
    )
    assert keys == [hashlib.md5(b"1392024-03-10 02:30:00").hexdigest(), None]


def test_row_digest_is_unique_per_distinct_row(spark):
    strings = [None, "", "a", "aa"]
    rows = [(a, b, x) for a in strings for b in strings for x in (None, 0.0, -0.0, 1.0)]
    df = create_literal_df(spark, rows * 2, "a string, b string, x double")
    assert df.select(row_digest(df.columns)).distinct().count() == df.distinct().count()


def test_normalisation_only_changes_spaces_and_ascii_letters(spark):
    assert evaluate(spark, text.fold_spelling, ["  AÉ b\t ", None], "string") == [
        "aÉ b\t",
        None,
    ]


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            schemas.INT,
            {"-007": -7, "2147483648": None, "+1": None, " 1": None, "1\n": None},
        ),
        (
            schemas.DOUBLE,
            {"1.5e1": 15.0, "-2": -2.0, "NaN": None, "1.5d": None, "": None},
        ),
        (schemas.TEXT, {" as is ": " as is "}),
    ],
)
def test_strict_parsing(spark, data_type, cases):
    parsed = evaluate(spark, lambda c: text.parse_as(c, data_type), cases, "string")
    assert parsed == list(cases.values())


def test_parses_integers_in_scientific_notation_exactly(spark):
    cases = {
        "1.73080E+12": 1_730_800_000_000,
        "9.223372036854775807e18": 2**63 - 1,
        "9.223372036854775808e18": None,
        "-1200e-2": -12,
        "0.000": 0,
        "12.0": 12,
        "1.5": None,
        "1.00000000000000000000000000000000000000001": None,
        "1e400": None,
        "1e99999999999": None,
        "soon": None,
        None: None,
    }
    assert evaluate(spark, text.parse_whole_number, cases, "string") == list(
        cases.values()
    )


def test_sql_quoting_escapes_special_characters(spark):
    name, value = "a`b.c", "it's a \\ and ''"
    row = spark.sql(f"SELECT {quote_literal(value)} AS {identifier(name)}").first()
    assert row.asDict() == {name: value}
