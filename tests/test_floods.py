"""Join skew tests: small results must stay cheap to compute when both sides share a hot key.

All rows are synthetic. A naive many-to-many join would produce 40 billion rows.
"""

import pytest

from stridebeat import schemas
from stridebeat.lake.consent import get_trainer_owners
from stridebeat.lake.sizes import count_mismatched_training_rows
from stridebeat.motion.distance_model import examples
from stridebeat.motion.pairing import pair_nearest_readings
from stridebeat.quality.checks import check_unique_key
from stridebeat.star import transforms
from stridebeat.star.model import HOURLY
from stridebeat.star.reconciliation import reconcile_facts

N_ROWS = 200_000


def generate_rows(spark, schema, **column_exprs):
    """Generate `N_ROWS` rows from SQL expressions over `id`, leaving other columns null."""
    select_exprs = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    return spark.range(N_ROWS).selectExpr(*select_exprs).to(schema)


@pytest.fixture
def music(spark):
    """Return duplicates of one play event and duplicates of its song catalogue record."""
    play_exprs = {"page": "'NextSong'", "ts": 1, "userid": "'7'", "sessionid": 1}
    return (
        generate_rows(
            spark, schemas.EVENT, song="'Hit'", artist="'Ash'", length=1, **play_exprs
        ),
        generate_rows(
            spark,
            schemas.SONG,
            title="'Hit'",
            artist_name="'Ash'",
            duration=1,
            artist_id="'A'",
        ),
    )


@pytest.fixture
def sensors(spark):
    """Return customers sharing a serial number, one phone reading each, and duplicate trainer readings."""
    customer_exprs = {
        "email": "string(id)",
        "serialnumber": "'s1'",
        "sharewithresearchasofdate": 1,
    }
    phone_exprs = {
        "user": "string(id)",
        "timestamp": "id * 1000",
        "x": 0,
        "y": 0,
        "z": 0,
    }
    trainer_exprs = {
        "serialnumber": "'s1'",
        "sensorreadingtime": 5000,
        "distancefromobject": 1,
    }
    return (
        generate_rows(spark, schemas.CUSTOMER, **customer_exprs),
        generate_rows(spark, schemas.PHONE_READING, **phone_exprs),
        generate_rows(spark, schemas.TRAINER_READING, **trainer_exprs),
    )


def test_warehouse_facts_and_reconciliation_handle_skew(music):
    assert transforms.build_songplay_candidates(*music).count() == 1
    (daily_counts,) = reconcile_facts(*music).collect()
    assert (daily_counts.n_hourly_rows, daily_counts.n_warehouse_rows) == (
        N_ROWS * N_ROWS,
        1,
    )


def test_unique_key_check_handles_skew(music):
    facts_df = transforms.build_weighted_songplays(*music, ["songplay_id"])
    assert [
        row.n_rows for row in check_unique_key(facts_df, HOURLY["songplays"]).collect()
    ] == [N_ROWS * N_ROWS]


def test_sensor_pairing_by_owner_handles_skew(sensors):
    customers_df, phone_df, trainer_df = sensors
    owners_df = get_trainer_owners(customers_df)
    assert [
        row.email for row in examples(owners_df, phone_df, trainer_df).collect()
    ] == ["5"]
    nearest_df = pair_nearest_readings(owners_df, phone_df, trainer_df)
    assert tuple(nearest_df.selectExpr("count(*)", "count(offset_ms)").first()) == (
        N_ROWS,
        1,
    )


def test_training_table_audit_handles_skew(sensors):
    (daily_counts,) = count_mismatched_training_rows(*sensors).collect()
    assert (daily_counts.n_rows, daily_counts.n_same_person) == (
        N_ROWS * N_ROWS,
        N_ROWS,
    )
