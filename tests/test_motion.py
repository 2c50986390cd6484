import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stridebeat.lake.consent import get_trainer_owners
from stridebeat.motion import distance_model, queries
from stridebeat.motion import duckdb_sql as sql
from stridebeat.motion.activity import QUANTILES
from stridebeat.operators.frames import create_literal_df
from stridebeat.sources.datasets import read_landing
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sorted_rows,
    query_name,
    sql_rows,
)

TRAINING_END_MS = 1_734_652_800_000
EXAMPLE_SCHEMA = "x float, y float, z float, distancefromobject int"


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.trainer_workouts, sql.TRAINER_WORKOUTS),
        (queries.customer_daily_motion, sql.CUSTOMER_DAILY_MOTION),
        (queries.sensor_nearest_reading, sql.SENSOR_NEAREST_READING),
    ],
    ids=query_name,
)
def test_query_matches_reference_sql(spark, data, query, expected):
    assert_matches_sql(query(spark, data), expected, data)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data):
    estimated = sorted_rows(queries.approx_sensor_quantiles(spark, data))
    exact = sorted_rows(sql_rows(sql.SORTED_SENSOR_VALUES, data))
    assert [row[:3] for row in estimated] == [
        (*group, len(values)) for *group, values in exact
    ]
    for (_, _, n, *estimates), (*_, values) in zip(estimated, exact):
        for q, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (q + 0.002) * n + 1
            assert bisect_right(values, estimate) >= (q - 0.002) * n - 1


def test_scores_all_holdout_examples(spark, data):
    scored = queries.step_distance_model(spark, data)
    holdout_sql = f"{sql.DISTANCE_EXAMPLES} AND sensorreadingtime >= {TRAINING_END_MS}"
    assert_matches_sql(scored.drop("predicted_distance"), holdout_sql, data)
    assert np.isfinite([row.predicted_distance for row in scored.collect()]).all()


def test_holdout_mae_is_no_worse_than_least_squares_baseline(spark, sample_data):
    examples = np.array(
        [row[2:] for row in sql_rows(sql.DISTANCE_EXAMPLES, sample_data)]
    )
    is_train = examples[:, 0] < TRAINING_END_MS
    target = examples[:, 4]
    design_matrix = np.column_stack([np.ones(len(examples)), examples[:, 1:4]])
    weights, *_ = np.linalg.lstsq(design_matrix[is_train], target[is_train])
    baseline_mae = np.abs(design_matrix[~is_train] @ weights - target[~is_train]).mean()
    scored = queries.step_distance_model(spark, sample_data)
    (mae,) = scored.selectExpr(
        "avg(abs(predicted_distance - distancefromobject))"
    ).first()
    assert mae <= 1.01 * baseline_mae


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_data):
    customers, phone, trainer = read_landing(spark, awkward_data)
    is_holdout = col("sensorreadingtime") >= TRAINING_END_MS
    scaled_distance = col("distancefromobject") * when(is_holdout, 5).otherwise(1)

    def predict(readings):
        scored = distance_model.score_later_examples(
            get_trainer_owners(customers), phone, readings, TRAINING_END_MS
        )
        return scored.drop("distancefromobject")

    perturbed = trainer.withColumn("distancefromobject", scaled_distance)
    assert_same_rows(predict(perturbed), predict(trainer))
    untrained_predictions = (
        predict(trainer.filter(is_holdout)).select("predicted_distance").distinct()
    )
    assert sorted_rows(untrained_predictions) == [(None,)]


def test_model_is_robust_to_outliers(spark):
    rng = random.Random(0)
    inliers = [(0.0, 0.0, n / 100, 200 + n) for n in rng.choices(range(-50, 50), k=500)]
    outliers = [(0.0, 0.0, 40.0, 150), (0.0, 0.0, -40.0, 250)]
    model = distance_model.train(
        create_literal_df(spark, inliers + outliers, EXAMPLE_SCHEMA)
    )
    max_error = F.max(F.abs(model.prediction() - col("distancefromobject")))
    assert (
        create_literal_df(spark, inliers, EXAMPLE_SCHEMA).agg(max_error).first()[0] < 1
    )


def test_single_training_example_produces_constant_model(spark):
    model = distance_model.train(
        create_literal_df(spark, [(0.1, 0.2, 0.3, 200)], EXAMPLE_SCHEMA)
    )
    unseen_example = create_literal_df(spark, [(9.0, 9.0, 9.0, 0)], EXAMPLE_SCHEMA)
    assert unseen_example.select(model.prediction()).first()[0] == pytest.approx(200)
