"""Linear regression that predicts trainer distance from phone accelerometer readings.

The relationship is close to linear, but a dropped or shaken phone produces outliers that bias an
ordinary fit. Two least-squares models are therefore fitted, one on the raw axes and one with
outliers replaced by the axis mean, and the one with the lower mean absolute training error is
selected. Both are solved from means and covariances, which Spark aggregates in a single pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    stddev_pop,
    struct,
    when,
)

from stridebeat.lake.owners import (
    join_by_owner,
    rename_phone_join_keys,
    flag_skewed_serials,
    with_owner_email,
)
from stridebeat.motion.activity import AXES
from stridebeat.operators.frames import drop_nulls
from stridebeat.scratch import materialize

TARGET = "distancefromobject"

# Values more than this many standard deviations from the axis mean are outliers.
SPIKE_SIGMAS = 4.0


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of feature expressions plus an intercept."""

    features: Sequence[Column]
    weights: Sequence[float]
    intercept: float

    def prediction(self) -> Column:
        """Return the model's prediction as a Spark expression."""
        terms = (
            feature * weight for feature, weight in zip(self.features, self.weights)
        )
        return sum(terms, lit(self.intercept))


def examples(owners: DataFrame, phone: DataFrame, trainer: DataFrame) -> DataFrame:
    """Join distinct trainer and phone readings on owner and timestamp.

    Readings with a null axis, or in which the trainer did not detect a foot, are excluded.
    """
    owners = flag_skewed_serials(owners)
    # Deduplicate both sides first to avoid fan-out in the join.
    trainer_readings = with_owner_email(
        trainer.filter(col(TARGET) >= 0), owners
    ).distinct()
    phone_readings = rename_phone_join_keys(drop_nulls(phone, AXES)).distinct()
    paired = join_by_owner(
        trainer_readings, phone_readings, owners.filter("is_crowded")
    )
    return paired.select("email", "serialnumber", "sensorreadingtime", *AXES, TARGET)


def train(train_df: DataFrame) -> LinearModel | None:
    """Fit a linear model of distance on the axes, or return None if there are no examples."""
    raw_features = [col(axis).cast("double") for axis in AXES]
    n_examples, means, stddevs = train_df.agg(
        count("*"),
        array(*map(avg, raw_features)),
        array(*map(stddev_pop, raw_features)),
    ).first()
    if n_examples == 0:
        return None
    despiked_features = [
        when(F.abs(axis - mean) <= SPIKE_SIGMAS * stddev, axis).otherwise(mean)
        for axis, mean, stddev in zip(raw_features, means, stddevs)
    ]
    feature_sets = [raw_features, despiked_features]
    moments = train_df.agg(
        *[_compute_moments(features) for features in feature_sets]
    ).first()
    models = [
        _solve_linear_model(features, *stats)
        for features, stats in zip(feature_sets, moments)
    ]
    errors = train_df.agg(
        *[avg(F.abs(m.prediction() - col(TARGET))) for m in models]
    ).first()
    return models[int(np.argmin(errors))]


def _compute_moments(features: Sequence[Column]) -> Column:
    """Aggregate the feature and target means, and each feature's covariance with all variables."""
    variables = [*features, col(TARGET)]
    cov_rows = [
        array(*[covar_pop(feature, other) for other in variables])
        for feature in features
    ]
    return struct(array(*map(avg, variables)), array(*cov_rows))


def _solve_linear_model(
    features: Sequence[Column], means: list[float], covariances: list[list[float]]
) -> LinearModel:
    cov_matrix = np.array(covariances)
    # Standardize the features so that one high-variance axis does not mask the others.
    scale = np.sqrt(np.where(cov_matrix.diagonal() > 0, cov_matrix.diagonal(), 1.0))
    correlations = cov_matrix[:, :-1] / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(correlations, cov_matrix[:, -1] / scale, rcond=1e-12)[0] / scale
    )
    return LinearModel(
        features, weights.tolist(), float(means[-1] - weights @ means[:-1])
    )


def score_later_examples(
    owners: DataFrame, phone: DataFrame, trainer: DataFrame, train_before_ms: int
) -> DataFrame:
    """Train on examples before the cutoff and return the rest with `predicted_distance` added."""
    examples_df = materialize(examples(owners, phone, trainer))
    is_training = col("sensorreadingtime") < train_before_ms
    model = train(examples_df.filter(is_training))
    prediction = model.prediction() if model else lit(None).cast("double")
    return examples_df.filter(~is_training).withColumn("predicted_distance", prediction)
