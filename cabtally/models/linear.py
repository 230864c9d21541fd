"""Shared features and training code for the duration and long-trip models.

Both are regularized linear models in Spark ML. They are trained on pre-aggregated groups of similar
trips, weighted by trip count, so the trips are scanned once and the solver iterates over few rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.places import AREA_GRID
from cabtally.functions.times import is_weekend
from cabtally.periods import DEFAULT_YEAR, Period
from cabtally.workspace import materialize

TRAINING_PERIOD = Period(DEFAULT_YEAR.start, date(2016, 11, 1))
HELD_OUT_PERIOD = Period(TRAINING_PERIOD.end, DEFAULT_YEAR.end)

# Feature hashing keeps the model size fixed, even if bad coordinates produce many spurious areas.
NUM_HASHED_FEATURES = 2**14


def categorical_features() -> dict[str, Column]:
    """Return the categorical features of a pickup. Trips with an unknown location share a separate area."""
    return {
        "day_hour": is_weekend().cast("int") * 24 + F.hour("pickup_ts"),
        "area": F.hash(*AREA_GRID.nullable_keys),
    }


def fit_grouped_model(
    training_df: DataFrame,
    estimator: Estimator,
    numeric_cols: Sequence[str],
    l2_penalty: float,
) -> PipelineModel | None:
    """Fit `estimator` to the `label` of pre-aggregated rows weighted by `trips`, or return None for empty input.

    `l2_penalty` is a ridge term that does not scale with the data size. It shrinks the coefficients
    of areas with few trips and has little effect on those with many.
    """
    training_df = materialize(training_df)
    (total_trips,) = training_df.agg(F.sum("trips")).first()
    if not total_trips:
        return None
    categorical_cols = list(categorical_features())
    hasher = FeatureHasher(
        inputCols=[*categorical_cols, *numeric_cols],
        categoricalCols=categorical_cols,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    estimator.setParams(
        weightCol="trips",
        regParam=l2_penalty / total_trips,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, estimator]).fit(training_df)
