"""Predict the probability of a long trip from the pickup location and time."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.measures import finite_distance
from cabtally.functions.places import has_known_point
from cabtally.models.linear import (
    HELD_OUT_PERIOD,
    TRAINING_PERIOD,
    fit_grouped_model,
    categorical_features,
)
from cabtally.operators.aggregates import row_count
from cabtally.periods import Period
from cabtally.session import create_empty_df
from cabtally.sources.tables import read_trips
from cabtally.workspace import make_temp_path

LONG_DISTANCE = 5
# Inverse of the prior variance of an area's or an hour's effect on the log-odds.
PRIOR_PRECISION = 1


def label_long_trips(
    trips: DataFrame, period: Period, long_distance: float = LONG_DISTANCE
) -> DataFrame:
    """Return the period's trips with a known location and a positive distance, labelled with `is_long`."""
    valid_trips = period.select(trips).where(
        has_known_point() & (finite_distance() > 0)
    )
    return valid_trips.withColumn("is_long", F.col("trip_distance") > long_distance)


def fit_long_trip_model(
    trips: DataFrame, period: Period, long_distance: float = LONG_DISTANCE
) -> PipelineModel | None:
    """Fit a logistic regression on pickup area and hour, or return None if there is no training data."""
    training_df = (
        label_long_trips(trips, period, long_distance)
        .withColumns(categorical_features())
        .groupBy(
            *categorical_features(), F.col("is_long").cast("double").alias("label")
        )
        .agg(row_count("trips"))
    )
    return fit_grouped_model(
        training_df, LogisticRegression(family="binomial"), [], PRIOR_PRECISION
    )


def predict_long_trips(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add the `probability` of a long trip, using only the pickup time and location."""
    predictions = model.transform(trips.withColumns(categorical_features()))
    return predictions.select(
        *trips.columns, F.get(vector_to_array("probability"), 1).alias("probability")
    )


def predicted_long_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a long-trip model, then reload it and score the held-out trips."""
    trips = read_trips(spark, data_dir)
    model = fit_long_trip_model(trips, TRAINING_PERIOD)
    if model is None:
        return create_empty_df(
            spark, "trip_id bigint, is_long boolean, probability double"
        )
    model_path = make_temp_path(spark, "long-trip-model")
    model.save(model_path)
    predictions = predict_long_trips(
        PipelineModel.load(model_path), label_long_trips(trips, HELD_OUT_PERIOD)
    )
    return predictions.select("trip_id", "is_long", "probability")
