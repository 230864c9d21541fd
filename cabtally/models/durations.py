"""Trip duration models: a linear regression per hour of the day, and a model for per-trip predictions."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import HOUR, elapsed_seconds, is_weekend
from cabtally.models.linear import (
    HELD_OUT_PERIOD,
    TRAINING_PERIOD,
    fit_grouped_model,
    categorical_features,
)
from cabtally.operators.aggregates import row_count
from cabtally.periods import DEFAULT_YEAR, Period
from cabtally.session import create_empty_df
from cabtally.sources.tables import read_trips
from cabtally.workspace import make_temp_path

MAX_DISTANCE = 100
MAX_DURATION_SECONDS = 3 * HOUR

# Offset added to the distance before the log transform, since even the shortest trip takes some time.
START_DISTANCE = 0.2
DISTANCE_BUCKETS_PER_UNIT = 4
# Regularization strength: an area's coefficient is shrunk as if it had this many extra trips with zero effect.
PRIOR_TRIPS = 20


def filter_plausible_trips(trips: DataFrame, period: Period) -> DataFrame:
    """Return the period's trips with `actual_seconds`, excluding obvious meter errors in distance or duration."""
    distance = F.col("trip_distance")
    is_plausible = (
        (distance > 0)
        & (distance <= MAX_DISTANCE)
        & elapsed_seconds().between(1, MAX_DURATION_SECONDS)
    )
    return (
        period.select(trips)
        .where(is_plausible)
        .withColumn("actual_seconds", elapsed_seconds())
    )


def duration_lines(trips: DataFrame, period: Period) -> DataFrame:
    """Fit a least-squares regression of duration on distance for each day type and pickup hour.

    The coefficients and `r_squared` are null for groups with fewer than two distinct distances.
    `r_squared` is also null if all durations are equal.
    """
    distance = F.col("trip_distance")
    seconds = F.col("actual_seconds").cast("double")
    covariance = F.covar_pop(distance, seconds)
    slope = F.when(
        F.min(distance) < F.max(distance), F.try_divide(covariance, F.var_pop(distance))
    )
    r_squared = F.when(
        F.min(seconds) < F.max(seconds),
        F.try_divide(slope * covariance, F.var_pop(seconds)),
    )
    day_type = F.when(is_weekend(), "weekend").otherwise("workday")
    return (
        filter_plausible_trips(trips, period)
        .groupBy(day_type.alias("day_type"), F.hour("pickup_ts").alias("pickup_hour"))
        .agg(
            row_count("trips"),
            (F.avg(seconds) - slope * F.avg(distance)).alias("base_seconds"),
            slope.alias("seconds_per_unit"),
            r_squared.alias("r_squared"),
        )
    )


def fit_duration_model(trips: DataFrame, period: Period) -> PipelineModel | None:
    """Fit a duration model on the period's plausible trips, or return None if there are none.

    The model is linear in log duration because traffic has a multiplicative rather than additive
    effect. A prediction is a function of distance multiplied by factors for the hour and the area.
    """
    distance_features = _distance_features()
    training_df = (
        filter_plausible_trips(trips, period)
        .withColumns(categorical_features() | distance_features)
        .groupBy(
            *categorical_features(),
            F.floor(F.col("log_distance") * DISTANCE_BUCKETS_PER_UNIT).alias("band"),
        )
        .agg(
            row_count("trips"),
            F.avg(F.log("actual_seconds")).alias("label"),
            *(F.avg(c).alias(c) for c in distance_features),
        )
    )
    return fit_grouped_model(
        training_df, LinearRegression(), list(distance_features), PRIOR_TRIPS
    )


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Return trips with a valid distance, adding `predicted_seconds` from pickup time, location and distance."""
    distance = F.col("trip_distance")
    valid_trips = trips.where((distance > 0) & (distance <= MAX_DISTANCE))
    clamped_log_seconds = F.greatest(
        F.least("prediction", F.lit(math.log(MAX_DURATION_SECONDS))), F.lit(0)
    )
    predictions = model.transform(
        valid_trips.withColumns(categorical_features() | _distance_features())
    )
    return predictions.select(
        *trips.columns, F.exp(clamped_log_seconds).alias("predicted_seconds")
    )


def _distance_features() -> dict[str, Column]:
    log_distance = F.log(F.col("trip_distance") + START_DISTANCE)
    return {
        "log_distance": log_distance,
        "log_distance_squared": log_distance * log_distance,
    }


def duration_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base duration and seconds per unit of distance for 2016, by hour and day type."""
    return duration_lines(read_trips(spark, data_dir), DEFAULT_YEAR)


def predicted_durations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a duration model, then reload it and score the held-out trips."""
    trips = read_trips(spark, data_dir)
    model = fit_duration_model(trips, TRAINING_PERIOD)
    if model is None:
        return create_empty_df(
            spark, "trip_id bigint, actual_seconds bigint, predicted_seconds double"
        )
    model_path = make_temp_path(spark, "duration-model")
    model.save(model_path)
    predictions = predict_durations(
        PipelineModel.load(model_path), filter_plausible_trips(trips, HELD_OUT_PERIOD)
    )
    return predictions.select("trip_id", "actual_seconds", "predicted_seconds")
