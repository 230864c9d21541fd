"""Column expressions for distances and durations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabtally.functions.times import elapsed_seconds

PARTIAL_MEAN_COLUMNS = (
    "distance_sum",
    "distance_count",
    "duration_sum",
    "duration_count",
)


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above positive infinity."""
    return F.abs(value) < math.inf


def finite_distance() -> Column:
    distance = F.col("trip_distance")
    return F.when(is_finite(distance), distance)


def log_bucket(value: Column, buckets_per_log_unit: float) -> Column:
    """Return a log-scale bucket index that is non-decreasing in `value`; buckets widen away from 0."""
    return F.signum(value).cast("long") * F.floor(
        F.log1p(F.abs(value)) * buckets_per_log_unit
    )


def trip_measures() -> dict[str, Column]:
    """Return trip distance and duration, keyed by name, as doubles that are finite or null."""
    return {"distance": finite_distance(), "duration": elapsed_seconds().cast("double")}


def trip_means() -> list[Column]:
    """Return the `mean_distance` and `mean_duration` aggregates."""
    return [
        F.avg(value).alias(f"mean_{measure}")
        for measure, value in trip_measures().items()
    ]


def sum_and_count(measure: str, value: Column) -> list[Column]:
    """Return the partial aggregates for a mean. Unlike means, sums and counts can be merged later."""
    return [
        F.sum(value.cast("double")).alias(f"{measure}_sum"),
        F.count(value).alias(f"{measure}_count"),
    ]


def partial_mean_aggregates() -> list[Column]:
    """Return the aggregates listed in `PARTIAL_MEAN_COLUMNS`."""
    return [
        agg
        for measure, value in trip_measures().items()
        for agg in sum_and_count(measure, value)
    ]


def mean_from_partials(measure: str) -> Column:
    """Compute `mean_<measure>` from the `sum_and_count` columns; null if there are no values."""
    return F.try_divide(f"{measure}_sum", f"{measure}_count").alias(f"mean_{measure}")


def decompose_double(value: Column) -> tuple[Column, Column]:
    """Split a finite double into an exponent and an integer mantissa: value = mantissa * 2 ** exponent.

    Mantissas with the same exponent sum exactly, so retracting a large value from a sum does not
    lose the small ones. Null input gives a null mantissa and the same exponent as 0.0.
    """
    # Doubles have 53 bits of precision, down to 2 ** -1074. Two extra bits allow for rounding in the logarithm.
    exponent = F.greatest(F.floor(F.log2(F.abs(value))) - 54, F.lit(-1074)).cast("int")
    return exponent, (value / F.pow(F.lit(2), exponent)).cast("bigint").cast(
        "decimal(28,0)"
    )
