"""Distributions of trip distance and duration, and means that are robust to outliers.

The monthly analyses return one row per `pickup_month` and `measure` (`distance` or `duration`). Null
and non-finite values are excluded separately for each measure. All results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.measures import finite_distance, trip_measures
from cabtally.functions.times import MINUTE, elapsed_seconds, month_start
from cabtally.operators.aggregates import row_count
from cabtally.operators.clipping import clip_outliers
from cabtally.operators.quantiles import (
    histogram,
    percentile_to_rank,
    value_at_rank,
    with_ranks,
)
from cabtally.periods import DEFAULT_YEAR, Period
from cabtally.sources.tables import read_trips

MONTH_MEASURE_KEYS = ("pickup_month", "measure")
PERCENTILES = (50, 90, 99)

DURATION_BIN_SECONDS = 5 * MINUTE
MAX_DISTANCE_BIN = 30
MAX_DURATION_BIN = 36


def joint_histogram(trips: DataFrame, period: Period) -> DataFrame:
    """Count trips in bins of one distance unit by five minutes, with each bin's `share` of the total.

    Bin -1 holds negative values, and the last bin has no upper bound.
    """

    def assign_bin(value: Column, width: int, max_bin: int) -> Column:
        return (
            F.when(value < 0, -1)
            .otherwise(F.floor(F.least(value / width, F.lit(max_bin))))
            .cast("int")
        )

    distance = finite_distance()
    duration = elapsed_seconds()
    bins = (
        period.select(trips)
        .where(distance.isNotNull() & duration.isNotNull())
        .groupBy(
            assign_bin(distance, 1, MAX_DISTANCE_BIN).alias("distance_bin"),
            assign_bin(duration, DURATION_BIN_SECONDS, MAX_DURATION_BIN).alias(
                "duration_bin"
            ),
        )
        .agg(row_count("trips"))
    )
    # An unpartitioned window is safe because there are at most 32 x 38 bins.
    return bins.withColumn(
        "share", F.col("trips") / F.sum("trips").over(Window.partitionBy())
    )


def monthly_percentiles(
    trips: DataFrame, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the minimum, maximum and nearest-rank percentiles, without interpolation."""
    return (
        _rank_measures(trips)
        .groupBy(*MONTH_MEASURE_KEYS)
        .agg(
            F.sum("copies").alias("trips"),
            F.min("value").alias("lowest"),
            *(
                value_at_rank(percentile_to_rank(percent)).alias(f"p{percent}")
                for percent in percents
            ),
            F.max("value").alias("highest"),
        )
    )


def monthly_trimmed_means(trips: DataFrame, percent: int = 1) -> DataFrame:
    """Compute the mean before and after trimming exactly `percent` percent of the values from each tail."""
    count_below = F.col("below")
    frequency = F.col("copies")
    value = F.col("value")
    trim_count = F.expr(f"total * {percent:d} div 100")
    retained_count = F.greatest(
        F.least(count_below + frequency, F.col("total") - trim_count)
        - F.greatest(count_below, trim_count),
        F.lit(0),
    )
    return (
        _rank_measures(trips)
        .groupBy(*MONTH_MEASURE_KEYS)
        .agg(
            F.sum(frequency).alias("trips"),
            F.sum(retained_count).alias("kept"),
            (F.sum(value * frequency) / F.sum(frequency)).alias("plain_mean"),
            F.try_divide(F.sum(value * retained_count), F.sum(retained_count)).alias(
                "trimmed_mean"
            ),
        )
    )


def monthly_clipped_means(trips: DataFrame, deviations: float = 3) -> DataFrame:
    """Compute the sigma-clipped mean, iteratively dropping values beyond `deviations` standard deviations."""
    return clip_outliers(
        _unpivot_measures(trips), MONTH_MEASURE_KEYS, deviations
    ).withColumnsRenamed({"total": "trips", "cuts": "rounds", "mean": "clipped_mean"})


def _unpivot_measures(trips: DataFrame) -> DataFrame:
    measures = trip_measures()
    with_measures = trips.dropna(subset="pickup_ts").withColumns(
        {"pickup_month": month_start(), **measures}
    )
    return with_measures.unpivot("pickup_month", list(measures), "measure", "value")


def _rank_measures(trips: DataFrame) -> DataFrame:
    return with_ranks(
        histogram(_unpivot_measures(trips), MONTH_MEASURE_KEYS), MONTH_MEASURE_KEYS
    )


def joint_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint distribution of trip distance and duration for 2016."""
    return joint_histogram(read_trips(spark, data_dir), DEFAULT_YEAR)


def monthly_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly median and 90th and 99th percentiles of distance and duration."""
    return monthly_percentiles(read_trips(spark, data_dir))


def monthly_trimmed_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly means after trimming 1% from each tail."""
    return monthly_trimmed_means(read_trips(spark, data_dir))


def monthly_clipped_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly means after sigma clipping at three standard deviations."""
    return monthly_clipped_means(read_trips(spark, data_dir))
