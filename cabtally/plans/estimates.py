"""Approximate queries with known error bounds, for cases where exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.measures import trip_measures
from cabtally.functions.places import (
    AREA_GRID,
    GRID_KEYS,
    LOCATION_GRID,
    has_known_point,
)
from cabtally.functions.times import (
    WEEKDAYS,
    calendar_date,
    period_label,
    weekday_label,
    weekday_no,
)
from cabtally.operators.aggregates import (
    sum_by_key,
    label_squares,
    row_count,
    sum_columns,
)
from cabtally.periods import DEFAULT_YEAR, Period
from cabtally.plans.demand import GRAINS
from cabtally.plans.distributions import PERCENTILES
from cabtally.sinks.folders import create_table
from cabtally.sources.tables import read_trips
from cabtally.workspace import make_temp_path

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
# A KLL sketch of this size takes about 400 KB at most and has a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
# Number of intermediate groups that per-task sketches are merged into before the final merge.
MERGE_GROUPS = 512
# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def daily_location_sketches(trips: DataFrame) -> DataFrame:
    """Return each day's exact `pickups` count and a mergeable HyperLogLog `sketch` of its locations."""
    valid_trips = trips.where(F.isnotnull("pickup_ts") & has_known_point())
    hashed_locations = valid_trips.select(
        calendar_date().alias("pickup_date"),
        F.xxhash64(*LOCATION_GRID.keys).alias("location"),
    )
    return hashed_locations.groupBy("pickup_date").agg(
        row_count(), F.hll_sketch_agg("location", SKETCH_BITS).alias("sketch")
    )


def estimate_distinct_locations(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct pickup locations per day, month and year from daily sketches."""
    periods = F.explode(
        F.array(*(period_label(grain, "pickup_date") for grain in GRAINS))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("locations")
    return (
        sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(*sum_columns("pickups"), estimate)
    )


def frequent_locations(
    trips: DataFrame, period: Period, share: float = 0.001
) -> DataFrame:
    """Return all locations with at least `share` of the pickups, and none with less than half of that.

    Each task keeps one fixed-size frequent-items sketch instead of a count per location. A sketch
    that tracks k items has an error of at most 3.5/k of all pickups, here a quarter of `share`.
    """
    max_items_tracked = math.ceil(3.5 * 4 / share)
    top_k = math.ceil(2 / share)
    locations = (
        period.select(trips).where(has_known_point()).select(*LOCATION_GRID.keys)
    )
    sketches = (
        locations.select(
            LOCATION_GRID.label,
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            row_count(),
            F.expr(f"approx_top_k_accumulate(location, {max_items_tracked}) AS sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows. Spark fails when combining zero sketches.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("pickups").alias("total_pickups"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "location", "estimated_pickups"
    )
    candidates = merged.select(items, "total_pickups")
    return candidates.where(
        F.col("estimated_pickups") >= F.col("total_pickups") * share * 0.75
    )


def area_percentiles(
    trips: DataFrame, period: Period, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate distance and duration percentiles per area with KLL sketches (exact for low-volume areas).

    Every task produces a sketch for a high-volume area, so sketches are merged in two stages.
    """
    probabilities = [percent / 100 for percent in percents]
    unpivoted = F.explode(
        F.create_map(
            *chain(*((F.lit(name), value) for name, value in trip_measures().items()))
        )
    )
    merge_group = (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    sketches = (
        period.select(trips)
        .where(has_known_point())
        .select(*AREA_GRID.keys, unpivoted.alias("measure", "value"))
        .dropna(subset="value")
        .select("*", merge_group)
        .groupBy(*GRID_KEYS, "measure", "merge_group")
        .agg(
            row_count("trips"),
            F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(probabilities)
    ).alias("found")
    measures = label_squares(
        sketches.groupBy(*GRID_KEYS, "measure").agg(*sum_columns("trips"), quantiles),
        AREA_GRID,
    )
    percentile_cols = {
        f"p{percent}": F.get("found", index) for index, percent in enumerate(percents)
    }
    return measures.withColumns(percentile_cols).drop("found")


def sample_trips(
    trips: DataFrame, period: Period, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample each trip with probability 1/`one_in`, hashing `trip_id` so that the sample is deterministic."""
    return period.select(trips).where(
        (F.xxhash64(F.lit(seed), "trip_id") < 2**64 // one_in - 2**63 - 1)
    )


def estimate_weekday_pickups(sample: DataFrame, one_in: int = 10) -> DataFrame:
    """Estimate pickups per weekday from a sample, with the `margin` of error at 95% confidence."""
    unit_counts = sample.select(
        weekday_no().alias("weekday_no"), F.lit(1).alias("sampled_trips")
    )
    zero_counts = sample.sparkSession.range(0, len(WEEKDAYS), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    sample_count = F.col("sampled_trips")
    return sum_by_key(unit_counts.union(zero_counts), "weekday_no").select(
        weekday_label(F.col("weekday_no")).alias("weekday"),
        sample_count,
        (sample_count * one_in).alias("estimated_pickups"),
        (Z_95 * F.sqrt(sample_count * one_in * (one_in - 1))).alias("margin"),
    )


def distinct_locations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sketches and use them to estimate distinct locations for all periods."""
    sketches = daily_location_sketches(read_trips(spark, data_dir))
    return estimate_distinct_locations(
        create_table(sketches, make_temp_path(spark, "daily-sketches"))
    )


def frequent_locations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which locations had at least 0.1% of the pickups in 2016."""
    return frequent_locations(read_trips(spark, data_dir), DEFAULT_YEAR)


def area_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of distance and duration per area in 2016."""
    return area_percentiles(read_trips(spark, data_dir), DEFAULT_YEAR)


def weekday_estimates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of the 2016 trips and estimate the weekday totals from it."""
    sample = sample_trips(read_trips(spark, data_dir), DEFAULT_YEAR)
    return estimate_weekday_pickups(
        create_table(sample, make_temp_path(spark, "sampled-trips"))
    )
