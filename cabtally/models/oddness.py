"""Contextual anomaly scores for trips, overall and per aspect.

Each measure gets a robust z-score against trips in the same context, using their median and the spread
on the value's side of it. A trip can therefore be anomalous even if no single value is: ten units of
distance are normal from the airport, and ten minutes are normal, but not for ten units at rush hour.
Medians and spreads come from percentiles, so bad records are not learned as the baseline as long as
their share is smaller than the excluded tails.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.evaluation import pushdown_barrier
from cabtally.functions.measures import finite_distance
from cabtally.functions.places import AREA_GRID, has_known_point
from cabtally.functions.times import DAY, elapsed_seconds, is_weekend, slot_index
from cabtally.operators.lookups import LookupTable
from cabtally.operators.quantiles import (
    histogram,
    percentile_to_rank,
    value_at_rank,
    with_ranks_in_small_groups,
)
from cabtally.sources.tables import read_trips


class Measure(NamedTuple):
    """A numeric feature that contributes to the score of an `aspect`.

    `step` is the histogram bin width, `least_spread` is the minimum spread used in scoring, and
    `settings` lists the grouping columns of each context, from finest to coarsest.
    """

    aspect: str
    step: float
    least_spread: float
    settings: tuple[tuple[str, ...], ...] = ()


MEASURES = {
    "day": Measure("date", 1, 30),
    "latitude": Measure("place", 0.002, 0.05),
    "longitude": Measure("place", 0.002, 0.05),
    "log_distance": Measure("distance", 0.02, 0.5, (("area",),)),
    "log_seconds": Measure("duration", 0.02, 0.5),
    "log_pace": Measure(
        "duration", 0.02, 0.25, (("distance_band", "day_part"), ("distance_band",))
    ),
}
ASPECTS = tuple(dict.fromkeys(measure.aspect for measure in MEASURES.values()))

# Spreads are estimated at this percentile from each end of the distribution.
TAIL_PERCENTILE = 3
# A context with fewer trips falls back to the next coarser one, and finally to the global baseline.
MIN_TRIPS = 300
# Bad records can dominate the tail of one context, so spreads are capped at this multiple of the global spread.
MAX_SPREAD = 1.5
DISTANCE_BUCKETS_PER_UNIT = 2
DAY_PART_HOURS = 3


def fit_anomaly_model(trips: DataFrame) -> DataFrame:
    """Compute the baseline for each `measure` and context (`setting`).

    The `usual` struct holds the median and the lower and upper spreads, scaled to match the standard
    deviation for normally distributed data. The global baseline has a null `setting`.
    """
    binned_measures = (
        F.struct(
            F.lit(name),
            _context_key(name, context_cols),
            F.round(F.col(name) / measure.step) * measure.step,
        )
        for name, measure in MEASURES.items()
        for context_cols in (*measure.settings, ())
    )
    group_cols = ["measure", "setting"]
    values = _compute_measures(trips).select(
        F.inline(F.array(*binned_measures)).alias(*group_cols, "value")
    )
    ranked = with_ranks_in_small_groups(histogram(values, group_cols), group_cols)
    low, median, high = (
        value_at_rank(percentile_to_rank(percentile))
        for percentile in (TAIL_PERCENTILE, 50, 100 - TAIL_PERCENTILE)
    )
    tail_z_score = NormalDist().inv_cdf(1 - TAIL_PERCENTILE / 100)
    lower_spread = (median - low) / tail_z_score
    upper_spread = (high - median) / tail_z_score
    baseline = F.struct(
        median.alias("median"), lower_spread.alias("down"), upper_spread.alias("up")
    )
    baselines = ranked.groupBy(*group_cols).agg(
        F.max("total").alias("trips"), baseline.alias("usual")
    )
    return baselines.where(F.isnull("setting") | (F.col("trips") >= MIN_TRIPS))


def score_trips(
    model: DataFrame, trips: DataFrame, anomaly_threshold: float = 6
) -> DataFrame:
    """Return each trip's robust z-score per aspect, their Euclidean norm as `score`, and the top aspect as `oddest`.

    `is_odd` flags scores above `anomaly_threshold`. A trip with a missing value, or a non-positive
    distance or duration, is flagged `is_incomplete` and scored on the available measures.
    """
    baseline_lookup = LookupTable(
        model.select("measure", "setting", "usual"), ["setting"]
    )
    global_baselines = dict(
        baseline_lookup.rows.where(F.isnull("setting"))
        .select("measure", "usual")
        .collect()
    )

    scored = _compute_measures(trips)
    for name, measure in MEASURES.items():
        baseline_cols = []
        for context_cols in measure.settings:
            baseline_cols.append(f"usual_{len(baseline_cols)}")
            joined = baseline_lookup.attach(
                scored.withColumn("setting", _context_key(name, context_cols)), "left"
            )
            scored = joined.select(
                *scored.columns, F.col("usual").alias(baseline_cols[-1])
            )
        if name in global_baselines:
            global_baseline = F.struct(
                *(
                    F.lit(value).alias(stat)
                    for stat, value in global_baselines[name].asDict().items()
                )
            )
            z_score = _robust_z_score(
                F.col(name),
                F.coalesce(*baseline_cols, global_baseline),
                global_baseline,
                measure.least_spread,
            )
        else:
            z_score = F.lit(0.0)
        scored = scored.withColumn(f"{name}_off", z_score).drop(*baseline_cols)

    aspect_scores = [
        F.greatest(
            F.lit(0.0),
            *(f"{name}_off" for name in MEASURES if MEASURES[name].aspect == aspect),
        )
        for aspect in ASPECTS
    ]
    score = reduce(F.hypot, aspect_scores)
    top_aspect = F.element_at(
        F.lit(list(ASPECTS)),
        F.array_position(F.array(*aspect_scores), F.greatest(*aspect_scores)).cast(
            "int"
        ),
    )
    return scored.select(
        "trip_id",
        score.alias("score"),
        (score > anomaly_threshold).alias("is_odd"),
        (F.isnull("log_pace") | F.isnull("latitude")).alias("is_incomplete"),
        F.when(score > 0, top_aspect).otherwise("none").alias("oddest"),
        *(
            aspect_score.alias(f"{aspect}_score")
            for aspect, aspect_score in zip(ASPECTS, aspect_scores)
        ),
    )


def odd_trips(trips: DataFrame) -> DataFrame:
    """Fit the anomaly model on `trips` and score the same trips with it."""
    return score_trips(fit_anomaly_model(trips), trips)


def _compute_measures(trips: DataFrame) -> DataFrame:
    """Compute the measures and their context columns. Log transforms and clamping limit the number of bins."""

    def clamp_coordinate(name: str) -> Column:
        return F.when(
            has_known_point(), F.greatest(F.least(name, F.lit(180)), F.lit(-180))
        )

    log_distance = F.log(finite_distance())
    log_seconds = F.log(elapsed_seconds())
    columns = {
        "day": slot_index(DAY).cast("double"),
        "latitude": clamp_coordinate("pickup_latitude"),
        "longitude": clamp_coordinate("pickup_longitude"),
        "log_distance": log_distance,
        "log_seconds": log_seconds,
        "log_pace": log_seconds - log_distance,
        "area": F.xxhash64(*AREA_GRID.nullable_keys),
        "distance_band": F.floor(log_distance * DISTANCE_BUCKETS_PER_UNIT),
        "day_part": is_weekend().cast("int") * 24
        + F.floor(F.hour("pickup_ts") / DAY_PART_HOURS),
    }
    return trips.select(
        "trip_id",
        pushdown_barrier(*(value.alias(name) for name, value in columns.items())),
    )


def _context_key(measure_name: str, context_cols: tuple[str, ...]) -> Column:
    return (
        F.xxhash64(F.lit(measure_name), *context_cols)
        if context_cols
        else F.lit(None).cast("bigint")
    )


def _robust_z_score(
    value: Column, baseline: Column, global_baseline: Column, min_spread: float
) -> Column:
    lower_spread, upper_spread = (
        F.least(baseline[side], global_baseline[side] * MAX_SPREAD)
        for side in ("down", "up")
    )
    spread = F.when(value < baseline["median"], lower_spread).otherwise(upper_spread)
    return F.abs(value - baseline["median"]) / F.greatest(spread, F.lit(min_spread))


def trip_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip's anomaly score, so the most anomalous can be investigated first."""
    return odd_trips(read_trips(spark, data_dir))
