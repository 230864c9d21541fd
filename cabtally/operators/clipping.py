"""Iterative sigma clipping: remove values too many standard deviations from their group's mean.

A naive implementation would scan the data in each of dozens of iterations. Here one pass aggregates
each group into narrow value buckets (`band`), and a task iterates on those buckets as long as the
clipping bounds fall between them. Another pass is needed only when a bound splits a bucket, which
keeps the result exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtally.functions.measures import log_bucket
from cabtally.operators.aggregates import sum_columns
from cabtally.operators.lookups import LookupTable
from cabtally.operators.quantiles import histogram
from cabtally.session import runs_in_tasks
from cabtally.workspace import materialize

# Buckets resolve hundredths up to 650 and integers up to 65,000. A group's task gets one row per
# bucket: at most a million for values from 0 to 4,000,000, regardless of the number of trips.
BANDS_PER_UNIT = 65_536

_CLIP_STATE_SCHEMA = "total bigint, kept bigint, cuts int, mean double, low double, high double, settled boolean"


def clip_outliers(df: DataFrame, by: Sequence[str], deviations: float) -> DataFrame:
    """Sigma-clip each group's non-null `value`s until convergence.

    Returns the input count (`total`), the retained count (`kept`), the `mean` of the retained
    values, and the number of iterations that removed values (`cuts`).
    """
    if deviations < 1:
        raise ValueError("clipping at less than one deviation could remove every value")
    value_counts = materialize(histogram(df, by))
    schema = f"{value_counts.select(*by).schema.toDDL()}, {_CLIP_STATE_SCHEMA}"
    group_cols = list(by)

    def clip_group(bands: pd.DataFrame) -> pd.DataFrame:
        return bands[group_cols].head(1).assign(**_clip_buckets(bands, deviations))

    converged_dfs = []
    remaining = value_counts.withColumns({"total": F.lit(0), "cuts": F.lit(0)})
    while True:
        clip_state = materialize(
            _compute_bucket_stats(remaining, by)
            .groupBy(*by)
            .applyInPandas(clip_group, schema)
        )
        converged_dfs.append(clip_state.where("settled"))
        unconverged = clip_state.where(~F.col("settled")).select(
            *by, "total", "cuts", "low", "high"
        )
        if unconverged.isEmpty():
            return reduce(DataFrame.union, converged_dfs).select(
                *by, "total", "kept", "cuts", "mean"
            )
        remaining = (
            LookupTable(unconverged, by)
            .attach(value_counts)
            .where(F.col("value").between(F.col("low"), F.col("high")))
        )


def _compute_bucket_stats(value_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of each histogram bucket."""
    bucket, frequency = F.col("band"), F.col("copies")
    # For numerical stability, moments are taken about the bucket edge nearest zero and scaled by its magnitude.
    inner_edge = F.signum(bucket) * F.expm1(F.abs(bucket) / BANDS_PER_UNIT)
    scale = F.abs(inner_edge) + 1
    offset = (F.col("value") - inner_edge) / scale
    first_moment, second_moment = (
        F.sum(frequency * offset**power) / F.sum(frequency) for power in (1, 2)
    )
    return (
        value_counts.withColumn("band", log_bucket(F.col("value"), BANDS_PER_UNIT))
        .groupBy(*by, "total", "cuts", "band")
        .agg(
            *sum_columns("copies"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            (inner_edge + scale * first_moment).alias("mean"),
            (scale * F.sqrt(F.abs(second_moment - first_moment * first_moment))).alias(
                "deviation"
            ),
        )
    )


@runs_in_tasks
def _clip_buckets(bands: pd.DataFrame, deviations: float) -> dict:
    """Drop whole buckets until all values are within the bounds, or until a bound splits a bucket."""
    total = int(bands["total"].iat[0] or bands["copies"].sum())
    num_iterations = int(bands["cuts"].iat[0])
    bucket_stats = bands.sort_values("band")[
        ["copies", "lowest", "highest", "mean", "deviation"]
    ].to_numpy(float)
    while True:
        # Scaling by a power of two is exact and prevents overflow when squaring very large values.
        scale = np.ldexp(1.0, np.frexp(np.abs(bucket_stats[:, 1:3]).max())[1] - 1)
        counts, (mins, maxs, means, stddevs) = (
            bucket_stats[:, 0],
            bucket_stats[:, 1:].T / scale,
        )
        means = means.clip(mins, maxs)
        stddevs = stddevs.clip(max=(maxs - mins) / 2)
        mean = np.average(means, weights=counts)
        stddev = np.sqrt(np.average(stddevs**2 + (means - mean) ** 2, weights=counts))
        # The tolerance stops floating-point error from removing a value that is exactly on a bound.
        threshold = deviations * stddev + 1e-12 * (stddev + abs(mean))
        lower_bound = mean - threshold
        upper_bound = mean + threshold
        inside = (mins >= lower_bound) & (maxs <= upper_bound)
        outside = (maxs < lower_bound) | (mins > upper_bound)
        num_iterations += not inside.all()
        if inside.all() or not (inside | outside).all():
            stats = {
                "mean": mean * scale,
                "low": lower_bound * scale,
                "high": upper_bound * scale,
            }
            return {
                "total": total,
                "kept": int(counts.sum()),
                "cuts": num_iterations,
                **stats,
                "settled": inside.all(),
            }
        bucket_stats = bucket_stats[inside]
