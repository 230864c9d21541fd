"""Weighted k-means steps with explicit initial centres, which Spark ML's `KMeans` does not accept."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtally.workspace import materialize

Point = tuple[float, ...]

# Distances up to this value are treated as floating-point error.
_DISTANCE_TOLERANCE = 1e-12


class Cluster(NamedTuple):
    centre: Point
    weight: int


def with_distances(
    points: DataFrame, feature_cols: Sequence[str], centres: Sequence[Point]
) -> DataFrame:
    """Add an array of `squared_distances` from the point in `feature_cols` to each centre.

    The centres are supplied as columns rather than literals, so every iteration runs the same
    generated code, which is compiled only once.
    """
    centre_cols = [
        [f"_{col}_{index}" for col in feature_cols] for index in range(len(centres))
    ]
    centre_fields = ", ".join(
        f"{float(coord)!r}D AS {name}"
        for coord, name in zip(chain(*centres), chain(*centre_cols))
    )
    distance_exprs = (
        " + ".join(
            f"({col} - {name}) * ({col} - {name})"
            for col, name in zip(feature_cols, names)
        )
        for names in centre_cols
    )
    points_with_centres = points.selectExpr(
        "*", f"inline(array(struct({centre_fields})))"
    )
    return points_with_centres.selectExpr(
        *points.columns, f"array({', '.join(distance_exprs)}) AS squared_distances"
    )


def with_nearest_cluster(
    points: DataFrame, feature_cols: Sequence[str], centres: Sequence[Point]
) -> DataFrame:
    """Set `cluster` to the 1-based index of the nearest centre, breaking ties by lowest index."""
    nearest = F.array_position(
        "squared_distances", F.array_min("squared_distances")
    ).cast("int")
    return (
        with_distances(points, feature_cols, centres)
        .withColumn("cluster", nearest)
        .drop("squared_distances")
    )


def cluster_means(
    points: DataFrame, feature_cols: Sequence[str], weight_expr: str = "1"
) -> dict[int, Cluster]:
    """Compute the weighted mean of each non-empty `cluster`. Only one row per cluster is collected."""
    weighted_sums = F.expr(
        f"array({', '.join(f'sum({col} * {weight_expr})' for col in feature_cols)})"
    )
    rows = (
        points.groupBy("cluster")
        .agg(F.expr(f"sum({weight_expr})"), weighted_sums)
        .collect()
    )
    return {
        cluster_id: Cluster(tuple(total / weight for total in sums), weight)
        for cluster_id, weight, sums in rows
    }


def refine_clusters(
    points: DataFrame, feature_cols: Sequence[str], most_steps: int
) -> DataFrame:
    """Run k-means to convergence from the 1-based `cluster` assignments; add `gap`, the distance to the centre.

    No iteration increases the sum of squared distances, so stopping after `most_steps` still gives a
    valid result. Empty clusters are reseeded at the points farthest from their nearest centre, so a
    cluster is lost only if there are fewer distinct points than clusters.
    """

    def compute_centres(df: DataFrame) -> list[Point]:
        return [
            cluster.centre
            for _, cluster in sorted(cluster_means(df, feature_cols).items())
        ]

    points = clustered = materialize(points)
    seeds = centres = compute_centres(points)
    num_clusters = len(seeds)
    for _ in range(most_steps):
        assigned = with_nearest_cluster(points, feature_cols, seeds)
        new_centres = compute_centres(assigned)
        if len(new_centres) < len(seeds):
            seeds = _reseed_centres(points, feature_cols, new_centres, num_clusters)
            continue
        converged = max(map(math.dist, seeds, new_centres)) <= _DISTANCE_TOLERANCE
        clustered = assigned
        centres = new_centres
        seeds = new_centres
        if converged:
            break
    distance = F.sqrt(F.element_at("squared_distances", F.col("cluster")))
    return (
        with_distances(clustered, feature_cols, centres)
        .withColumn("gap", distance)
        .drop("squared_distances")
    )


def _reseed_centres(
    points: DataFrame,
    feature_cols: Sequence[str],
    centres: list[Point],
    num_clusters: int,
) -> list[Point]:
    """Extend `centres` to `num_clusters` by farthest-first traversal, stopping early if every point is at a centre."""
    min_distance = F.sqrt(F.array_min("squared_distances"))
    while len(centres) < num_clusters:
        candidates = with_distances(points, feature_cols, centres).where(
            min_distance > _DISTANCE_TOLERANCE
        )
        farthest_point = (
            candidates.orderBy(min_distance.desc(), *feature_cols)
            .select(*feature_cols)
            .first()
        )
        if farthest_point is None:
            break
        centres = [*centres, tuple(farthest_point)]
    return centres
