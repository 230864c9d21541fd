"""Compare the distributed operators with brute-force results, using data partitioned across many tasks."""

from __future__ import annotations

import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cabtally.operators import clipping, graphs, lookups
from cabtally.operators.clustering import refine_clusters
from cabtally.operators.ordering import SortedRows
from cabtally.operators.quantiles import histogram, lower_medians, with_ranks
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "hot": [rng.lognormvariate(0, 1) for _ in range(1_500)],
        "narrow": [1 + rng.gauss(0, 1e-6) for _ in range(600)],
        "signed": [float(round(rng.gauss(0, 4))) for _ in range(300)] + [-1e200, 1e150],
        "on the limit": [0.1] * 9 + [0.7],
        "equal": [0.1] * 50,
        "single": [-3.0],
    }


def make_values_df(spark, groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    return spark.createDataFrame(rows, "name string, value double")


def test_positions_are_consecutive_within_each_group(spark, groups):
    numbered_df = SortedRows(
        make_values_df(spark, groups).dropna(), [F.desc("value")], ["name"]
    ).with_position()
    expected = [
        (name, v, pos)
        for name, vs in groups.items()
        for pos, v in enumerate(sorted(vs, reverse=True), 1)
    ]
    assert_same_rows(numbered_df, expected)


def test_ranks_count_smaller_values(spark, groups):
    ranked_df = with_ranks(histogram(make_values_df(spark, groups), ["name"]), ["name"])
    sorted_groups = {name: sorted(values) for name, values in groups.items()}
    expected = {
        (name, v, values.index(v), len(values))
        for name, values in sorted_groups.items()
        for v in values
    }
    assert_same_rows(ranked_df.select("name", "value", "below", "total"), expected)


def test_medians_are_exact_even_when_all_values_share_a_bucket(spark, groups):
    expected = {
        name: statistics.median_low(values)
        for name, values in groups.items()
        if len(values) >= 2
    }
    assert (
        dict(lower_medians(make_values_df(spark, groups), ["name"], 2).collect())
        == expected
    )


def compute_reference_sigma_clip(values: list[float]) -> tuple:
    retained, iterations = list(map(Fraction, values)), 0
    while True:
        mean, variance = statistics.mean(retained), statistics.pvariance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return len(values), len(retained), iterations, float(mean)
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize("bands_per_unit", [clipping.BANDS_PER_UNIT, 4])
def test_sigma_clipping_is_exact_whether_or_not_thresholds_split_buckets(
    spark, groups, monkeypatch, bands_per_unit
):
    monkeypatch.setattr(clipping, "BANDS_PER_UNIT", bands_per_unit)
    clipped_df = clipping.clip_outliers(make_values_df(spark, groups), ["name"], 3)
    assert_same_rows(
        clipped_df,
        [
            (name, *compute_reference_sigma_clip(values))
            for name, values in groups.items()
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_too_large_to_broadcast_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 2)
    fact_df = spark.range(300).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, nullif(id % 11, 9))")
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (1, "b"), (1, "c"), (50, "d")], "key bigint, name string"
    )
    lookup = lookups.LookupTable(lookup_df, ["key"])
    assert not lookup.is_small
    assert_same_rows(lookup.attach(fact_df, how), fact_df.join(lookup_df, "key", how))


def test_lookup_size_is_measured_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 10_000)
    keys_df = spark.range(5)
    assert lookups.LookupTable(
        keys_df.withColumn("name", F.lit("short")), ["id"]
    ).is_small
    for wide_col in (
        F.repeat(F.lit("x"), 3000),
        F.struct(F.array_repeat(F.lit("xxxxxxxx"), 200)),
    ):
        assert not lookups.LookupTable(
            keys_df.withColumn("name", wide_col), ["id"]
        ).is_small


def test_resolves_roots_along_long_paths(spark):
    edges = [(node, max(node - 1, 0)) for node in range(70)] + [
        (100, 100),
        (101, 100),
        (102, 100),
    ]
    paths = graphs.resolve_roots(
        spark.createDataFrame(edges, "node bigint, target bigint")
    )
    assert_same_rows(
        paths,
        [(node, 0, node) for node in range(70)]
        + [(100, 100, 0), (101, 100, 1), (102, 100, 1)],
    )


def test_connected_components_of_path_star_and_ring_graphs(spark):
    nodes = random.Random(5).sample(range(-500, 500), 300)
    path = nodes[:150]
    star = nodes[150:260]
    ring = nodes[260:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
        (900, 900),
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "node bigint, neighbour bigint")
    )
    assert_same_rows(
        components_df,
        [
            (node, min(component))
            for component in (path, star, ring)
            for node in component
        ],
    )


@pytest.mark.parametrize(
    ("places", "clusters"), [([0, 0, 10, 10, 10, 11], 3), ([0, 0, 10, 10, 10, 10], 2)]
)
def test_empty_cluster_is_reseeded_when_possible(spark, places, clusters):
    points = spark.createDataFrame(
        zip(places, [1, 2, 2, 3, 3, 3]), "x int, cluster int"
    )
    rows = refine_clusters(points, ["x"], most_steps=20).collect()
    assert {row.cluster for row in rows} == set(range(1, clusters + 1)) and {
        row.gap for row in rows
    } == {0}


@pytest.mark.parametrize(
    ("places", "starts"),
    [([-1, 1, -2, 2, -3, 3], 3), ([-1, 1, -2, 2, -3, 3, -4, 4], 4)],
)
def test_clusters_emptied_in_the_same_iteration_are_all_reseeded(spark, places, starts):
    points = spark.createDataFrame([(x, abs(x)) for x in places], "x int, cluster int")
    assert {
        row.cluster for row in refine_clusters(points, ["x"], most_steps=20).collect()
    } == set(range(1, starts + 1))
