"""Tests that tiling within buckets preserves all edges and that work scales linearly with the fingerprint count.

All fingerprints in this module are synthetic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtally.llm import simhash
from cabtally.operators.graphs import label_components
from cabtally.session import create_empty_df


def make_near_pairs(num_pairs: int, radius: int, mask: int = -1) -> np.ndarray:
    """Generate random fingerprints within `mask`, each with a neighbour at Hamming distance `radius` or `radius + 1`."""
    rng = np.random.default_rng(radius)
    base_fingerprints = rng.integers(-(2**63), 2**63, num_pairs) & mask
    flip_masks = [
        np.sum(1 << rng.choice(64, radius + i % 2, replace=False))
        for i in range(num_pairs)
    ]
    return np.unique([base_fingerprints, base_fingerprints ^ flip_masks])


def compute_reference_components(fingerprints: np.ndarray, radius: int) -> pa.Table:
    rows, columns = np.nonzero(
        np.triu(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= radius,
            1,
        )
    )
    return label_components(
        pa.table({"node": fingerprints[rows], "neighbour": fingerprints[columns]})
    )


@pytest.fixture
def sizes_sent(spark, monkeypatch):
    """Return a function that counts the fingerprints on each side of every row sent to the comparison tasks."""
    recorded_sizes = []

    def record_sizes(pairs_df: DataFrame, func, schema: str) -> DataFrame:
        recorded_sizes.append(pairs_df.select(*map(F.size, pairs_df.columns)).toArrow())
        return create_empty_df(spark, schema)

    def measure_sizes(
        count: int, fingerprint_expr: str = "xxhash64(id)"
    ) -> list[np.ndarray]:
        simhash.build_near_duplicate_edges(
            spark.range(count).select(F.expr(fingerprint_expr).alias("fingerprint")),
            radius=3,
        )
        return [
            column.to_numpy().astype(np.int64)
            for column in recorded_sizes.pop().columns
        ]

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", record_sizes)
    return measure_sizes


def test_replication_and_candidate_pairs_scale_linearly(sizes_sent):
    (baseline_probe_counts, baseline_member_counts), (probe_counts, member_counts) = (
        sizes_sent(60_000),
        sizes_sent(240_000),
    )
    assert probe_counts @ member_counts < 4.5 * (
        baseline_probe_counts @ baseline_member_counts
    )
    assert probe_counts.sum() == 4 * 240_000


def test_skewed_band_is_split_without_replicating_other_buckets(
    sizes_sent, monkeypatch
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 1_000)
    monkeypatch.setattr(simhash, "SHARE_SIZE", 500)
    probe_counts, member_counts = sizes_sent(
        20_000, "if(id % 5 = 0, xxhash64(id) | 65535, xxhash64(id))"
    )
    assert (
        max(probe_counts.max(), member_counts.max()) < 1_100
        and probe_counts.sum() < 5 * 20_000
    )


@pytest.mark.parametrize(
    ("radius", "mask"), [(1, -1), (2, -1), (3, -1), (3, 2**32 - 1), (6, -1), (15, -1)]
)
def test_bucketing_and_splitting_preserve_connected_components(
    spark, monkeypatch, many_tasks, radius, mask
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 200)
    monkeypatch.setattr(simhash, "SHARE_SIZE", 100)
    fingerprints = make_near_pairs(400, radius, mask)
    edges_df = simhash.build_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), radius
    )
    expected = compute_reference_components(fingerprints, radius)
    assert len(expected) >= 400 and label_components(edges_df.toArrow()) == expected


@pytest.mark.parametrize("worth_a_cut", [20, 2_000, simhash.PAIRS_WORTH_A_CUT])
def test_candidate_tile_pairs_cover_all_edges(monkeypatch, worth_a_cut):
    monkeypatch.setattr(simhash, "PAIRS_WORTH_A_CUT", worth_a_cut)
    fingerprints = make_near_pairs(600, 3, mask=0x0303030303030303)
    batch = pa.record_batch({"visitors": [fingerprints], "members": [fingerprints]})
    actual = np.hstack(
        [
            edges
            for pair in simhash.candidate_tile_pairs([batch], 3)
            for edges in simhash.find_tile_links(*pair, 3)
        ]
    )
    expected = fingerprints[
        np.argwhere(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= 3
        )
    ]
    assert set(map(frozenset, actual.T.tolist())) == set(
        map(frozenset, expected.tolist())
    )


@pytest.mark.parametrize(
    ("values", "radius", "expected"),
    [
        ([], 3, set()),
        ([None], 3, set()),
        ([0, 0, 1], 0, set()),
        ([None, 0, 0, 7, -1, -2], 3, {(7, 0), (-1, -2)}),
    ],
)
def test_handles_nulls_duplicates_and_empty_input(spark, values, radius, expected):
    edges_df = simhash.build_near_duplicate_edges(
        spark.createDataFrame(zip(values), "fingerprint bigint"), radius
    )
    assert set(edges_df.where("node != neighbour").collect()) == expected
