"""Tests that splitting tiles by per-byte popcount preserves all edges and prunes most candidate pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cabtally.llm import simhash
from cabtally.operators.graphs import label_components

QUARTER_VALUES = np.arange(2**16, dtype="<u2")


def make_tile(
    popcounts: tuple[int, ...], size: int, seed: int, mask: int = 0xFFFF
) -> np.ndarray:
    """Generate fingerprints whose 16-bit quarters have the given popcounts and no bits set outside `mask`."""
    rng = np.random.default_rng(seed)
    allowed = np.unique(QUARTER_VALUES & mask)
    quarters = [
        rng.choice(allowed[np.bitwise_count(allowed) == popcount], size)
        for popcount in popcounts
    ]
    return np.unique(np.column_stack(quarters).view("<i8"))


@pytest.mark.parametrize("worth_a_cut", [0, 500, simhash.PAIRS_WORTH_A_CUT])
@pytest.mark.parametrize(
    ("counts", "radius"),
    [
        ((2, 2, 2, 2), 0),
        ((2, 2, 2, 2), 3),
        ((2, 1, 2, 2), 3),
        ((3, 2, 1, 3), 3),
        ((2, 2, 2, 4), 2),
        ((0, 2, 3, 2), 6),
    ],
)
def test_finds_each_edge_exactly_once(monkeypatch, worth_a_cut, counts, radius):
    monkeypatch.setattr(simhash, "PAIRS_WORTH_A_CUT", worth_a_cut)
    # Use only two bits per byte, including the sign bit, so that many fingerprints are close in Hamming distance.
    left = make_tile((2, 2, 2, 2), 900, seed=1, mask=0x8181)
    right = make_tile(counts, 900, seed=2, mask=0x8181)
    rows, columns = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
    )
    edges = np.hstack(list(simhash.find_tile_links(left, right, radius)))
    assert sorted(zip(*edges.tolist())) == list(
        zip(left[rows].tolist(), right[columns].tolist())
    )


def test_prunes_most_pairs_in_full_tiles():
    left = make_tile((8, 8, 8, 8), simhash.TILE_SIZE, seed=1)
    right = make_tile((9, 7, 8, 9), simhash.TILE_SIZE, seed=2)
    num_comparisons = sum(
        len(left_part) * len(right_part)
        for left_part, right_part in simhash.candidate_part_pairs(left, right, 3)
    )
    assert num_comparisons < 0.05 * len(left) * len(right)


def test_splitting_tiles_in_tasks_preserves_connected_components(spark):
    tile_popcounts = [(4, 4, 4, 4), (4, 4, 4, 5), (3, 4, 5, 4)]
    fingerprints = np.concatenate(
        [
            make_tile(popcounts, 2000, seed, 0xC3C3)
            for seed, popcounts in enumerate(tile_popcounts)
        ]
    )
    rows, columns = np.nonzero(
        np.triu(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= 3,
            1,
        )
    )
    expected = label_components(
        pa.table({"node": fingerprints[rows], "neighbour": fingerprints[columns]})
    )
    edges_df = simhash.build_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), radius=3
    )
    assert len(expected) > 100 and label_components(edges_df.toArrow()) == expected
