"""Tests for cosine and inner product search over embeddings against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabtally.llm import cosine_search, vectors, voronoi_search
from cabtally.llm.cosine_search import QuantizedBlock, nearest_by_cosine
from cabtally.llm.voronoi_search import (
    build_voronoi_cells,
    plan_groups,
    top_inner_products,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import embeddings, with_conflicting_columns


def cosine(left, right):
    if any(left) and any(right):
        return sum(a * b for a, b in zip(left, right)) / (
            math.hypot(*left) * math.hypot(*right)
        )
    return None


def product(left, right):
    return min(
        sum(math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(left, right)),
        2**63 - 1,
    )


SEARCHES = pytest.mark.parametrize(
    ("search", "score"), [(nearest_by_cosine, cosine), (top_inner_products, product)]
)


def brute_force_search(queries, candidates, score_fn, k):
    results = []
    for query_id, query in dict(sorted(queries, reverse=True)).items():
        scored = [
            (score_fn(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = sorted(
            (pair for pair in scored if pair[0] is not None),
            key=lambda pair: (-pair[0], pair[1]),
        )
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def make_clustered_vectors(count: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(4)
    centroids = np.vstack([np.eye(6), -np.eye(6)])
    return centroids[rng.integers(12, size=count)] + spread * rng.normal(
        size=(count, 6)
    )


@SEARCHES
@pytest.mark.parametrize("spread", [0.002, 0.05, 3])
def test_handles_clustered_and_duplicate_vectors_across_blocks(
    spark, monkeypatch, many_tasks, search, score, spread
):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 400)
    for module in (cosine_search, voronoi_search):
        monkeypatch.setattr(module, "QUERIES_PER_TILE", 16)
        monkeypatch.setattr(module, "CANDIDATES_PER_TILE", 9)
    matrix = make_clustered_vectors(600, spread)
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), -300))
    df = embeddings(spark, rows)
    assert_same_rows(
        search(df.where("vec_id % 4 = 0"), df, 7),
        brute_force_search(rows[::4], rows, score, 7),
    )


@SEARCHES
@pytest.mark.parametrize("k", [2, 30])
def test_handles_edge_case_vectors_and_duplicate_rows(spark, search, score, k):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [3.0, 0.5]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [2.0]),
    ]
    valid_rows += [
        (5, [-1.0, 0.3, 4.0]),
        (6, [3e7, 1e3]),
        (7, [2e7, -1e5]),
        (-(2**63), [-0.0001, 0.7]),
    ]
    invalid_rows = [
        (None, [1.0, 1.0]),
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan, 1.0]),
        (13, [1.0, -math.inf]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, valid_rows + invalid_rows), "id vector score cell number"
    )
    assert_same_rows(
        search(df, df, k), brute_force_search(valid_rows, valid_rows, score, k)
    )


@SEARCHES
def test_returns_no_rows_without_queries_or_other_candidates(spark, search, score):
    df = embeddings(spark, [(1, [1.0])])
    for queries_df, candidates_df in [(df, df), (df.limit(0), df), (df, df.limit(0))]:
        assert search(queries_df, candidates_df).collect() == []


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_int8_quantization_bounds_are_valid_and_tight(dimensions):
    matrix = np.random.default_rng(5).normal(size=(80, dimensions))
    block = QuantizedBlock(
        pa.table({"id": range(80), "vector": list(matrix)}), dimensions
    )
    lower, upper = block.bounds(slice(0, 80), block, slice(0, 80))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    assert (
        (lower <= cosines).all()
        and (cosines <= upper).all()
        and (upper - lower).max() < 0.06
    )


def test_routes_only_nearby_clusters_to_query_group(spark):
    rows = enumerate(
        np.floor(1024 * make_clustered_vectors(2400, 0.01)).astype(int).tolist()
    )
    candidates_df = spark.createDataFrame(list(rows), "id bigint, vector array<bigint>")
    queries_df = candidates_df.where(F.get("vector", 0) > 500)
    cells = build_voronoi_cells(queries_df, candidates_df)
    candidates_df = cells.assign(candidates_df, are_queries=False).checkpoint()
    _, routes_df = plan_groups(
        cells, cells.assign(queries_df, are_queries=True), candidates_df, 5
    )
    assert (
        0
        < candidates_df.join(routes_df, "cell").where("gap >= least_gap").count()
        < 2400 / 4
    )
