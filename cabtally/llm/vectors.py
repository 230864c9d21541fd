"""Shared helpers for the two embedding searches, which both take `vec_id` and `embedding` columns."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.operators.ordering import get_top_n_rows

# Target number of vector components per block. A task processes one query block and one candidate block.
BLOCK_COMPONENTS = 2**21
QUERIES_PER_TILE = 256
CANDIDATES_PER_TILE = 2048


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and only finite components."""
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return df.where(F.isnotnull("vec_id") & is_finite).selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector"
    )


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries by id, keeping the lexicographically smallest vector."""
    return queries.groupBy("id").agg(F.min("vector").alias("vector"))


def required_block_count(n_rows: int, dimensions: int) -> int:
    return max(1, math.ceil(n_rows * dimensions / BLOCK_COMPONENTS))


def explode_block_ids(n_blocks: Column | int) -> Column:
    """Replicate each row once per zero-based block id."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks).cast("bigint") - 1))


def hash_block_id(n_blocks: Column | int, by: str) -> Column:
    return F.pmod(F.xxhash64(by), F.lit(n_blocks))


def merge_top_k(block_results_df: DataFrame, k: int) -> DataFrame:
    """Merge per-block results into the overall top `k` for each query."""
    top_k_df = get_top_n_rows(
        block_results_df, [F.desc("score"), "vec_id"], k, by=["query_id"]
    )
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, kind: type = np.float64
) -> np.ndarray:
    """Convert Arrow vectors to a zero-padded matrix with one row per vector."""
    matrix = np.zeros((len(vectors), dimensions), kind)
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors)
    return matrix


def tile_slices(start: int, end: int, size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, end)) for offset in range(start, end, size)
    )


def top_k_pairs(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Filter the three parallel arrays to each query's top `k` scores, breaking ties by smaller id."""
    order = np.lexsort((~ids, scores, -queries))[::-1]
    sorted_queries = queries[order]
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
    ]
    return [queries[top_indices], ids[top_indices], scores[top_indices]]
