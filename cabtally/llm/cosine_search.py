"""Exact nearest-neighbour search by cosine similarity, using a block matrix join with int8 quantization.

Every query block is paired with every candidate block. Vectors are normalized and quantized to int8, so
a tile's matrix product estimates its similarities within a known error. Only pairs whose upper bound
reaches the query's k-th largest lower bound are rescored in double precision and pushed to a per-query
heap. The bounds always hold, so no true neighbour is pruned.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm import vectors
from cabtally.llm.tables import read_embeddings
from cabtally.llm.vectors import (
    CANDIDATES_PER_TILE,
    QUERIES_PER_TILE,
    as_matrix,
    top_k_pairs,
    tile_slices,
)
from cabtally.workspace import store

PAIRS_PER_STEP = 4096

_MAX_INT8_CODE = 127
# Margin for floating-point error in the bounds themselves.
_TOLERANCE = 1e-9
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_by_cosine(
    queries: DataFrame, candidates: DataFrame, k: int = 5
) -> DataFrame:
    """Return each query's `k` nearest candidates as `query_id`, `rank`, `vec_id` and cosine `score`.

    Ties are broken by the smaller id. If there are fewer than `k` candidates, all are returned.
    Candidates with the query's own id are excluded. Duplicate candidates are kept, but queries are
    deduplicated by id. Rows are dropped if the id is null or the vector is null, all zeros, or has a
    null or non-finite component. Shorter vectors are zero-padded and other columns are ignored. If
    either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    is_nonzero = F.exists("vector", lambda component: component != 0)
    query_df = store(
        vectors.deduplicate_queries(
            vectors.filter_finite_vectors(queries).where(is_nonzero)
        )
    )
    valid_candidates = vectors.filter_finite_vectors(candidates).where(is_nonzero)
    # Assign blocks by materialized row id, which spreads duplicates evenly and is stable across task retries.
    candidate_df = store(
        valid_candidates.withColumn("number", F.monotonically_increasing_id())
    )
    stats = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (query_df, candidate_df)
    ]
    dimensions = max(max_length or 1 for _, max_length in stats)
    grid_rows, grid_cols = (
        vectors.required_block_count(count, dimensions) for count, _ in stats
    )
    # Use enough candidate blocks to keep every core busy; the only cost is replicating the queries.
    grid_cols = max(
        grid_cols, candidates.sparkSession.sparkContext.defaultParallelism // grid_rows
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_block(
            QuantizedBlock(left, dimensions), QuantizedBlock(right, dimensions), k
        )

    left = query_df.select(
        "*",
        vectors.hash_block_id(grid_rows, "id").alias("row"),
        vectors.explode_block_ids(grid_cols).alias("column"),
    )
    right = candidate_df.select(
        "*",
        vectors.explode_block_ids(grid_rows).alias("row"),
        vectors.hash_block_id(grid_cols, "number").alias("column"),
    )
    blocks = left.groupBy("row", "column").cogroup(
        right.drop("number").groupBy("row", "column")
    )
    return vectors.merge_top_k(
        blocks.applyInArrow(search, "query_id bigint, vec_id bigint, score double"), k
    )


class QuantizedBlock:
    """A block of vectors, normalized and quantized to int8.

    Each unit vector is approximated by its `codes` times its scale factor in `steps`. `errors` holds
    the L2 norm of each quantization error.
    """

    def __init__(self, table: pa.Table, dimensions: int) -> None:
        self.ids = table["id"].to_numpy()
        matrix = as_matrix(table["vector"], dimensions)
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        self.exact = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.square(self.exact).sum(axis=1))
        unit_vectors = self.exact / self.norms[:, None]
        self.steps = np.abs(unit_vectors).max(axis=1) / _MAX_INT8_CODE
        self.codes = np.rint(unit_vectors / self.steps[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.steps[:, None], axis=1
        )

    def bounds(
        self, rows: slice, other: QuantizedBlock, columns: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the cosine similarity of each pair in a tile."""
        # Multiply as floats to use BLAS, choosing a dtype that represents the integer sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_INT8_CODE**2 < 2**24
            else np.float64
        )
        products = self.codes[rows].astype(dtype) @ other.codes[columns].astype(dtype).T
        estimates = products * np.outer(self.steps[rows], other.steps[columns])
        errors = np.outer(1 + self.errors[rows], 1 + other.errors[columns]) - (
            1 - _TOLERANCE
        )
        return estimates - errors, estimates + errors

    def cosines(
        self, rows: np.ndarray, other: QuantizedBlock, columns: np.ndarray
    ) -> np.ndarray:
        """Compute cosine similarities pair by pair, so identical vectors tie exactly regardless of position."""
        products = np.empty(len(rows))
        for batch in tile_slices(0, len(rows), PAIRS_PER_STEP):
            products[batch] = (
                self.exact[rows[batch]] * other.exact[columns[batch]]
            ).sum(axis=1)
        return products / (self.norms[rows] * other.norms[columns])


def _search_block(
    queries: QuantizedBlock, candidates: QuantizedBlock, k: int
) -> pa.Table:
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    thresholds = np.full(len(heaps), -np.inf)
    for rows in tile_slices(0, len(heaps), QUERIES_PER_TILE):
        for columns in tile_slices(0, len(candidates.ids), CANDIDATES_PER_TILE):
            lower, upper = queries.bounds(rows, candidates, columns)
            is_self_match = queries.ids[rows, None] == candidates.ids[columns]
            lower[is_self_match] = -np.inf
            if lower.shape[1] >= k:
                thresholds[rows] = np.maximum(
                    thresholds[rows], np.partition(lower, -k)[:, -k]
                )

            row_idx, col_idx = np.nonzero(
                (upper >= thresholds[rows, None]) & ~is_self_match
            )
            row_idx = row_idx + rows.start
            col_idx = col_idx + columns.start
            top_pairs = top_k_pairs(
                row_idx,
                candidates.ids[col_idx],
                queries.cosines(row_idx, candidates, col_idx),
                k,
            )
            for row, vec_id, score in zip(*(values.tolist() for values in top_pairs)):
                heap = heaps[row]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                    heap, (score, -vec_id)
                )
                if len(heap) == k:
                    thresholds[row] = max(thresholds[row], heap[0][0])

    results = [
        (query_id, -negated_id, score)
        for query_id, heap in zip(queries.ids, heaps)
        for score, negated_id in heap
    ]
    return (
        pa.table(list(map(list, zip(*results))), schema=_RESULT_SCHEMA)
        if results
        else _RESULT_SCHEMA.empty_table()
    )


def cosine_neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_embeddings(spark, data_dir)
    return nearest_by_cosine(embeddings.where("vec_id % 50 = 0"), embeddings, k=5)
