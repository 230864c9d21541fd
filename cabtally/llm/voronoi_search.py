"""Exact top-k integer inner product search, based on the Voronoi kNN join of Lu, Shen, Chen and Ooi (2012).

An extra coordinate lifts all candidates onto the unit sphere, where a larger inner product means a
smaller distance to the normalized query. Each vector is assigned to the cell of its nearest pivot.
Per-cell statistics bound the search radius of each cell's queries, so a group of cells receives only
the candidates within that radius. Large groups are split into blocks, each searched in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm import vectors
from cabtally.llm.batches import apply_arrow_udf, to_struct_array
from cabtally.llm.columns import with_struct_fields
from cabtally.llm.tables import read_embeddings
from cabtally.llm.vectors import (
    CANDIDATES_PER_TILE,
    QUERIES_PER_TILE,
    as_matrix,
    top_k_pairs,
    tile_slices,
)
from cabtally.operators.ordering import get_top_n_rows
from cabtally.session import create_empty_df
from cabtally.workspace import store

# These limits bound all collected and broadcast data: pivots, cell statistics, and one route per (group, cell).
MAX_PIVOTS = 1024
FEWEST_GROUPS, MOST_GROUPS = 2, 64

# Floating-point tolerance for distances on the unit sphere. It can only admit extra candidates.
_TOLERANCE = 1e-5
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_HOME_GROUPS_SCHEMA = "cell int, reach double, group int, rows bigint, columns bigint"
_ROUTES_SCHEMA = "cell int, least_gap double, group int, rows bigint, columns bigint"
_INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, scale: int = 1024
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` inner products.

    Each component x is quantized to floor(`scale` * x). Components and scores are clamped to int64.
    Ties are broken by smaller id, and all candidates are returned if there are fewer than `k`.
    Candidates with the query's own id are excluded. Queries are deduplicated by id; candidates are not.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors
    are zero-padded and other columns are ignored. Returns no rows if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = candidates.sparkSession
    quantized = F.transform(
        "vector", lambda component: F.floor(component.cast("double") * scale)
    )
    queries_df = vectors.deduplicate_queries(
        vectors.filter_finite_vectors(queries)
    ).withColumn("vector", quantized)
    candidates_df = vectors.filter_finite_vectors(candidates).withColumn(
        "vector", quantized
    )
    cells = build_voronoi_cells(queries_df, candidates_df)
    if cells is None:
        return vectors.merge_top_k(create_empty_df(spark, _RESULT_SCHEMA), k)

    queries_df = store(cells.assign(queries_df, are_queries=True))
    # Assign blocks by persisted row id, which spreads duplicates evenly and is stable across task retries.
    candidates_df = store(
        cells.assign(candidates_df, are_queries=False).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    home_groups_df, routes_df = plan_groups(cells, queries_df, candidates_df, k)
    block_keys = ("group", "row", "column")
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    query_blocks_df = (
        queries_df.join(F.broadcast(home_groups_df), "cell")
        .withColumns(
            {
                "row": vectors.hash_block_id(n_rows, "id"),
                "column": vectors.explode_block_ids(n_columns),
            }
        )
        .select(*block_keys, "id", "vector", "reach")
    )
    candidate_blocks_df = (
        candidates_df.join(F.broadcast(routes_df), "cell")
        .where("gap >= least_gap")
        .withColumns(
            {
                "row": vectors.explode_block_ids(n_rows),
                "column": vectors.hash_block_id(n_columns, "number"),
            }
        )
        .select(*block_keys, "id", "vector", "cell", "gap")
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(cells, query_block, candidate_block, k)

    return vectors.merge_top_k(
        query_blocks_df.groupBy(*block_keys)
        .cogroup(candidate_blocks_df.groupBy(*block_keys))
        .applyInArrow(search, _RESULT_SCHEMA),
        k,
    )


@dataclass(frozen=True)
class VoronoiCells:
    """Voronoi cells around `pivots` on the unit sphere, for candidates with a norm of at most `longest`."""

    pivots: np.ndarray
    longest: float

    @property
    def dimensions(self) -> int:
        return self.pivots.shape[1] - 1

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each lifted point to each pivot."""
        return np.sqrt(
            np.maximum(
                np.square(points).sum(axis=1)[:, None] + 1 - 2 * points @ self.pivots.T,
                0,
            )
        )

    def assign(self, df: DataFrame, are_queries: bool) -> DataFrame:
        """Add each row's nearest `cell` and its distance to that cell's pivot (`gap`)."""

        def find_nearest_pivots(batch: pa.Array) -> pa.Array:
            matrix = as_matrix(batch, self.dimensions)
            points = (
                _lift_queries(matrix)
                if are_queries
                else _lift_candidates(matrix, self.longest)
            )
            tiles = tile_slices(0, len(points), CANDIDATES_PER_TILE)
            cell_ids = np.concatenate(
                [self.distances(points[tile]).argmin(axis=1) for tile in tiles]
            )
            return to_struct_array(
                cell=cell_ids.astype(np.int32),
                gap=np.linalg.norm(points - self.pivots[cell_ids], axis=1),
            )

        return with_struct_fields(
            df,
            apply_arrow_udf(
                df.sparkSession, find_nearest_pivots, "cell int, gap double", "vector"
            ),
        )


def build_voronoi_cells(
    queries_df: DataFrame, candidates_df: DataFrame
) -> VoronoiCells | None:
    """Build cells around a deterministic sample of the candidates, or return None if there are no candidates."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    n_candidates, max_norm, max_size = candidates_df.agg(
        F.count("*"), F.sqrt(F.max(squared_norm)), F.max(F.size("vector"))
    ).first()
    if not n_candidates:
        return None
    dimensions = max(
        max_size, queries_df.agg(F.max(F.size("vector"))).first()[0] or 0, 1
    )
    sample = (
        candidates_df.orderBy(F.xxhash64("id", "vector"))
        .limit(min(MAX_PIVOTS, math.isqrt(n_candidates)))
        .toArrow()
    )
    pivots = np.unique(as_matrix(sample["vector"], dimensions), axis=0)
    max_norm = max(max_norm, 1.0)
    return VoronoiCells(_lift_candidates(pivots, max_norm), max_norm)


def plan_groups(
    cells: VoronoiCells, queries_df: DataFrame, candidates_df: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return each query cell's home `group` and search radius (`reach`), and the candidate routing table.

    A candidate is routed to a group only if it is at least `least_gap` from its own pivot; closer ones
    are outside the group's search radius. Each group is split into a `rows` by `columns` grid of blocks.
    """
    pivot_distances = cells.distances(cells.pivots)
    query_counts, query_radius = _compute_cell_stats(queries_df, len(pivot_distances))
    candidate_counts, candidate_radius = _compute_cell_stats(
        candidates_df, len(pivot_distances)
    )

    # By the triangle inequality, every query has k + 1 distinct ids within its search radius. One may be a self-match.
    pivot_neighbors = get_top_n_rows(
        candidates_df.select("cell", "id", "gap"), ["gap", "id"], k + 1, by=["cell"]
    ).toArrow()
    pivot_neighbors = pivot_neighbors.take(
        np.unique(pivot_neighbors["id"], return_index=True)[1]
    )
    upper_bounds = np.sort(
        pivot_distances[:, pivot_neighbors["cell"].to_numpy()]
        + pivot_neighbors["gap"].to_numpy(),
        axis=1,
    )
    search_radius = (
        query_radius
        + (upper_bounds[:, k] if len(pivot_neighbors) > k else np.inf)
        + _TOLERANCE
    )
    pairwise_min_gaps = pivot_distances - (query_radius + search_radius)[:, None]

    n_groups = min(
        max(
            vectors.required_block_count(query_counts.sum(), cells.dimensions),
            FEWEST_GROUPS,
        ),
        MOST_GROUPS,
    )
    cell_to_group = _group_pivots(pivot_distances, n_groups)
    home_groups, routes = [], []
    for group in np.unique(cell_to_group[query_counts > 0]).tolist():
        query_cells = np.flatnonzero((cell_to_group == group) & (query_counts > 0))
        min_gaps = pairwise_min_gaps[query_cells].min(axis=0)
        candidate_cells = np.flatnonzero(
            (candidate_counts > 0) & (candidate_radius >= min_gaps)
        )
        grid_shape = [
            vectors.required_block_count(counts.sum(), cells.dimensions)
            for counts in (query_counts[query_cells], candidate_counts[candidate_cells])
        ]
        home_groups += [
            (cell, float(search_radius[cell]), group, *grid_shape)
            for cell in query_cells.tolist()
        ]
        routes += [
            (cell, float(min_gaps[cell]), group, *grid_shape)
            for cell in candidate_cells.tolist()
        ]
    return queries_df.sparkSession.createDataFrame(
        home_groups, _HOME_GROUPS_SCHEMA
    ), queries_df.sparkSession.createDataFrame(routes, _ROUTES_SCHEMA)


def _compute_cell_stats(
    assigned_df: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and radius (maximum distance to its pivot)."""
    counts = np.zeros(n_cells, np.int64)
    radius = np.zeros(n_cells)
    for cell, count, max_distance in (
        assigned_df.groupBy("cell").agg(F.count("*"), F.max("gap")).collect()
    ):
        counts[cell], radius[cell] = count, max_distance
    return counts, radius


def _group_pivots(pivot_distances: np.ndarray, n_groups: int) -> np.ndarray:
    """Choose seeds by farthest-first traversal and assign each pivot to its nearest seed."""
    seeds = [0]
    while len(seeds) < n_groups:
        seeds.append(pivot_distances[seeds].min(axis=0).argmax())
    return pivot_distances[seeds].argmin(axis=0)


def _lift_candidates(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = matrix / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _lift_queries(matrix: np.ndarray) -> np.ndarray:
    """Normalize queries and append a zero coordinate.

    A zero vector stays at the origin, equidistant from all candidates.
    """
    return np.column_stack(
        [
            matrix / np.maximum(np.linalg.norm(matrix, axis=1), 1)[:, None],
            np.zeros(len(matrix)),
        ]
    )


def _exact_inner_products(
    left: np.ndarray, right: np.ndarray, score_bound: float
) -> np.ndarray:
    """Compute exact inner products, using doubles when safe (exact below 2 ** 53) and Python integers otherwise."""
    if score_bound < 2**52:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)


def _search_block(
    cells: VoronoiCells, queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    candidates = candidates.sort_by("cell")
    candidate_ids = candidates["id"].to_numpy()
    candidate_matrix = as_matrix(candidates["vector"], cells.dimensions, np.int64)
    cell_ids, starts, sizes = np.unique(
        candidates["cell"].to_numpy(), return_index=True, return_counts=True
    )
    cell_radius = np.maximum.reduceat(candidates["gap"].to_numpy(), starts)

    results = [np.empty((3, 0), np.int64)]
    for tile in tile_slices(0, len(queries), QUERIES_PER_TILE):
        query_ids = queries["id"][tile].to_numpy()
        search_radius = queries["reach"][tile].to_numpy().copy()
        query_matrix = as_matrix(queries["vector"][tile], cells.dimensions, np.int64)
        score_bounds = np.linalg.norm(query_matrix, axis=1) * cells.longest
        distance_lower_bounds = (
            cells.distances(_lift_queries(query_matrix))[:, cell_ids] - cell_radius
        )
        top_scores = np.full((len(query_matrix), k), _INT64_INFO.min)
        matches = [np.empty((3, 0), np.int64)]
        for cell in np.argsort(distance_lower_bounds.min(axis=0)):
            rows = np.flatnonzero(distance_lower_bounds[:, cell] <= search_radius)
            for columns in (
                tile_slices(
                    starts[cell], starts[cell] + sizes[cell], CANDIDATES_PER_TILE
                )
                if len(rows)
                else ()
            ):
                is_self_match = query_ids[rows, None] == candidate_ids[columns]
                scores = np.where(
                    is_self_match,
                    _INT64_INFO.min,
                    _exact_inner_products(
                        query_matrix[rows],
                        candidate_matrix[columns],
                        score_bounds.max(),
                    ),
                )
                top_scores[rows] = np.partition(
                    np.hstack([top_scores[rows], scores]), -k
                )[:, -k:]
                row_indices, column_indices = np.nonzero(
                    (scores >= top_scores[rows, :1]) & ~is_self_match
                )
                matches.append(
                    top_k_pairs(
                        rows[row_indices],
                        candidate_ids[columns][column_indices],
                        scores[row_indices, column_indices],
                        k,
                    )
                )
            # Tighten each query's search radius to the distance implied by its current k-th best score.
            can_tighten = (top_scores[:, 0] > _INT64_INFO.min) & (score_bounds > 0)
            kth_distance = np.sqrt(
                np.maximum(
                    2 - 2 * (top_scores[can_tighten, 0] / score_bounds[can_tighten]), 0
                )
            )
            search_radius[can_tighten] = np.minimum(
                search_radius[can_tighten], kth_distance + _TOLERANCE
            )
        row_indices, best_ids, best_scores = top_k_pairs(*np.hstack(matches), k)
        results.append([query_ids[row_indices], best_ids, best_scores])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def top_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products over all embeddings, quantized to 1/1024, for each id divisible by 100."""
    embeddings_df = read_embeddings(spark, data_dir)
    return top_inner_products(
        embeddings_df.where("vec_id % 100 = 0"), embeddings_df, k=10, scale=1024
    )
