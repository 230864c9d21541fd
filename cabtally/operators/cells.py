"""Operators over map cells, the 0.0001-degree squares keyed by `lat_index` and `lon_index`.

Neighbourhood operations are partitioned into square tiles. The number of cells per tile is bounded
regardless of its pickup count, and only cells near a tile boundary are replicated to other tiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.places import CELL_KEYS, cell_indexes, has_point_on_earth
from cabtally.operators.aggregates import row_count
from cabtally.operators.graphs import (
    connected_components_by_group,
    connected_components,
)
from cabtally.operators.lookups import LookupTable
from cabtally.session import get_shuffle_partitions
from cabtally.workspace import materialize

TILE_KEYS = ("tile_row", "tile_column")
TILE_BITS = 8

# Bits reserved for the longitude index, which is offset by half this range to make it non-negative.
_LON_BITS = 22
# Offset for the node IDs of cell corners, far above all cell IDs to avoid collisions.
_CORNERS = 2**62

Offset = tuple[int, int]


def count_cells(trips: DataFrame) -> DataFrame:
    """Count `pickups` per occupied cell, excluding unknown or out-of-range coordinates."""
    return trips.where(has_point_on_earth()).groupBy(*cell_indexes()).agg(row_count())


def encode_cell_id() -> Column:
    """Encode a cell as a bigint ID that sorts by `lat_index`, then `lon_index`."""
    return (
        F.shiftleft(F.col("lat_index").cast("long"), _LON_BITS)
        + F.col("lon_index")
        + 2 ** (_LON_BITS - 1)
    )


def decode_cell_id(id_col: str, prefix: str) -> list[Column]:
    """Decode an ID from `encode_cell_id` into its two index columns, prefixing their names with `prefix`."""
    lon_index = F.col(id_col).bitwiseAND(2**_LON_BITS - 1) - 2 ** (_LON_BITS - 1)
    indexes = (F.shiftright(id_col, _LON_BITS), lon_index)
    return [
        index.cast("int").alias(prefix + name)
        for index, name in zip(indexes, CELL_KEYS)
    ]


def cell_id_delta(offset: Offset) -> int:
    """Return the change in cell ID when moving by `offset`."""
    return (offset[0] << _LON_BITS) + offset[1]


def square_offsets(radius: int) -> list[Offset]:
    """Return the offsets within `radius` on both axes, in ascending order."""
    deltas = range(-radius, radius + 1)
    return [(north, east) for north in deltas for east in deltas]


def disc_offsets(radius: int) -> list[Offset]:
    """Return the offsets within a Euclidean distance of `radius`."""
    return [
        (north, east)
        for north, east in square_offsets(radius)
        if north**2 + east**2 <= radius**2
    ]


def tile_key_columns(tile_bits: int = TILE_BITS) -> dict[str, Column]:
    """Return the `TILE_KEYS` columns of the tile containing each cell. Tiles are 2^`tile_bits` cells wide."""
    return {
        tile_key: F.shiftright(index, tile_bits)
        for tile_key, index in zip(TILE_KEYS, CELL_KEYS)
    }


def replicate_to_nearby_tiles(
    cells: DataFrame, below: int, above: int, tile_bits: int = TILE_BITS
) -> DataFrame:
    """Replicate each cell to every tile that overlaps [index - `below`, index + `above`] on both axes."""
    for tile_key, index in zip(TILE_KEYS, map(F.col, CELL_KEYS)):
        tile_indexes = F.sequence(
            F.shiftright(index - below, tile_bits),
            F.shiftright(index + above, tile_bits),
        )
        cells = cells.withColumn(tile_key, F.explode(tile_indexes))
    return cells


def aggregate_neighbours(
    cells: DataFrame, offsets: Sequence[Offset], *aggregates: Column
) -> DataFrame:
    """Return each occupied cell with its `pickups` and `aggregates` over the occupied cells at `offsets`.

    The aggregates can reference `neighbour_pickups` and `offset_no`, the neighbour's index in `offsets`.
    The offsets must include (0, 0). Cells are exploded to their neighbours only after repartitioning
    by tile, so the exploded rows are never shuffled.
    """
    radius = max(abs(delta) for offset in offsets for delta in offset)
    # An explicit partition count stops AQE from coalescing partitions that are only small before the explode.
    num_partitions = get_shuffle_partitions(cells.sparkSession)
    tiled = replicate_to_nearby_tiles(cells, radius, radius).repartition(
        num_partitions, *TILE_KEYS
    )
    offset_array = F.expr(
        f"array({', '.join(f'struct({north}, {east})' for north, east in offsets)})"
    )
    neighbours = tiled.select(
        "*", F.posexplode(offset_array).alias("offset_no", "step")
    ).select(
        *TILE_KEYS,
        (F.col("lat_index") - F.col("step.col1")).alias("lat_index"),
        (F.col("lon_index") - F.col("step.col2")).alias("lon_index"),
        F.col("pickups").alias("neighbour_pickups"),
        "offset_no",
    )
    for tile_key, containing_tile in tile_key_columns().items():
        neighbours = neighbours.where(F.col(tile_key) == containing_tile)
    cell_pickups = F.max(
        F.when(F.col("offset_no") == offsets.index((0, 0)), F.col("neighbour_pickups"))
    )
    aggregated = neighbours.groupBy(*TILE_KEYS, *CELL_KEYS).agg(
        cell_pickups.alias("pickups"), *aggregates
    )
    return aggregated.dropna(subset="pickups").drop(*TILE_KEYS)


def with_regions(cells: DataFrame) -> DataFrame:
    """Add `region`, the minimum cell ID in each cell's connected component of adjacent cells.

    Components are first labelled within each tile, with tiles overlapping by one cell. A cell with
    several labels creates edges between them, and only these edges are needed to merge across tiles.
    """
    cells_with_ids = materialize(cells.withColumn("node", encode_cell_id()))
    # Two cells are adjacent if and only if they share a corner, so each gets edges to its four corners.
    corner_ids = (
        F.col("node") + (_CORNERS + cell_id_delta(offset))
        for offset in [(0, 0), (0, 1), (1, 0), (1, 1)]
    )
    edges = replicate_to_nearby_tiles(cells_with_ids, below=1, above=0).withColumn(
        "neighbour", F.explode(F.array(*corner_ids))
    )
    tile_labels = materialize(
        connected_components_by_group(edges, TILE_KEYS).where(
            F.col("node") < _CORNERS // 2
        )
    )

    min_labels = tile_labels.groupBy("node").agg(F.min("component").alias("label"))
    label_edges = (
        tile_labels.join(min_labels, "node")
        .select("component", "label")
        .toDF("node", "neighbour")
    )
    component_lookup = LookupTable(
        connected_components(label_edges).withColumnRenamed("node", "label"), ["label"]
    )
    labelled = component_lookup.attach(cells_with_ids.join(min_labels, "node"), "left")
    return labelled.select(
        *cells.columns, F.coalesce("component", "label").alias("region")
    )
