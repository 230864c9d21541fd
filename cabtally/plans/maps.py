"""Spatial demand analysis that regroups taxi stand pickups spread across many cells by GPS noise.

Each job scans the trips once to count pickups per cell, then operates only on the cell counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.places import CELL_KEYS, CELLS_PER_DEGREE
from cabtally.operators.aggregates import row_count, sum_columns
from cabtally.operators.cells import (
    TILE_KEYS,
    encode_cell_id,
    count_cells,
    disc_offsets,
    replicate_to_nearby_tiles,
    cell_id_delta,
    decode_cell_id,
    aggregate_neighbours,
    tile_key_columns,
    square_offsets,
    with_regions,
)
from cabtally.operators.clustering import Cluster, cluster_means, with_nearest_cluster
from cabtally.operators.graphs import resolve_roots
from cabtally.operators.lookups import LookupTable
from cabtally.operators.ordering import pickups_desc_order, get_top_n_rows
from cabtally.periods import DEFAULT_YEAR, Period
from cabtally.session import create_empty_df
from cabtally.sinks.folders import read_back, replace_table
from cabtally.sources.tables import read_trips
from cabtally.workspace import materialize, make_temp_path

# Bounding box of the taxi service area: (min, max) of `lat_index`, then of `lon_index`.
SERVICE_AREA = ((404_000, 411_000), (-744_000, -735_000))
TILE_SIZES = (1, 4, 16, 64, 256)


def heat_map(
    trips: DataFrame, period: Period, tile_sizes: Sequence[int] = TILE_SIZES
) -> DataFrame:
    """Count pickups and non-empty cells per map tile at each zoom level in `tile_sizes`."""
    exploded_df = count_cells(period.select(trips)).withColumn(
        "tile_size", F.explode(F.lit(list(tile_sizes)))
    )
    tile_cols = (
        F.floor(F.col(cell_key) / F.col("tile_size")).cast("int").alias(tile_key)
        for cell_key, tile_key in zip(CELL_KEYS, TILE_KEYS)
    )
    return exploded_df.groupBy("tile_size", *tile_cols).agg(
        *sum_columns("pickups"), row_count("cells")
    )


def write_heat_map(
    trips: DataFrame, period: Period, root: str, tile_sizes: Sequence[int] = TILE_SIZES
) -> DataFrame:
    """Overwrite `root` with the `heat_map` output, partitioned by tile size, and read it back."""
    tiles_df = heat_map(trips, period, tile_sizes)
    replace_table(tiles_df, root, ["tile_size"])
    return read_back(tiles_df, root)


def neighbourhoods(trips: DataFrame, period: Period, radius: int = 3) -> DataFrame:
    """Sum the pickups within `radius` cells of each cell and flag local maxima."""
    cells_df = aggregate_neighbours(
        count_cells(period.select(trips)),
        disc_offsets(radius),
        F.sum("neighbour_pickups").alias("nearby_pickups"),
        F.count("*").cast("int").alias("nearby_cells"),
        F.max("neighbour_pickups").alias("most"),
    )
    return cells_df.withColumn("is_peak", F.col("pickups") == F.col("most")).drop(
        "most"
    )


def catchments(
    trips: DataFrame, period: Period, hot_spots: int = 200, reach: int = 30
) -> DataFrame:
    """Compute the demand that a taxi stand at each of the busiest cells would serve.

    Each pickup is assigned to the nearest hot spot within `reach` cells, with ties going to the
    busier one. Hot spots are indexed by tile, so each cell is compared only with nearby candidates.
    """
    cells_df = materialize(count_cells(period.select(trips)))
    tile_bits = reach.bit_length()
    hot_spots_df = get_top_n_rows(cells_df, pickups_desc_order(*CELL_KEYS), hot_spots)
    spots_by_tile = replicate_to_nearby_tiles(
        hot_spots_df, reach, reach, tile_bits
    ).groupBy(*TILE_KEYS)
    # Each hot spot is replicated to at most nine tiles, which bounds the broadcast size.
    candidates_df = F.broadcast(
        spots_by_tile.agg(
            F.collect_list(F.struct("position", *CELL_KEYS, "pickups")).alias("spots")
        )
    )

    def with_squared_distance(spot: Column) -> Column:
        lat_delta, lon_delta = (
            (spot[cell_key] - F.col(cell_key)).cast("long") for cell_key in CELL_KEYS
        )
        return F.struct(
            (lat_delta * lat_delta + lon_delta * lon_delta).alias("squared"),
            spot.alias("spot"),
        )

    nearest_spot = F.array_min(F.transform("spots", with_squared_distance)).alias(
        "nearest"
    )
    return (
        cells_df.withColumns(tile_key_columns(tile_bits))
        .join(candidates_df, list(TILE_KEYS))
        .select(F.col("pickups").alias("served"), nearest_spot)
        .where(F.col("nearest.squared") <= reach**2)
        .select("nearest.spot.*", "served", F.sqrt("nearest.squared").alias("offset"))
        .groupBy("position", *CELL_KEYS, F.col("pickups").alias("own_pickups"))
        .agg(
            F.sum("served").alias("served_pickups"),
            (F.sum(F.col("served") * F.col("offset")) / F.sum("served")).alias(
                "mean_offset"
            ),
        )
    )


def hot_regions(trips: DataFrame, period: Period, fewest_pickups: int = 3) -> DataFrame:
    """Group busy cells into connected components (8-connectivity), each identified by its first cell."""
    busy_cells_df = count_cells(period.select(trips)).where(
        F.col("pickups") >= fewest_pickups
    )
    cells_df = materialize(with_regions(busy_cells_df))
    region_totals_df = cells_df.groupBy("region").agg(
        row_count("region_cells"), F.sum("pickups").alias("region_pickups")
    )
    regions_df = LookupTable(region_totals_df, ["region"]).attach(cells_df)
    return regions_df.select(
        *CELL_KEYS,
        "pickups",
        *decode_cell_id("region", "region_"),
        "region_cells",
        "region_pickups",
    )


def peak_basins(trips: DataFrame, period: Period, reach: int = 2) -> DataFrame:
    """Assign each cell to a peak by hill climbing, always moving to the busiest cell within `reach`.

    Ties go to the cell with the lowest indexes. Unlike regions, basins separate two taxi stands
    even when their pickups overlap because of GPS noise.
    """
    offsets = square_offsets(reach)
    # Pack count and offset into one score: the max picks the best neighbour, and modulo recovers its offset.
    score = F.col("neighbour_pickups") * len(offsets) - F.col("offset_no")
    cells_df = aggregate_neighbours(
        count_cells(period.select(trips)), offsets, F.max(score).alias("merit")
    )
    id_deltas = F.lit([cell_id_delta(offset) for offset in offsets])
    best_neighbour_id = encode_cell_id() + F.get(
        id_deltas, F.pmod(-F.col("merit"), F.lit(len(offsets))).cast("int")
    )
    cell_peaks_df = resolve_roots(
        cells_df.select(
            encode_cell_id().alias("node"), best_neighbour_id.alias("target"), "pickups"
        )
    )
    basin_lookup = LookupTable(
        cell_peaks_df.groupBy("target").agg(F.sum("pickups").alias("basin_pickups")),
        ["target"],
    )
    return basin_lookup.attach(cell_peaks_df).select(
        *decode_cell_id("node", ""),
        "pickups",
        *decode_cell_id("target", "peak_"),
        "hops",
        "basin_pickups",
    )


def place_stands(
    trips: DataFrame,
    period: Period,
    stands: int = 20,
    steps: int = 10,
    service_area: Sequence[tuple[int, int]] = SERVICE_AREA,
) -> DataFrame:
    """Place taxi stands near demand with `steps` k-means iterations, initialized at the busiest cells.

    Cells are weighted by pickup count, and an empty cluster keeps its previous centroid.
    `pickups` is the demand assigned to each stand in the final iteration.
    """
    cells_df = count_cells(period.select(trips))
    for cell_key, (lower_bound, upper_bound) in zip(CELL_KEYS, service_area):
        cells_df = cells_df.where(F.col(cell_key).between(lower_bound, upper_bound))
    cells_df = materialize(cells_df)

    clusters = [
        Cluster(tuple(cell), 0)
        for cell in cells_df.orderBy(*pickups_desc_order(*CELL_KEYS))
        .select(*CELL_KEYS)
        .take(stands)
    ]
    schema = "stand int, latitude double, longitude double, pickups bigint"
    if not clusters:
        return create_empty_df(trips.sparkSession, schema)
    for _ in range(steps):
        centroids = [cluster.centre for cluster in clusters]
        updated_clusters = cluster_means(
            with_nearest_cluster(cells_df, CELL_KEYS, centroids), CELL_KEYS, "pickups"
        )
        clusters = [
            updated_clusters.get(cluster_id, Cluster(centroid, 0))
            for cluster_id, centroid in enumerate(centroids, 1)
        ]
    rows = [
        {
            "stand": cluster_id,
            "latitude": lat / CELLS_PER_DEGREE,
            "longitude": lon / CELLS_PER_DEGREE,
            "pickups": pickups,
        }
        for cluster_id, ((lat, lon), pickups) in enumerate(clusters, 1)
    ]
    return trips.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)


def heat_map_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 2016 heat map tiles at five zoom levels."""
    return write_heat_map(
        read_trips(spark, data_dir), DEFAULT_YEAR, make_temp_path(spark, "heat-map")
    )


def neighbourhoods_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2016 pickup totals within three cells (a short walk) of each cell."""
    return neighbourhoods(read_trips(spark, data_dir), DEFAULT_YEAR)


def catchments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catchments of the 200 busiest cells in 2016."""
    return catchments(read_trips(spark, data_dir), DEFAULT_YEAR)


def hot_regions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous high-demand regions in 2016, such as a forecourt or street segment."""
    return hot_regions(read_trips(spark, data_dir), DEFAULT_YEAR)


def peak_basins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell to its taxi stand (local demand peak) for 2016."""
    return peak_basins(read_trips(spark, data_dir), DEFAULT_YEAR)


def place_stands_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 taxi stand locations based on 2016 demand."""
    return place_stands(read_trips(spark, data_dir), DEFAULT_YEAR)
