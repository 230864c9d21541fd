"""Test hot regions, peak basins and taxi stand placement against brute-force implementations."""

from __future__ import annotations

import random

import pytest

from cabtally.periods import DEFAULT_YEAR
from cabtally.plans import maps, maps_sql
from cabtally.sql_parts import CELLS
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.made_up import add_trip_ids, trip, make_trips_df, write_tables


def make_trips_in_cells(cell_counts: dict[tuple[int, int], int]) -> list[tuple]:
    return [
        trip("2016-05-01", point=(y / 1e4, x / 1e4))
        for (y, x), count in cell_counts.items()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def winding_dir(tmp_path_factory) -> str:
    """Write trips along paths crossing tile boundaries on both sides of zero, plus a long pickup-count gradient."""
    rng, cell_counts = random.Random(2), {}
    for lat, lon in [(256, -256), (-512, 256), (407_552, -739_840)]:
        for _ in range(600):
            lat = lat + rng.randint(-1, 1)
            lon = lon + rng.choice([-2, -1, -1, 0, 1, 1, 2])
            cell_counts[lat, lon] = rng.randint(2, 5)
    cell_counts |= {(1_024 + step, 2_047 - step): 3 for step in range(-300, 300)}
    cell_counts |= {(4_096 + step, 4_096 + step): 3 for step in range(-3, 3)}
    cell_counts |= {(9_000, 200 + 2 * step): 1 + step for step in range(40)}
    return write_tables(
        tmp_path_factory.mktemp("winding"),
        trips=add_trip_ids(make_trips_in_cells(cell_counts)),
    )


def get_cell_counts(data_dir: str) -> dict[tuple[int, int], int]:
    return {
        (lat, lon): pickups
        for lat, lon, pickups in fetch_sql_rows(data_dir, f"SELECT * FROM {CELLS}")
    }


def flood_fill_regions(cell_counts: dict[tuple[int, int], int]) -> list[tuple]:
    unvisited = {cell for cell, pickups in cell_counts.items() if pickups >= 3}
    rows = []
    while unvisited:
        region = [unvisited.pop()]
        for lat, lon in region:
            neighbours = unvisited & {
                (lat + d_lat, lon + d_lon)
                for d_lat in (-1, 0, 1)
                for d_lon in (-1, 0, 1)
            }
            unvisited -= neighbours
            region += neighbours
        region_stats = (
            *min(region),
            len(region),
            sum(cell_counts[cell] for cell in region),
        )
        rows += [(*cell, cell_counts[cell], *region_stats) for cell in region]
    return rows


def test_regions_match_flood_fill(spark, data_dir):
    assert_same_rows(
        maps.hot_regions_query(spark, data_dir),
        flood_fill_regions(get_cell_counts(data_dir)),
    )


def test_tile_boundaries_do_not_affect_results(spark, winding_dir, many_tasks):
    assert_same_rows(
        maps.hot_regions_query(spark, winding_dir),
        flood_fill_regions(get_cell_counts(winding_dir)),
    )
    assert_matches_sql(
        maps.neighbourhoods_query(spark, winding_dir),
        winding_dir,
        maps_sql.NEIGHBOURHOODS,
    )
    assert_matches_sql(
        maps.peak_basins_query(spark, winding_dir), winding_dir, maps_sql.PEAK_BASINS
    )
    assert_matches_sql(
        maps.catchments_query(spark, winding_dir), winding_dir, maps_sql.CATCHMENTS
    )


def test_stands_match_reference_k_means(spark, data_dir):
    (south, north), (west, east) = maps.SERVICE_AREA
    cell_counts = {
        (y, x): n
        for (y, x), n in get_cell_counts(data_dir).items()
        if south <= y <= north and west <= x <= east
    }
    centroids = sorted(cell_counts, key=lambda cell: (-cell_counts[cell], cell))[:20]
    for _ in range(10):
        sums = [[0, 0, 0] for _ in centroids]
        for (y, x), count in cell_counts.items():
            _, nearest = min(
                ((y - lat) ** 2 + (x - lon) ** 2, i)
                for i, (lat, lon) in enumerate(centroids)
            )
            sums[nearest] = [
                total + value * count for total, value in zip(sums[nearest], (y, x, 1))
            ]
        centroids = [
            (y / count, x / count) if count else centroid
            for centroid, (y, x, count) in zip(centroids, sums)
        ]
    expected = [
        (i + 1, lat / 1e4, lon / 1e4, sums[i][2])
        for i, (lat, lon) in enumerate(centroids)
    ]
    assert_same_rows(maps.place_stands_query(spark, data_dir), expected)


def test_equidistant_cell_is_assigned_to_lower_numbered_stand(spark):
    trips = make_trips_df(
        spark,
        make_trips_in_cells(
            {(407_000, -740_000): 3, (407_008, -740_000): 4, (407_004, -740_000): 1}
        ),
    )
    assert_same_rows(
        maps.place_stands(trips, DEFAULT_YEAR, stands=2),
        [(1, 40.70072, -74.0, 5), (2, 40.7, -74.0, 3)],
    )
