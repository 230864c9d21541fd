"""DuckDB SQL equivalents of the map jobs."""

from cabtally.sql_parts import CELLS

HEAT_MAP = f"""
    SELECT tile_size, floor(lat_index / tile_size)::INT AS tile_row, floor(lon_index / tile_size)::INT AS tile_column,
           sum(pickups)::BIGINT AS pickups, count(*) AS cells
    FROM (SELECT *, unnest([1, 4, 16, 64, 256]) AS tile_size FROM {CELLS}) GROUP BY ALL"""


def _join_neighbours_sql(max_offset: int) -> str:
    """Build a self-join of cells `a` and `b` whose indexes differ by at most `max_offset`."""
    offsets_sql = f"range(-{max_offset}, {max_offset} + 1)"
    return f"""
        (SELECT *, unnest({offsets_sql}) AS east FROM (SELECT *, unnest({offsets_sql}) AS north FROM {CELLS})) a
        JOIN {CELLS} b ON b.lat_index = a.lat_index + north AND b.lon_index = a.lon_index + east"""


NEIGHBOURHOODS = f"""
    SELECT a.lat_index, a.lon_index, a.pickups, sum(b.pickups)::BIGINT AS nearby_pickups,
           count(*)::INT AS nearby_cells, bool_and(b.pickups <= a.pickups) AS is_peak
    FROM {_join_neighbours_sql(3)} WHERE north * north + east * east <= 9 GROUP BY ALL"""

CATCHMENTS = f"""
    WITH spots AS (
        SELECT row_number() OVER (ORDER BY pickups DESC, lat_index, lon_index)::INT AS position, *
        FROM {CELLS} QUALIFY position <= 200),
    served AS (
        SELECT s.*, c.pickups AS served,
               sqrt((s.lat_index - c.lat_index) ** 2 + (s.lon_index - c.lon_index) ** 2) AS away
        FROM spots s JOIN {CELLS} c ON c.lat_index BETWEEN s.lat_index - 30 AND s.lat_index + 30
        WHERE away <= 30
        QUALIFY row_number() OVER (PARTITION BY c.lat_index, c.lon_index ORDER BY away, position) = 1)
    SELECT position, lat_index, lon_index, pickups AS own_pickups, sum(served)::BIGINT AS served_pickups,
           sum(served * away) / sum(served) AS mean_offset
    FROM served GROUP BY ALL"""

PEAK_BASINS = f"""
    WITH RECURSIVE links AS (
        SELECT a.lat_index, a.lon_index, a.pickups, b.lat_index AS up_lat, b.lon_index AS up_lon
        FROM {_join_neighbours_sql(2)}
        QUALIFY row_number() OVER (
            PARTITION BY a.lat_index, a.lon_index ORDER BY b.pickups DESC, b.lat_index, b.lon_index) = 1),
    basins AS (
        SELECT lat_index, lon_index, pickups, up_lat AS peak_lat_index, up_lon AS peak_lon_index, 0 AS hops
        FROM links WHERE (lat_index, lon_index) = (up_lat, up_lon)
        UNION ALL
        SELECT l.lat_index, l.lon_index, l.pickups, peak_lat_index, peak_lon_index, hops + 1
        FROM links l JOIN basins b ON up_lat = b.lat_index AND up_lon = b.lon_index
        WHERE (l.lat_index, l.lon_index) <> (up_lat, up_lon))
    SELECT *, sum(pickups) OVER (PARTITION BY peak_lat_index, peak_lon_index)::BIGINT AS basin_pickups FROM basins"""
