"""Origin-destination flows between areas in DuckDB SQL."""

from cabtally.sql_parts import parse_number_sql, parse_timestamp_sql, grid_cell_sql


def _parse_float_sql(expr: str) -> str:
    return f"CASE WHEN {parse_number_sql(expr)} IS NOT NULL THEN try_cast(trim({expr}) AS FLOAT)::DOUBLE END"


AREA_FLOWS = f"""
    WITH fields AS (
        SELECT {parse_timestamp_sql("parts[2]")} AS pickup_ts, {parse_timestamp_sql("parts[3]")} AS dropoff_ts,
               {_parse_float_sql("parts[6]")} AS lon, {_parse_float_sql("parts[7]")} AS lat,
               {_parse_float_sql("parts[10]")} AS end_lon, {_parse_float_sql("parts[11]")} AS end_lat
        FROM (SELECT string_split(line, ',') AS parts FROM trip_lines WHERE line_no <> 0)),
    trips AS (SELECT *, {grid_cell_sql(2)} AS pickup_area, {grid_cell_sql(2, "end_lat", "end_lon")} AS dropoff_area FROM fields),
    flows AS (
        SELECT pickup_area, dropoff_area, count(*) AS trips,
               list_sort(list(date_diff('second', pickup_ts, dropoff_ts)))[(count(*) + 1) // 2] AS median_seconds
        FROM trips
        WHERE year(pickup_ts) = 2016 AND dropoff_ts IS NOT NULL AND pickup_area || dropoff_area IS NOT NULL
        GROUP BY pickup_area, dropoff_area)
    SELECT f.pickup_area, f.dropoff_area, f.trips, f.trips / sum(f.trips) OVER (PARTITION BY f.pickup_area) AS share,
           coalesce(back.trips, 0) AS return_trips, f.median_seconds
    FROM flows f LEFT JOIN flows back ON back.pickup_area = f.dropoff_area AND back.dropoff_area = f.pickup_area"""
