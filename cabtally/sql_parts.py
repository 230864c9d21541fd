"""DuckDB subqueries shared by the `*_sql` modules.

The SQL favours simplicity over scalability, giving the tests an independent reference implementation
to compare the Spark jobs against. Each table is read through a view of the same name.
"""

from __future__ import annotations


def grid_cell_sql(decimals: int, lat: str = "lat", lon: str = "lon") -> str:
    """Build SQL for the label of the grid cell containing the floats `lat` and `lon`, or null if unknown."""
    latitude, longitude = (
        f"if(signbit({axis}), '-', '') || printf('%.{decimals}f', round(abs({axis}) * 1e{decimals}) / 1e{decimals})"
        for axis in (lat, lon)
    )
    has_coordinates = (
        f"isfinite({lat}) AND isfinite({lon}) AND ({lat} <> 0 OR {lon} <> 0)"
    )
    return f"CASE WHEN {has_coordinates} THEN '(' || {latitude} || ',' || {longitude} || ')' END"


def parse_timestamp_sql(text: str) -> str:
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} > '0001' THEN try_cast({text} AS TIMESTAMP) END"


def parse_number_sql(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite(try_cast({value} AS FLOAT)) THEN {value} END"


def enrich_trips_sql(trips: str) -> str:
    """Build SQL that adds all per-trip derived columns to a table or subquery of typed trips."""
    has_valid_coordinates = (
        "abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)"
    )
    return f"""(
        SELECT *,
               pickup_ts::DATE AS pickup_date,
               date_trunc('month', pickup_ts)::DATE AS pickup_month,
               upper(dayname(pickup_ts)) AS weekday,
               hour(pickup_ts)::INT AS pickup_hour,
               year(pickup_ts) = 2016 AS in_year,
               year(pickup_ts) = 2016 AND month(pickup_ts) = 1 AS in_month,
               CASE WHEN isfinite(trip_distance) THEN trip_distance END AS distance,
               date_diff('second', pickup_ts, dropoff_ts) AS duration,
               date_diff('second', pickup_ts::TIME, dropoff_ts::TIME) AS clock_duration,
               {grid_cell_sql(4)} AS location,
               {grid_cell_sql(2)} AS area,
               CASE WHEN {has_valid_coordinates} THEN try_cast(round(lat * 1e4) AS INT) END AS lat_index,
               CASE WHEN {has_valid_coordinates} THEN try_cast(round(lon * 1e4) AS INT) END AS lon_index
        FROM (SELECT *, try_cast(pickup_latitude AS FLOAT)::DOUBLE AS lat,
                        try_cast(pickup_longitude AS FLOAT)::DOUBLE AS lon
              FROM {trips}))"""


TRIPS = enrich_trips_sql("trips")

MEASURES = f"""(
    SELECT * FROM (SELECT *, 'distance' AS measure, distance AS value FROM {TRIPS}
                   UNION ALL SELECT *, 'duration', duration FROM {TRIPS})
    WHERE pickup_ts IS NOT NULL AND value IS NOT NULL)"""

CELLS = f"""(
    SELECT lat_index, lon_index, count(*) AS pickups
    FROM {TRIPS} WHERE in_year AND lat_index IS NOT NULL GROUP BY ALL)"""

LATEST_MESSAGES = """(
    SELECT * FROM trip_feed
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY sent_ts DESC, message_id DESC) = 1)"""

FIELD_TEXTS = """(
    SELECT file_id, line_no, regexp_full_match(line, ' *') AS is_blank,
           parts[2] AS pickup_ts, parts[3] AS dropoff_ts, parts[5] AS trip_distance,
           parts[6] AS pickup_longitude, parts[7] AS pickup_latitude
    FROM (SELECT *, string_split(line, ',') AS parts FROM trip_lines))"""

TYPED_FIELDS = f"""(
    SELECT file_id, line_no, is_blank,
           {parse_timestamp_sql("pickup_ts")} AS pickup_ts,
           {parse_timestamp_sql("dropoff_ts")} AS dropoff_ts,
           {parse_number_sql("trip_distance")} AS trip_distance,
           {parse_number_sql("pickup_longitude")} AS pickup_longitude,
           {parse_number_sql("pickup_latitude")} AS pickup_latitude
    FROM {FIELD_TEXTS})"""

LINE_TRIPS = enrich_trips_sql(
    f"(SELECT * FROM {TYPED_FIELDS} WHERE line_no <> 0 AND pickup_ts IS NOT NULL)"
)

SAVED_TOKENS = r"""(
    SELECT run_id, line_no, kind, data_month, tokens[1] AS count_key, tokens[2] AS count_text
    FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS tokens FROM count_lines)
    WHERE len(tokens) >= 2)"""

SAVED_COUNTS = f"""(
    SELECT *, try_cast(count_text AS BIGINT) AS pickups FROM {SAVED_TOKENS}
    WHERE regexp_full_match(count_text, '[+-]?[0-9]+') AND pickups IS NOT NULL)"""
