"""The expected final contents of the incrementally updated tables, in DuckDB SQL."""

from cabtally.sql_parts import LINE_TRIPS

LOCATION_COUNTS = f"""
    SELECT pickup_month, location, count(*) AS pickups
    FROM {LINE_TRIPS} JOIN trip_files USING (file_id) WHERE location IS NOT NULL GROUP BY ALL"""

DELIVERED_TRIPS = f"""
    WITH standing AS (
        SELECT * FROM trip_files
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_ts DESC, file_id DESC) = 1)
    SELECT file_name, pickup_month, file_id, count(*) AS trips, avg(distance) AS mean_distance
    FROM {LINE_TRIPS} JOIN standing USING (file_id) GROUP BY ALL"""
