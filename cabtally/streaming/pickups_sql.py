"""DuckDB reference queries for the final state of the streaming demand aggregations."""

from cabtally.sql_parts import TRIPS

TOP_LOCATIONS = f"""
    SELECT pickup_month,
           row_number() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC, location)::INT AS position,
           location, count(*) AS pickups
    FROM {TRIPS} WHERE pickup_ts IS NOT NULL AND location IS NOT NULL
    GROUP BY pickup_month, location QUALIFY position <= 10"""

SLIDING_AREA_PICKUPS = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts) - to_minutes(earlier) AS window_start, area,
           count(*) AS pickups, avg(distance) AS mean_distance
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {TRIPS})
    WHERE pickup_ts IS NOT NULL AND area IS NOT NULL GROUP BY ALL"""

SURGE_ALERTS = f"""
    WITH history AS (
        SELECT area, weekday, pickup_hour, count(*) / 26 AS usual FROM {TRIPS}
        WHERE pickup_date BETWEEN DATE '2016-01-04' AND DATE '2016-07-03' GROUP BY ALL),
    live AS (
        SELECT area, weekday, pickup_hour, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS pickups
        FROM {TRIPS} WHERE pickup_date >= DATE '2016-07-04' AND area IS NOT NULL GROUP BY ALL)
    SELECT area, hour_start, pickups, coalesce(usual, 0) AS expected,
           pickups >= 5 AND pickups > 3 * expected AS surge
    FROM live LEFT JOIN history USING (area, weekday, pickup_hour)"""
