"""DuckDB reference query for the final state of the streaming burst job."""

from cabtally.sql_parts import TRIPS

PICKUP_BURSTS = f"""
    WITH instants AS (
        SELECT location, pickup_ts, count(*) AS pickups,
               coalesce(date_diff('second', lag(pickup_ts) OVER in_time, pickup_ts) > 600, true) AS begins
        FROM {TRIPS} WHERE pickup_ts IS NOT NULL AND location IS NOT NULL GROUP BY location, pickup_ts
        WINDOW in_time AS (PARTITION BY location ORDER BY pickup_ts)),
    numbered AS (
        SELECT *, sum(begins::INT) OVER (PARTITION BY location ORDER BY pickup_ts) AS burst FROM instants)
    SELECT location, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup, sum(pickups)::BIGINT AS pickups
    FROM numbered GROUP BY location, burst HAVING sum(pickups) >= 2"""
