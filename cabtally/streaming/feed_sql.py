"""DuckDB reference queries for the final state of the streaming feed jobs."""

from cabtally.sql_parts import LATEST_MESSAGES, enrich_trips_sql

LANDED_FEED = "SELECT DISTINCT ON (message_id) * FROM trip_feed"

CORRECTED_WEEKDAY_COUNTS = f"""
    SELECT pickup_month, weekday, count(*) AS pickups, avg(distance) AS mean_distance
    FROM {enrich_trips_sql(LATEST_MESSAGES)} WHERE pickup_ts IS NOT NULL GROUP BY ALL"""

LATE_MESSAGES = f"""
    WITH delays AS (
        SELECT pickup_ts::DATE AS pickup_date, date_diff('second', pickup_date + INTERVAL 26 HOUR, sent_ts) AS delay
        FROM ({LANDED_FEED}) WHERE pickup_ts IS NOT NULL)
    SELECT pickup_date, count(*) FILTER (delay <= 0) AS on_time_messages,
           count(*) FILTER (delay > 0) AS late_messages, max(delay) FILTER (delay > 0) AS longest_delay
    FROM delays GROUP BY ALL"""
