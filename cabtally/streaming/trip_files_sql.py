"""DuckDB reference query for the final state of the streaming monthly means."""

from cabtally.sql_parts import LINE_TRIPS

MONTHLY_MEANS = f"""
    SELECT pickup_month, count(*) AS trips, avg(distance) AS mean_distance, avg(duration) AS mean_duration
    FROM {LINE_TRIPS} GROUP BY ALL"""
