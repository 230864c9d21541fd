"""DuckDB SQL equivalents of the full report set and the backfill."""

from cabtally.sql_parts import LINE_TRIPS, TRIPS

_REPORTS = """
    SELECT * FROM (
        SELECT 'distance_year' AS report, 'Average Distance' AS item, avg(distance) AS value
        FROM t WHERE in_year
        UNION ALL SELECT 'duration_month', 'Average Duration', avg(duration) FROM t WHERE in_month
        UNION ALL SELECT 'weekdays_month', weekday, count(*) FROM t WHERE in_month GROUP BY weekday
        UNION ALL SELECT 'locations_year', location, count(*) FROM t WHERE in_year GROUP BY location
        UNION ALL SELECT 'locations_month', location, count(*) FROM t WHERE in_month GROUP BY location)
    WHERE item IS NOT NULL AND value IS NOT NULL"""

ALL_REPORTS = f"WITH t AS {TRIPS} {_REPORTS}"
ALL_LINE_REPORTS = f"WITH t AS {LINE_TRIPS} {_REPORTS}"

BACKFILL = f"""
    SELECT pickup_month, row_number() OVER (PARTITION BY pickup_month ORDER BY count(*), location) AS position,
           count(*) AS pickups, location
    FROM {TRIPS} WHERE pickup_ts IS NOT NULL AND location IS NOT NULL
    GROUP BY pickup_month, location"""
