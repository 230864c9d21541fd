"""DuckDB SQL equivalents of the jobs on saved count tables."""

from cabtally.sql_parts import SAVED_COUNTS, SAVED_TOKENS, TRIPS

SORT_LOCATIONS = f"""
    SELECT row_number() OVER (ORDER BY pickups, count_key) AS position, pickups, count_key AS location
    FROM {SAVED_COUNTS} WHERE kind = 'location'"""

SORT_WEEKDAYS = f"""
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY count_text, count_key) AS position,
           count_text, count_key AS weekday
    FROM {SAVED_TOKENS} WHERE kind = 'weekday'"""

MERGE_COUNT_TABLES = f"""
    SELECT kind, count_key, try_cast(sum(pickups) AS BIGINT) AS pickups, count(DISTINCT run_id) AS runs,
           row_number() OVER (PARTITION BY kind ORDER BY count_key) AS position
    FROM {SAVED_COUNTS} GROUP BY kind, count_key"""

LOCATION_CHANGE = f"""
    WITH counted AS (
        SELECT location, count(*) AS recent FROM {TRIPS} WHERE in_month AND location IS NOT NULL GROUP BY ALL),
    saved AS (
        SELECT count_key AS location, sum(pickups) AS earlier FROM {SAVED_COUNTS}
        WHERE kind = 'location' AND data_month = DATE '2015-01-01' GROUP BY ALL)
    SELECT location, try_cast(coalesce(earlier, 0) AS BIGINT) AS pickups_before,
           coalesce(recent, 0) AS pickups_now,
           try_cast(coalesce(recent, 0) - coalesce(earlier, 0) AS BIGINT) AS difference,
           CASE WHEN earlier IS NULL THEN 'now' WHEN recent IS NULL THEN 'before' ELSE 'both' END AS seen_in
    FROM counted FULL JOIN saved USING (location)"""
