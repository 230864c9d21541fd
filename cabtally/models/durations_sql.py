"""DuckDB SQL for the hourly regressions of duration on distance."""

from cabtally.sql_parts import TRIPS

DURATION_LINES = f"""
    SELECT if(weekday IN ('SATURDAY', 'SUNDAY'), 'weekend', 'workday') AS day_type, pickup_hour, count(*) AS trips,
           CASE WHEN count(DISTINCT distance) > 1 THEN regr_intercept(duration, distance) END AS base_seconds,
           CASE WHEN count(DISTINCT distance) > 1 THEN regr_slope(duration, distance) END AS seconds_per_unit,
           CASE WHEN count(DISTINCT distance) > 1 AND count(DISTINCT duration) > 1
                THEN regr_r2(duration, distance) END AS r_squared
    FROM {TRIPS} WHERE in_year AND distance > 0 AND distance <= 100 AND duration BETWEEN 1 AND 10800
    GROUP BY ALL"""
