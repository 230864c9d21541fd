"""DuckDB SQL equivalents of the data quality jobs."""

from cabtally.sources.tables import TRIP_FIELDS
from cabtally.sql_parts import TRIPS

DERIVED_FIELDS = f"""
    SELECT trip_id, pickup_date, year(pickup_ts)::INT AS year_no, month(pickup_ts)::INT AS month_no,
           day(pickup_ts)::INT AS day_no, weekday, epoch(pickup_ts::TIME)::INT AS pickup_second,
           clock_duration AS clock_seconds, duration AS elapsed_seconds, location
    FROM {TRIPS}"""

QUALITY_BY_MONTH = f"""
    WITH points AS (
        SELECT *, coalesce(isfinite(pickup_latitude) AND isfinite(pickup_longitude), false) AS has_point,
               (pickup_latitude = 0)::INT + (pickup_longitude = 0)::INT AS zeros,
               abs(pickup_latitude) > 90 OR abs(pickup_longitude) > 180 AS off_earth
        FROM {TRIPS})
    SELECT coalesce(strftime(pickup_ts, '%Y-%m'), 'unknown') AS period, count(*) AS trips,
           count(*) FILTER (distance IS NULL) AS no_distance,
           count(*) FILTER (distance <= 0) AS nonpositive_distance,
           count(*) FILTER (duration IS NULL) AS no_duration,
           count(*) FILTER (duration <= 0) AS nonpositive_duration,
           count(*) FILTER (NOT has_point) AS no_point,
           count(*) FILTER (has_point AND zeros = 2) AS zero_point,
           count(*) FILTER (has_point AND zeros = 1) AS half_zero_point,
           count(*) FILTER (has_point AND zeros = 0 AND off_earth) AS impossible_point
    FROM points GROUP BY ALL"""

WITHOUT_COPIES = f"SELECT min(trip_id) AS trip_id, {', '.join(TRIP_FIELDS)}, count(*) AS copies FROM trips GROUP BY ALL"

MIDNIGHT_ERROR = f"""
    SELECT pickup_month, count(*) AS trips, count(*) FILTER (pickup_date <> dropoff_ts::DATE) AS date_changes,
           avg(clock_duration) AS mean_clock, avg(duration) AS mean_elapsed,
           sum(duration - clock_duration)::BIGINT AS lost_seconds
    FROM {TRIPS} WHERE duration IS NOT NULL GROUP BY ALL"""

PACE_OUTLIERS = f"""
    WITH paces AS (
        SELECT trip_id, area, duration / distance AS pace FROM {TRIPS}
        WHERE in_year AND distance > 0 AND duration > 0 AND area IS NOT NULL),
    medians AS (
        SELECT area, list(pace ORDER BY pace)[(count(*) + 1) // 2] AS median_pace
        FROM paces GROUP BY area HAVING count(*) >= 20)
    SELECT trip_id, area, pace, median_pace, if(pace > median_pace, 'slow', 'fast') AS verdict
    FROM paces JOIN medians USING (area) WHERE pace > 4 * median_pace OR pace < median_pace / 4"""
