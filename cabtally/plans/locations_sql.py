"""The location analyses in DuckDB SQL."""

from cabtally.sql_parts import TRIPS

_PICKUPS = f"(SELECT * FROM {TRIPS} WHERE in_year AND location IS NOT NULL)"
_COUNTS = f"(SELECT location, count(*) AS pickups FROM {_PICKUPS} GROUP BY ALL)"

TOP_LOCATIONS = f"""
    SELECT row_number() OVER busiest::INT AS position, location, pickups, pickups / sum(pickups) OVER () AS share,
           sum(pickups) OVER busiest / sum(pickups) OVER () AS running_share
    FROM {_COUNTS} WINDOW busiest AS (ORDER BY pickups DESC, location) QUALIFY position <= 100"""

TOP_LOCATIONS_BY_HOUR = f"""
    SELECT weekday, pickup_hour, row_number() OVER (slot ORDER BY count(*) DESC, location)::INT AS position,
           location, count(*) AS pickups, count(*) / sum(count(*)) OVER slot AS share
    FROM {_PICKUPS} GROUP BY weekday, pickup_hour, location
    WINDOW slot AS (PARTITION BY weekday, pickup_hour) QUALIFY position <= 5"""

LOCATION_PROFILES = f"""
    WITH busiest AS (
        SELECT location, weekday AS busiest_weekday FROM {_PICKUPS} GROUP BY location, weekday, isodow(pickup_ts)
        QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, isodow(pickup_ts)) = 1)
    SELECT location, count(*) AS pickups, count(DISTINCT pickup_date)::INT AS active_days,
           avg(distance) AS mean_distance, avg(duration) AS mean_duration, busiest_weekday
    FROM {_PICKUPS} JOIN busiest USING (location) GROUP BY ALL"""

MONTH_SHARES = f"""
    SELECT *, month_pickups / year_pickups AS month_share,
           month_share / (nullif(sum(month_pickups) OVER (), 0) / sum(year_pickups) OVER ()) AS lift,
           rank() OVER (ORDER BY year_pickups DESC) AS year_rank,
           CASE WHEN month_pickups > 0 THEN rank() OVER (ORDER BY month_pickups DESC) END AS month_rank
    FROM (SELECT location, count(*) AS year_pickups, count(*) FILTER (in_month) AS month_pickups
          FROM {_PICKUPS} GROUP BY ALL)"""

CONCENTRATION = f"""
    SELECT DISTINCT pickups, count(*) OVER (PARTITION BY pickups) AS locations,
           count(*) OVER (ORDER BY pickups DESC) AS locations_at_least,
           sum(pickups) OVER (ORDER BY pickups DESC) / sum(pickups) OVER () AS share_at_least
    FROM {_COUNTS}"""

TURNOVER = f"""
    WITH histories AS (
        SELECT location, list(DISTINCT pickup_month) AS months FROM {TRIPS}
        WHERE pickup_ts IS NOT NULL AND location IS NOT NULL GROUP BY ALL),
    states AS (
        SELECT range::DATE AS pickup_month, list_contains(months, pickup_month) AS is_active,
               list_contains(months, (range - INTERVAL 1 MONTH)::DATE) AS was_active,
               list_min(months) = pickup_month AS is_new
        FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 MONTH) LEFT JOIN histories ON true)
    SELECT pickup_month, count(*) FILTER (is_active) AS active,
           count(*) FILTER (is_active AND was_active) AS stayed, count(*) FILTER (is_new) AS first_seen,
           active - stayed - first_seen AS came_back, count(*) FILTER (was_active AND NOT is_active) AS lost
    FROM states GROUP BY pickup_month"""

PICKUP_GAPS = f"""
    WITH waits AS (
        SELECT location,
               date_diff('second', lag(pickup_ts) OVER (PARTITION BY location ORDER BY pickup_ts), pickup_ts) AS gap
        FROM {_PICKUPS})
    SELECT location, count(*) AS gaps, avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap) AS longest_gap
    FROM waits WHERE gap IS NOT NULL GROUP BY ALL"""
