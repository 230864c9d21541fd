"""DuckDB reference queries for distributions and robust means."""

from cabtally.sql_parts import MEASURES, TRIPS

JOINT_HISTOGRAM = f"""
    SELECT greatest(least(floor(distance), 30), -1)::INT AS distance_bin,
           greatest(least(floor(duration / 300), 36), -1)::INT AS duration_bin,
           count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
    FROM {TRIPS} WHERE in_year AND distance IS NOT NULL AND duration IS NOT NULL
    GROUP BY distance_bin, duration_bin"""

_SORTED_VALUES = f"""(
    SELECT pickup_month, measure, count(*) AS trips, list(value ORDER BY value) AS sorted
    FROM {MEASURES} GROUP BY ALL)"""

MONTHLY_PERCENTILES = f"""
    SELECT pickup_month, measure, trips, sorted[1] AS lowest, sorted[ceil(trips * 50 / 100)::BIGINT] AS p50,
           sorted[ceil(trips * 90 / 100)::BIGINT] AS p90, sorted[ceil(trips * 99 / 100)::BIGINT] AS p99,
           sorted[trips] AS highest
    FROM {_SORTED_VALUES}"""

MONTHLY_TRIMMED_MEANS = f"""
    SELECT pickup_month, measure, trips, trips - 2 * (trips // 100) AS kept, list_avg(sorted) AS plain_mean,
           list_avg(sorted[trips // 100 + 1 : trips - trips // 100]) AS trimmed_mean
    FROM {_SORTED_VALUES}"""

MONTHLY_CLIPPED_MEANS = f"""
    WITH RECURSIVE steps AS (
        SELECT pickup_month, measure, value, 0 AS rounds FROM {MEASURES}
        UNION ALL
        SELECT pickup_month, measure, value, rounds + 1
        FROM (SELECT *, min(value) OVER same < max(value) OVER same
                        AND abs(value - avg(value) OVER same) > 3 * stddev_pop(value) OVER same AS goes
              FROM steps WINDOW same AS (PARTITION BY pickup_month, measure))
        QUALIFY bool_or(goes) OVER (PARTITION BY pickup_month, measure) AND NOT goes)
    SELECT pickup_month, measure, max(count(*)) OVER same AS trips, count(*) AS kept, rounds,
           avg(value) AS clipped_mean
    FROM steps GROUP BY pickup_month, measure, rounds
    WINDOW same AS (PARTITION BY pickup_month, measure) QUALIFY rounds = max(rounds) OVER same"""
