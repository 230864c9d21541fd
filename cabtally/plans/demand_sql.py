"""DuckDB reference queries for the time series analyses of demand."""

from cabtally.sql_parts import TRIPS

PERIOD_MEANS = " UNION ALL ".join(
    f"""SELECT strftime(pickup_ts, '{pattern}') AS period, '{grain}' AS grain, count(*) AS trips,
               avg(distance) AS mean_distance, avg(duration) AS mean_duration
        FROM {TRIPS} WHERE pickup_ts IS NOT NULL GROUP BY period"""
    for grain, pattern in {
        "day": "%Y-%m-%d",
        "month": "%Y-%m",
        "year": "%Y",
        "all": "all",
    }.items()
)

BUSIEST_WEEKDAYS = f"""
    WITH counts AS (
        SELECT pickup_month, weekday, count(*) AS pickups FROM {TRIPS} WHERE pickup_ts IS NOT NULL GROUP BY ALL),
    days AS (
        SELECT *, unnest(range(pickup_month, pickup_month + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS day FROM counts),
    rates AS (
        SELECT pickup_month, weekday, pickups, count(*)::INT AS calendar_days, pickups / count(*) AS pickups_per_day
        FROM days WHERE upper(dayname(day)) = weekday GROUP BY pickup_month, weekday, pickups)
    SELECT *, pickups = max(pickups) OVER month AS busiest_by_total,
           pickups_per_day = max(pickups_per_day) OVER month AS busiest_per_day
    FROM rates WINDOW month AS (PARTITION BY pickup_month)"""

WEEK_PROFILE = f"""
    WITH week AS (
        SELECT upper(dayname(range)) AS weekday, hour(range)::INT AS pickup_hour
        FROM range(TIMESTAMP '2016-01-04', TIMESTAMP '2016-01-11', INTERVAL 1 HOUR)),
    year AS (SELECT *, distance > 0 AND duration > 0 AS moving FROM {TRIPS} WHERE in_year)
    SELECT weekday, pickup_hour, count(trip_id) AS pickups, avg(distance) AS mean_distance,
           avg(duration) AS mean_duration,
           sum(distance) FILTER (moving) / (sum(duration) FILTER (moving) / 3600) AS speed
    FROM week LEFT JOIN year USING (weekday, pickup_hour) GROUP BY ALL"""

_DAILY_COUNTS = f"""(
    SELECT pickup_date, count(trip_id) AS pickups
    FROM (SELECT range::DATE AS pickup_date FROM range(DATE '2015-12-01', DATE '2017-01-01', INTERVAL 1 DAY))
    LEFT JOIN {TRIPS} USING (pickup_date) GROUP BY ALL)"""

DAILY_TREND = f"""
    WITH days AS {_DAILY_COUNTS}
    SELECT pickup_date, pickups,
           (SELECT avg(pickups) FROM days WHERE d.pickup_date - pickup_date BETWEEN 0 AND 6) AS week_mean,
           pickups - (SELECT pickups FROM days WHERE d.pickup_date - pickup_date = 7) AS week_change,
           sum(pickups) OVER (ORDER BY pickup_date)::BIGINT AS year_to_date
    FROM days d WHERE year(pickup_date) = 2016"""

UNUSUAL_DAYS = f"""
    WITH centred AS (
        SELECT *, median(pickups) OVER (PARTITION BY dayname(pickup_date)) AS usual
        FROM {_DAILY_COUNTS} WHERE year(pickup_date) = 2016),
    spread AS (
        SELECT *, median(abs(pickups - usual)) OVER (PARTITION BY dayname(pickup_date)) AS spread FROM centred)
    SELECT *, CASE WHEN pickups - usual > 5 * spread THEN 'high'
                   WHEN usual - pickups > 5 * spread THEN 'low' ELSE 'usual' END AS verdict
    FROM spread"""

TRIPS_UNDER_WAY = """
    WITH changes AS (
        SELECT unnest([pickup_ts, dropoff_ts]) AS instant, unnest([1, -1]) AS change
        FROM trips WHERE dropoff_ts > pickup_ts
        UNION ALL
        SELECT *, 0 FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 HOUR)),
    levels AS (
        SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS under_way,
               date_diff('second', instant, lead(instant) OVER (ORDER BY instant)) AS seconds
        FROM changes GROUP BY instant)
    SELECT date_trunc('hour', instant) AS hour_start, max(under_way)::BIGINT AS peak_trips,
           sum(under_way * seconds)::BIGINT AS busy_seconds
    FROM levels WHERE year(instant) = 2016 GROUP BY ALL"""
