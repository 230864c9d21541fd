"""Time series analyses of demand.

Each analysis first aggregates trips to one row per day, hour or second. Window functions then run
over these rows, whose count depends on the length of the period rather than the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.measures import (
    PARTIAL_MEAN_COLUMNS,
    finite_distance,
    mean_from_partials,
    partial_mean_aggregates,
    trip_means,
)
from cabtally.functions.times import (
    DAY,
    HOUR,
    calendar_date,
    elapsed_seconds,
    hour_of_week,
    month_start,
    period_label,
    seconds_since,
    add_seconds,
    start_of_day,
    weekday_and_hour,
    weekday_label,
    weekday_no,
)
from cabtally.operators.aggregates import sum_by_key, row_count, sum_columns
from cabtally.periods import DEFAULT_YEAR, Period
from cabtally.sources.tables import read_trips

GRAINS = ("day", "month", "year")
DAYS_PER_WEEK = 7


def period_means(trips: DataFrame) -> DataFrame:
    """Compute the trip count, mean distance and mean duration per day, month and year, and overall."""
    daily_partials = (
        trips.dropna(subset="pickup_ts")
        .groupBy(calendar_date().alias("day"))
        .agg(row_count("trips"), *partial_mean_aggregates())
    )
    labels = {grain: period_label(grain, "day") for grain in GRAINS} | {
        "all": F.lit("all")
    }
    periods = (
        F.struct(label.alias("period"), F.lit(grain).alias("grain"))
        for grain, label in labels.items()
    )
    totals = sum_by_key(
        daily_partials.select(
            F.inline(F.array(*periods)), "trips", *PARTIAL_MEAN_COLUMNS
        ),
        "period",
        "grain",
    )
    return totals.select(
        "period",
        "grain",
        "trips",
        mean_from_partials("distance"),
        mean_from_partials("duration"),
    )


def busiest_weekdays(trips: DataFrame) -> DataFrame:
    """Count pickups by month and weekday, flagging each month's busiest weekdays by total and by daily average."""
    counts = (
        trips.dropna(subset="pickup_ts")
        .groupBy(month_start().alias("pickup_month"), weekday_no().alias("weekday_no"))
        .agg(row_count())
    )
    first_day = (
        F.pmod(F.col("weekday_no") - F.weekday("pickup_month"), F.lit(DAYS_PER_WEEK))
        + 1
    )
    calendar_days = F.when(
        first_day + 4 * DAYS_PER_WEEK <= F.day(F.last_day("pickup_month")), 5
    ).otherwise(4)
    pickups_per_day = F.col("pickups") / calendar_days
    month_window = Window.partitionBy("pickup_month")
    return counts.select(
        "pickup_month",
        weekday_label(F.col("weekday_no")).alias("weekday"),
        "pickups",
        calendar_days.alias("calendar_days"),
        pickups_per_day.alias("pickups_per_day"),
        (F.col("pickups") == F.max("pickups").over(month_window)).alias(
            "busiest_by_total"
        ),
        (pickups_per_day == F.max(pickups_per_day).over(month_window)).alias(
            "busiest_per_day"
        ),
    )


def week_profile(trips: DataFrame, period: Period) -> DataFrame:
    """Compute pickups, means and traffic speed (distance per hour) for each of the week's 168 hours."""
    distance = finite_distance()
    duration = elapsed_seconds()
    is_moving = (distance > 0) & (duration > 0)
    speed = F.try_divide(
        F.sum(F.when(is_moving, distance)),
        F.sum(F.when(is_moving, duration.cast("double"))) / HOUR,
    )
    hourly_stats = (
        period.select(trips)
        .groupBy(hour_of_week().alias("week_hour"))
        .agg(row_count(), *trip_means(), speed.alias("speed"))
    )
    hour_spine = trips.sparkSession.range(DAYS_PER_WEEK * 24).toDF("week_hour")
    profile = hour_spine.join(hourly_stats, "week_hour", "left").fillna({"pickups": 0})
    return profile.select(
        *weekday_and_hour("week_hour"),
        "pickups",
        "mean_distance",
        "mean_duration",
        "speed",
    )


def daily_pickups(trips: DataFrame, period: Period) -> DataFrame:
    """Count `pickups` for every `pickup_date` in the period, filling days without trips with 0."""
    pickups = period.select(trips).select(
        calendar_date().alias("pickup_date"), F.lit(1).alias("pickups")
    )
    day_offsets = trips.sparkSession.range(0, period.days, numPartitions=1)
    date_spine = day_offsets.select(
        F.date_add(F.lit(period.start), F.col("id").cast("int")), F.lit(0)
    )
    return sum_by_key(pickups.union(date_spine), "pickup_date")


def daily_trend(trips: DataFrame, period: Period) -> DataFrame:
    """Return daily pickups with a seven-day moving average, week-over-week change and running total.

    The first two look back before the period. The total starts with the period and resets each year.
    """
    daily_counts = daily_pickups(trips, period.extended(-DAYS_PER_WEEK))
    date_window = Window.orderBy("pickup_date")
    trend = daily_counts.withColumns(
        {
            "week_mean": F.avg("pickups").over(
                date_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
            ),
            "week_change": F.col("pickups")
            - F.lag("pickups", DAYS_PER_WEEK).over(date_window),
        }
    )
    year_to_date = F.sum("pickups").over(date_window.partitionBy(F.year("pickup_date")))
    return trend.where(F.col("pickup_date") >= period.start).withColumn(
        "year_to_date", year_to_date
    )


def unusual_days(trips: DataFrame, period: Period, spreads: float = 5) -> DataFrame:
    """Flag days whose pickups are more than `spreads` median absolute deviations from their weekday's median.

    Medians are used because the outliers of interest, such as storms and festivals, would skew a mean.
    """
    weekday_window = Window.partitionBy("weekday_no")
    deviation = F.col("pickups") - F.col("usual")
    threshold = F.col("spread") * spreads
    return (
        daily_pickups(trips, period)
        .withColumn("weekday_no", F.weekday("pickup_date"))
        .withColumn("usual", F.median("pickups").over(weekday_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_window))
        .withColumn(
            "verdict",
            F.when(deviation > threshold, "high")
            .when(-deviation > threshold, "low")
            .otherwise("usual"),
        )
        .drop("weekday_no")
    )


def trips_under_way(trips: DataFrame, period: Period) -> DataFrame:
    """Compute the peak number of concurrent trips and the total trip-seconds in each hour.

    Uses a sweep line: each trip emits +1 at pickup and -1 at drop-off, so its cost is independent
    of its duration. The deltas are summed per second and accumulated within each hour in parallel.
    A running total over the hourly rows then gives the active trips at the start of each hour.
    """
    pickup = F.col("pickup_ts")
    dropoff = F.col("dropoff_ts")
    in_period = (dropoff > start_of_day(period.start)) & (
        pickup < start_of_day(period.end)
    )
    overlapping = trips.where(in_period & (dropoff > pickup))
    start_second = F.greatest(seconds_since(period.start), F.lit(0))
    end_second = seconds_since(period.start, "dropoff_ts")
    deltas = overlapping.select(
        F.stack(F.lit(2), start_second, F.lit(1), end_second, F.lit(-1)).alias(
            "second", "change"
        )
    )
    hour_spine = trips.sparkSession.range(0, period.days * DAY, HOUR, 1).select(
        "id", F.lit(0)
    )
    deltas_by_second = sum_by_key(
        deltas.where(F.col("second") < period.days * DAY).union(hour_spine), "second"
    )

    cumulative_window = (
        Window.partitionBy("hour")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hourly_stats = (
        deltas_by_second.withColumn("hour", F.col("second") - F.col("second") % HOUR)
        .withColumn("rise", F.sum("change").over(cumulative_window))
        .groupBy("hour")
        .agg(
            F.max("rise").alias("highest_rise"),
            F.sum(F.col("change") * (HOUR - F.col("second") % HOUR)).alias(
                "added_seconds"
            ),
            *sum_columns("change"),
        )
    )
    active_at_start = F.sum("change").over(Window.orderBy("hour")) - F.col("change")
    return hourly_stats.select(
        add_seconds(period.start, F.col("hour")).alias("hour_start"),
        (active_at_start + F.col("highest_rise")).alias("peak_trips"),
        (active_at_start * HOUR + F.col("added_seconds")).alias("busy_seconds"),
    )


def period_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean distance and duration for every day, month and year in the table."""
    return period_means(read_trips(spark, data_dir))


def busiest_weekdays_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the busiest weekdays of every month in the table."""
    return busiest_weekdays(read_trips(spark, data_dir))


def week_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour-of-week profile for 2016."""
    return week_profile(read_trips(spark, data_dir), DEFAULT_YEAR)


def daily_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily pickup trend for 2016."""
    return daily_trend(read_trips(spark, data_dir), DEFAULT_YEAR)


def unusual_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify demand on each day of 2016 as high, low or usual."""
    return unusual_days(read_trips(spark, data_dir), DEFAULT_YEAR)


def trips_under_way_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent trips in each hour of 2016, for fleet sizing."""
    return trips_under_way(read_trips(spark, data_dir), DEFAULT_YEAR)
