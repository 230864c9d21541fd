"""Demand forecasting and hourly profile clustering for pickup areas (0.01-degree grid cells)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.places import AREA_GRID, GRID_KEYS, has_known_point
from cabtally.functions.times import WEEKDAYS, calendar_date
from cabtally.operators.aggregates import label_squares, row_count, sum_columns
from cabtally.operators.clustering import refine_clusters
from cabtally.operators.ordering import SortedRows
from cabtally.periods import DEFAULT_YEAR, Period
from cabtally.session import create_empty_df
from cabtally.sources.tables import read_trips
from cabtally.workspace import materialize

FORECAST_HISTORY = Period(DEFAULT_YEAR.start, date(2016, 12, 1))
# Number of backtests, one week apart, used to fit the blend weight.
NUM_BACKTESTS = 4
# Both baselines keep a nonzero weight, so the blend beats the worse one whenever they differ.
MIN_WEIGHT = 0.01

HOUR_COLUMNS = tuple(f"hour_{hour}" for hour in range(24))
MORNING_HOURS = (6, 11)


def forecast_pickups(trips: DataFrame, history: Period, days: int = 14) -> DataFrame:
    """Return forecast and actual pickups per area for the `days` after `history`.

    The forecast blends two baselines: the area's daily mean and its count on the same weekday of the
    last week (seasonal naive). A single weight for all areas is fitted by backtesting on the end of the
    history. Squared error is convex, so the blend's error never exceeds that of the worse baseline.
    """
    areas_df = materialize(_aggregate_area_history(trips, history, days))
    baselines_df = label_squares(
        _baseline_forecasts(areas_df, history, [0], days), AREA_GRID
    )
    forecast = F.col("mean") + _fit_last_week_weight(areas_df, history, days) * (
        F.col("last_week") - F.col("mean")
    )
    pickup_date = F.date_add(F.lit(history.end), "day").alias("pickup_date")
    return baselines_df.select(
        "area",
        pickup_date,
        F.col("actual").alias("actual_pickups"),
        forecast.alias("forecast_pickups"),
    )


def _aggregate_area_history(trips: DataFrame, history: Period, days: int) -> DataFrame:
    """Return each area's historical `total` and `recent` daily counts, keyed by offset from the first forecast day."""
    daily_df = (
        history.extended(days)
        .select(trips)
        .where(has_known_point())
        .groupBy(
            *AREA_GRID.keys,
            F.datediff(calendar_date(), F.lit(history.end)).alias("day"),
        )
        .agg(row_count())
    )
    recent_entry = F.when(
        F.col("day") >= -days - NUM_BACKTESTS * len(WEEKDAYS),
        F.struct("day", "pickups"),
    )
    total = F.sum(F.when(F.col("day") < 0, F.col("pickups"))).alias("total")
    areas_df = daily_df.groupBy(*GRID_KEYS).agg(
        total, F.map_from_entries(F.collect_list(recent_entry)).alias("recent")
    )
    return areas_df.dropna(subset="total")


def _baseline_forecasts(
    areas_df: DataFrame, history: Period, origins: list[int], days: int
) -> DataFrame:
    """Return `actual` counts for the `days` from each origin, with both baselines computed from data before it."""

    def get_pickups(day: Column) -> Column:
        return F.zeroifnull(F.try_element_at("recent", day))

    origin = F.col("origin")
    day = F.col("day")
    days_per_week = len(WEEKDAYS)
    holdout_counts = F.map_values(
        F.map_filter(
            "recent", lambda day_offset, _: (day_offset >= origin) & (day_offset < 0)
        )
    )
    mean = F.aggregate(holdout_counts, "total", lambda acc, pickups: acc - pickups) / (
        history.days + origin
    )
    return (
        areas_df.withColumn("origin", F.explode(F.lit(origins).cast("array<int>")))
        .withColumn("mean", mean)
        .withColumn("day", F.explode(F.sequence(origin, origin + days - 1)))
        .withColumns(
            {
                "actual": get_pickups(day),
                "last_week": get_pickups(
                    origin - days_per_week + (day - origin) % days_per_week
                ),
            }
        )
    )


def _fit_last_week_weight(areas_df: DataFrame, history: Period, days: int) -> float:
    """Fit the last-week baseline's weight by least squares on backtests that end within the history."""
    origins = [-days - backtest * len(WEEKDAYS) for backtest in range(NUM_BACKTESTS)]
    backtests_df = _baseline_forecasts(
        areas_df,
        history,
        [origin for origin in origins if history.days + origin > 0],
        days,
    )
    optimal_weight = F.try_divide(
        F.expr("sum((actual - mean) * (last_week - mean))"),
        F.expr("sum(pow(last_week - mean, 2))"),
    )
    return min(
        max(backtests_df.agg(optimal_weight).first()[0] or 0, MIN_WEIGHT),
        1 - MIN_WEIGHT,
    )


def rhythm_groups(
    trips: DataFrame,
    period: Period,
    groups: int = 4,
    fewest_pickups: int = 20,
    most_steps: int = 50,
) -> DataFrame:
    """Cluster areas by their share of pickups in each hour of the day, using k-means.

    Clusters are initialized as equal-sized bins of areas sorted by morning share, so results are deterministic
    and every iteration improves on that baseline. `gap` is an area's distance to its cluster centroid.
    """
    sorted_profiles = SortedRows(
        _hourly_profiles(trips, period, fewest_pickups), ["morning", "area"]
    )
    n_areas = sorted_profiles.in_order().count()
    if not n_areas:
        return create_empty_df(
            trips.sparkSession, "area string, pickups bigint, group_no int, gap double"
        )
    base_size, remainder = divmod(n_areas, groups)
    cluster_starts = F.lit(
        [i * base_size + min(i, remainder) + 1 for i in range(groups)]
    )
    initial_cluster = F.size(
        F.filter(cluster_starts, lambda start: start <= F.col("position"))
    )
    clustered_df = refine_clusters(
        sorted_profiles.with_position().withColumn("cluster", initial_cluster),
        HOUR_COLUMNS,
        most_steps,
    )
    return clustered_df.select(
        "area", "pickups", F.col("cluster").alias("group_no"), "gap"
    )


def _hourly_profiles(
    trips: DataFrame, period: Period, fewest_pickups: int
) -> DataFrame:
    located_trips_df = period.select(trips).where(has_known_point())
    hourly_df = located_trips_df.groupBy(
        *AREA_GRID.keys, F.hour("pickup_ts").alias("hour")
    ).agg(row_count())
    hour_ranges = {name: (hour, hour) for hour, name in enumerate(HOUR_COLUMNS)} | {
        "morning": MORNING_HOURS
    }
    shares = (
        F.expr(
            f"sum(if(hour BETWEEN {first} AND {last}, pickups, 0)) / sum(pickups) AS {name}"
        )
        for name, (first, last) in hour_ranges.items()
    )
    profiles_df = hourly_df.groupBy(*GRID_KEYS).agg(*shares, *sum_columns("pickups"))
    return label_squares(
        profiles_df.where(F.col("pickups") >= fewest_pickups), AREA_GRID
    )


def forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the first two weeks of December 2016 from the January to November history."""
    return forecast_pickups(read_trips(spark, data_dir), FORECAST_HISTORY)


def rhythm_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas into four groups by their 2016 hourly profile, such as morning or nightlife areas."""
    return rhythm_groups(read_trips(spark, data_dir), DEFAULT_YEAR)
