"""Analyses of pickup locations, the squares of 0.0001 degrees that the location reports count.

A main taxi rank can hold a large part of all trips, so each analysis aggregates within tasks
first and never brings one location's trips together.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.measures import trip_means
from cabtally.functions.places import GRID_KEYS, LOCATION_GRID, has_known_point
from cabtally.functions.times import (
    DAY,
    WEEKDAYS,
    calendar_date,
    hour_of_week,
    seconds_since,
    start_of_day,
    weekday_and_hour,
    weekday_label,
    weekday_no,
)
from cabtally.operators.aggregates import (
    aggregate_by_grid_square,
    label_squares,
    row_count,
)
from cabtally.operators.lookups import LookupTable
from cabtally.operators.ordering import pickups_desc_order, get_top_n_rows
from cabtally.operators.quantiles import value_at_rank, with_ranks_in_small_groups
from cabtally.periods import DEFAULT_MONTH, DEFAULT_YEAR, Period
from cabtally.sources.tables import read_trips
from cabtally.workspace import materialize


def top_locations(trips: DataFrame, period: Period, limit: int = 100) -> DataFrame:
    """Return the busiest locations with their individual and cumulative shares of all pickups."""
    counts = aggregate_by_grid_square(period.select(trips), LOCATION_GRID)
    sort_order = pickups_desc_order("location")
    total = counts.agg(F.sum("pickups")).scalar()
    running_total = F.sum("pickups").over(Window.orderBy(*sort_order))
    top_counts = get_top_n_rows(counts, sort_order, limit).select(
        "position", "location", "pickups"
    )
    return top_counts.withColumns(
        {"share": F.col("pickups") / total, "running_share": running_total / total}
    )


def top_locations_by_hour(
    trips: DataFrame, period: Period, limit: int = 5
) -> DataFrame:
    """Return the busiest locations for each hour of the week with their share of that hour's pickups."""
    counts = aggregate_by_grid_square(
        period.select(trips), LOCATION_GRID, [hour_of_week().alias("week_hour")]
    )
    totals = counts.groupBy("week_hour").agg(F.sum("pickups").alias("total"))
    top_counts = get_top_n_rows(
        counts, pickups_desc_order("location"), limit, by=["week_hour"]
    ).join(totals, "week_hour")
    share = (F.col("pickups") / F.col("total")).alias("share")
    return top_counts.select(
        *weekday_and_hour("week_hour"), "position", "location", "pickups", share
    )


def location_profiles(trips: DataFrame, period: Period) -> DataFrame:
    """Return each location's pickup count, active days, trip means and busiest weekday (the earliest, if tied).

    Active days are tracked in a bitmap, so all metrics are computed in a single aggregation.
    """
    dated_trips = period.select(trips).withColumns(
        {
            "day": F.datediff(calendar_date(), F.lit(period.start)),
            "weekday_no": weekday_no(),
        }
    )
    active_day_counts = (
        F.expr(
            f"bit_count(bit_or(if(day div 64 = {word_index}, shiftleft(1L, day % 64), 0L)))"
        )
        for word_index in range((period.days + 63) // 64)
    )
    weekday_counts = F.array(
        *(
            F.count_if(F.col("weekday_no") == weekday)
            for weekday in range(len(WEEKDAYS))
        )
    )
    busiest_weekday = weekday_label(
        (F.array_position(weekday_counts, F.array_max(weekday_counts)) - 1).cast("int")
    )
    metrics = [
        row_count(),
        reduce(add, active_day_counts).alias("active_days"),
        *trip_means(),
        busiest_weekday.alias("busiest_weekday"),
    ]
    return aggregate_by_grid_square(dated_trips, LOCATION_GRID, aggregates=metrics)


def month_shares(trips: DataFrame, year: int, month: int) -> DataFrame:
    """Return each location's share of yearly pickups in `month`, `lift` over the overall share, and month and year ranks."""
    month_pickups = F.count_if(Period.month(year, month).holds()).alias("month_pickups")
    year_trips = Period.year(year).select(trips)
    counts = materialize(
        aggregate_by_grid_square(
            year_trips,
            LOCATION_GRID,
            aggregates=[row_count("year_pickups"), month_pickups],
        )
    )
    distribution = _compute_count_distribution(
        counts.unpivot([], ["year_pickups", "month_pickups"], "span", "pickups"),
        by=["span"],
    )
    rank = F.when(
        F.col("pickups") > 0, F.col("locations_at_least") - F.col("locations") + 1
    )
    rank_lookup = LookupTable(
        distribution.select("span", "pickups", rank.alias("rank"), "total"),
        ["span", "pickups"],
    )
    ranked = counts
    for grain in ("year", "month"):
        keyed = ranked.withColumns(
            {"span": F.lit(f"{grain}_pickups"), "pickups": F.col(f"{grain}_pickups")}
        )
        ranked = rank_lookup.attach(keyed).withColumnsRenamed(
            {"rank": f"{grain}_rank", "total": f"{grain}_total"}
        )
    share = F.col("month_pickups") / F.col("year_pickups")
    lift = F.try_divide(share, F.col("month_total") / F.col("year_total"))
    return ranked.select(
        *counts.columns,
        share.alias("month_share"),
        lift.alias("lift"),
        "year_rank",
        "month_rank",
    )


def concentration(trips: DataFrame, period: Period) -> DataFrame:
    """For each pickup count, return the number of locations at or above it and their share of all pickups."""
    distribution = _compute_count_distribution(
        aggregate_by_grid_square(period.select(trips), LOCATION_GRID)
    )
    share = (F.col("pickups_at_least") / F.col("total")).alias("share_at_least")
    return distribution.select("pickups", "locations", "locations_at_least", share)


def _compute_count_distribution(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct `pickups` count, with cumulative locations and pickups at or above it.

    k distinct counts require at least k(k-1)/2 trips, so even with a trillion trips the window
    processes fewer than 1.5 million rows.
    """
    distribution = counts.groupBy(*by, "pickups").agg(row_count("locations"))
    desc_window = Window.partitionBy(*by).orderBy(F.desc("pickups"))
    pickup_sum = F.sum(F.col("pickups") * F.col("locations"))
    return distribution.withColumns(
        {
            "locations_at_least": F.sum("locations").over(desc_window),
            "pickups_at_least": pickup_sum.over(desc_window),
            "total": pickup_sum.over(
                desc_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )


def turnover(trips: DataFrame, year: int) -> DataFrame:
    """Count the active, retained, new, reactivated and churned locations for each month of `year`.

    A location's activity is a 14-bit mask: one bit for any time before the previous December, one
    for that December, and one per month. Locations with the same mask are counted together.
    """
    pickup_date = calendar_date()
    bit_index = F.greatest(
        (F.year(pickup_date) - year) * 12 + F.month(pickup_date) + 1, F.lit(0)
    )
    trips_to_year_end = trips.where(
        F.col("pickup_ts") < start_of_day(Period.year(year).end)
    ).withColumn("bit", bit_index)
    masks = aggregate_by_grid_square(
        trips_to_year_end,
        LOCATION_GRID,
        aggregates=[F.expr("bit_or(shiftleft(1, bit)) AS mask")],
    )
    zero_row = trips.sparkSession.sql("SELECT 0 AS mask, 0L AS locations")
    mask_counts = masks.groupBy("mask").agg(row_count("locations")).union(zero_row)

    is_active = F.expr("getbit(mask, month + 1) = 1")
    was_active_last_month = F.expr("getbit(mask, month) = 1")
    was_ever_active = F.expr("mask % shiftleft(1, month + 1) > 0")
    status_conditions = {
        "active": is_active,
        "stayed": is_active & was_active_last_month,
        "first_seen": is_active & ~was_ever_active,
        "came_back": is_active & was_ever_active & ~was_active_last_month,
        "lost": was_active_last_month & ~is_active,
    }
    return (
        mask_counts.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .groupBy(
            F.add_months(F.lit(date(year, 1, 1)), F.col("month") - 1).alias(
                "pickup_month"
            )
        )
        .agg(
            *(
                F.sum(F.col("locations") * condition.cast("int")).alias(status)
                for status, condition in status_conditions.items()
            )
        )
    )


def pickup_gaps(trips: DataFrame, period: Period) -> DataFrame:
    """Return the mean, exact median and maximum gap in seconds between consecutive pickups per location.

    Gaps are computed per location and day, so only each day's few distinct gaps are shuffled by location.
    """
    cross_day_gap = F.col("first") - F.lag("last").over(
        Window.partitionBy(*GRID_KEYS).orderBy("first")
    )
    gaps = (
        _compute_daily_gaps(trips, period)
        .withColumn("gap", F.coalesce("gap", cross_day_gap))
        .select(
            *GRID_KEYS, F.expr("stack(2, gap, copies, 0L, repeats) AS (value, copies)")
        )
        .where("value IS NOT NULL AND copies > 0")
    )
    middle_values_sum = value_at_rank(F.expr("(total + 1) div 2")) + value_at_rank(
        F.expr("total div 2 + 1")
    )
    gap_stats = (
        with_ranks_in_small_groups(gaps, GRID_KEYS)
        .groupBy(*GRID_KEYS)
        .agg(
            F.sum("copies").alias("gaps"),
            (F.sum(F.col("value") * F.col("copies")) / F.sum("copies")).alias(
                "mean_gap"
            ),
            (middle_values_sum / 2).alias("median_gap"),
            F.max("value").alias("longest_gap"),
        )
    )
    return label_squares(gap_stats, LOCATION_GRID)


def _compute_daily_gaps(trips: DataFrame, period: Period) -> DataFrame:
    """Return the frequency (`copies`) of each `gap` between distinct pickup times per location and day.

    The day's first pickup time has a null gap. Its row holds the day's `first` and `last` times and
    the number of pickups with a duplicate time (`repeats`). Regardless of volume, a day has at most
    86,400 distinct times and, since its gaps sum to less than that, at most 415 distinct gaps.
    """
    daily_pickups = (
        period.select(trips)
        .where(has_known_point())
        .select(*LOCATION_GRID.keys, seconds_since(period.start).alias("second"))
        .groupBy(*GRID_KEYS, F.floor(F.col("second") / DAY).alias("day"))
        .agg(row_count(), F.sort_array(F.collect_set("second")).alias("seconds"))
    )
    daily_stat_cols = {
        "first": F.array_min("seconds"),
        "last": F.array_max("seconds"),
        "repeats": F.col("pickups") - F.size("seconds"),
    }
    consecutive_times = F.inline(
        F.arrays_zip("seconds", F.array_prepend("seconds", None))
    ).alias("second", "previous")
    return (
        daily_pickups.withColumns(daily_stat_cols)
        .select(*GRID_KEYS, "day", *daily_stat_cols, consecutive_times)
        .dropna(subset="second")
        .groupBy(*GRID_KEYS, "day", (F.col("second") - F.col("previous")).alias("gap"))
        .agg(
            row_count("copies"),
            *(
                F.max(F.when(F.isnull("previous"), F.col(name))).alias(name)
                for name in daily_stat_cols
            ),
        )
    )


def top_locations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 busiest locations in 2016."""
    return top_locations(read_trips(spark, data_dir), DEFAULT_YEAR)


def top_locations_by_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest locations for each hour of the week in 2016."""
    return top_locations_by_hour(read_trips(spark, data_dir), DEFAULT_YEAR)


def location_profiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile of every location with pickups in 2016."""
    return location_profiles(read_trips(spark, data_dir), DEFAULT_YEAR)


def month_shares_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare January with all of 2016 to identify seasonal locations."""
    return month_shares(
        read_trips(spark, data_dir), DEFAULT_MONTH.start.year, DEFAULT_MONTH.start.month
    )


def concentration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concentration of demand across locations in 2016."""
    return concentration(read_trips(spark, data_dir), DEFAULT_YEAR)


def turnover_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month turnover of active locations in 2016."""
    return turnover(read_trips(spark, data_dir), DEFAULT_YEAR.start.year)


def pickup_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on the time between consecutive pickups at each location in 2016."""
    return pickup_gaps(read_trips(spark, data_dir), DEFAULT_YEAR)
