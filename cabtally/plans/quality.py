"""Data quality jobs for the typed trip table: derived fields, invalid values, duplicates and meter faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.evaluation import pushdown_barrier
from cabtally.functions.measures import finite_distance, is_finite
from cabtally.functions.places import (
    AREA_GRID,
    GRID_KEYS,
    LOCATION_GRID,
    has_known_point,
)
from cabtally.functions.times import (
    calendar_date,
    clock_seconds,
    date_parts,
    elapsed_seconds,
    month_start,
    period_label,
    seconds_of_day,
    weekday_name,
)
from cabtally.operators.aggregates import label_squares, row_count
from cabtally.operators.lookups import LookupTable
from cabtally.operators.quantiles import lower_medians
from cabtally.periods import DEFAULT_YEAR, Period
from cabtally.sinks.folders import create_table
from cabtally.sources.tables import TRIP_FIELDS, read_trips
from cabtally.workspace import make_temp_path

COORDINATE_ERRORS = ("no_point", "zero_point", "half_zero_point", "impossible_point")


def derived_fields(trips: DataFrame) -> DataFrame:
    """Derive each trip's date parts, weekday, time of day, clock and elapsed durations, and location."""
    derived_df = trips.select(
        "trip_id",
        calendar_date().alias("pickup_date"),
        *date_parts(),
        weekday_name().alias("weekday"),
        seconds_of_day().alias("pickup_second"),
        clock_seconds().alias("clock_seconds"),
        elapsed_seconds().alias("elapsed_seconds"),
        *LOCATION_GRID.nullable_keys,
    )
    return label_squares(derived_df, LOCATION_GRID)


def quality_by_month(trips: DataFrame) -> DataFrame:
    """Return monthly counts of missing and implausible values that the reports silently keep or drop.

    Each trip is counted under at most one of the `COORDINATE_ERRORS`: the first that matches.
    """
    latitude = F.col("pickup_latitude")
    longitude = F.col("pickup_longitude")
    coordinate_error = (
        F.when(
            ~(is_finite(latitude) & is_finite(longitude)).eqNullSafe(True), "no_point"
        )
        .when((latitude == 0) & (longitude == 0), "zero_point")
        .when((latitude == 0) | (longitude == 0), "half_zero_point")
        .when((F.abs(latitude) > 90) | (F.abs(longitude) > 180), "impossible_point")
    )
    distance = finite_distance()
    duration = elapsed_seconds()
    error_conditions = {
        "no_distance": distance.isNull(),
        "nonpositive_distance": distance <= 0,
        "no_duration": duration.isNull(),
        "nonpositive_duration": duration <= 0,
        **{error: F.col("point_fault") == error for error in COORDINATE_ERRORS},
    }
    monthly_df = (
        trips.withColumn("point_fault", coordinate_error)
        .groupBy(month_start().alias("pickup_month"))
        .agg(
            row_count("trips"),
            *(
                F.count_if(condition).alias(error)
                for error, condition in error_conditions.items()
            ),
        )
    )
    month_label = F.coalesce(period_label("month", "pickup_month"), F.lit("unknown"))
    return monthly_df.select(month_label.alias("period"), "trips", *error_conditions)


def without_copies(trips: DataFrame) -> DataFrame:
    """Deduplicate trips on all five fields, keeping the lowest ID and the row count as `copies`."""
    deduplicated_df = trips.groupBy(*TRIP_FIELDS).agg(
        F.min("trip_id").alias("trip_id"), row_count("copies")
    )
    return deduplicated_df.select("trip_id", *TRIP_FIELDS, "copies")


def midnight_error(trips: DataFrame) -> DataFrame:
    """Measure how much time-of-day durations understate elapsed time in each month."""
    durations_df = trips.dropna(subset=["pickup_ts", "dropoff_ts"]).select(
        month_start().alias("pickup_month"),
        clock_seconds().alias("clock"),
        elapsed_seconds().alias("elapsed"),
    )
    duration_diff = F.col("elapsed") - F.col("clock")
    return durations_df.groupBy("pickup_month").agg(
        row_count("trips"),
        F.count_if(duration_diff != 0).alias("date_changes"),
        F.avg("clock").alias("mean_clock"),
        F.avg("elapsed").alias("mean_elapsed"),
        F.sum(duration_diff).alias("lost_seconds"),
    )


def pace_outliers(
    trips: DataFrame, period: Period, factor: float = 4, fewest_trips: int = 20
) -> DataFrame:
    """Find trips over `factor` times slower or faster than their area's median pace (seconds per unit distance).

    Areas with fewer than `fewest_trips` trips are excluded because their median is unreliable.
    """
    valid_df = period.select(trips).where(
        has_known_point() & (finite_distance() > 0) & (elapsed_seconds() > 0)
    )
    seconds_per_unit = F.try_divide(elapsed_seconds(), "trip_distance")
    paces_df = valid_df.select(
        "trip_id", pushdown_barrier(*AREA_GRID.keys, seconds_per_unit.alias("value"))
    )
    median_lookup = LookupTable(
        lower_medians(paces_df, GRID_KEYS, fewest_trips), GRID_KEYS
    )
    pace, median = F.col("value"), F.col("median")
    outlier_type = F.when(pace > median * factor, "slow").when(
        pace < median / factor, "fast"
    )
    outliers_df = median_lookup.attach(paces_df).where(outlier_type.isNotNull())
    return outliers_df.select(
        "trip_id",
        AREA_GRID.label,
        pace.alias("pace"),
        median.alias("median_pace"),
        outlier_type.alias("verdict"),
    )


def derived_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived fields for every trip in the table."""
    return derived_fields(read_trips(spark, data_dir))


def quality_by_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for every month in the table."""
    return quality_by_month(read_trips(spark, data_dir))


def without_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated trip table."""
    return create_table(
        without_copies(read_trips(spark, data_dir)),
        make_temp_path(spark, "distinct-trips"),
    )


def midnight_error_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly difference between elapsed and clock durations."""
    return midnight_error(read_trips(spark, data_dir))


def pace_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely meter faults in 2016: trips over four times slower or faster than their area's median."""
    return pace_outliers(read_trips(spark, data_dir), DEFAULT_YEAR)
