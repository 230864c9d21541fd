"""Individual steps of the standard reports, each applied to a full table.

These queries expose intermediate results, for tracing an unexpected value back to its source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtally.functions.measures import finite_distance
from cabtally.functions.places import LOCATION_GRID, has_known_point
from cabtally.functions.times import (
    calendar_date,
    clock_seconds,
    date_parts,
    elapsed_seconds,
    seconds_of_day,
    weekday_name,
)
from cabtally.operators.aggregates import (
    aggregate_by_grid_square,
    count_by_key,
    label_squares,
    labelled_mean,
)
from cabtally.operators.ordering import SortedRows, count_order, swap_key_count
from cabtally.periods import DEFAULT_MONTH, DEFAULT_YEAR
from cabtally.plans.reports import DISTANCE_LABEL
from cabtally.session import run_concurrently
from cabtally.sinks.folders import build_count_report_writers, write_tsv
from cabtally.sources.count_lines import (
    parse_count_lines,
    read_count_table,
    read_sorted_report,
)
from cabtally.sources.tables import read_table, read_trips
from cabtally.sources.trip_lines import data_lines, extract_raw_fields, parse_fields
from cabtally.workspace import materialize, make_temp_path


def field_texts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five trip fields from each data line as raw strings."""
    return extract_raw_fields(
        data_lines(read_table(spark, data_dir, "trip_lines"))
    ).drop("line")


def typed_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five trip fields of each data line into timestamps and numbers, or null if invalid."""
    return parse_fields(data_lines(read_table(spark, data_dir, "trip_lines"))).drop(
        "line"
    )


def year_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips picked up in 2016."""
    return DEFAULT_YEAR.select(read_trips(spark, data_dir))


def month_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips picked up in January 2016."""
    return DEFAULT_MONTH.select(read_trips(spark, data_dir))


def located_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips that the location reports can place."""
    return read_trips(spark, data_dir).where(has_known_point())


def date_parts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup date, year, month and day."""
    return read_trips(spark, data_dir).select(
        "trip_id", calendar_date().alias("pickup_date"), *date_parts()
    )


def weekday_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup weekday."""
    return read_trips(spark, data_dir).select(
        "trip_id", weekday_name().alias("weekday")
    )


def seconds_of_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and drop-off times as seconds since midnight."""
    seconds = (
        seconds_of_day(f"{event}_ts").alias(f"{event}_second")
        for event in ("pickup", "dropoff")
    )
    return read_trips(spark, data_dir).select("trip_id", *seconds)


def durations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's duration as both a time-of-day difference and elapsed time."""
    durations = clock_seconds().alias("clock_seconds"), elapsed_seconds().alias(
        "elapsed_seconds"
    )
    return read_trips(spark, data_dir).select("trip_id", *durations)


def location_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup location, or null if its coordinates are unknown."""
    return label_squares(
        read_trips(spark, data_dir).select("trip_id", *LOCATION_GRID.nullable_keys),
        LOCATION_GRID,
    )


def mean_distance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled mean trip distance, with no date filter."""
    return labelled_mean(DISTANCE_LABEL, finite_distance()).of(
        read_trips(spark, data_dir)
    )


def weekday_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per weekday, with no date filter."""
    return count_by_key(weekday_name().alias("weekday")).of(
        read_trips(spark, data_dir).dropna(subset="pickup_ts")
    )


def swapped_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved count lines and return the valid ones with the count before the key."""
    counts = parse_count_lines(
        read_table(spark, data_dir, "count_lines"), "count_key"
    ).accepted
    return swap_key_count(counts, "count_key")


def counts_by_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pickups per location and number the rows by location in byte order."""
    return SortedRows(_count_by_location(spark, data_dir), ["location"]).with_position()


def counts_by_number_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pickups per location and number the rows by ascending count."""
    return SortedRows(
        _count_by_location(spark, data_dir), count_order("location", "numeric")
    ).with_position()


def counts_by_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pickups per location and number the rows by count in lexicographic order."""
    return SortedRows(
        _count_by_location(spark, data_dir), count_order("location", "text")
    ).with_position()


def replaced_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the year's location counts, overwrite them with the month's, and read the result."""
    output_path = make_temp_path(spark, "replaced-counts")
    for period in (DEFAULT_YEAR, DEFAULT_MONTH):
        write_tsv(
            aggregate_by_grid_square(
                period.select(read_trips(spark, data_dir)), LOCATION_GRID
            ),
            output_path,
        )
    return read_count_table(spark, output_path, "location")


def written_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location count table and sorted report, then join each count to its sorted position."""
    root = make_temp_path(spark, "written-counts")
    counts = materialize(_count_by_location(spark, data_dir))
    run_concurrently(
        spark,
        *build_count_report_writers(
            counts, "location", f"{root}/counts", f"{root}/sorted"
        ),
    )
    sorted_df = read_sorted_report(spark, f"{root}/sorted", "location").drop("folder")
    return read_count_table(spark, f"{root}/counts", "location").join(
        sorted_df, ["location", "pickups"], "full"
    )


def _count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_by_grid_square(read_trips(spark, data_dir), LOCATION_GRID)
