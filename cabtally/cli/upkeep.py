"""Commands for ingesting trip files and maintaining stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from cabtally.cli.commands import (
    OUTPUT_ARG,
    NEW_OUTPUT_ARG,
    TRIP_FILES_ARG,
    TRIP_TABLE_ARG,
    Commands,
    argument,
    period_option,
)
from cabtally.cli.inputs import read_trip_input
from cabtally.paths import validate_outputs_against_files
from cabtally.periods import Period
from cabtally.plans import corrections, flows, history, intake, layouts
from cabtally.plans.incremental import DeliveredTrips, LocationCounts
from cabtally.sinks.folders import create_table
from cabtally.sinks.stored_table import read_stored_table, list_obsolete_folders
from cabtally.sources.deliveries import FolderDeliverySource
from cabtally.sources.text_files import read_lines

commands = Commands()

DELIVERIES_ARG = argument(
    "folder", "a folder or glob of delivered trip files, searched at any depth"
)
FEED_ARG = argument("feed", "a Parquet table of meter messages")
QUARANTINE_ARG = argument(
    "rejected", "the folder to replace with the lines that are set aside"
)
STORED_TABLE_ARG = argument("table", "the folder of the stored table")


@commands.add(TRIP_FILES_ARG, OUTPUT_ARG, QUARANTINE_ARG)
def load(spark: SparkSession, files: str, output: str, rejected: str) -> None:
    """Load raw trip files into a typed table partitioned by pickup month."""
    intake.load_trip_table(read_lines(spark, files), output, rejected)


@commands.add(TRIP_FILES_ARG, NEW_OUTPUT_ARG, QUARANTINE_ARG)
def validate(spark: SparkSession, files: str, output: str, rejected: str) -> None:
    """Report every field that would fail a strict run and quarantine the invalid lines."""
    create_table(intake.validate_trips(read_lines(spark, files), rejected), output)


@commands.add(TRIP_FILES_ARG, NEW_OUTPUT_ARG)
def profile_fields(spark: SparkSession, files: str, output: str) -> None:
    """Profile the fields of each file to help detect schema drift."""
    create_table(layouts.field_profiles(read_lines(spark, files)), output)


@commands.add(TRIP_FILES_ARG, NEW_OUTPUT_ARG, period_option("2016"))
def area_flows(spark: SparkSession, files: str, output: str, period: Period) -> None:
    """Compute trip counts and typical travel times between pickup and drop-off areas."""
    create_table(flows.compute_area_flows(read_lines(spark, files), period), output)


@commands.add(DELIVERIES_ARG, NEW_OUTPUT_ARG)
def audit(spark: SparkSession, folder: str, output: str) -> None:
    """Check each delivered file for a missing header, malformed lines and trips outside its month."""
    source = FolderDeliverySource(spark, folder)
    create_table(
        intake.audit_files(source.files, source.lines_of(source.files)), output
    )


@commands.add(DELIVERIES_ARG, NEW_OUTPUT_ARG)
def redelivery_changes(spark: SparkSession, folder: str, output: str) -> None:
    """Report the lines added or removed by each corrected file."""
    create_table(intake.redelivery_changes(FolderDeliverySource(spark, folder)), output)


@commands.add(DELIVERIES_ARG, STORED_TABLE_ARG)
def update_counts(spark: SparkSession, folder: str, table: str) -> None:
    """Incrementally update the stored monthly location counts from newly delivered files."""
    source = FolderDeliverySource(spark, folder)
    validate_outputs_against_files(spark, source.uris, table)
    print(f"{LocationCounts(spark, table).add_new_files(source)} files added")


@commands.add(DELIVERIES_ARG, STORED_TABLE_ARG)
def update_trips(spark: SparkSession, folder: str, table: str) -> None:
    """Ingest newly delivered files, replacing trips from earlier files with the same name."""
    source = FolderDeliverySource(spark, folder)
    validate_outputs_against_files(spark, source.uris, table)
    print(
        f"{DeliveredTrips(spark, table, id_type='string').apply(source)} files stored"
    )


@commands.add(TRIP_TABLE_ARG, FEED_ARG, STORED_TABLE_ARG)
def merge_feed(spark: SparkSession, trips: str, feed: str, table: str) -> None:
    """Merge meter messages into a stored copy of the trip table, creating it on the first run."""
    corrections.TripStore.copy_of(read_trip_input(spark, trips), table).merge(
        spark.read.parquet(feed)
    )


@commands.add(TRIP_TABLE_ARG, FEED_ARG, NEW_OUTPUT_ARG)
def feed_changes(spark: SparkSession, trips: str, feed: str, output: str) -> None:
    """Report which monthly location counts the meter messages would change."""
    create_table(
        corrections.count_changes(
            read_trip_input(spark, trips), spark.read.parquet(feed)
        ),
        output,
    )


@commands.add(TRIP_TABLE_ARG, FEED_ARG, NEW_OUTPUT_ARG)
def trip_history(spark: SparkSession, trips: str, feed: str, output: str) -> None:
    """Write every version of each trip with its validity interval (SCD Type 2)."""
    create_table(
        history.build_trip_versions(
            read_trip_input(spark, trips), spark.read.parquet(feed)
        ),
        output,
    )


@commands.add(
    argument("versions", "a table that trip-history wrote"),
    argument(
        "time",
        "a wall-clock time, such as 2016-03-01T06:00",
        type=datetime.fromisoformat,
    ),
    NEW_OUTPUT_ARG,
)
def trips_as_of(
    spark: SparkSession, versions: str, time: datetime, output: str
) -> None:
    """Write a point-in-time snapshot of the typed trips so a report can be reproduced."""
    create_table(history.get_trips_as_of(spark.read.parquet(versions), time), output)


@commands.add(STORED_TABLE_ARG, NEW_OUTPUT_ARG)
def export(spark: SparkSession, table: str, output: str) -> None:
    """Export the current snapshot of a stored table as plain Parquet."""
    create_table(read_stored_table(spark, table), output)


@commands.add(STORED_TABLE_ARG)
def superseded(spark: SparkSession, table: str) -> None:
    """Print the folders that a stored table no longer references."""
    for folder in list_obsolete_folders(spark, table):
        print(folder)
