"""Tables that are updated incrementally by reading only newly delivered files.

Both jobs record processed deliveries in the table's ledger, which is committed atomically with
the rows. An interrupted run therefore applies no changes, and reruns are idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.places import LOCATION_GRID
from cabtally.functions.times import month_start, start_of_day
from cabtally.operators.aggregates import aggregate_by_grid_square, row_count
from cabtally.operators.ordering import get_latest_rows, get_top_n_rows
from cabtally.plans.intake import parse_trips
from cabtally.sinks.merging import MergeSpec
from cabtally.sinks.stored_table import StoredTable
from cabtally.sources.deliveries import (
    DELIVERY_ORDER,
    DeliverySource,
    TableDeliverySource,
)
from cabtally.sources.tables import TRIP_FIELD_TYPES, read_table
from cabtally.sources.text_files import number_lines
from cabtally.sources.trip_lines import (
    LOCATION_FIELDS,
    data_lines,
    has_valid_fields,
    parse_fields,
)
from cabtally.workspace import materialize, make_temp_path

HALF_YEARLY_RUN_DATES = (date(2016, 7, 1), date(2017, 1, 1))


class LocationCounts:
    """Pickup counts per month and location across all files delivered so far, including redeliveries."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "pickup_month date, location string, pickups bigint"
        self.table = StoredTable(
            spark,
            path,
            schema,
            F.col("pickup_month"),
            MergeSpec(["pickup_month", "location"]),
        )

    def add_new_files(self, deliveries: DeliverySource) -> int:
        """Add the pickup counts from unprocessed files and return the number of files processed."""
        delivered_files = deliveries.files.select("file_id")
        processed_files = self.table.read_ledger(delivered_files.schema)
        new_files = materialize(
            delivered_files.join(processed_files, "file_id", "left_anti")
        )
        new_file_count = new_files.count()
        if new_file_count:
            lines = data_lines(deliveries.lines_of(new_files))
            trips = parse_fields(lines, LOCATION_FIELDS).where(
                has_valid_fields(LOCATION_FIELDS)
            )
            counts = aggregate_by_grid_square(
                trips, LOCATION_GRID, [month_start().alias("pickup_month")]
            )
            self.table.append(counts, ledger=processed_files.union(new_files))
        return new_file_count

    def read(self) -> DataFrame:
        return self.table.read()


class DeliveredTrips:
    """Typed trips from only the latest delivery of each file name, even if that delivery is empty.

    The table is partitioned by delivery, so a correction never rewrites trips from other files.
    `id_type` is the type of `file_id`: `bigint` for table sources, `string` for files in a directory.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint") -> None:
        schema = (
            f"file_id {id_type}, line_no bigint, {TRIP_FIELD_TYPES}, pickup_month date"
        )
        self._ledger_schema = (
            f"file_name string, file_id {id_type}, delivered_ts timestamp_ntz"
        )
        self.table = StoredTable(
            spark, path, schema, F.md5(F.col("file_id").cast("string"))
        )

    def standing(self) -> DataFrame:
        """Return the latest applied delivery for each `file_name`."""
        return self.table.read_ledger(self._ledger_schema)

    def apply(self, deliveries: DeliverySource) -> int:
        """Upsert the latest delivery of each file name and return the number of new deliveries stored."""
        current_ledger = self.standing()
        all_files = current_ledger.unionByName(
            deliveries.files.select(*current_ledger.columns)
        )
        updated_ledger = materialize(
            get_latest_rows(all_files, "file_name", DELIVERY_ORDER)
        )
        new_files = materialize(
            updated_ledger.join(current_ledger, "file_id", "left_anti")
        )
        new_file_count = new_files.count()
        if new_file_count:
            superseded_partitions = self.table.partitions_of(
                current_ledger.join(updated_ledger, "file_id", "left_anti")
            )
            trips = parse_trips(number_lines(deliveries.lines_of(new_files)))
            self.table.commit(
                trips, superseded_partitions, ledger=updated_ledger, regroup=False
            )
        return new_file_count

    def read(self) -> DataFrame:
        return self.table.read()

    def summary(self) -> DataFrame:
        """Return the trip count and mean distance per file name and pickup month."""
        grouped = self.read().groupBy("file_id", "pickup_month")
        monthly_stats = grouped.agg(
            row_count("trips"), F.avg("trip_distance").alias("mean_distance")
        )
        joined = monthly_stats.join(self.standing(), "file_id")
        return joined.select(
            "file_name", "pickup_month", "file_id", "trips", "mean_distance"
        )


def location_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts after a run on each of `HALF_YEARLY_RUN_DATES` and a final run for the remaining files."""
    files = read_table(spark, data_dir, "trip_files")
    lines = read_table(spark, data_dir, "trip_lines")
    counts = LocationCounts(spark, make_temp_path(spark, "location-counts"))
    for run_date in HALF_YEARLY_RUN_DATES:
        counts.add_new_files(
            TableDeliverySource(
                files.where(F.col("delivered_ts") < start_of_day(run_date)), lines
            )
        )
    counts.add_new_files(TableDeliverySource(files, lines))
    return counts.read()


def delivered_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first delivery of each file name, apply the redeliveries and return the summary."""
    files = read_table(spark, data_dir, "trip_files")
    lines = read_table(spark, data_dir, "trip_lines")
    trips = DeliveredTrips(spark, make_temp_path(spark, "delivered-trips"))
    trips.apply(
        TableDeliverySource(
            get_top_n_rows(files, DELIVERY_ORDER, 1, by=["file_name"]), lines
        )
    )
    trips.apply(TableDeliverySource(files, lines))
    return trips.summary()
