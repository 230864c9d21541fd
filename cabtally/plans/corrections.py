"""Upserts from the meter feed, where a trip's latest message replaces its entire record."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.places import LOCATION_GRID
from cabtally.functions.times import month_start
from cabtally.operators.aggregates import aggregate_by_grid_square, sum_columns
from cabtally.operators.lookups import LookupTable
from cabtally.operators.ordering import get_latest_rows
from cabtally.paths import validate_output_paths
from cabtally.sinks.merging import MergeSpec
from cabtally.sinks.stored_table import StoredTable
from cabtally.sources.tables import SCHEMAS, TRIP_FIELDS, read_table, read_trips
from cabtally.workspace import make_temp_path

# Columns that order the messages for a trip; the greatest values identify the latest message.
MESSAGE_ORDER = ("sent_ts", "message_id")

# Push down one range filter per bucket of 2 ** ID_RANGE_BITS IDs, unless there are more than MAX_ID_RANGES.
ID_RANGE_BITS = 24
MAX_ID_RANGES = 64


def latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each trip."""
    return get_latest_rows(messages, "trip_id", MESSAGE_ORDER)


class TripStore:
    """A merge-on-read trip table that accepts feed messages as upserts.

    Each trip stores the `sent_ts` and `message_id` of its source message. These are null for the
    initial load, and nulls sort as oldest. Merges are therefore idempotent, and a late-arriving older
    message never overwrites a newer one. A merge only appends, leaving deduplication to read time,
    so its cost is independent of the table size and the ID distribution.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        merge_spec = MergeSpec(
            ["trip_id"], latest_by=MESSAGE_ORDER, flags=["was_loaded"]
        )
        self.table = StoredTable(
            spark, path, f"{SCHEMAS['trip_feed']}, was_loaded boolean", merge=merge_spec
        )

    @classmethod
    def copy_of(cls, trips: DataFrame, path: str) -> TripStore:
        """Open the store at `path`, initializing it from `trips` if it does not exist yet."""
        store = cls(trips.sparkSession, path)
        if not store.table.version:
            validate_output_paths(trips, path)
            initial_trips = trips.withColumn("was_loaded", F.lit(True))
            store.table.commit(
                store.table.read().unionByName(initial_trips, allowMissingColumns=True),
                [],
                regroup=False,
            )
        return store

    def merge(self, messages: DataFrame, one_per_trip: bool = False) -> None:
        """Upsert `messages`. Set `one_per_trip` to skip the shuffle if they are already deduplicated by trip."""
        updates = messages.withColumn("was_loaded", F.lit(False)).select(
            *self.table.schema.names
        )
        self.table.append(updates, sort=True, is_merged=one_per_trip)

    def look_up(self, messages: DataFrame) -> DataFrame:
        """Return the stored rows for the trips in `messages`. Other rows are skipped or filtered during the scan."""
        if not self.table.partitions:
            return self.table.read()
        trip_ids = LookupTable(messages.select("trip_id").distinct(), ["trip_id"])
        return self.table.look_up(
            lambda df: trip_ids.matching(df.where(_id_range_predicate(trip_ids.rows)))
        )

    def read(self) -> DataFrame:
        """Return each trip with its source `message_id` and its `outcome`: kept, updated or inserted."""
        outcome = (
            F.when(F.isnull("message_id"), "kept")
            .when(F.col("was_loaded"), "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(
            "trip_id", *TRIP_FIELDS, "message_id", outcome.alias("outcome")
        )


def _id_range_predicate(trips: DataFrame) -> Column:
    """Build a range predicate that covers all IDs in `trips` and lets Parquet skip most others."""
    id_ranges = trips.groupBy(F.shiftright("trip_id", ID_RANGE_BITS)).agg(
        F.min("trip_id"), F.max("trip_id")
    )
    range_rows = id_ranges.take(MAX_ID_RANGES + 1)
    if len(range_rows) > MAX_ID_RANGES:
        range_rows = trips.agg(F.min("trip_id"), F.max("trip_id")).collect()
    return reduce(
        or_, (F.col("trip_id").between(*row[-2:]) for row in range_rows), F.lit(False)
    )


def count_changes(trips: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the monthly location counts that would change if `messages` were merged into `trips`.

    All trips are counted during the scan. Only those that a message may replace are joined.
    """
    pickup_columns = ("pickup_ts", "pickup_longitude", "pickup_latitude")

    def with_weights(df: DataFrame, before: int, delta: int) -> DataFrame:
        return df.select(
            *pickup_columns,
            F.lit(before).alias("pickups_before"),
            F.lit(before + delta).alias("pickups_after"),
        )

    latest = LookupTable(
        latest_messages(messages.select("trip_id", *MESSAGE_ORDER, *pickup_columns)),
        ["trip_id"],
    )
    weighted = (
        with_weights(trips, 1, 0)
        .union(with_weights(latest.matching(trips), 0, -1))
        .union(with_weights(latest.rows, 0, 1))
    )
    month = month_start().alias("pickup_month")
    counts = aggregate_by_grid_square(
        weighted.dropna(subset="pickup_ts"),
        LOCATION_GRID,
        [month],
        sum_columns("pickups_before", "pickups_after"),
    )
    return counts.withColumn(
        "difference", F.col("pickups_after") - F.col("pickups_before")
    ).where("difference != 0")


def merged_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the trip table, merge the whole feed into the copy, and return it."""
    store = TripStore.copy_of(
        read_trips(spark, data_dir), make_temp_path(spark, "trip-store")
    )
    store.merge(read_table(spark, data_dir, "trip_feed"))
    return store.read()


def count_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published monthly location counts that change when the whole feed is applied."""
    return count_changes(
        read_trips(spark, data_dir), read_table(spark, data_dir, "trip_feed")
    )
