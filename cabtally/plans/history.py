"""Trip version history (SCD Type 2), used to reproduce reports as they were before a correction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.lookups import LookupTable
from cabtally.operators.ordering import SortedRows
from cabtally.plans.corrections import MESSAGE_ORDER
from cabtally.sinks.folders import create_table
from cabtally.sources.tables import TRIP_FIELDS, read_table, read_trips
from cabtally.workspace import materialize, make_temp_path


def build_trip_versions(trips: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per trip version with its validity interval, dropping consecutive duplicate states.

    A stored trip is the first version and has a null `valid_from`; messages follow in send order.
    The latest version has a null `valid_to`. Only trips with messages are sorted, in evenly sized
    partitions, so that a meter that sends a very large number of messages does not cause skew.
    """
    updates = materialize(
        messages.select("trip_id", *TRIP_FIELDS, *MESSAGE_ORDER).dropDuplicates(
            ["message_id"]
        )
    )
    updated_ids = LookupTable(updates.select("trip_id").distinct(), ["trip_id"])
    base_trips = updates.limit(0).unionByName(
        trips.select("trip_id", *TRIP_FIELDS), allowMissingColumns=True
    )

    state = F.struct(*TRIP_FIELDS)
    sorted_states = SortedRows(
        updated_ids.matching(base_trips).unionByName(updates),
        MESSAGE_ORDER,
        by=["trip_id"],
    )
    state_changes = (
        sorted_states.with_neighbour(state, -1)
        .where(~state.eqNullSafe(F.col("neighbour")))
        .drop("neighbour")
    )
    changed = SortedRows(state_changes, MESSAGE_ORDER, by=["trip_id"]).with_neighbour(
        F.col("sent_ts"), 1, numbered=True
    )
    unchanged = updated_ids.attach(base_trips, "left_anti").withColumn(
        "position", F.lit(1)
    )
    versions = changed.unionByName(unchanged, allowMissingColumns=True)
    validity_cols = ("sent_ts AS valid_from", "neighbour AS valid_to")
    return versions.selectExpr(
        "trip_id", "position AS version_no", *TRIP_FIELDS, "message_id", *validity_cols
    )


def get_trips_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the typed trips at wall-clock time `as_of`, for use in any report or analysis."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    has_not_expired = F.isnull("valid_to") | (as_of_ts < F.col("valid_to"))
    return versions.where(has_started & has_not_expired).select("trip_id", *TRIP_FIELDS)


def trip_versions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history built from the trip table and the full feed."""
    versions = build_trip_versions(
        read_trips(spark, data_dir), read_table(spark, data_dir, "trip_feed")
    )
    return create_table(versions, make_temp_path(spark, "trip-history"))
