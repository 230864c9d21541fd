"""Origin-destination flows between areas. Drop-off coordinates are only available in raw trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.places import AREA_GRID, GRID_KEYS, has_known_point
from cabtally.functions.times import elapsed_seconds
from cabtally.operators.aggregates import label_squares
from cabtally.operators.lookups import LookupTable
from cabtally.operators.quantiles import (
    histogram,
    contains_rank,
    percentile_to_rank,
    with_ranks,
)
from cabtally.periods import DEFAULT_YEAR, Period
from cabtally.sources.tables import read_table
from cabtally.sources.trip_lines import (
    DROPOFF,
    DROPOFF_POINT,
    LOCATION_FIELDS,
    data_lines,
    has_valid_fields,
    parse_fields,
)
from cabtally.workspace import materialize

FLOW_FIELDS = (*LOCATION_FIELDS, DROPOFF, *DROPOFF_POINT)


def compute_area_flows(lines: DataFrame, period: Period) -> DataFrame:
    """Compute the trip count and lower median duration for each pair of pickup and drop-off areas.

    `share` is the pair's fraction of the pickup area's trips, and `return_trips` counts trips in the
    opposite direction. Only lines with valid timestamps and known coordinates at both ends are included.
    """
    trips = parse_fields(data_lines(lines), FLOW_FIELDS).where(
        has_valid_fields(FLOW_FIELDS) & period.holds()
    )
    # Grid keys use the pickup columns, so compute the origin first, then overwrite them with the drop-off coordinates.
    dropoff_cols = {
        field.name.replace("dropoff", "pickup"): F.col(field.name)
        for field in DROPOFF_POINT
    }
    dropoffs = (
        trips.where(has_known_point())
        .withColumn("origin", F.struct(*AREA_GRID.keys))
        .withColumns(dropoff_cols)
    )
    origin_keys = {f"origin_{key}": F.col("origin")[key] for key in GRID_KEYS}
    durations = (
        dropoffs.where(has_known_point())
        .withColumns(origin_keys)
        .withColumn("value", elapsed_seconds())
    )

    flow_keys = [*origin_keys, *GRID_KEYS]
    ranked = with_ranks(
        histogram(durations.select(*origin_keys, *AREA_GRID.keys, "value"), flow_keys),
        flow_keys,
    )
    medians = label_squares(
        ranked.where(contains_rank(percentile_to_rank(50))), AREA_GRID
    ).withColumnRenamed("area", "dropoff_area")
    labeled = label_squares(
        medians.withColumnsRenamed(dict(zip(origin_keys, GRID_KEYS))), AREA_GRID
    )
    flows = materialize(
        labeled.selectExpr(
            "area AS pickup_area", "dropoff_area", "total AS trips", "value"
        )
    )

    origin_totals = LookupTable(
        flows.groupBy("pickup_area").agg(F.sum("trips").alias("all_trips")),
        ["pickup_area"],
    )
    reverse_flows = flows.selectExpr(
        "dropoff_area AS pickup_area",
        "pickup_area AS dropoff_area",
        "trips AS return_trips",
    )
    joined = origin_totals.attach(flows).join(
        reverse_flows, ["pickup_area", "dropoff_area"], "left"
    )
    return joined.select(
        "pickup_area",
        "dropoff_area",
        "trips",
        (F.col("trips") / F.col("all_trips")).alias("share"),
        F.zeroifnull("return_trips").alias("return_trips"),
        F.col("value").alias("median_seconds"),
    )


def area_flows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2016 area flows from the `trip_lines` table."""
    return compute_area_flows(read_table(spark, data_dir, "trip_lines"), DEFAULT_YEAR)
