"""Streaming monthly means over incoming raw trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtally.functions.measures import mean_from_partials, partial_mean_aggregates
from cabtally.functions.times import month_start
from cabtally.operators.aggregates import AggregationSpec, row_count
from cabtally.sinks.merging import MergeSpec
from cabtally.sources.tables import read_table_stream
from cabtally.sources.trip_lines import (
    DISTANCE,
    DROPOFF,
    PICKUP,
    data_lines,
    summarize_lines,
)
from cabtally.streaming.live_table import LiveTable
from cabtally.workspace import make_temp_path


class MonthlyMeans(LiveTable):
    """Maintain monthly trip counts, mean distance and mean duration from `read_lines_stream` or numbered lines.

    The table stores sums and counts, so the means do not depend on how files are batched. Lines
    without a valid pickup timestamp are written to the `rejected` side table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        partials_ddl = "distance_sum double, distance_count bigint, duration_sum double, duration_count bigint"
        super().__init__(
            spark,
            folder,
            f"pickup_month date, trips bigint, {partials_ddl}",
            merge=MergeSpec(["pickup_month"]),
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        monthly_spec = AggregationSpec(
            [month_start().alias("pickup_month")],
            [row_count("trips"), *partial_mean_aggregates()],
        )
        monthly_totals, rejected_lines = summarize_lines(
            data_lines(batch_df), monthly_spec, [PICKUP], optional=[DROPOFF, DISTANCE]
        )
        self.set_aside("rejected", rejected_lines, batch)
        self.table.append(monthly_totals, batch=batch)

    def present(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(
            "pickup_month",
            "trips",
            mean_from_partials("distance"),
            mean_from_partials("duration"),
        )


def monthly_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table of raw trip lines and return the monthly means."""
    return MonthlyMeans(spark, make_temp_path(spark, "live-means")).catch_up(
        read_table_stream(spark, data_dir, "trip_lines")
    )
