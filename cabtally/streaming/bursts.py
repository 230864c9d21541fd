"""Streaming sessionization of pickups into bursts at one location, such as after a train arrives.

A native session window would require a watermark, which drops late trips, and would send all trips
from the busiest taxi stand to one task. Instead, each micro-batch is pre-aggregated into partial
bursts, which are then merged with nearby stored bursts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.places import LOCATION_GRID
from cabtally.functions.times import DAY, EPOCH, MINUTE, seconds_since, add_seconds
from cabtally.operators.aggregates import aggregate_by_grid_square, row_count
from cabtally.operators.lookups import LookupTable
from cabtally.session import get_shuffle_partitions
from cabtally.sinks.merging import MergeSpec
from cabtally.sinks.stored_table import read_latest_commit
from cabtally.sources.tables import read_table_stream
from cabtally.streaming.live_table import LiveTable
from cabtally.workspace import materialize, make_temp_path

# Each task holds its sorted partial bursts plus the aggregation state for merging them into the table.
# That takes many times the shuffle size, which is what Spark would use to size the task.
PIECES_PER_TASK = 500_000


def aggregate_partial_bursts(trips: DataFrame, gap: int) -> DataFrame:
    """Compute the `first` and `last` epoch second and `pickups` per location and `gap`-second bucket.

    Pickups in the same bucket always belong to the same burst, so each location reduces to at most
    one row per bucket, regardless of skew.
    """
    timestamped_trips = trips.dropna(subset="pickup_ts").withColumn(
        "second", seconds_since(EPOCH)
    )
    agg_exprs = [
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        row_count(),
    ]
    return aggregate_by_grid_square(
        timestamped_trips,
        LOCATION_GRID,
        [F.floor(F.col("second") / gap).alias("slot")],
        agg_exprs,
    ).drop("slot")


def repartition_by_location(pieces: DataFrame, max_rows: int) -> DataFrame:
    """Repartition up to `max_rows` partial bursts by location, keeping tasks small and all cores in use."""
    spark = pieces.sparkSession
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return pieces.repartition(
        max(min_partitions, math.ceil(max_rows / PIECES_PER_TASK)), "location"
    )


def merge_partial_bursts(pieces: DataFrame, gap: int) -> DataFrame:
    """Merge each location's partial bursts that overlap or are at most `gap` seconds apart.

    A single sorted pass keeps the last row of each burst along with its running totals. Each burst
    is then derived from two consecutive end rows, which avoids a group-by.
    """
    location_window = Window.partitionBy("location").orderBy("first")
    cumulative_window = location_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {
        "earliest": F.min("first").over(cumulative_window),
        "reached": F.max("last").over(cumulative_window),
        "total": F.sum("pickups").over(cumulative_window),
        "next": F.lead("first").over(location_window),
    }
    burst_ends = pieces.withColumns(window_columns).where(
        F.isnull("next") | (F.col("next") > F.col("reached") + gap)
    )
    return burst_ends.select(
        "location",
        F.coalesce(F.lag("next").over(location_window), "earliest").alias("first"),
        F.col("reached").alias("last"),
        (F.col("total") - F.lag("total", default=0).over(location_window)).alias(
            "pickups"
        ),
    )


class PickupBursts(LiveTable):
    """Track bursts of two or more pickups at a location, each within `gap` seconds of the previous one.

    Single pickups are also stored, since a late trip may extend them into a burst. Time is bucketed
    into spans of `span_days`, and bursts are partitioned by their start and end spans. Each
    micro-batch looks up the stored bursts near its trips, appends the merged bursts, and retracts
    the superseded ones by appending negative pickup counts. `gap` and `span_days` cannot be changed
    after the first micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: int = 10 * MINUTE,
        span_days: int = 28,
    ) -> None:
        properties = read_latest_commit(spark, f"{folder}/table")["properties"]
        self.gap = properties.get("gap", gap)
        self.span_days = properties.get("span_days", span_days)
        partition_expr = F.concat_ws(
            "_", self._span(F.col("first")), self._span(F.col("last"))
        )
        schema = "location string, first bigint, last bigint, pickups bigint"
        super().__init__(
            spark,
            folder,
            schema,
            partition_expr,
            MergeSpec(["location", "first", "last"]),
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        partial_bursts = aggregate_partial_bursts(batch_df, self.gap)
        nearby_bursts = self.table.read([])
        if self.table.partitions:
            partial_bursts = materialize(partial_bursts)
            nearby_bursts = materialize(self._bursts_near(partial_bursts))
            new_count = partial_bursts.count()
            stored_count = nearby_bursts.count()
        else:
            # The trip count is an upper bound on the number of partial bursts and needs no shuffle.
            new_count, stored_count = batch_df.count(), 0
        retractions = repartition_by_location(nearby_bursts, stored_count).withColumn(
            "pickups", -F.col("pickups")
        )
        combined_df = repartition_by_location(
            nearby_bursts.unionByName(partial_bursts), new_count + stored_count
        )
        changes = merge_partial_bursts(combined_df, self.gap).unionByName(retractions)
        self.table.append(changes, batch=batch, gap=self.gap, span_days=self.span_days)

    def present(self, stored_df: DataFrame) -> DataFrame:
        timestamp_columns = (
            add_seconds(EPOCH, F.col(bound)).alias(f"{bound}_pickup")
            for bound in ("first", "last")
        )
        return stored_df.where(F.col("pickups") >= 2).select(
            "location", *timestamp_columns, "pickups"
        )

    def _span(self, epoch_seconds: Column) -> Column:
        return F.floor(epoch_seconds / (self.span_days * DAY))

    def _bursts_near(self, pieces: DataFrame) -> DataFrame:
        bound_exprs = (F.min("first") - self.gap).alias("earliest"), (
            F.max("last") + self.gap
        ).alias("latest")
        time_ranges = LookupTable(
            pieces.groupBy("location").agg(*bound_exprs), ["location"]
        )
        overlaps_range = (F.col("last") >= F.col("earliest")) & (
            F.col("first") <= F.col("latest")
        )
        return self.table.look_up(
            lambda stored_df: time_ranges.attach(stored_df).where(overlaps_range),
            self._partitions_near(pieces),
        )

    def _partitions_near(self, pieces: DataFrame) -> list[str]:
        span_sequence = F.sequence(
            self._span(F.col("first") - self.gap), self._span(F.col("last") + self.gap)
        )
        spans = {
            span
            for (span,) in pieces.select(F.explode(span_sequence)).distinct().collect()
        }
        partition_ranges = {
            name: tuple(map(int, name.split("_"))) for name in self.table.partitions
        }
        return [
            name
            for name, (first, last) in partition_ranges.items()
            if not spans.isdisjoint(range(first, last + 1))
        ]


def pickup_bursts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip table and return the bursts with gaps of at most ten minutes."""
    return PickupBursts(spark, make_temp_path(spark, "live-bursts")).catch_up(
        read_table_stream(spark, data_dir, "trips")
    )
