"""Streaming demand aggregations over typed trip records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally import paths
from cabtally.functions.measures import (
    finite_distance,
    mean_from_partials,
    sum_and_count,
)
from cabtally.functions.places import AREA_GRID, LOCATION_GRID
from cabtally.functions.times import (
    HOUR,
    MINUTE,
    hour_of_week,
    month_start,
    slot_index,
    slot_start,
    start_of_day,
)
from cabtally.operators.aggregates import (
    sum_by_key,
    aggregate_by_grid_square,
    row_count,
)
from cabtally.operators.lookups import LookupTable
from cabtally.operators.ordering import pickups_desc_order, get_top_n_rows
from cabtally.periods import Period
from cabtally.sinks.folders import replace_table
from cabtally.sinks.merging import MergeSpec
from cabtally.sources.tables import read_trips, read_table_stream
from cabtally.streaming.live_table import LiveTable
from cabtally.workspace import make_temp_path

SLIDE_SECONDS = 15 * MINUTE
SURGE_BASELINE_PERIOD = Period(date(2016, 1, 4), date(2016, 7, 4))


class TopLocations(LiveTable):
    """Maintain each month's top locations by pickup count.

    The state store holds every location's total and emits the totals that changed. Counts only
    increase, so the new top N can be computed from these updates and the previous top N alone.
    Since other locations are not revisited, `limit` cannot be increased once the job has run.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, limit: int = 10) -> None:
        super().__init__(
            spark,
            folder,
            "pickup_month date, position int, location string, pickups bigint",
        )
        self.limit = limit

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_by_grid_square(
            stream.dropna(subset="pickup_ts"),
            LOCATION_GRID,
            [month_start().alias("pickup_month")],
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        candidates = self.table.read().unionByName(self._best(batch_df))
        latest_counts = candidates.groupBy("pickup_month", "location").agg(
            F.max("pickups").alias("pickups")
        )
        self.table.commit(self._best(latest_counts), self.table.partitions, batch=batch)

    def _best(self, counts: DataFrame) -> DataFrame:
        return get_top_n_rows(
            counts, pickups_desc_order("location"), self.limit, by=["pickup_month"]
        )


class SlidingAreaPickups(LiveTable):
    """Maintain pickup counts and mean distance per area over one-hour windows sliding every 15 minutes.

    Trips are pre-aggregated into 15-minute buckets, and each bucket is then exploded into its four windows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "window_start timestamp_ntz, area string, pickups bigint, distance_sum double, distance_count bigint"
        super().__init__(
            spark,
            folder,
            schema,
            month_start("window_start"),
            MergeSpec(["window_start", "area"]),
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        bucket_totals = aggregate_by_grid_square(
            batch_df.dropna(subset="pickup_ts"),
            AREA_GRID,
            [slot_index(SLIDE_SECONDS).alias("quarter")],
            [row_count(), *sum_and_count("distance", finite_distance())],
        )
        first_window_index = F.col("quarter") - (HOUR // SLIDE_SECONDS - 1)
        windows = bucket_totals.withColumn(
            "quarter", F.explode(F.sequence(first_window_index, "quarter"))
        )
        changes = windows.withColumn(
            "window_start", slot_start(SLIDE_SECONDS, "quarter")
        ).drop("quarter")
        self.table.append(changes, batch=batch)

    def present(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(
            "window_start", "area", "pickups", mean_from_partials("distance")
        )


class SurgeAlerts(LiveTable):
    """Compare hourly pickups per area after `history` with that period's mean for the same hour of the week.

    An hour is a surge if its count is at least `fewest_pickups` and exceeds `factor` times the baseline.
    It is written to the `alerts` side table once, in the micro-batch where it crosses the threshold.
    """

    _EXPECTED = "area string, week_hour int, expected double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: Period,
        factor: float = 3,
        fewest_pickups: int = 5,
    ) -> None:
        schema = (
            "area string, hour_start timestamp_ntz, pickups bigint, expected double"
        )
        super().__init__(
            spark,
            folder,
            schema,
            month_start("hour_start"),
            MergeSpec(["area", "hour_start", "expected"]),
        )
        self.history = history
        self.factor = factor
        self.fewest_pickups = fewest_pickups

    def learn(self, trips: DataFrame) -> SurgeAlerts:
        """Compute and store the baseline unless it exists, so that a restart cannot change the thresholds."""
        weeks, remaining_days = divmod(self.history.days, 7)
        if remaining_days:
            raise ValueError(
                "the history must be whole weeks, so that every weekday counts alike"
            )
        if not paths.is_complete(self.spark, f"{self.folder}/expected"):
            counts = aggregate_by_grid_square(
                self.history.select(trips),
                AREA_GRID,
                [hour_of_week().alias("week_hour")],
            )
            baseline_df = counts.select(
                "area", "week_hour", (F.col("pickups") / weeks).alias("expected")
            )
            replace_table(baseline_df, f"{self.folder}/expected")
            paths.mark_complete(self.spark, f"{self.folder}/expected")
        return self

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        baseline_df = self.spark.read.schema(self._EXPECTED).parquet(
            f"{self.folder}/expected"
        )
        monitored_trips = batch_df.where(
            F.col("pickup_ts") >= start_of_day(self.history.end)
        )
        batch_counts = (
            aggregate_by_grid_square(
                monitored_trips, AREA_GRID, [slot_index(HOUR).alias("hour")]
            )
            .withColumn("hour_start", slot_start(HOUR, "hour"))
            .withColumn("week_hour", hour_of_week("hour_start"))
            .join(baseline_df, ["area", "week_hour"], "left")
            .select(
                "area",
                "hour_start",
                "pickups",
                F.zeroifnull("expected").alias("expected"),
            )
        )
        incoming = LookupTable(batch_counts, ["area", "hour_start"])
        stored_df = self.table.look_up(
            incoming.matching, self.table.partitions_of(incoming.rows)
        )
        combined_df = stored_df.withColumn("before", F.col("pickups")).unionByName(
            incoming.rows.withColumn("before", F.lit(0))
        )
        hourly_totals = sum_by_key(combined_df, *self.table.merge.keys)
        self.set_aside(
            "alerts",
            hourly_totals.where(self._surges("pickups") & ~self._surges("before")).drop(
                "before"
            ),
            batch,
        )
        self.table.append(incoming.rows, batch=batch)

    def present(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.withColumn("surge", self._surges("pickups"))

    def _surges(self, count_column: str) -> Column:
        return (F.col(count_column) >= self.fewest_pickups) & (
            F.col(count_column) > F.col("expected") * self.factor
        )


def top_locations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip table and return each month's top ten locations by pickup count."""
    return TopLocations(spark, make_temp_path(spark, "live-top-locations")).catch_up(
        read_table_stream(spark, data_dir, "trips")
    )


def sliding_area_pickups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip table and return the sliding-window aggregates per area."""
    return SlidingAreaPickups(spark, make_temp_path(spark, "live-areas")).catch_up(
        read_table_stream(spark, data_dir, "trips")
    )


def surge_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip table and compare hourly pickups from July 2016 onward with the preceding 26 weeks."""
    job = SurgeAlerts(
        spark, make_temp_path(spark, "live-surges"), SURGE_BASELINE_PERIOD
    ).learn(read_trips(spark, data_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "trips"))
