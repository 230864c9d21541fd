"""Streaming jobs over the meter feed, which has duplicates, corrections and messages that arrive weeks late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabtally import paths
from cabtally.functions.measures import (
    decompose_double,
    finite_distance,
    mean_from_partials,
)
from cabtally.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    calendar_date,
    month_start,
    seconds_since,
    slot_index,
    weekday_name,
)
from cabtally.operators.aggregates import sum_columns
from cabtally.operators.lookups import LookupTable
from cabtally.plans.corrections import TripStore, latest_messages
from cabtally.session import create_empty_df
from cabtally.sinks.folders import replace_table
from cabtally.sinks.merging import MergeSpec
from cabtally.sources.tables import SCHEMAS, read_table_stream
from cabtally.streaming.live_table import LiveTable, StreamJob
from cabtally.workspace import materialize, make_temp_path

# The cutoff for each daily report is 02:00 on the following day.
REPORT_CUTOFF_SECONDS = DAY + 2 * HOUR


class MessageLog:
    """A Parquet table of deduplicated messages, partitioned by month sent and micro-batch.

    Duplicates can arrive arbitrarily late, so deduplicating in the state store would retain every
    ID forever and send all duplicates of a hot key to one task. Instead, duplicates within a
    micro-batch are combined before the shuffle. A duplicate has the same `sent_ts` as the original,
    so only the matching month partitions are scanned for earlier occurrences.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def add(self, messages: DataFrame, batch: int) -> DataFrame:
        """Write and return the messages not seen in earlier micro-batches. This is idempotent."""
        deduplicated_df = messages.dropDuplicates(["message_id"]).withColumn(
            "sent_month", month_start("sent_ts")
        )
        new_messages = self._unseen(LookupTable(deduplicated_df, ["message_id"]), batch)
        output_df = new_messages.select(*self.schema.names, "sent_month").hint(
            "rebalance", "sent_month"
        )
        replace_table(
            output_df.withColumn("batch", F.lit(batch)),
            self.path,
            ["sent_month", "batch"],
            keep_others=True,
        )
        return new_messages.drop("sent_month")

    def read(self) -> DataFrame:
        if not paths.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def _unseen(self, incoming: LookupTable, batch: int) -> DataFrame:
        stored_months = set(
            paths.list_child_names(self.spark, self.path, "sent_month=")
        )
        if not stored_months:
            return incoming.rows
        batch_stats = incoming.rows.selectExpr(
            "collect_set(string(sent_month))", "min(message_id)", "max(message_id)"
        )
        months, min_id, max_id = batch_stats.first()
        partition_paths = [
            f"{self.path}/sent_month={month}"
            for month in stored_months.intersection(months)
        ]
        existing_ids = (
            self.spark.read.schema("message_id bigint, batch bigint")
            .option("basePath", self.path)
            .parquet(*partition_paths)
            .where(
                (F.col("batch") < batch) & F.col("message_id").between(min_id, max_id)
            )
        )
        return materialize(
            incoming.rows.join(
                incoming.matching(existing_ids), "message_id", "left_anti"
            )
        )


class LandedFeed(StreamJob):
    """Ingest the feed into the `messages` table, appending each message exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.log = MessageLog(spark, f"{folder}/messages", SCHEMAS["trip_feed"])

    def process(self, batch_df: DataFrame, batch: int) -> None:
        self.log.add(batch_df, batch)

    def read(self) -> DataFrame:
        return self.log.read()


class CorrectedWeekdayCounts(LiveTable):
    """Maintain pickup counts and mean distance per month and weekday from each trip's latest message.

    A `TripStore` holds the latest message per trip. Each micro-batch looks up only its own trips,
    retracts their previous contributions and adds the new ones. Incoming and stored messages are
    shuffled together once, and the latest ones update both the counts and the store. Distances are
    summed exactly using `decompose_double`, so retractions leave no floating-point error.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        metrics_ddl = "pickups bigint, distance_count bigint, units decimal(38,0)"
        schema = f"pickup_month date, weekday string, exponent int, {metrics_ddl}"
        super().__init__(
            spark,
            folder,
            schema,
            merge=MergeSpec(["pickup_month", "weekday", "exponent"]),
        )

    def trips(self) -> TripStore:
        return TripStore(self.spark, f"{self.folder}/trips")

    def process(self, batch_df: DataFrame, batch: int) -> None:
        trip_store = self.trips()
        previous_df = materialize(
            trip_store.look_up(batch_df).select(*batch_df.columns)
        )
        latest_df = materialize(latest_messages(previous_df.unionByName(batch_df)))
        signed_df = previous_df.withColumn("sign", F.lit(-1)).unionByName(
            latest_df.withColumn("sign", F.lit(1))
        )
        # Update the counts first, since they depend on the previous trip state. If the job stops
        # between the two writes, the batch is replayed, and the merge is idempotent.
        super().process(signed_df, batch)
        trip_store.merge(latest_df, one_per_trip=True)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Add trips with `sign` 1 to the counts and retract those with `sign` -1."""
        sign, (exponent, units) = F.col("sign"), decompose_double(finite_distance())
        changes = batch_df.dropna(subset="pickup_ts").select(
            month_start().alias("pickup_month"),
            weekday_name().alias("weekday"),
            exponent.alias("exponent"),
            sign.alias("pickups"),
            F.when(units.isNotNull(), sign).alias("distance_count"),
            (sign * units).alias("units"),
        )
        self.table.append(changes, batch=batch)

    def present(self, stored_df: DataFrame) -> DataFrame:
        distance_sum = F.sum(F.col("units") * F.pow(F.lit(2), "exponent")).alias(
            "distance_sum"
        )
        weekday_totals = stored_df.groupBy("pickup_month", "weekday").agg(
            *sum_columns("pickups", "distance_count"), distance_sum
        )
        return weekday_totals.select(
            "pickup_month", "weekday", "pickups", mean_from_partials("distance")
        )


class LateMessages(LiveTable):
    """Track message counts before and after the report cutoff, and the maximum delay, per pickup date.

    Each late message is also written once to the `late` side table, with its `delay` in seconds, so
    that the daily report can be restated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "pickup_date date, on_time_messages bigint, late_messages bigint, longest_delay bigint"
        super().__init__(spark, folder, schema)
        self.seen = MessageLog(spark, f"{folder}/seen", "message_id bigint")

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        cutoff = slot_index(DAY) * DAY + REPORT_CUTOFF_SECONDS
        new_messages = self.seen.add(batch_df.dropna(subset="pickup_ts"), batch)
        messages = new_messages.withColumn(
            "delay", seconds_since(EPOCH, "sent_ts") - cutoff
        )
        is_late = F.col("delay") > 0
        self.set_aside("late", messages.where(is_late), batch)
        daily_stats = messages.groupBy(calendar_date().alias("pickup_date")).agg(
            F.count_if(~is_late).alias("on_time_messages"),
            F.count_if(is_late).alias("late_messages"),
            F.max(F.when(is_late, F.col("delay"))).alias("longest_delay"),
        )
        merged_stats = (
            self.table.read()
            .unionByName(daily_stats)
            .groupBy("pickup_date")
            .agg(
                *sum_columns("on_time_messages", "late_messages"),
                F.max("longest_delay").alias("longest_delay"),
            )
        )
        self.table.commit(merged_stats, self.table.partitions, batch=batch)


def landed_feed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the deduplicated messages."""
    return LandedFeed(spark, make_temp_path(spark, "landed-feed")).catch_up(
        read_table_stream(spark, data_dir, "trip_feed")
    )


def corrected_weekday_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the corrected weekday counts."""
    job = CorrectedWeekdayCounts(spark, make_temp_path(spark, "live-weekdays"))
    return job.catch_up(read_table_stream(spark, data_dir, "trip_feed"))


def late_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the daily late-message statistics."""
    return LateMessages(spark, make_temp_path(spark, "late-messages")).catch_up(
        read_table_stream(spark, data_dir, "trip_feed")
    )
