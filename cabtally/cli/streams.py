"""Commands for running the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtally.cli.commands import (
    TRIP_TABLE_ARG,
    Commands,
    NewFolder,
    argument,
    period_option,
)
from cabtally.cli.inputs import read_trip_input
from cabtally.paths import validate_disjoint_paths
from cabtally.periods import Period
from cabtally.sinks.folders import create_table
from cabtally.sources.tables import read_parquet_stream
from cabtally.sources.text_files import read_lines_stream
from cabtally.streaming.bursts import PickupBursts
from cabtally.streaming.feed import CorrectedWeekdayCounts, LandedFeed, LateMessages
from cabtally.streaming.live_table import StreamJob
from cabtally.streaming.pickups import SlidingAreaPickups, SurgeAlerts, TopLocations
from cabtally.streaming.trip_files import MonthlyMeans

commands = Commands()

TRIP_JOBS = {
    "top-locations": TopLocations,
    "sliding-areas": SlidingAreaPickups,
    "bursts": PickupBursts,
}
FEED_JOBS = {
    "land": LandedFeed,
    "weekday-counts": CorrectedWeekdayCounts,
    "late-messages": LateMessages,
}

STREAM_ARGS = (
    argument("watched", "the folder in which input files arrive"),
    argument("folder", "the job's own folder, for its checkpoint and its tables"),
    argument(
        "--every",
        "keep running at an interval such as '15 minutes', instead of stopping when caught up",
    ),
    argument(
        "--export",
        "a new folder for the result once the job has caught up",
        type=NewFolder,
    ),
)


@commands.add(*STREAM_ARGS)
def stream_means(
    spark: SparkSession, watched: str, folder: str, **running: str | None
) -> None:
    """Incrementally update monthly means as raw trip files arrive."""
    validate_disjoint_paths(spark, watched, folder)
    _run_stream_job(
        MonthlyMeans(spark, folder), read_lines_stream(spark, watched), **running
    )


@commands.add(
    argument("name", "the view to keep", choices=list(TRIP_JOBS)), *STREAM_ARGS
)
def stream_trips(
    spark: SparkSession, name: str, watched: str, folder: str, **running: str | None
) -> None:
    """Incrementally update a demand view as Parquet trip files arrive."""
    validate_disjoint_paths(spark, watched, folder)
    _run_stream_job(
        TRIP_JOBS[name](spark, folder),
        read_parquet_stream(spark, watched, "trips"),
        **running,
    )


@commands.add(
    TRIP_TABLE_ARG,
    *STREAM_ARGS,
    period_option("2016-01-04..2016-07-03", "--history", "whole weeks of usual demand"),
)
def stream_surges(
    spark: SparkSession,
    trips: str,
    watched: str,
    folder: str,
    history: Period,
    **running: str | None,
) -> None:
    """Emit an alert for each area and hour where demand far exceeds the historical baseline."""
    validate_disjoint_paths(spark, watched, folder)
    alert_job = SurgeAlerts(spark, folder, history).learn(read_trip_input(spark, trips))
    _run_stream_job(alert_job, read_parquet_stream(spark, watched, "trips"), **running)


@commands.add(argument("name", "the job to run", choices=list(FEED_JOBS)), *STREAM_ARGS)
def stream_feed(
    spark: SparkSession, name: str, watched: str, folder: str, **running: str | None
) -> None:
    """Process the meter feed as Parquet message files arrive."""
    validate_disjoint_paths(spark, watched, folder)
    _run_stream_job(
        FEED_JOBS[name](spark, folder),
        read_parquet_stream(spark, watched, "trip_feed"),
        **running,
    )


def _run_stream_job(
    job: StreamJob, stream_df: DataFrame, every: str | None, export: str | None
) -> None:
    job.start(stream_df, every).awaitTermination()
    if export is not None:
        create_table(job.read(), export)
