"""Test that the rows written per micro-batch scale with the batch size, regardless of history size."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabtally.plans.corrections import TripStore, latest_messages
from cabtally.sources.tables import read_table, read_trips
from cabtally.streaming.bursts import PickupBursts
from cabtally.streaming.feed import CorrectedWeekdayCounts
from cabtally.streaming.pickups import (
    SURGE_BASELINE_PERIOD,
    SlidingAreaPickups,
    SurgeAlerts,
)

SMALL_BATCH_SIZE = 10


def count_rows_on_disk(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


@pytest.mark.parametrize("job_type", [SlidingAreaPickups, SurgeAlerts, PickupBursts])
def test_small_batch_writes_are_bounded_after_large_history(
    spark, medium_dir, tmp_path, job_type
):
    trips = read_trips(spark, medium_dir)
    if job_type is SurgeAlerts:
        job = SurgeAlerts(spark, str(tmp_path), SURGE_BASELINE_PERIOD).learn(trips)
    else:
        job = job_type(spark, str(tmp_path))
    job.process(trips, batch=0)
    initial_row_count = count_rows_on_disk(tmp_path)
    job.process(
        trips.where("pickup_ts > '2016-08-01'")
        .orderBy(F.hash("trip_id"))
        .limit(SMALL_BATCH_SIZE),
        batch=1,
    )
    assert (
        initial_row_count > 10_000
        and 0 < count_rows_on_disk(tmp_path) - initial_row_count <= 4 * SMALL_BATCH_SIZE
    )


@pytest.mark.parametrize("trip_id", ["trip_id", "xxhash64(trip_id)"])
def test_correction_writes_are_bounded_after_small_first_batch_and_large_history(
    spark, medium_dir, tmp_path, trip_id
):
    trips, feed = (
        read_table(spark, medium_dir, name) for name in ("trips", "trip_feed")
    )
    trips, feed = (df.withColumn("trip_id", F.expr(trip_id)) for df in (trips, feed))
    sampled_messages = (
        latest_messages(feed).orderBy(F.hash("message_id")).limit(SMALL_BATCH_SIZE)
    )
    corrections = sampled_messages.withColumns(
        {"sent_ts": F.expr("TIMESTAMP_NTZ '2050-01-01'"), "trip_distance": F.lit(7.0)}
    )

    store = TripStore.copy_of(trips, f"{tmp_path}/store")
    counts_job = CorrectedWeekdayCounts(spark, f"{tmp_path}/counts")
    row_counts = []
    for batch_id, messages in enumerate([sampled_messages, feed, corrections]):
        store.merge(messages)
        counts_job.process(messages, batch_id)
        row_counts.append(
            [count_rows_on_disk(tmp_path / name) for name in ("store", "counts")]
        )
    (store_before, counts_before), (store_after, counts_after) = row_counts[1:]
    assert (
        store_after - store_before == SMALL_BATCH_SIZE
        and SMALL_BATCH_SIZE < counts_after - counts_before <= 3 * SMALL_BATCH_SIZE
    )
