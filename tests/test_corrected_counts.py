"""Test that corrected counts shuffle each micro-batch once and handle duplicate and incomplete messages.

All messages are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabtally.sinks import stored_table
from cabtally.streaming.feed import CorrectedWeekdayCounts
from tests.comparing import assert_same_rows
from tests.made_up import make_df, trip
from tests.shuffles import iter_shuffle_row_counts
from tests.stops import stopped_at_commit

JANUARY = date(2016, 1, 1)
MONDAY = "2016-01-04"
TUESDAY = "2016-01-05"
NUM_TRIPS = 2_000


def make_message(
    message_id: int,
    trip_id: int | None,
    pickup: str | None = MONDAY,
    distance=2.0,
    sent=datetime(2016, 2, 1),
):
    return message_id, trip_id, sent, *trip(pickup, distance=distance)


def read_trip_ids_by_file(job: CorrectedWeekdayCounts, version: int) -> list[list[int]]:
    files = sorted(
        Path(job.trips().table.path, f"rows/version={version}").rglob("*.parquet")
    )
    return [pq.ParquetFile(file).read()["trip_id"].to_pylist() for file in files]


@pytest.fixture
def job(spark, tmp_path) -> CorrectedWeekdayCounts:
    return CorrectedWeekdayCounts(spark, str(tmp_path))


@pytest.fixture
def shuffles(spark, monkeypatch) -> list[int]:
    """Record the row count of each shuffle upstream of the test's checkpoints and table layer writes."""
    row_counts = []

    def with_shuffle_metrics(action):
        def wrapper(df, *args):
            df.collect()
            row_counts.extend(
                iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan())
            )
            return action(df, *args)

        return wrapper

    for target, attr_name in [
        (type(spark.range(0)), "checkpoint"),
        (stored_table, "replace_table"),
    ]:
        monkeypatch.setattr(
            target, attr_name, with_shuffle_metrics(getattr(target, attr_name))
        )
    return row_counts


def test_messages_are_shuffled_once_without_hot_key_duplicates(spark, job, shuffles):
    def count_large_shuffles(batch_id: int, trip_ids: list[int]) -> int:
        shuffles.clear()
        job.process(
            make_df(
                spark,
                "trip_feed",
                [make_message(trip_id, trip_id) for trip_id in trip_ids],
            ),
            batch_id,
        )
        assert max(shuffles) < 1.1 * NUM_TRIPS
        return sum(row_count > NUM_TRIPS / 10 for row_count in shuffles)

    assert count_large_shuffles(0, [*range(NUM_TRIPS), *[7] * NUM_TRIPS]) == 1
    # Once there are stored trips to look up, the lookup adds a shuffle of just the IDs.
    assert (
        count_large_shuffles(1, [*range(NUM_TRIPS, 2 * NUM_TRIPS), *[7] * NUM_TRIPS])
        == 2
    )
    assert job.read().collect() == [(JANUARY, "MONDAY", 2 * NUM_TRIPS, 2.0)]


def test_trips_are_sorted_within_files_and_globally_after_compaction(
    spark, job, many_tasks
):
    for batch_id in range(stored_table.MIN_LAYERS_TO_COMPACT + 1):
        messages = [
            make_message(batch_id * NUM_TRIPS + trip_id, trip_id)
            for trip_id in reversed(range(NUM_TRIPS))
        ]
        job.process(make_df(spark, "trip_feed", messages), batch_id)
    initial_ids = read_trip_ids_by_file(job, 1)
    compacted_ids = read_trip_ids_by_file(job, job.trips().table.version)
    assert len(initial_ids) > 1 and all(
        trip_ids == sorted(trip_ids) for trip_ids in initial_ids
    )
    assert sum(compacted_ids, []) == list(range(NUM_TRIPS))


def test_handles_nulls_duplicates_stale_messages_and_empty_batches(spark, job):
    initial = [
        *[make_message(5, 1)] * 2,
        make_message(6, 2, distance=None, sent=None),
        make_message(7, 3, None),
    ]
    updates = [
        make_message(1, 1, TUESDAY),
        make_message(2, 2, TUESDAY, None),
        make_message(8, 3, TUESDAY, sent=None),
    ]
    # Messages with a null trip ID count as one trip per micro-batch.
    null_id_messages = [
        make_message(10, None, distance=100.0),
        make_message(11, None, distance=3.0),
        make_message(12, None, distance=4.0),
    ]
    for batch_id, messages in enumerate(
        [
            [],
            initial + null_id_messages[:2],
            [],
            updates + null_id_messages[2:],
            initial,
        ]
    ):
        job.process(make_df(spark, "trip_feed", messages), batch_id)
    assert_same_rows(
        job.read(), [(JANUARY, "MONDAY", 3, 3.0), (JANUARY, "TUESDAY", 1, None)]
    )
    latest_messages = [initial[0], updates[1], initial[3]]
    stored_trips = job.trips().read().dropna(subset="trip_id")
    assert_same_rows(
        stored_trips,
        [
            (trip_id, *fields, message_id, "inserted")
            for message_id, trip_id, _, *fields in latest_messages
        ],
    )


@pytest.mark.parametrize("after", [False, True])
def test_failure_at_trips_commit_does_not_lose_corrections(spark, job, after):
    batches = [
        make_df(spark, "trip_feed", [make_message(n, 1, day, n)])
        for n, day in enumerate([MONDAY, TUESDAY, MONDAY])
    ]
    job.process(batches[0], 0)
    with stopped_at_commit(after, "/trips"):
        job.process(batches[1], 1)
    for batch_id in (1, 2):
        job.process(batches[batch_id], batch_id)
    assert job.read().collect() == [(JANUARY, "MONDAY", 1, 2.0)]
