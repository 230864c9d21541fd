"""Streaming results match the batch results regardless of arrival order or job interruptions.

All trips, lines and messages here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabtally.operators import lookups
from cabtally.periods import Period
from cabtally.sources.tables import read_trips, read_parquet_stream
from cabtally.sources.text_files import read_lines_stream
from cabtally.sql_parts import TYPED_FIELDS
from cabtally.streaming import bursts_sql, feed_sql, pickups_sql, trip_files_sql
from cabtally.streaming.bursts import PickupBursts
from cabtally.streaming.feed import CorrectedWeekdayCounts, LandedFeed, LateMessages
from cabtally.streaming.pickups import (
    SURGE_BASELINE_PERIOD,
    SlidingAreaPickups,
    SurgeAlerts,
    TopLocations,
)
from cabtally.streaming.trip_files import MonthlyMeans
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.made_up import (
    HEADER,
    TEN_TRIPS,
    make_arrow_table,
    make_df,
    add_trip_ids,
    trip,
    make_trips_df,
    write_file,
)
from tests.stops import stopped_at_commit


class StreamingInputDirectory:
    """A directory of Parquet files used as the streaming source for one table."""

    def __init__(self, spark, folder: Path, table: str) -> None:
        self.folder, self.table = folder, table
        folder.mkdir()
        self.stream = read_parquet_stream(spark, str(folder), table)

    def add(self, rows: pa.Table | list[tuple]):
        arrow_table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(self.table, rows)
        )
        pq.write_table(
            arrow_table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self.stream


@pytest.fixture
def bumpy_run(spark, edge_dir, tmp_path):
    """Stream a shuffled edge-case table to a job in four batches, injecting failures before and after a commit."""

    def run(job_factory, table_name: str):
        rows = pq.read_table(f"{edge_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
        batches = [rows.take(shuffled_indices[offset::4]) for offset in range(4)]
        source = StreamingInputDirectory(spark, tmp_path / "inbox", table_name)
        job_dir = f"{tmp_path}/job"
        job_factory(spark, job_dir).catch_up(source.add(batches[0]))
        for batch, after_commit in zip(batches[1:3], (False, True)):
            with stopped_at_commit(after_commit, "/table"):
                job_factory(spark, job_dir).catch_up(source.add(batch))
        job = job_factory(spark, job_dir)
        job.catch_up(source.add(batches[3]))
        job.catch_up(source.stream)
        return job

    return run


def test_monthly_means(edge_dir, bumpy_run):
    job = bumpy_run(MonthlyMeans, "trip_lines")
    assert_matches_sql(job.read(), edge_dir, trip_files_sql.MONTHLY_MEANS)
    undated_sql = f"SELECT file_id, line_no FROM {TYPED_FIELDS} WHERE line_no > 0 AND NOT is_blank AND pickup_ts IS NULL"
    assert_same_rows(
        job.read_side_table("rejected").select("file_id", "line_no"),
        fetch_sql_rows(edge_dir, undated_sql),
    )


def test_top_locations(edge_dir, bumpy_run):
    assert_matches_sql(
        bumpy_run(TopLocations, "trips").read(), edge_dir, pickups_sql.TOP_LOCATIONS
    )


def test_sliding_windows(edge_dir, bumpy_run):
    assert_matches_sql(
        bumpy_run(SlidingAreaPickups, "trips").read(),
        edge_dir,
        pickups_sql.SLIDING_AREA_PICKUPS,
    )


def test_bursts_across_partitions(edge_dir, bumpy_run):
    job = bumpy_run(
        lambda spark, job_dir: PickupBursts(spark, job_dir, span_days=1), "trips"
    )
    assert any(len(set(name.split("_"))) == 2 for name in job.table.partitions)
    assert_matches_sql(job.read(), edge_dir, bursts_sql.PICKUP_BURSTS)


def test_emits_one_alert_per_surge(spark, edge_dir, bumpy_run):
    history_df = read_trips(spark, edge_dir)
    job = bumpy_run(
        lambda spark, job_dir: SurgeAlerts(spark, job_dir, SURGE_BASELINE_PERIOD).learn(
            history_df
        ),
        "trips",
    )
    assert_matches_sql(job.read(), edge_dir, pickups_sql.SURGE_ALERTS)
    alerts_df = job.read_side_table("alerts")
    assert alerts_df.select("batch").distinct().count() > 1
    assert_same_rows(
        alerts_df.select("area", "hour_start"),
        job.read().where("surge").select("area", "hour_start"),
    )


def test_corrected_counts(edge_dir, bumpy_run):
    job = bumpy_run(CorrectedWeekdayCounts, "trip_feed")
    assert_matches_sql(job.read(), edge_dir, feed_sql.CORRECTED_WEEKDAY_COUNTS)


def test_late_messages_are_quarantined_once(edge_dir, bumpy_run):
    job = bumpy_run(LateMessages, "trip_feed")
    assert_matches_sql(job.read(), edge_dir, feed_sql.LATE_MESSAGES)
    late_sql = "SELECT DISTINCT message_id FROM trip_feed WHERE sent_ts > pickup_ts::DATE + INTERVAL 26 HOUR"
    assert_same_rows(
        job.read_side_table("late").select("message_id"),
        fetch_sql_rows(edge_dir, late_sql),
    )


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_deduplicates_messages_regardless_of_arrival_delay(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    old, other, new = (
        (n, 1, datetime(year, 1, 1), *trip("2016-01-01"))
        for n, year in enumerate([2016, 2016, 2030])
    )
    source = StreamingInputDirectory(spark, tmp_path / "inbox", "trip_feed")
    for rows in ([old, old], [new], [], [old, other], [new]):
        landed_df = LandedFeed(spark, f"{tmp_path}/job").catch_up(source.add(rows))
    assert_same_rows(landed_df, [old, other, new])


def test_micro_batch_replay_is_idempotent(spark, edge_dir, tmp_path):
    class FailAfterWriteFeed(LandedFeed):
        def process(self, df, batch):
            super().process(df, batch)
            raise InterruptedError("stopped by the test")

    feed = pq.read_table(f"{edge_dir}/trip_feed.parquet")
    source = StreamingInputDirectory(spark, tmp_path / "inbox", "trip_feed")
    LandedFeed(spark, f"{tmp_path}/job").catch_up(source.add(feed[:200]))
    with pytest.raises(Exception, match="stopped by the test"):
        FailAfterWriteFeed(spark, f"{tmp_path}/job").catch_up(source.add(feed[200:400]))
    landed_df = LandedFeed(spark, f"{tmp_path}/job").catch_up(source.add(feed[400:]))
    assert_matches_sql(landed_df, edge_dir, feed_sql.LANDED_FEED)


def test_rejects_checkpoint_older_than_table(spark, tmp_path):
    job = SlidingAreaPickups(spark, str(tmp_path))
    job.process(make_trips_df(spark, [trip("2016-01-01")]), batch=5)
    with pytest.raises(ValueError, match="older than the table"):
        job.process(make_trips_df(spark, [trip("2016-01-02")]), batch=0)


@pytest.mark.parametrize("new_job", [LandedFeed, LateMessages])
def test_rejects_existing_output_without_checkpoint(spark, tmp_path, new_job):
    job = new_job(spark, f"{tmp_path}/job")
    job.process(
        make_df(
            spark, "trip_feed", [(1, 1, datetime(2016, 1, 1), *trip("2016-01-01"))]
        ),
        batch=0,
    )
    with pytest.raises(ValueError, match="no checkpoint"):
        job.start(
            StreamingInputDirectory(spark, tmp_path / "inbox", "trip_feed").stream
        )


def test_running_job_ingests_new_raw_files(spark, tmp_path):
    write_file(tmp_path / "inbox" / "a.csv", [HEADER, *TEN_TRIPS[:2]])
    write_file(tmp_path / "inbox" / "b.csv", [TEN_TRIPS[9], TEN_TRIPS[2]])
    job = MonthlyMeans(spark, f"{tmp_path}/job")
    query = job.start(
        read_lines_stream(spark, f"{tmp_path}/inbox"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert job.read().collect() == [(date(2016, 1, 1), 3, 2.0, 700.0)]
        Path(write_file(tmp_path / "c.csv", [HEADER, *TEN_TRIPS[3:6], "junk"])).rename(
            tmp_path / "inbox" / "c.csv"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), [(date(2016, 1, 1), 6, 11 / 6, 600.0)])
    assert job.read_side_table("rejected").select("block_line", "line").collect() == [
        (4, "junk")
    ]


def test_location_reenters_top_n_with_cumulative_count(spark, tmp_path):
    source = StreamingInputDirectory(spark, tmp_path / "inbox", "trips")
    job = TopLocations(spark, f"{tmp_path}/job", limit=1)
    top_per_batch = [
        job.catch_up(
            source.add(
                add_trip_ids([trip("2016-01-01", point=(latitude, 1.0))] * count)
            )
        ).first()[2:]
        for latitude, count in [(1.0, 2), (2.0, 3), (1.0, 2)]
    ]
    assert top_per_batch == [
        ("(1.0000,1.0000)", 2),
        ("(2.0000,1.0000)", 3),
        ("(1.0000,1.0000)", 4),
    ]
    assert "RocksDB" in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()


def test_late_trip_merges_two_bursts(spark, tmp_path):
    source = StreamingInputDirectory(spark, tmp_path / "inbox", "trips")
    job = PickupBursts(spark, f"{tmp_path}/job", span_days=1)
    times = [
        "2016-01-31 23:45",
        "2016-01-31 23:55",
        "2016-02-01 00:15",
        "2016-02-01 00:15",
        "2016-02-01 00:25:01",
    ]
    assert job.catch_up(source.add(add_trip_ids(map(trip, times)))).count() == 2
    merged_df = job.catch_up(source.add(add_trip_ids([trip("2016-02-01 00:05")]))).drop(
        "location"
    )
    assert merged_df.collect() == [
        (datetime(2016, 1, 31, 23, 45), datetime(2016, 2, 1, 0, 15), 5)
    ]


def test_correction_fully_retracts_previous_trip_values(spark, tmp_path):
    def make_message(
        message_id: int, trip_id: int, pickup: str | None, distance: float
    ) -> tuple:
        return (
            message_id,
            trip_id,
            datetime(2016, 2, 1),
            *trip(pickup, distance=distance),
        )

    source = StreamingInputDirectory(spark, tmp_path / "inbox", "trip_feed")
    job = CorrectedWeekdayCounts(spark, f"{tmp_path}/job")
    first_batch = [
        make_message(1, 1, "2016-01-04", 0.5),
        make_message(2, 2, "2016-01-04", 1e30),
        make_message(3, 3, "2016-01-05", 1),
    ]
    job.catch_up(source.add(first_batch))
    counts_df = job.catch_up(
        source.add([make_message(4, 2, "2016-01-04", 1.5), make_message(5, 3, None, 1)])
    )
    assert counts_df.collect() == [(date(2016, 1, 1), "MONDAY", 2, 1.0)]


def test_surge_requires_over_three_times_baseline_and_at_least_five_pickups(
    spark, tmp_path
):
    job = SurgeAlerts(spark, str(tmp_path), SURGE_BASELINE_PERIOD).learn(
        make_trips_df(spark, [trip("2016-01-04 08:00")] * 52)
    )
    pickups_by_hour = {
        "2016-07-04 08:00": 6,
        "2016-07-04 09:00": 4,
        "2016-07-11 08:00": 7,
        "2016-07-11 09:00": 5,
    }
    job.process(
        make_trips_df(
            spark,
            [
                trip(hour)
                for hour, pickups in pickups_by_hour.items()
                for _ in range(pickups)
            ],
        ),
        batch=0,
    )
    result_df = job.read().orderBy("hour_start").select("pickups", "expected", "surge")
    assert result_df.collect() == [
        (6, 2, False),
        (4, 0, False),
        (7, 2, True),
        (5, 0, True),
    ]


def test_surge_baseline_must_span_whole_weeks(spark, tmp_path):
    with pytest.raises(ValueError, match="whole weeks"):
        SurgeAlerts(spark, str(tmp_path), Period.month(2016, 1)).learn(
            make_trips_df(spark, [])
        )
