"""Tests for file ingestion and incremental table updates under reruns, failures and out-of-order arrival.

All trip lines here, valid or malformed, are synthetic test data.
"""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from cabtally.periods import Period
from cabtally.plans import corrections_sql, incremental_sql, intake, intake_sql
from cabtally.plans.corrections import TripStore
from cabtally.plans.incremental import DeliveredTrips, LocationCounts
from cabtally.plans.quality import without_copies
from cabtally.sources import deliveries
from cabtally.sources.deliveries import FolderDeliverySource, TableDeliverySource
from cabtally.sources.tables import read_table, read_trips
from cabtally.sources.text_files import read_lines
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import HEADER, TEN_TRIPS, write_file
from tests.stops import stopped_at_commit


@pytest.fixture
def delivered(spark, edge_dir):
    """Return a factory for edge-case delivery sources, optionally filtered by file ID."""
    files_df = read_table(spark, edge_dir, "trip_files")
    lines_df = read_table(spark, edge_dir, "trip_lines")
    return lambda *ids: TableDeliverySource(
        files_df.where(F.col("file_id").isin(*ids)) if ids else files_df, lines_df
    )


def deliver(folder, name: str, lines: list[str], mtime: int) -> None:
    os.utime(write_file(folder / name, lines), (mtime, mtime))


def test_load_is_idempotent_for_monthly_partitions_and_rejected_lines(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", [HEADER, *TEN_TRIPS, "", "junk", ",2016-02-03 10:00:00"]
    )
    for _ in range(2):
        trips_df = intake.load_trip_table(
            read_lines(spark, path), f"{tmp_path}/trips", f"{tmp_path}/bad"
        )
    assert trips_df.count() == spark.read.parquet(f"{tmp_path}/trips").count() == 11
    assert len(list(tmp_path.glob("trips/pickup_month=*"))) == 4
    february_df = Period.month(2016, 2).select(trips_df)
    assert_same_rows(
        february_df.select("line_no", "trip_distance"), [(7, 5.0), (8, 8.0), (13, None)]
    )
    assert spark.read.parquet(f"{tmp_path}/bad").collect() == [
        (f"file:{path}", 12, "junk")
    ]


def test_load_reads_each_line_once(spark, edge_dir, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = read_table(spark, edge_dir, "trip_lines")
    intake.load_trip_table(
        lines_df.mapInArrow(count_rows, lines_df.schema),
        f"{tmp_path}/trips",
        f"{tmp_path}/bad",
    ).collect()
    assert (
        rows_read.value == lines_df.count()
        and spark.read.parquet(f"{tmp_path}/bad").count() > 0
    )


def test_line_with_multiple_errors_is_quarantined_once(spark, tmp_path):
    lines_df = read_lines(
        spark, write_file(tmp_path / "a.csv", [HEADER, TEN_TRIPS[0], HEADER, " "])
    )
    problems_df = (
        intake.validate_trips(lines_df, f"{tmp_path}/bad")
        .groupBy("line_no", "problem")
        .count()
    )
    assert_same_rows(problems_df, [(2, "malformed", 5), (3, "missing", 5)])
    assert spark.read.parquet(f"{tmp_path}/bad").select(
        "line_no", "line"
    ).collect() == [(2, HEADER), (3, " ")]


def test_deduplication_is_idempotent(spark, edge_dir):
    deduplicated_df = without_copies(read_trips(spark, edge_dir))
    assert_same_rows(
        without_copies(deduplicated_df), deduplicated_df.withColumn("copies", F.lit(1))
    )


@pytest.mark.parametrize("after", [False, True])
def test_files_are_counted_exactly_once_after_failure(
    spark, edge_dir, delivered, tmp_path, after
):
    assert LocationCounts(spark, str(tmp_path)).add_new_files(delivered(4, 7)) == 2
    with stopped_at_commit(after):
        LocationCounts(spark, str(tmp_path)).add_new_files(delivered(1, 2, 4))
    counts = LocationCounts(spark, str(tmp_path))
    assert counts.add_new_files(delivered()) == (5 if after else 7)
    version = counts.table.version
    assert counts.add_new_files(delivered()) == 0 and counts.table.version == version
    assert_matches_sql(counts.read(), edge_dir, incremental_sql.LOCATION_COUNTS)


def test_apply_handles_out_of_order_deliveries_and_recovers_from_failure(
    spark, edge_dir, delivered, tmp_path
):
    trips = DeliveredTrips(spark, str(tmp_path))
    trips.apply(delivered(4))
    unaffected_files = set(trips.read().inputFiles())
    trips.apply(delivered(2, 6))
    with stopped_at_commit():
        trips.apply(delivered(3, 7))
    trips = DeliveredTrips(spark, str(tmp_path))
    assert [
        trips.apply(delivered(*ids)) for ids in [(3, 7), (1, 2, 6, 9), (3, 5, 8)]
    ] == [2, 0, 2]
    assert unaffected_files <= set(trips.read().inputFiles())
    assert_matches_sql(trips.summary(), edge_dir, incremental_sql.DELIVERED_TRIPS)
    assert {row.file_id for row in trips.read().collect()} == {3, 4, 5}


def test_falls_back_to_join_when_file_count_exceeds_limit(
    edge_dir, delivered, monkeypatch
):
    monkeypatch.setattr(deliveries, "NAMED_FILES", 1)
    assert_matches_sql(
        intake.redelivery_changes(delivered()), edge_dir, intake_sql.REDELIVERY_CHANGES
    )


def test_folder_source_handles_empty_files_and_special_characters_in_names(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    special_name = "cabs [2] {é} 100%+ 2016-01.csv"
    deliver(input_dir, f"monday/{special_name}", [HEADER, *TEN_TRIPS[:3]], 100)
    deliver(
        input_dir, f"friday/{special_name}", [HEADER, *TEN_TRIPS[:2], TEN_TRIPS[6]], 200
    )
    deliver(input_dir, "monday/b.csv", TEN_TRIPS[:2], 100)
    deliver(input_dir, "friday/b.csv", [], 200)
    deliver(input_dir, "friday/.b.csv.partial", TEN_TRIPS, 300)
    source = FolderDeliverySource(spark, str(input_dir))

    audit_df = intake.audit_files(source.files, source.lines_of(source.files))
    assert_same_rows(
        audit_df.select("file_name", "loses_first_trip", "data_lines", "outside_month"),
        [
            (special_name, False, 3, 0),
            (special_name, False, 3, 1),
            ("b.csv", True, 1, None),
            ("b.csv", False, 0, None),
        ],
    )
    changes_df = intake.redelivery_changes(source).select(
        "line", "copies_before", "copies_after"
    )
    assert_same_rows(
        changes_df, [(TEN_TRIPS[2], 1, 0), (TEN_TRIPS[6], 0, 1), (TEN_TRIPS[1], 1, 0)]
    )
    counts = LocationCounts(spark, f"{tmp_path}/counts")
    assert (
        counts.add_new_files(source) == 4
        and sum(row.pickups for row in counts.read().collect()) == 7
    )
    trips = DeliveredTrips(spark, f"{tmp_path}/trips", id_type="string")
    assert trips.apply(source) == 2
    assert_same_rows(
        trips.summary().select("pickup_month", "trips"),
        [(date(2016, 1, 1), 2), (date(2016, 2, 1), 1)],
    )


def test_merge_handles_out_of_order_batches_and_recovers_from_failure(
    spark, edge_dir, tmp_path
):
    trips_df = read_trips(spark, edge_dir)
    feed_df = read_table(spark, edge_dir, "trip_feed")
    is_recent = F.year("sent_ts") >= 2016
    store = TripStore.copy_of(trips_df, str(tmp_path))
    store.merge(feed_df.where(is_recent))
    with stopped_at_commit():
        store.merge(feed_df.where(~is_recent))
    store = TripStore.copy_of(trips_df, str(tmp_path))
    store.merge(feed_df.where(~is_recent))
    assert_matches_sql(store.read(), edge_dir, corrections_sql.MERGED_TRIPS)
    while any("/version=1/" in file for file in store.read().inputFiles()):
        store.merge(
            feed_df.withColumn(
                "trip_id", F.col("trip_id") - store.table.version * 10**12
            ).union(feed_df)
        )
    assert_matches_sql(
        store.read().where("trip_id > -1e11"), edge_dir, corrections_sql.MERGED_TRIPS
    )
