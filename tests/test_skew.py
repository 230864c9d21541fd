"""Test skew handling: no task receives all rows of a hot key, and shuffles stay small despite many duplicate trips."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabtally.operators import lookups
from cabtally.periods import DEFAULT_YEAR
from cabtally.plans import corrections, demand, estimates, locations, maps, quality
from cabtally.plans.reports import location_report
from cabtally.sources.text_files import number_lines, read_lines
from cabtally.streaming.bursts import aggregate_partial_bursts, merge_partial_bursts
from tests.shuffles import collect_shuffle_row_counts

NUM_DUPLICATES = 200_000

JOBS = {
    "location report": lambda trips: location_report().of(trips, DEFAULT_YEAR),
    "copies": quality.without_copies,
    "gaps": lambda trips: locations.pickup_gaps(trips, DEFAULT_YEAR),
    "profiles": lambda trips: locations.location_profiles(trips, DEFAULT_YEAR),
    "top by hour": lambda trips: locations.top_locations_by_hour(trips, DEFAULT_YEAR),
    "under way": lambda trips: demand.trips_under_way(trips, DEFAULT_YEAR),
    "neighbourhoods": lambda trips: maps.neighbourhoods(trips, DEFAULT_YEAR),
    "bursts": lambda trips: merge_partial_bursts(
        aggregate_partial_bursts(trips, 600), 600
    ),
    "latest messages": corrections.latest_messages,
}


@pytest.fixture(scope="module")
def flood(spark):
    duplicates_df = spark.range(0, NUM_DUPLICATES, numPartitions=4).selectExpr(
        "id AS message_id",
        "1L AS trip_id",
        "TIMESTAMP_NTZ '2016-05-01 08:00:00' AS pickup_ts",
        "TIMESTAMP_NTZ '2016-05-01 08:10:00' AS dropoff_ts",
        "TIMESTAMP_NTZ '2016-05-01 08:11:00' AS sent_ts",
        "2D AS trip_distance",
        "-73.99D AS pickup_longitude",
        "40.75D AS pickup_latitude",
    )
    # Checkpoint so that the optimizer cannot constant-fold the columns.
    return duplicates_df.checkpoint()


@pytest.mark.parametrize("name", JOBS)
def test_duplicates_are_combined_before_any_shuffle(flood, name):
    assert 0 < max(collect_shuffle_row_counts(JOBS[name](flood))) < NUM_DUPLICATES / 20


def test_sketches_for_skewed_area_are_merged_in_groups(flood, monkeypatch, many_tasks):
    monkeypatch.setattr(estimates, "MERGE_GROUPS", 4)
    trips = (
        flood.withColumn("trip_distance", F.col("message_id") + 1.0)
        .repartition(16)
        .checkpoint()
    )
    result_df = estimates.area_percentiles(trips, DEFAULT_YEAR)
    group_sketch_count, task_sketch_count = collect_shuffle_row_counts(result_df)
    assert task_sketch_count == 2 * 16 and group_sketch_count <= 2 * 4
    actual = (
        result_df.where("measure = 'distance'")
        .select("trips", "p50", "p90", "p99")
        .first()
    )
    assert actual == pytest.approx(
        [q * NUM_DUPLICATES for q in (1, 0.5, 0.9, 0.99)], abs=NUM_DUPLICATES / 1_000
    )


def test_count_changes_shuffle_only_the_corrected_trips(flood, monkeypatch, many_tasks):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    trips = flood.withColumn("trip_id", F.col("message_id"))
    corrected_df = trips.where("trip_id % 100 = 0").withColumn(
        "pickup_latitude", F.lit(41.0)
    )
    result_df = corrections.count_changes(trips, corrected_df)
    assert max(collect_shuffle_row_counts(result_df)) < 1.1 * NUM_DUPLICATES / 100
    assert sorted(row.difference for row in result_df.collect()) == [
        -NUM_DUPLICATES / 100,
        NUM_DUPLICATES / 100,
    ]


def test_line_numbering_does_not_shuffle_lines(
    spark, tmp_path, monkeypatch, settings, many_tasks
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "lines.txt").write_text(
        "".join(f"{number}\n" for number in range(5_000))
    )
    numbered = number_lines(read_lines(spark, str(tmp_path)))
    assert (
        collect_shuffle_row_counts(numbered) == []
        and numbered.where("line_no = bigint(line)").count() == 5_000
    )


def test_salted_join_splits_hot_key_without_replicating_other_keys(spark, many_tasks):
    skewed_df = spark.range(30_000).withColumn("key", F.expr("if(id % 2 = 0, 0, id)"))
    joined_df = lookups.salted_join(
        skewed_df, spark.range(30_000).toDF("key"), ["key"]
    ).select(F.spark_partition_id())
    partition_sizes = Counter(partition_id for (partition_id,) in joined_df.collect())
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 15_000
    assert max(collect_shuffle_row_counts(joined_df)) < 30_008
