"""Test that bursts merge correctly and task size stays bounded as the micro-batch grows.

All trips and partial bursts are synthetic.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cabtally.streaming import bursts
from cabtally.streaming.bursts import PickupBursts, merge_partial_bursts
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("batch", [0, 1])
def test_partition_size_stays_bounded_for_large_micro_batch(
    spark, tmp_path, monkeypatch, settings, batch
):
    monkeypatch.setattr(bursts, "PIECES_PER_TASK", 1_000, raising=False)
    settings({"spark.sql.shuffle.partitions": "2"})
    isolated_trips = spark.range(20_000).selectExpr(
        "TIMESTAMP_NTZ '2016-05-01' + make_dt_interval(0, int(id DIV 5000)) AS pickup_ts",
        "40 + id % 5000 / 1000 AS pickup_latitude",
        "-73.99D AS pickup_longitude",
    )
    job = PickupBursts(spark, str(tmp_path))
    if batch:
        job.process(isolated_trips, batch=0)
    original_append = job.table.append
    partition_sizes = []

    def append_spy(changes, **properties):
        partition_sizes.extend(
            row_count
            for _, row_count in changes.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        original_append(changes, **properties)

    monkeypatch.setattr(job.table, "append", append_spy)
    job.process(isolated_trips, batch)
    assert max(partition_sizes) < 1_500
    assert job.table.read().groupBy("pickups").count().collect() == [
        (batch + 1, 20_000)
    ]


@pytest.mark.parametrize("gap", [1, 7])
def test_merges_adjacent_tied_and_nested_intervals(spark, gap):
    rng = random.Random(gap)
    partial_bursts = []
    expected = []
    for _ in range(2_000):
        start = rng.randrange(-200, 200)
        partial_bursts.append(
            (
                str(rng.randrange(80)),
                start,
                start + rng.choice([0, 0, 3, 40]),
                rng.randint(1, 5),
            )
        )
    for location, start, end, pickups in sorted(partial_bursts):
        if expected and expected[-1][0] == location and start <= expected[-1][2] + gap:
            _, start, prev_end, prev_pickups = expected.pop()
            end = max(end, prev_end)
            pickups = pickups + prev_pickups
        expected.append((location, start, end, pickups))
    df = spark.createDataFrame(
        partial_bursts, "location string, first bigint, last bigint, pickups bigint"
    )
    assert_same_rows(merge_partial_bursts(df, gap), expected)
