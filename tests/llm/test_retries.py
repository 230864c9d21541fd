"""Tests that results stay correct when a retried task receives its rows in a different order.

If order-dependent output is shuffled, some reducers read from the first attempt and others from the
retry, losing rows that appear only in the unread blocks. Such output is therefore materialized first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from cabtally.llm import parcels, window_index
from cabtally.llm.simhash import near_duplicate_groups
from cabtally.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up import documents


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write in the test. Each plan lists its final operator first."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.mark.parametrize(
    ("operator", "step"),
    [(near_duplicate_groups, "MapInArrow"), (remove_repeated_passages, "chain_bucket")],
)
def test_order_dependent_edges_are_materialized_before_shuffle(
    spark, written_plans, operator, step
):
    text = " ".join(f"w{i}" for i in range(20))
    operator(documents(spark, [(1, text), (2, text)]))
    downstream_plans = [
        plan.partition(step)[0] for plan in written_plans if step in plan
    ]
    assert len(downstream_plans) == 1 and "Exchange" not in downstream_plans[0]


def test_repack_is_independent_of_batch_order():
    dtype = np.dtype([("value", "<u8"), ("bucket", "<u4")])
    records = np.array([(value, value % 4) for value in range(60)], dtype)
    batches = [
        parcels.RecordShuffler((dtype,), span=4).pack(part)
        for part in np.split(records, 3)
    ]
    fine_shuffler = parcels.RecordShuffler((dtype,), span=2)
    forward, backward = (
        fine_shuffler.repack(pa.Table.from_batches(ordering))
        for ordering in (batches, batches[::-1])
    )
    assert forward == backward
    assert sorted(
        np.concatenate(list(fine_shuffler.unpack(forward.to_batches())))["value"]
    ) == list(range(60))


def test_spark_recognizes_shuffle_checksum_config(spark):
    assert all(map(spark.conf.isModifiable, window_index.SHUFFLE_CHECKSUM_CONFIG))
