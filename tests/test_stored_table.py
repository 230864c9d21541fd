"""Check that stored table updates are atomic and rewrite only the data they need to."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabtally.sinks.merging import MergeSpec
from cabtally.sinks.stored_table import (
    StoredTable,
    read_stored_table,
    list_obsolete_folders,
)
from tests.comparing import assert_same_rows
from tests.stops import stopped_at_commit

SCHEMA = "kind string, pickups bigint"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, F.col("kind"), MergeSpec(["kind"])
    )
    table.append(
        spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], SCHEMA),
        spark.range(1),
        batch=0,
    )
    return table


def test_append_does_not_rewrite_existing_files(spark, table):
    original_files = set(table.read().inputFiles())
    table.append(spark.createDataFrame([("a", 4), ("b", -5), ("c", 1)], SCHEMA))
    assert_same_rows(read_stored_table(spark, table.path), [("a", 7), ("c", 1)])
    assert (
        original_files < set(table.read().inputFiles())
        and list_obsolete_folders(spark, table.path) == []
    )


def test_compaction_merges_small_layers_and_skips_large_layer(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "id bigint, pickups bigint", merge=MergeSpec(["id"])
    )
    for num_rows in [50_000, *[2] * 12]:
        table.append(spark.range(num_rows).withColumn("pickups", F.lit(1)))
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 5
    assert table.reopened().version == 13
    assert_same_rows(
        read_stored_table(spark, table.path).groupBy("pickups").count(),
        [(13, 2), (1, 49_998)],
    )
    obsolete_folders = list_obsolete_folders(spark, table.path)
    assert obsolete_folders == [
        f"{table.path}/rows/version={version}/part=all" for version in range(2, 10)
    ]


def test_interrupted_commit_leaves_table_unchanged(spark, table):
    with stopped_at_commit():
        table.append(
            spark.createDataFrame([("a", 4), ("c", 1)], SCHEMA), spark.range(2), batch=1
        )
    table = table.reopened()
    assert (table.properties, table.read_ledger("id bigint").count()) == (
        {"batch": 0},
        1,
    )
    table.append(spark.createDataFrame([("b", 1)], SCHEMA))
    assert_same_rows(table.read(), [("a", 3), ("b", 6)])


def test_partition_can_be_truncated(table):
    table.commit(table.read().limit(0), replacing=["a"])
    assert table.reopened().read().collect() == [("b", 5)]


def test_commit_rejects_overwrite_of_unlisted_partition(spark, table):
    with pytest.raises(ValueError, match="not being replaced"):
        table.commit(spark.createDataFrame([("b", 1)], SCHEMA), replacing=["a"])


def test_stale_writer_is_rejected_before_writing(spark, table):
    table.reopened().append(spark.createDataFrame([("a", 4)], SCHEMA))
    with pytest.raises(FileExistsError):
        table.append(spark.createDataFrame([("b", 1)], SCHEMA))
    assert_same_rows(table.reopened().read(), [("a", 7), ("b", 5)])
