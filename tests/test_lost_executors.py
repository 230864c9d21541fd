"""Test that multi-stage jobs return the same result after losing executor shuffle files and cached blocks."""

from __future__ import annotations

import pytest

from cabtally.plans import (
    distributions,
    distributions_sql,
    maps,
    maps_sql,
    saved_counts,
    saved_counts_sql,
)
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (saved_counts.sort_locations_query, saved_counts_sql.SORT_LOCATIONS),
        (
            distributions.monthly_percentiles_query,
            distributions_sql.MONTHLY_PERCENTILES,
        ),
        (maps.peak_basins_query, maps_sql.PEAK_BASINS),
    ],
    ids=["positions", "ranks", "links"],
)
def test_results_are_unchanged_after_executor_loss(
    spark, edge_dir, many_tasks, query, sql
):
    result = query(spark, edge_dir)
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(result, edge_dir, sql)
