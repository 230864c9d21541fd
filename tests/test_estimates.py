"""Test that estimates stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from cabtally.functions.times import WEEKDAYS
from cabtally.periods import DEFAULT_YEAR
from cabtally.plans import estimates
from cabtally.sources.tables import read_trips
from cabtally.sql_parts import MEASURES, TRIPS
from tests.comparing import assert_same_rows, fetch_sql_rows


def test_distinct_locations(spark, data_dir):
    sql = f"""
        SELECT period, count(*), count(DISTINCT location)
        FROM (SELECT location, left(pickup_date::VARCHAR, unnest([4, 7, 10])) AS period FROM {TRIPS})
        WHERE period IS NOT NULL AND location IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    expected = fetch_sql_rows(data_dir, sql)
    actual = sorted(estimates.distinct_locations_query(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(row.locations - exact_count) <= max(2, 0.05 * exact_count)
        for row, (_, _, exact_count) in zip(actual, expected)
    )


def assert_frequent_locations(actual: list, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {row.location for row in actual} >= {
        location for location, count in exact_counts.items() if count >= total / 1_000
    }
    for location, estimate, total_pickups in actual:
        assert total_pickups == total and exact_counts[location] >= total / 2_000
        assert abs(estimate - exact_counts[location]) <= total / 2_000


def test_frequent_locations(spark, data_dir):
    sql = f"SELECT location, count(*) FROM {TRIPS} WHERE in_year AND location IS NOT NULL GROUP BY ALL"
    assert_frequent_locations(
        estimates.frequent_locations_query(spark, data_dir).collect(),
        dict(fetch_sql_rows(data_dir, sql)),
    )


def test_frequent_locations_when_cardinality_exceeds_sketch_capacity(spark):
    # 200 locations exactly at the threshold, 200 just under half of it, and 280,000 that occur once.
    latitude_expr = "if(id % 5 = 0, id % 1000, if(id % 10 = 1 AND id > 4000, 1000 + id % 2000, 5000 + id))"
    trips = spark.range(0, 400_000, numPartitions=5).selectExpr(
        "TIMESTAMP_NTZ '2016-05-01' AS pickup_ts",
        f"double({latitude_expr}) AS pickup_latitude",
        "1D AS pickup_longitude",
    )
    counts_df = trips.groupBy(
        F.format_string("(%.4f,1.0000)", "pickup_latitude")
    ).count()
    assert_frequent_locations(
        estimates.frequent_locations(trips, DEFAULT_YEAR).collect(),
        dict(counts_df.collect()),
    )


def test_area_percentiles(spark, data_dir):
    sql = f"""
        SELECT area, measure, list(value ORDER BY value) FROM {MEASURES}
        WHERE in_year AND area IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    actual = sorted(estimates.area_percentiles_query(spark, data_dir).collect())
    for row, (area, measure, values) in zip(
        actual, fetch_sql_rows(data_dir, sql), strict=True
    ):
        assert row[:3] == (area, measure, len(values)) and row.p50 <= row.p90 <= row.p99
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 1 + len(values) / 1_000
            )


def test_weekday_estimates(spark, data_dir):
    exact_counts = dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT weekday, count(*) FROM {TRIPS} WHERE in_year GROUP BY ALL",
        )
    )
    rows = estimates.weekday_estimates_query(spark, data_dir).collect()
    assert sorted(row.weekday for row in rows) == sorted(WEEKDAYS)
    for weekday, sample_count, estimate, margin in rows:
        exact_count = exact_counts.get(weekday, 0)
        assert estimate == 10 * sample_count and math.isclose(
            margin, 1.96 * math.sqrt(90 * sample_count)
        )
        assert abs(estimate - exact_count) <= 4 * math.sqrt(9 * exact_count)


def test_sample_is_independent_of_row_order_and_partitioning(spark, medium_dir):
    trips = read_trips(spark, medium_dir)
    repartitioned_df = trips.repartition(7, "trip_distance").sortWithinPartitions(
        "pickup_latitude"
    )
    assert_same_rows(
        estimates.sample_trips(repartitioned_df, DEFAULT_YEAR),
        estimates.sample_trips(trips, DEFAULT_YEAR),
    )
