"""Exact order statistics for groups of any size.

Spark's built-in `percentile` and `median` collect all distinct values of a group in one task. These
operators work on histograms (`value`, `copies`), and each task processes only one partition of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtally.functions.evaluation import pushdown_barrier
from cabtally.functions.measures import log_bucket
from cabtally.operators.aggregates import row_count
from cabtally.operators.lookups import LookupTable
from cabtally.workspace import materialize

# Log buckets are about 1% wide for values above 1, and fewer than 150,000 of them cover all doubles.
BANDS_PER_UNIT = 100


def histogram(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null `value` per group, as `copies`."""
    return df.dropna(subset="value").groupBy(*by, "value").agg(row_count("copies"))


def with_ranks(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `below`, the count of smaller values in the group, and the group's `total` count to a histogram.

    The histogram is range-partitioned evenly. Cumulative counts are computed within each partition,
    then offset by the totals of the preceding partitions.
    """
    keys = [*by, "_slice"]
    partitioned = materialize(
        counts.repartitionByRange(*by, "value").withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    offsets = with_ranks_in_small_groups(
        partitioned.groupBy(*keys).agg(F.sum("copies").alias("copies")), by, "_slice"
    )
    local_ranks = partitioned.withColumn("_within", _count_values_below(keys, "value"))
    ranked = local_ranks.join(offsets.drop("copies"), keys)
    return ranked.withColumn("below", F.col("below") + F.col("_within")).drop(
        "_slice", "_within"
    )


def with_ranks_in_small_groups(
    counts: DataFrame, by: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Compute `with_ranks` using plain window functions, for groups known to have low cardinality."""
    total = F.sum("copies").over(Window.partitionBy(*by))
    return counts.withColumns(
        {"below": _count_values_below(by, value_column), "total": total}
    )


def _count_values_below(by: Sequence[str], value_column: str) -> Column:
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(value_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("copies").over(cumulative_window) - F.col("copies")


def percentile_to_rank(percent: int) -> Column:
    """Convert a percentile to a 1-based rank within the group, rounding up (nearest-rank method)."""
    return F.expr(f"greatest((total * {percent:d} + 99) div 100, 1)")


def contains_rank(rank: Column) -> Column:
    """Return whether a row of a ranked histogram covers the 1-based `rank`."""
    return (F.col("below") < rank) & (rank <= F.col("below") + F.col("copies"))


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate expression for the value at the 1-based `rank` of a ranked histogram."""
    return F.max(F.when(contains_rank(rank), F.col("value")))


def lower_medians(df: DataFrame, by: Sequence[str], min_count: int = 1) -> DataFrame:
    """Compute the lower `median` of each group that has at least `min_count` values.

    Intended for high-cardinality values, whose histogram would be as large as the data. The first
    scan counts values in coarse buckets to find the bucket containing the median. The second scan
    ranks only the values in that bucket.
    """
    bucket = log_bucket(F.col("value"), BANDS_PER_UNIT).alias("_band")
    bucketed = df.dropna(subset="value").select("*", pushdown_barrier(bucket))
    ranked_buckets = with_ranks_in_small_groups(
        bucketed.groupBy(*by, "_band").agg(row_count("copies")), by, "_band"
    )
    median_rank = percentile_to_rank(50)
    median_buckets = ranked_buckets.where(
        contains_rank(median_rank) & (F.col("total") >= min_count)
    )
    target_ranks = median_buckets.select(
        *by, "_band", (median_rank - F.col("below")).alias("_rank")
    )
    candidate_counts = histogram(
        LookupTable(target_ranks, [*by, "_band"]).attach(bucketed), [*by, "_rank"]
    )
    return (
        with_ranks(candidate_counts, by)
        .where(contains_rank(F.col("_rank")))
        .select(*by, F.col("value").alias("median"))
    )
