"""Sort orders for count tables, and scalable row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtally.operators.lookups import LookupTable
from cabtally.workspace import materialize

COUNT_ORDERS = ("numeric", "text")


def count_order(key: str, order: str = "numeric") -> list[Column]:
    """Return sort columns for ascending `pickups`, then `key` in byte order. In `text` order, 1004 precedes 759."""
    if order not in COUNT_ORDERS:
        raise ValueError(f"the order must be one of {COUNT_ORDERS}, not {order!r}")
    pickups = F.col("pickups")
    return [pickups if order == "numeric" else pickups.cast("string"), F.col(key)]


def pickups_desc_order(*keys: str) -> list[Column]:
    """Return sort columns for descending `pickups`, breaking ties by ascending `keys`."""
    return [F.desc("pickups"), *map(F.col, keys)]


def swap_key_count(counts: DataFrame, key: str) -> DataFrame:
    """Select the count column followed by the key column."""
    return counts.select("pickups", key)


def sort_by_key(counts: DataFrame, key: str) -> DataFrame:
    """Return the count report as (key, count) rows, sorted by key in byte order."""
    return counts.select(key, "pickups").orderBy(key)


def sort_by_count(counts: DataFrame, key: str, order: str = "numeric") -> DataFrame:
    """Return the count report as (count, key) rows, sorted by `count_order`."""
    return swap_key_count(counts, key).orderBy(*count_order(key, order))


def get_top_n_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows, overall or per group, with their row number as `position`.

    In both cases Spark applies the limit within each task before the shuffle.
    """
    candidates = df if by else df.orderBy(*order).limit(limit)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn("position", position).where(F.col("position") <= limit)


def get_latest_rows(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest values in the `order` columns."""
    value_columns = [name for name in df.columns if name != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_last")
    )
    return latest.select(key, "_last.*")


class SortedRows:
    """A DataFrame that is globally sorted once, by the `by` columns and then by `order`.

    A window would number each group in a single task. Instead, a range sort splits the rows into
    balanced partitions, and only the per-partition row counts need a cumulative sum. Rows that tie
    on `order` share a partition, so add a unique tiebreaker to avoid skew if duplicates are common.
    """

    def __init__(
        self, df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
    ) -> None:
        self._by = list(by)
        self._columns = df.columns
        id_columns = {
            "_slice": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id(),
        }
        self._sliced = materialize(df.orderBy(*by, *order).withColumns(id_columns))

    def in_order(self) -> DataFrame:
        """Return the rows sorted within and across partitions, ready for writing."""
        return self._sliced.sortWithinPartitions(*self._by, "_row").select(
            *self._columns
        )

    def with_position(self) -> DataFrame:
        """Add `position`, the 1-based row number within each group."""
        return self._numbered(self._sliced).select(*self._columns, "position")

    def with_neighbour(
        self, value: Column, offset: int, numbered: bool = False
    ) -> DataFrame:
        """Add `neighbour`, the `value` of the previous (`offset` -1) or next (1) row in the group.

        It is null at the group boundary. If `numbered` is set, also add `position`.
        """
        keys = [*self._by, "_slice"]
        with_value = self._sliced.withColumn(
            "_value", F.struct(value.alias("neighbour"))
        )
        boundaries = with_value.groupBy(*keys).agg(
            (F.min_by if offset > 0 else F.max_by)("_value", "_row").alias("_value")
        )
        across_partitions = F.lead("_value", offset).over(
            Window.partitionBy(*self._by).orderBy("_slice")
        )
        # Safe to broadcast: only groups that span a partition boundary appear, so at most one row per partition.
        boundary_lookup = F.broadcast(
            boundaries.select(*keys, across_partitions.alias("_across")).dropna(
                subset="_across"
            )
        )
        within_partition = F.lead("_value", offset).over(
            Window.partitionBy(*keys).orderBy("_row")
        )
        joined = with_value.join(boundary_lookup, keys, "left").withColumn(
            "neighbour", F.coalesce(within_partition, "_across")["neighbour"]
        )
        return (self._numbered(joined) if numbered else joined).drop(
            "_slice", "_row", "_value", "_across"
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        keys = [*self._by, "_slice"]
        partition_stats = self._sliced.groupBy(*keys).agg(
            F.count("*").alias("rows"), F.min("_row").alias("first")
        )
        preceding_rows = F.sum("rows").over(
            Window.partitionBy(*self._by).orderBy("_slice")
        ) - F.col("rows")
        offsets = partition_stats.select(
            *keys, (preceding_rows - F.col("first") + 1).alias("_shift")
        )
        return (
            LookupTable(offsets, keys)
            .attach(df)
            .withColumn("position", F.expr("_row + _shift"))
            .drop("_shift")
        )
