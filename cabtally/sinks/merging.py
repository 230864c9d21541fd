"""Merge rules that reduce a stored table's appended rows to one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtally.operators.aggregates import sum_by_key


class MergeSpec(NamedTuple):
    """A merge rule that sums rows by `keys`, which must be non-null, and drops all-zero results.

    With `latest_by`, it instead deduplicates, keeping the row that sorts last by those columns and
    combining each of the `flags` with a logical OR. Both modes are independent of merge order.
    """

    keys: Sequence[str]
    latest_by: Sequence[str] = ()
    flags: Sequence[str] = ()

    def of(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self.keys, *self.flags)
        ]
        if not self.latest_by:
            return sum_by_key(df, *self.keys).where(
                reduce(or_, (F.col(name) != 0 for name in value_cols))
            )
        latest = F.max_by(F.struct(*value_cols), F.struct(*self.latest_by)).alias(
            "_latest"
        )
        merged_df = df.groupBy(*self.keys).agg(
            latest, *(F.bool_or(flag).alias(flag) for flag in self.flags)
        )
        return merged_df.select(*self.keys, "_latest.*", *self.flags)

    def onto(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge `updates_df` into the already merged `base_df`. Small updates shuffle only the affected keys."""
        matched_df, unmatched_df = (
            base_df.join(updates_df, list(self.keys), how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(
            self.of(matched_df.unionByName(updates_df))
        ).select(*base_df.columns)
