"""Mean, sum and count aggregations. All use map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.places import GRID_KEYS, Grid, has_known_point


@dataclass(frozen=True)
class AggregationSpec:
    """Grouping keys and aggregates, with a row filter (`wanted`) and a post-aggregation transform (`finish`).

    Keeping these separate lets a reader of raw lines add its own grouping keys, so a single scan
    yields both the aggregated result and the malformed lines.
    """

    keys: Sequence[Column | str]
    aggregates: Sequence[Column]
    wanted: Column = field(default_factory=lambda: F.lit(True))
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def of(self, rows: DataFrame) -> DataFrame:
        return self.finish(
            rows.where(self.wanted).groupBy(*self.keys).agg(*self.aggregates)
        )

    def where(self, condition: Column) -> AggregationSpec:
        return replace(self, wanted=condition & self.wanted)


def row_count(name: str = "pickups") -> Column:
    return F.count("*").alias(name)


def sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def sum_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    return rows.groupBy(*keys).agg(
        *sum_columns(*(name for name in rows.columns if name not in keys))
    )


def labelled_mean(label: str, value: Column) -> AggregationSpec:
    """Build a spec that returns the mean as one (`metric`, `value`) row, or no rows if there are no values."""
    return AggregationSpec(
        [F.lit(label).alias("metric")],
        [F.avg(value).alias("value")],
        finish=lambda df: df.dropna(subset="value"),
    )


def count_by_key(key: Column) -> AggregationSpec:
    """Build a spec that counts `pickups` per value of `key`."""
    return AggregationSpec([key], [row_count()])


def count_by_grid_square(
    grid: Grid, keys: Sequence[Column] = (), aggregates: Sequence[Column] = ()
) -> AggregationSpec:
    """Build a spec for `aggregates` (default: `pickups`) per `keys` and grid square, excluding unknown locations."""
    add_labels = partial(label_squares, grid=grid)
    return AggregationSpec(
        [*keys, *grid.keys], aggregates or [row_count()], has_known_point(), add_labels
    )


def aggregate_by_grid_square(
    trips: DataFrame,
    grid: Grid,
    keys: Sequence[Column] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Apply `count_by_grid_square` to `trips`."""
    return count_by_grid_square(grid, keys, aggregates).of(trips)


def label_squares(rows: DataFrame, grid: Grid) -> DataFrame:
    """Replace the two grid key columns with the grid square's label."""
    lat_key, lon_key = GRID_KEYS
    return rows.select(
        *(
            grid.label if name == lat_key else name
            for name in rows.columns
            if name != lon_key
        )
    )
