"""The standard reports: mean distance, mean duration, and pickups per location and per weekday.

Each report can be computed from typed trips, or run as a job that reads raw lines and writes output
directories. Lines come from text files, as in the CLI (`cabtally.cli.reports`), or the raw lines table.
Zero, negative and extreme values are included, and trips are not deduplicated.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from cabtally.functions.measures import finite_distance
from cabtally.functions.places import LOCATION_GRID
from cabtally.functions.times import DURATION_RULES, weekday_name
from cabtally.operators.aggregates import (
    AggregationSpec,
    count_by_key,
    count_by_grid_square,
    labelled_mean,
)
from cabtally.operators.ordering import sort_by_count
from cabtally.paths import validate_output_paths
from cabtally.periods import DEFAULT_MONTH, DEFAULT_YEAR, Period
from cabtally.session import run_concurrently
from cabtally.sinks.folders import build_count_report_writers, replace_table, write_tsv
from cabtally.sources.count_lines import read_mean_report, read_sorted_report
from cabtally.sources.tables import read_table
from cabtally.sources.text_files import skip_headers
from cabtally.sources.trip_lines import (
    DISTANCE,
    DROPOFF,
    LOCATION_FIELDS,
    PICKUP,
    Field,
    summarize_lines,
)
from cabtally.workspace import make_temp_path

# Metric labels written before the value in the two mean reports.
DISTANCE_LABEL = "Average Distance"
DURATION_LABEL = "Average Duration"


@dataclass(frozen=True)
class Report(ABC):
    """An aggregation over one period's pickups and the trip file fields it requires."""

    summary: AggregationSpec
    fields: Sequence[Field]

    output_names: ClassVar[tuple[str, ...]]

    def of(self, trips: DataFrame, period: Period) -> DataFrame:
        """Compute the report from typed trips."""
        return self.summary.of(period.select(trips))

    def run(
        self,
        lines: DataFrame,
        period: Period,
        output_paths: Sequence[str],
        rejected: str | None = None,
    ) -> None:
        """Scan the raw `lines` once and overwrite `output_paths` with the report.

        Malformed lines, including blank ones, are written to the `rejected` table. If `rejected` is
        None, the run is strict: it fails on the first malformed line, before any output is modified.
        """
        if len(output_paths) != len(self.output_names):
            raise ValueError(
                f"expected one output folder for each of {self.output_names}"
            )
        validate_output_paths(lines, *output_paths, rejected)
        agg_spec = self.summary.where(period.holds())
        result_df, rejected_df = summarize_lines(
            skip_headers(lines), agg_spec, self.fields, strict=rejected is None
        )
        rejected_writers = (
            [] if rejected is None else [partial(replace_table, rejected_df, rejected)]
        )
        run_concurrently(
            lines.sparkSession, *self.writes(result_df, output_paths), *rejected_writers
        )

    @abstractmethod
    def writes(
        self, result_df: DataFrame, output_paths: Sequence[str]
    ) -> list[Callable[[], None]]:
        """Return callables that write the aggregated `result_df` to `output_paths`."""

    @abstractmethod
    def read(self, spark: SparkSession, output_paths: Sequence[str]) -> DataFrame:
        """Read the report written by `run`."""


@dataclass(frozen=True)
class MeanReport(Report):
    """A report with one row of `metric` and `value`, or no rows if the period has no trips."""

    output_names = ("mean",)

    def writes(
        self, result_df: DataFrame, output_paths: Sequence[str]
    ) -> list[Callable[[], None]]:
        return [partial(write_tsv, result_df, *output_paths)]

    def read(self, spark: SparkSession, output_paths: Sequence[str]) -> DataFrame:
        return read_mean_report(spark, *output_paths)


@dataclass(frozen=True)
class CountReport(Report):
    """A report of `pickups` per `key`, with one output sorted by key and one by ascending count using `order`."""

    key: str
    order: str = "numeric"

    output_names = ("counts", "sorted")

    def of(self, trips: DataFrame, period: Period) -> DataFrame:
        return sort_by_count(super().of(trips, period), self.key, self.order)

    def writes(
        self, result_df: DataFrame, output_paths: Sequence[str]
    ) -> list[Callable[[], None]]:
        return build_count_report_writers(
            result_df, self.key, *output_paths, self.order
        )

    def read(self, spark: SparkSession, output_paths: Sequence[str]) -> DataFrame:
        return read_sorted_report(spark, output_paths[-1], self.key).drop("folder")


def distance_report() -> MeanReport:
    """Build the report of mean distance over all trips, independent of file layout and partitioning."""
    return MeanReport(
        labelled_mean(DISTANCE_LABEL, finite_distance()), (PICKUP, DISTANCE)
    )


def duration_report(rule: str = "elapsed") -> MeanReport:
    """Build the mean duration report. `elapsed` handles midnight crossings; legacy `clock` ignores dates."""
    return MeanReport(
        labelled_mean(DURATION_LABEL, DURATION_RULES[rule]()), (PICKUP, DROPOFF)
    )


def location_report() -> CountReport:
    """Build the report of pickups per 0.0001-degree grid square, excluding pickups at (0,0)."""
    return CountReport(count_by_grid_square(LOCATION_GRID), LOCATION_FIELDS, "location")


def weekday_report(order: str = "numeric") -> CountReport:
    """Build the weekday report. `numeric` sorts the busiest day last; legacy `text` sorts counts as strings."""
    return CountReport(
        count_by_key(weekday_name().alias("weekday")), (PICKUP,), "weekday", order
    )


def _run_on_table(
    spark: SparkSession, data_dir: str, report: Report, period: Period
) -> DataFrame:
    """Run a report on the raw lines table in lenient mode and return its output."""
    root = make_temp_path(spark, "report")
    output_paths = [f"{root}/{name}" for name in report.output_names]
    report.run(
        read_table(spark, data_dir, "trip_lines"),
        period,
        output_paths,
        f"{root}/rejected",
    )
    return report.read(spark, output_paths)


def year_distance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip distance for 2016."""
    return _run_on_table(spark, data_dir, distance_report(), DEFAULT_YEAR)


def month_duration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean elapsed duration for January 2016, in seconds."""
    return _run_on_table(spark, data_dir, duration_report("elapsed"), DEFAULT_MONTH)


def month_clock_duration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean time-of-day duration for January 2016, for comparison with legacy reports."""
    return _run_on_table(spark, data_dir, duration_report("clock"), DEFAULT_MONTH)


def year_locations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups per location for 2016, ranked by ascending count."""
    return _run_on_table(spark, data_dir, location_report(), DEFAULT_YEAR)


def month_locations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups per location for January 2016, ranked by ascending count."""
    return _run_on_table(spark, data_dir, location_report(), DEFAULT_MONTH)


def month_weekdays_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups per weekday for January 2016, with the busiest day last."""
    return _run_on_table(spark, data_dir, weekday_report("numeric"), DEFAULT_MONTH)


def month_weekdays_text_order_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups per weekday for January 2016, with counts in legacy lexicographic order."""
    return _run_on_table(spark, data_dir, weekday_report("text"), DEFAULT_MONTH)
