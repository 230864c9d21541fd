"""Batch jobs that write multiple reports: the full report set and the historical backfill."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally import paths
from cabtally.functions.measures import (
    PARTIAL_MEAN_COLUMNS,
    finite_distance,
    mean_from_partials,
    sum_and_count,
)
from cabtally.functions.places import GRID_KEYS, LOCATION_GRID
from cabtally.functions.times import (
    elapsed_seconds,
    month_start,
    start_of_day,
    weekday_label,
    weekday_no,
)
from cabtally.operators.aggregates import (
    AggregationSpec,
    aggregate_by_grid_square,
    label_squares,
    row_count,
    sum_columns,
)
from cabtally.operators.ordering import count_order
from cabtally.periods import DEFAULT_MONTH, Period
from cabtally.plans.reports import DISTANCE_LABEL, DURATION_LABEL, location_report
from cabtally.session import run_concurrently
from cabtally.sinks.folders import build_count_report_writers, replace_table, write_tsv
from cabtally.sources.count_lines import read_sorted_report
from cabtally.sources.tables import read_table, read_trips
from cabtally.sources.text_files import skip_headers
from cabtally.sources.trip_lines import (
    DISTANCE,
    DROPOFF,
    LOCATION_FIELDS,
    summarize_lines,
)
from cabtally.workspace import materialize, make_temp_path

MEAN_REPORTS = ("distance_year", "duration_month")
COUNT_REPORTS = ("locations_year", "locations_month", "weekdays_month")


def write_all_reports(trips: DataFrame, root: str, year: int, month: int) -> None:
    """Write the five standard reports for a year and one of its months in a single scan.

    Means are written to `root/REPORT`, and counts to `root/REPORT/counts` and `root/REPORT/sorted`.
    Each run overwrites all outputs, so an interrupted run is safe to retry.
    """
    paths.validate_output_paths(trips, *_get_report_paths(root))
    year_agg_df = materialize(
        _build_year_summary(year, month).of(Period.year(year).select(trips))
    )
    run_concurrently(trips.sparkSession, *_build_report_writers(year_agg_df, root))


def write_all_line_reports(
    lines: DataFrame, root: str, year: int, month: int, rejected: str | None = None
) -> None:
    """Write the `write_all_reports` outputs from one scan of raw lines, matching five separate runs.

    A line that is malformed for any report goes to the `rejected` table but still counts in reports
    that can parse it. If `rejected` is None, it fails the run before any output is modified.
    """
    paths.validate_output_paths(lines, *_get_report_paths(root), rejected)
    pickup_field, *coordinate_fields = LOCATION_FIELDS
    agg_spec = _build_year_summary(year, month).where(Period.year(year).holds())
    year_agg_df, rejected_df = summarize_lines(
        skip_headers(lines),
        agg_spec,
        [pickup_field],
        expected=[DROPOFF, DISTANCE, *coordinate_fields],
        strict=rejected is None,
    )
    rejected_writers = (
        [] if rejected is None else [partial(replace_table, rejected_df, rejected)]
    )
    run_concurrently(
        lines.sparkSession, *_build_report_writers(year_agg_df, root), *rejected_writers
    )


def _get_report_paths(root: str) -> list[str]:
    return [f"{root}/{name}" for name in MEAN_REPORTS + COUNT_REPORTS]


def _build_year_summary(year: int, month: int) -> AggregationSpec:
    """Build a partial aggregation of a year's trips that rolls up to all five reports."""
    in_month = Period.month(year, month).holds()
    return AggregationSpec(
        [
            F.when(in_month, weekday_no()).alias("month_weekday"),
            *LOCATION_GRID.nullable_keys,
        ],
        [
            row_count(),
            *sum_and_count("distance", finite_distance()),
            *sum_and_count("duration", F.when(in_month, elapsed_seconds())),
        ],
    )


def _build_report_writers(
    year_agg_df: DataFrame, root: str
) -> list[Callable[[], None]]:
    month_agg_df = year_agg_df.dropna(subset="month_weekday")

    def compute_mean(label: str, measure: str) -> DataFrame:
        return (
            year_agg_df.agg(*sum_columns(*PARTIAL_MEAN_COLUMNS))
            .select(F.lit(label), mean_from_partials(measure))
            .dropna()
        )

    def sum_by_location(agg_df: DataFrame) -> DataFrame:
        return label_squares(
            agg_df.dropna(subset=GRID_KEYS)
            .groupBy(*GRID_KEYS)
            .agg(*sum_columns("pickups")),
            LOCATION_GRID,
        )

    def build_count_writers(
        name: str, counts_df: DataFrame, key: str
    ) -> list[Callable[[], None]]:
        return build_count_report_writers(
            counts_df, key, f"{root}/{name}/counts", f"{root}/{name}/sorted"
        )

    weekday_counts_df = month_agg_df.groupBy(
        weekday_label(F.col("month_weekday")).alias("weekday")
    ).agg(*sum_columns("pickups"))
    return [
        *build_count_writers(
            "locations_year", sum_by_location(year_agg_df), "location"
        ),
        *build_count_writers(
            "locations_month", sum_by_location(month_agg_df), "location"
        ),
        *build_count_writers("weekdays_month", weekday_counts_df, "weekday"),
        partial(
            write_tsv, compute_mean(DISTANCE_LABEL, "distance"), f"{root}/distance_year"
        ),
        partial(
            write_tsv,
            compute_mean(DURATION_LABEL, "duration"),
            f"{root}/duration_month",
        ),
    ]


def read_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of `write_all_reports` as `report`, `item` and `value` columns."""
    report_dirs = {name: name for name in MEAN_REPORTS} | {
        name: f"{name}/counts" for name in COUNT_REPORTS
    }
    reader = spark.read.schema("item string, value double").option("sep", "\t")
    report_dfs = (
        reader.csv(f"{root}/{report_dirs[name]}").select(
            F.lit(name).alias("report"), "*"
        )
        for name in report_dirs
    )
    return reduce(DataFrame.union, report_dfs)


def backfill_location_reports(
    trips: DataFrame, root: str, months_per_job: int = 24
) -> list[date]:
    """Write the sorted location report of each month that has none yet, and return those months.

    The trips are counted in one scan. Months are then written and marked as finished a few at a
    time, so a run that follows a stop redoes only the rest.
    """
    spark = trips.sparkSession
    paths.validate_output_paths(trips, root)
    pending_df = trips.dropna(subset="pickup_ts")
    for first_month, last_month in _find_contiguous_ranges(
        list_completed_months(spark, root)
    ):
        start = start_of_day(first_month)
        end = start_of_day(last_month) + F.expr("INTERVAL 1 MONTH")
        pending_df = pending_df.where(
            (F.col("pickup_ts") < start) | (F.col("pickup_ts") >= end)
        )
    counts_df = materialize(
        aggregate_by_grid_square(
            pending_df, LOCATION_GRID, [month_start().alias("pickup_month")]
        )
    )
    months = sorted(
        month for (month,) in counts_df.select("pickup_month").distinct().collect()
    )

    for batch in batched(months, months_per_job):
        in_batch = F.col("pickup_month").between(
            batch[0].isoformat(), batch[-1].isoformat()
        )
        batch_df = counts_df.where(in_batch).select(
            "pickup_month", "pickups", "location"
        )
        write_tsv(
            batch_df.orderBy("pickup_month", *count_order("location")),
            root,
            ["pickup_month"],
            keep_others=True,
        )
        for month in batch:
            paths.mark_complete(spark, _get_month_path(root, month))
    return months


def rebuild_location_report(trips: DataFrame, root: str, year: int, month: int) -> None:
    """Overwrite one monthly partition of a backfill, whether or not it is complete."""
    period = Period.month(year, month)
    partition_path = _get_month_path(root, period.start)
    write_tsv(location_report().of(trips, period), partition_path)
    paths.mark_complete(trips.sparkSession, partition_path)


def list_completed_months(spark: SparkSession, root: str) -> list[date]:
    """Return the months with a completed report under `root`, in chronological order."""
    months = map(
        date.fromisoformat, paths.list_child_names(spark, root, "pickup_month=")
    )
    return [
        month
        for month in months
        if paths.is_complete(spark, _get_month_path(root, month))
    ]


def read_location_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read all completed backfill partitions, with each row's `position` within its month."""
    partition_paths = [
        _get_month_path(root, month) for month in list_completed_months(spark, root)
    ]
    reports_df = read_sorted_report(spark, partition_paths, "location")
    return reports_df.select(
        F.col("folder").cast("date").alias("pickup_month"),
        "position",
        "pickups",
        "location",
    )


def _get_month_path(root: str, month: date) -> str:
    return f"{root}/pickup_month={month.isoformat()}"


def _find_contiguous_ranges(months: list[date]) -> list[tuple[date, date]]:
    """Return (first, last) for each contiguous range in sorted `months`, so scans can skip whole ranges."""
    groups = groupby(
        enumerate(months), lambda entry: entry[1].year * 12 + entry[1].month - entry[0]
    )
    month_ranges = ([month for _, month in group] for _, group in groups)
    return [(month_range[0], month_range[-1]) for month_range in month_ranges]


def all_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five reports for 2016 and January 2016 from the trip table, and return their rows."""
    root = make_temp_path(spark, "reports")
    start = DEFAULT_MONTH.start
    write_all_reports(read_trips(spark, data_dir), root, start.year, start.month)
    return read_all_reports(spark, root)


def all_line_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all five reports from a single scan of the raw lines in lenient mode."""
    root = make_temp_path(spark, "reports")
    start = DEFAULT_MONTH.start
    write_all_line_reports(
        read_table(spark, data_dir, "trip_lines"),
        root,
        start.year,
        start.month,
        f"{root}/rejected",
    )
    return read_all_reports(spark, root)


def backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted location report of every month, and return their lines."""
    root = make_temp_path(spark, "backfill")
    backfill_location_reports(read_trips(spark, data_dir), root)
    return read_location_reports(spark, root)
