"""Commands for writing the standard reports and post-processing saved reports."""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.cli.commands import (
    OUTPUT_ARG,
    REJECTED_ARG,
    NEW_OUTPUT_ARG,
    TRIP_FILES_ARG,
    TRIP_TABLE_ARG,
    Commands,
    argument,
    period_option,
)
from cabtally.cli.inputs import read_trip_input
from cabtally.functions.times import DURATION_RULES
from cabtally.operators.ordering import COUNT_ORDERS
from cabtally.periods import Period
from cabtally.plans import report_runs, saved_counts
from cabtally.plans.reports import (
    distance_report,
    duration_report,
    location_report,
    weekday_report,
)
from cabtally.sinks.folders import create_table
from cabtally.sources.text_files import extract_folder_name, read_lines

commands = Commands()

COUNTS_ARG = argument(
    "counts", "the folder to replace with key<TAB>count lines, by key"
)
SORTED_COUNTS_ARG = argument(
    "sorted_counts",
    "the folder to replace with count<TAB>key lines, by ascending count",
)
SAVED_COUNTS_ARG = argument("saved", "a file, folder or glob of saved count tables")
ORDER_ARG = argument(
    "--order",
    "compare counts as numbers or as text",
    choices=COUNT_ORDERS,
    default="numeric",
)


@commands.add(TRIP_FILES_ARG, OUTPUT_ARG, period_option("2016"), REJECTED_ARG)
def mean_distance(
    spark: SparkSession, files: str, output: str, period: Period, rejected: str | None
) -> None:
    """Report the mean trip distance for a period."""
    distance_report().run(read_lines(spark, files), period, [output], rejected)


@commands.add(
    TRIP_FILES_ARG,
    OUTPUT_ARG,
    period_option("2016-01"),
    argument(
        "--rule",
        "elapsed time, or clock times without dates",
        choices=list(DURATION_RULES),
        default="elapsed",
    ),
    REJECTED_ARG,
)
def mean_duration(
    spark: SparkSession,
    files: str,
    output: str,
    period: Period,
    rule: str,
    rejected: str | None,
) -> None:
    """Report the mean trip duration for a period, in seconds."""
    duration_report(rule).run(read_lines(spark, files), period, [output], rejected)


@commands.add(
    TRIP_FILES_ARG, COUNTS_ARG, SORTED_COUNTS_ARG, period_option("2016"), REJECTED_ARG
)
def count_locations(
    spark: SparkSession,
    files: str,
    counts: str,
    sorted_counts: str,
    period: Period,
    rejected: str | None,
) -> None:
    """Report pickup counts per location for a period."""
    location_report().run(
        read_lines(spark, files), period, [counts, sorted_counts], rejected
    )


@commands.add(
    TRIP_FILES_ARG,
    COUNTS_ARG,
    SORTED_COUNTS_ARG,
    period_option("2016-01"),
    ORDER_ARG,
    REJECTED_ARG,
)
def count_weekdays(
    spark: SparkSession,
    files: str,
    counts: str,
    sorted_counts: str,
    period: Period,
    order: str,
    rejected: str | None,
) -> None:
    """Report pickup counts per weekday for a period."""
    weekday_report(order).run(
        read_lines(spark, files), period, [counts, sorted_counts], rejected
    )


@commands.add(
    TRIP_TABLE_ARG,
    argument("root", "the folder under which each report's folder is replaced"),
    argument("year", "the year of the yearly reports", type=int),
    argument(
        "month",
        "its month for the monthly reports",
        type=int,
        choices=range(1, 13),
        metavar="month",
    ),
    argument("--raw", "read raw trip files instead of a table", action="store_true"),
    REJECTED_ARG,
)
def all_reports(
    spark: SparkSession,
    trips: str,
    root: str,
    year: int,
    month: int,
    raw: bool,
    rejected: str | None,
) -> None:
    """Write all five reports from a single scan."""
    if raw:
        report_runs.write_all_line_reports(
            read_lines(spark, trips), root, year, month, rejected
        )
    elif rejected is None:
        report_runs.write_all_reports(read_trip_input(spark, trips), root, year, month)
    else:
        raise ValueError(
            "only raw trip files have lines to set aside, so --rejected needs --raw"
        )


@commands.add(
    TRIP_TABLE_ARG,
    argument("root", "the folder that gets one subfolder per month"),
    argument(
        "--redo",
        "replace just this month",
        type=int,
        nargs=2,
        metavar=("YEAR", "MONTH"),
    ),
)
def backfill(
    spark: SparkSession, trips: str, root: str, redo: list[int] | None
) -> None:
    """Write the sorted location report of every month that has none yet."""
    if redo:
        report_runs.rebuild_location_report(read_trip_input(spark, trips), root, *redo)
    else:
        report_runs.backfill_location_reports(read_trip_input(spark, trips), root)


@commands.add(
    SAVED_COUNTS_ARG,
    SORTED_COUNTS_ARG,
    ORDER_ARG,
    argument(
        "--each-folder",
        "sort each input folder into a subfolder of its own",
        action="store_true",
    ),
    REJECTED_ARG,
)
def sort_counts(
    spark: SparkSession,
    saved: str,
    sorted_counts: str,
    order: str,
    each_folder: bool,
    rejected: str | None,
) -> None:
    """Sort saved counts without recomputing them."""
    lines_df = read_lines(spark, saved).withColumn("run_id", extract_folder_name())
    saved_counts.sort_saved_counts(
        lines_df,
        "key",
        sorted_counts,
        rejected,
        order,
        ["run_id"] if each_folder else [],
    )


def _parse_kind_and_path(text: str) -> tuple[str, str]:
    kind, _, path = text.partition("=")
    if not kind.isidentifier() or not path:
        raise argparse.ArgumentTypeError(f"expected KIND=PATH, not {text!r}")
    return kind, path


@commands.add(
    argument(
        "tables",
        "saved tables, one per folder",
        type=_parse_kind_and_path,
        nargs="+",
        metavar="KIND=PATH",
    ),
    OUTPUT_ARG,
    REJECTED_ARG,
)
def merge_counts(
    spark: SparkSession,
    tables: list[tuple[str, str]],
    output: str,
    rejected: str | None,
) -> None:
    """Sum saved count tables into one table per kind."""
    parent_folder = F.regexp_replace("file_id", r"/[^/]*\z", "")
    line_dfs = (
        read_lines(spark, path).withColumns(
            {"kind": F.lit(kind), "run_id": parent_folder}
        )
        for kind, path in tables
    )
    saved_counts.merge_count_tables(reduce(DataFrame.union, line_dfs), output, rejected)


@commands.add(
    TRIP_TABLE_ARG, SAVED_COUNTS_ARG, NEW_OUTPUT_ARG, period_option("2016-01")
)
def location_change(
    spark: SparkSession, trips: str, saved: str, output: str, period: Period
) -> None:
    """Compare a period's pickups per location with saved location counts."""
    create_table(
        saved_counts.compare_location_counts(
            read_trip_input(spark, trips), period, read_lines(spark, saved)
        ),
        output,
    )
