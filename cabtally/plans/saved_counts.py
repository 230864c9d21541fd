"""Jobs that reuse count tables saved by earlier runs to avoid rescanning their trips."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.places import LOCATION_GRID
from cabtally.operators.aggregates import aggregate_by_grid_square
from cabtally.operators.ordering import SortedRows, count_order
from cabtally.paths import validate_output_paths
from cabtally.periods import DEFAULT_MONTH, Period
from cabtally.session import run_concurrently
from cabtally.sinks.folders import replace_table, write_tsv
from cabtally.sources.count_lines import parse_count_lines
from cabtally.sources.tables import read_table, read_trips
from cabtally.workspace import make_temp_path


def sort_saved_counts(
    lines: DataFrame,
    key: str,
    output_path: str,
    rejected: str | None = None,
    order: str = "numeric",
    partition_cols: Sequence[str] = (),
) -> SortedRows:
    """Overwrite `output_path` with the saved `lines` as `count<TAB>key`, sorted by ascending count.

    Duplicate keys are kept, not aggregated. With `text` order, counts remain strings.
    The output is partitioned by `partition_cols` and sorted within each partition.
    Malformed lines are written to the `rejected` table, or fail the job if it is None.
    """
    validate_output_paths(lines, output_path, rejected)
    counts_df, rejected_df = parse_count_lines(
        lines, key, as_text=order == "text", strict=rejected is None
    )
    # Break ties on source metadata to spread heavily duplicated lines across tasks and avoid skew.
    source_cols = [
        name for name in lines.columns if name not in ("line", *partition_cols)
    ]
    sorted_rows = SortedRows(
        counts_df, [*count_order(key, order), *source_cols], partition_cols
    )
    _write(
        sorted_rows.in_order().select(*partition_cols, "pickups", key),
        output_path,
        partition_cols,
        rejected_df,
        rejected,
    )
    return sorted_rows


def merge_count_tables(
    lines: DataFrame, output_path: str, rejected: str | None = None
) -> SortedRows:
    """Sum saved counts into one table per `kind` under `output_path`, sorted by key.

    `lines` has the columns `kind`, `run_id` and `line`. Keys are matched exactly, and sums use
    decimals to avoid overflow. Each returned row also includes the number of contributing `runs`.
    """
    validate_output_paths(lines, output_path, rejected)
    counts_df, rejected_df = parse_count_lines(
        lines, "count_key", strict=rejected is None
    )
    run_count = F.count_distinct("run_id").alias("runs")
    merged_df = counts_df.groupBy("kind", "count_key").agg(
        _sum_as_decimal("pickups").alias("pickups"), run_count
    )
    sorted_rows = SortedRows(merged_df, ["count_key"], by=["kind"])
    _write(
        sorted_rows.in_order().drop("runs"),
        output_path,
        ["kind"],
        rejected_df,
        rejected,
    )
    return sorted_rows


def compare_location_counts(
    trips: DataFrame, period: Period, saved_lines: DataFrame
) -> DataFrame:
    """Compare a period's pickup counts with saved counts for each location.

    `seen_in` indicates which side contains the location: `both`, `now` or `before`. Missing counts
    default to 0, and values that overflow 64 bits are null.
    """
    current_df = aggregate_by_grid_square(
        period.select(trips), LOCATION_GRID
    ).withColumnRenamed("pickups", "now")
    saved_df = parse_count_lines(
        saved_lines.select("line"), "location"
    ).accepted.withColumnRenamed("pickups", "before")
    combined_df = (
        current_df.unionByName(saved_df, allowMissingColumns=True)
        .groupBy("location")
        .agg(_sum_as_decimal("before").alias("before"), F.sum("now").alias("now"))
    )
    pickups_before = F.zeroifnull("before")
    pickups_now = F.zeroifnull("now")
    return combined_df.select(
        "location",
        pickups_before.try_cast("long").alias("pickups_before"),
        pickups_now.alias("pickups_now"),
        (pickups_now - pickups_before).try_cast("long").alias("difference"),
        F.when(F.isnull("before"), "now")
        .when(F.isnull("now"), "before")
        .otherwise("both")
        .alias("seen_in"),
    )


def _sum_as_decimal(col_name: str) -> Column:
    return F.sum(F.col(col_name).cast("decimal(28,0)"))


def _write(
    df: DataFrame,
    output_path: str,
    partition_cols: Sequence[str],
    rejected_df: DataFrame,
    rejected: str | None,
) -> None:
    rejected_writers = (
        [] if rejected is None else [partial(replace_table, rejected_df, rejected)]
    )
    run_concurrently(
        df.sparkSession,
        partial(write_tsv, df, output_path, partition_cols),
        *rejected_writers,
    )


def _read_count_lines_by_kind(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    return read_table(spark, data_dir, "count_lines").where(F.col("kind") == kind)


def sort_locations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the saved location counts numerically across all runs."""
    root = make_temp_path(spark, "sorted-locations")
    lines = _read_count_lines_by_kind(spark, data_dir, "location").select(
        "run_id", "line_no", "line"
    )
    sorted_rows = sort_saved_counts(
        lines, "location", f"{root}/sorted", f"{root}/rejected"
    )
    return sorted_rows.with_position().select("position", "pickups", "location")


def sort_weekdays_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the saved weekday counts lexicographically within each run."""
    root = make_temp_path(spark, "sorted-weekdays")
    lines = _read_count_lines_by_kind(spark, data_dir, "weekday").select(
        "run_id", "line_no", "line"
    )
    sorted_rows = sort_saved_counts(
        lines, "weekday", f"{root}/sorted", f"{root}/rejected", "text", ["run_id"]
    )
    return sorted_rows.with_position().select(
        "run_id", "position", F.col("pickups").alias("count_text"), "weekday"
    )


def merge_count_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged counts with their `position`. Sums that overflow 64 bits are null."""
    root = make_temp_path(spark, "merged-counts")
    sorted_rows = merge_count_tables(
        read_table(spark, data_dir, "count_lines"), f"{root}/counts", f"{root}/rejected"
    )
    return sorted_rows.with_position().withColumn(
        "pickups", F.col("pickups").try_cast("long")
    )


def location_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare January 2016 location counts with those saved for January 2015."""
    prior_year_month = F.add_months(F.lit(DEFAULT_MONTH.start), -12)
    saved_lines = _read_count_lines_by_kind(spark, data_dir, "location").where(
        F.col("data_month") == prior_year_month
    )
    return compare_location_counts(
        read_trips(spark, data_dir), DEFAULT_MONTH, saved_lines
    )
