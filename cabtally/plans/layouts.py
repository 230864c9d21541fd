"""Field-level profiling of trip files, to detect schema drift before it affects reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.text import parse_timestamp
from cabtally.operators.aggregates import row_count
from cabtally.sources.tables import read_table
from cabtally.sources.text_files import is_header
from cabtally.sources.trip_lines import DISTANCE


def field_profiles(lines: DataFrame) -> DataFrame:
    """Return the header and counts of missing, timestamp, numeric and text values per file and `field_no`.

    Identical values are pre-aggregated before the shuffle and parsed once after it, so a large file
    is distributed across all tasks. `lowest` and `highest` are the minimum and maximum numeric values.
    """
    fields = F.posexplode(F.split("line", ",")).alias("field_no", "text")
    raw_values = lines.select("file_id", is_header(lines).alias("in_header"), fields)
    value_counts = raw_values.groupBy(*raw_values.columns).agg(row_count("lines"))
    value = F.when(~F.col("in_header") & (F.col("text") != ""), F.col("text"))
    parsed_cols = {
        "value": value,
        "time": parse_timestamp(value),
        "number": DISTANCE.in_range(DISTANCE.parse(value)),
    }

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    profiles = (
        value_counts.withColumns(parsed_cols)
        .groupBy("file_id", "field_no")
        .agg(
            F.max(F.when(F.col("in_header"), F.col("text"))).alias("header_text"),
            count_lines_where(~F.col("in_header")).alias("present"),
            *(
                count_lines_where(F.isnotnull(name)).alias(f"{name}s")
                for name in parsed_cols
            ),
            F.count("value").alias("distinct_values"),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
        )
    )
    # Every line has a first field, so the maximum of `present` is the file's data line count.
    data_line_count = F.max("present").over(Window.partitionBy("file_id"))
    return profiles.select(
        "file_id",
        "field_no",
        "header_text",
        (data_line_count - F.col("values")).alias("missing_values"),
        F.col("times").alias("time_values"),
        F.col("numbers").alias("number_values"),
        (F.col("values") - F.col("times") - F.col("numbers")).alias("text_values"),
        "distinct_values",
        "lowest",
        "highest",
    )


def field_profiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of every file in the `trip_lines` table."""
    return field_profiles(read_table(spark, data_dir, "trip_lines"))
