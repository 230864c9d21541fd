"""Readers for count tables and sorted reports saved as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.evaluation import pushdown_barrier
from cabtally.functions.text import parse_count
from cabtally.sources.screening import ParseResult, unreadable_line_error
from cabtally.sources.text_files import number_lines, read_lines

# Only ASCII whitespace delimits tokens; a non-breaking space does not.
WHITESPACE = " \t\n\v\f\r"


def parse_count_lines(
    lines: DataFrame, key_col: str, *, as_text: bool = False, strict: bool = False
) -> ParseResult:
    """Parse the first two tokens of each `line` into `key_col` and `pickups`.

    Extra tokens are ignored as comments. The count must be a 64-bit integer unless `as_text` is set.
    """
    key_text, count_text = (F.get("_tokens", index) for index in (0, 1))
    tokenized_df = lines.withColumn(
        "_tokens", F.split(F.ltrim("line", F.lit(WHITESPACE)), f"[{WHITESPACE}]+", 3)
    )
    count = F.nullif(count_text, F.lit("")) if as_text else parse_count(count_text)
    counts = tokenized_df.select(
        *lines.columns,
        pushdown_barrier(key_text.alias(key_col), count.alias("pickups")),
    )
    if strict:
        parse_error = unreadable_line_error("a key and a count", lines.columns)
        counts = counts.withColumn("pickups", F.coalesce("pickups", parse_error))
    return ParseResult(
        accepted=counts.where(F.isnotnull("pickups")).drop("line"),
        rejected=counts.where(F.isnull("pickups")).select(*lines.columns),
    )


def read_count_table(spark: SparkSession, path: str, key_col: str) -> DataFrame:
    """Read a saved count table as `key_col` and `pickups`, failing on malformed lines."""
    return parse_count_lines(
        spark.read.text(path).select(F.col("value").alias("line")), key_col, strict=True
    ).accepted


def read_sorted_report(
    spark: SparkSession, path: str | list[str], key_col: str
) -> DataFrame:
    """Read sorted reports as `pickups` and `key_col`, with each line's 1-based `position` in its `folder`."""
    lines = number_lines(read_lines(spark, path), per_folder=True)
    return lines.select(
        "folder",
        (F.col("line_no") + 1).alias("position"),
        F.substring_index("line", "\t", 1).cast("long").alias("pickups"),
        F.substring_index("line", "\t", -1).alias(key_col),
    )


def read_mean_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schema="metric string, value double", sep="\t")
