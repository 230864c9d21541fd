"""Small synthetic corpora for tests."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "12 + 34 = 46",
    "no break and wide\x1cspaces \x85 are no gaps",
    "ÄÖÜ Ünïcödé 漢字かな 🙂🙃 é \x00 nul",
    "it's they'll <|endoftext|> I'M  we've\n\n\n  indented\r\n",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with intermediate or output columns, each with its name as its value."""
    return df.withColumns({name: F.lit(name) for name in column_names.split()})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
