"""Corpus-wide deduplication of consecutive lines.

Each sliding window of lines is hashed, and an aggregation finds its first occurrence. The first
occurrences are joined back by document key; all other windows are duplicates. This avoids joining on
the hash, and partial aggregation reduces even a window shared by a third of the corpus to one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm.columns import (
    WHITE_SPACE,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from cabtally.llm.tables import read_documents


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove the lines of `text` covered by a duplicate window, keeping every row.

    A window is `window` consecutive non-blank lines, compared after trimming whitespace; it also
    covers any blank lines between them. It is a duplicate if the same lines start earlier in the
    text or occur in a document with a smaller `doc_id`. Overlapping windows are merged, and all
    windows are evaluated against the original input.

    Adds or replaces `n_lines` and `n_removed`, and preserves other columns. Null text stays null
    and has zero lines. Null ids sort last, ties on id are broken by text hash, and rows with the same
    id and hash are treated as one document and get the same result. Long texts are never truncated,
    texts shorter than one window are unchanged, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one line, not {window}")
    key_col, first_starts_col, lines_col, nonblank_col, retained_col = (
        unique_column_name(docs, name)
        for name in ("key", "firsts", "lines", "filled", "kept")
    )
    joined = docs.withColumn(key_col, document_key()).join(
        find_first_window_occurrences(docs, window).toDF(key_col, first_starts_col),
        key_col,
        "left",
    )

    nonblank_indices = F.transform(
        lines_col, lambda line, line_no: F.when(_trim_whitespace(line) != "", line_no)
    )
    duplicate_starts = F.array_except(
        _index_range(F.size(nonblank_col) - window + 1),
        F.coalesce(first_starts_col, F.array()),
    )
    duplicate_spans = F.transform(
        duplicate_starts,
        lambda start: F.sequence(
            F.get(nonblank_col, start), F.get(nonblank_col, start + window - 1)
        ),
    )
    deduplicated_text = F.array_join(
        F.transform(retained_col, lambda line_no: F.get(lines_col, line_no)), "\n"
    )
    results = F.struct(
        F.when(F.size(retained_col) < F.size(lines_col), deduplicated_text)
        .otherwise(F.col("text"))
        .alias("text"),
        F.size(lines_col).cast("bigint").alias("n_lines"),
        (F.size(lines_col) - F.size(retained_col)).cast("bigint").alias("n_removed"),
    )
    annotated = (
        joined.withColumn(lines_col, _lines())
        .withColumn(nonblank_col, F.array_compact(nonblank_indices))
        .withColumn(
            retained_col,
            F.array_except(_index_range(F.size(lines_col)), F.flatten(duplicate_spans)),
        )
    )
    # The generator blocks predicate pushdown, which would inline these expressions and re-split the text for every line.
    return with_struct_fields(annotated, F.explode(F.array(results))).drop(
        key_col, first_starts_col, lines_col, nonblank_col, retained_col
    )


def find_first_window_occurrences(docs: DataFrame, window: int) -> DataFrame:
    """Return the `starts` of the windows first seen in each document `key`, omitting documents with none."""
    nonblank_lines = F.array_remove(F.transform(_lines(), _trim_whitespace), "")

    def hash_window(start: Column) -> Column:
        lines = F.slice("filled", start + 1, window)
        return F.struct(
            F.xxhash64(lines).alias("high"), F.xxhash64(F.lit(1), lines).alias("low")
        )

    hashes = F.transform(_index_range(F.size("filled") - window + 1), hash_window)
    return (
        docs.select(document_key().alias("key"), nonblank_lines.alias("filled"))
        .select("key", F.posexplode(hashes).alias("start", "hash"))
        .groupBy("hash.high", "hash.low")
        .agg(F.min(F.struct("key", "start")).alias("first"))
        .groupBy("first.key")
        .agg(F.collect_list("first.start").alias("starts"))
    )


def _lines() -> Column:
    return F.coalesce(F.split("text", "\n"), F.array())


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def unrepeated_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate three-line windows removed."""
    cleaned = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), window=3
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")
