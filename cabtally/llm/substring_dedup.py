"""Substring deduplication across documents, using relative Lempel-Ziv parsing.

A document's reference is all text with a smaller `doc_id`. The window index identifies every reference
block that could produce a long factor (match), so only those blocks are fetched. The document is then
greedily factorized against them at word level, and its long factors become the spans to remove. Hashes
only find candidates: every match is verified word by word before it is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm.batches import apply_arrow_udf, to_struct_array
from cabtally.llm.columns import WHITE_SPACE, unique_column_name, with_struct_fields
from cabtally.llm.tables import read_documents
from cabtally.llm.window_index import find_shared_runs
from cabtally.workspace import store

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
# Words within a block are space-separated. A newline token never equals a word, so matches cannot span blocks.
_BLOCK_SEPARATOR = " \n "
_IS_WORD_BYTE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of `window` or more words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    The remaining `text` keeps its formatting. Adds or replaces `n_words`, `n_removed` and the removed
    word `spans` (zero-based, end-exclusive). All rows and other columns are preserved.

    Null text stays null and has zero words. Rows with the same id are not matched against each other,
    so duplicate rows get the same result. Rows with a null id are neither edited nor used as a reference.
    Long texts are not truncated, texts shorter than a window are unchanged, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")

    def deduplicate_batch(texts: pa.Array, references: pa.Array) -> pa.Array:
        cleaned_texts, n_words, spans = zip(
            *map(
                _deduplicate_text,
                texts.to_pylist(),
                references.to_pylist(),
                [window] * len(texts),
            )
        )
        return to_struct_array(
            text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            n_words=pa.array(n_words, pa.int64()),
            n_removed=pa.array(
                [sum(end - start for start, end in doc_spans) for doc_spans in spans],
                pa.int64(),
            ),
            spans=pa.array(spans, _SPANS_ARROW_TYPE),
        )

    target_col = unique_column_name(docs, "target")
    reference_col = unique_column_name(docs, "reference")
    references_df = build_reference_blocks(docs, window).toDF(target_col, reference_col)
    joined_df = docs.join(references_df, F.col("doc_id") == F.col(target_col), "left")
    result_struct = apply_arrow_udf(
        docs.sparkSession,
        deduplicate_batch,
        _RESULT_SCHEMA,
        F.col("text").cast("binary"),
        F.col(reference_col).cast("binary"),
    )
    return with_struct_fields(joined_df, result_struct).drop(target_col, reference_col)


def build_reference_blocks(docs: DataFrame, window: int) -> DataFrame:
    """Build a `reference` for each `target` with matches: blocks of earlier text covering its duplicate windows.

    Reference size scales with the target's length, not with the number of documents that share the text.
    """
    texts_df = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
        .toDF("doc_id", "text")
        .dropna()
    )
    runs_df = store(find_shared_runs(texts_df, window))

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets, blocks = [], []
            for source in batch.to_pylist():
                words = source["text"].split()
                for run in source["runs"]:
                    targets.append(run["target"])
                    blocks.append(
                        b" ".join(
                            words[
                                run["start"] : run["start"]
                                + run["windows"]
                                + window
                                - 1
                            ]
                        )
                    )
            yield pa.record_batch(
                {
                    "target": pa.array(targets, pa.int64()),
                    "block": pa.array(blocks, pa.binary()),
                }
            )

    sources_df = texts_df.join(runs_df, F.col("doc_id") == F.col("source")).select(
        "text", "runs"
    )
    blocks_df = sources_df.mapInArrow(extract_blocks, "target bigint, block binary")
    reference = F.array_join(
        F.collect_set(F.col("block").cast("string")), _BLOCK_SEPARATOR
    )
    return store(blocks_df.groupBy("target").agg(reference.alias("reference")))


def find_long_factors(
    words: list[bytes], reference: list[bytes], window: int
) -> Iterator[tuple[int, int]]:
    """Greedily parse `words` and yield the (start, end) of each factor of at least `window` words.

    A match may start inside a factor and extend past its end, so parsing resumes at the first
    window that crosses the factor's end rather than at the end itself.
    """
    index = dict(zip(_window_keys(reference, window), count()))
    next_start = 0
    for start, ref_start in enumerate(map(index.get, _window_keys(words, window))):
        if ref_start is not None and start >= next_start:
            length = 0
            max_length = min(len(words) - start, len(reference) - ref_start)
            while (
                length < max_length
                and words[start + length] == reference[ref_start + length]
            ):
                length += 1
            if length >= window:
                yield start, start + length
                next_start = start + length - window + 1


def _window_keys(words: list[bytes], window: int) -> Iterator[int]:
    return map(hash, zip(*(islice(words, offset, None) for offset in range(window))))


def _deduplicate_text(
    text: bytes | None, reference: bytes | None, window: int
) -> tuple[bytes | None, int, list]:
    """Return the deduplicated text, the original word count and the merged spans of its long factors."""
    words, spans = (text or b"").split(), []
    for start, end in (
        find_long_factors(words, reference.split(b" "), window) if reference else ()
    ):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return _remove_spans(text, spans) if spans else text, len(words), spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove word spans, keeping the whitespace on whichever side of each has more newlines.

    For a span at the start or end of the text, the whitespace on both sides is dropped.
    """
    word_boundaries = np.flatnonzero(
        np.diff(
            _IS_WORD_BYTE[np.frombuffer(text, np.uint8)], prepend=False, append=False
        )
    )
    # Byte ranges of the whitespace before each word and after the last one.
    gaps = np.concatenate([[0], word_boundaries, [len(text)]]).reshape(-1, 2)
    parts, offset = [], 0
    for start, end in spans:
        parts.append(text[offset : gaps[start, 0]])
        if start > 0 and end < len(gaps) - 1:
            parts.append(
                max(
                    text[slice(*gaps[start])],
                    text[slice(*gaps[end])],
                    key=lambda gap: gap.count(b"\n"),
                )
            )
        offset = gaps[end, 1]
    return b"".join([*parts, text[offset:]])


def unrepeated_words_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate with 13-word windows and return each document's word counts and a hash of its remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
