"""Tests for sliding-window line deduplication against hand-computed results."""

from __future__ import annotations

import pytest

from cabtally.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns

# Each case is (input texts, expected texts), ordered by doc_id, with "|" standing for a newline.
CASES = {
    "a later copy goes": (["a|b|c", "x|a|b|c|y", "a|b|c"], ["a|b|c", "x|y", ""]),
    "two lines are too few": (
        ["a|b|c", "a|b|x|b|c", "a|b"],
        ["a|b|c", "a|b|x|b|c", "a|b"],
    ),
    "overlapping windows merge": (
        ["a|b|c", "c|d|e", "x|a|b|c|d|e"],
        ["a|b|c", "c|d|e", "x"],
    ),
    "a repeat within one text goes": (["a|b|c|x|a|b|c"], ["a|b|c|x"]),
    "windows are judged on the input": (
        ["a|b|c", "a|b|c|d", "b|c|d|e"],
        ["a|b|c", "d", "e"],
    ),
    "blank lines and margins hide nothing": (
        ["a|b|c", "x|| a\r||b|\t|c||y"],
        ["a|b|c", "x|||y"],
    ),
    "blank lines make no window": (["a||||b", "c||||d"], ["a||||b", "c||||d"]),
}


@pytest.mark.parametrize("name", CASES)
def test_removes_duplicate_line_windows(spark, name):
    input_texts, expected_texts = (
        [text.replace("|", "\n") for text in texts] for texts in CASES[name]
    )
    result_df = remove_repeated_lines(
        documents(spark, reversed(list(enumerate(input_texts))))
    )
    assert_same_rows(result_df.select("doc_id", "text"), enumerate(expected_texts))


def test_preserves_edge_case_texts_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS)),
        "key firsts lines filled Kept start hash n_removed",
    )
    result_df = remove_repeated_lines(docs_df)
    assert_same_rows(result_df.drop("n_lines", "n_removed"), docs_df.drop("n_removed"))
    expected = [
        (0 if text is None else text.count("\n") + 1, 0) for text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(result_df.select("n_lines", "n_removed"), expected)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs_df = documents(spark, [(doc_id, "a\nb\nc") for doc_id in (None, 7, 7, 9, 9)])
    expected = [(None, 3), (7, 0), (7, 0), (9, 3), (9, 3)]
    assert_same_rows(
        remove_repeated_lines(docs_df).select("doc_id", "n_removed"), expected
    )


def test_deduplicates_very_long_text(spark):
    long_text = "\n".join(map(str, range(100_000)))
    result_df = remove_repeated_lines(
        documents(spark, [(1, long_text), (2, f"first\n{long_text}\nlast")])
    )
    assert_same_rows(
        result_df.where("text != ''").select("doc_id", "text"),
        [(1, long_text), (2, "first\nlast")],
    )
