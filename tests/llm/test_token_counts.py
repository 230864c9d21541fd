"""Test length histogram statistics against values computed directly from the documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from cabtally.llm import token_counts
from cabtally.llm.tables import read_documents
from cabtally.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def test_counts_tokens_in_edge_case_rows(spark, tokenizer, library_tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, "long text " * 50_000),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), tokenizer
    )
    expected = [
        (doc_id, len(library_tokenizer.encode(text or "").ids)) for doc_id, text in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)


@pytest.mark.parametrize(("band_lengths", "shortest"), [(2**16, 5), (7, None)])
def test_truncated_totals_and_percentiles_match_brute_force(
    spark, monkeypatch, many_tasks, band_lengths, shortest
):
    monkeypatch.setattr(token_counts, "BAND_LENGTHS", band_lengths)
    input_lengths = [shortest, 150, *random.Random(3).choices(range(5, 90), k=98)]
    counts_df = with_conflicting_columns(
        spark.createDataFrame(zip(input_lengths), "n_tokens int"),
        "documents band tokens",
    )
    histogram = length_histogram(counts_df)
    lengths = sorted(length or 0 for length in input_lengths)

    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in range(160)
    }
    expected_totals = [
        (
            limit,
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
            sum(n > limit for n in lengths),
        )
        for limit in range(1, 160)
    ]
    assert_same_rows(truncated_totals(histogram, range(1, 160)), expected_totals)
    assert_same_rows(
        histogram.select("n_tokens", "truncated_tokens"),
        [(n, retained_tokens[n]) for n in set(lengths)],
    )
    percentiles = {rank / 100: lengths[max(rank - 1, 0)] for rank in range(101)}
    assert_same_rows(
        length_quantiles(histogram, list(percentiles)), percentiles.items()
    )


def test_histogram_matches_sample_corpus_lengths(spark, small_dir, library_tokenizer):
    lengths = [
        len(library_tokenizer.encode(row.text).ids)
        for row in read_documents(spark, small_dir).collect()
    ]
    actual = token_counts.length_histogram_query(spark, small_dir).collect()
    assert {row.n_tokens: row.documents for row in actual} == Counter(lengths)
    assert {(row.total_documents, row.total_tokens) for row in actual} == {
        (len(lengths), sum(lengths))
    }
    assert all(
        math.isclose(
            row.share_up_to * len(lengths), sum(n <= row.n_tokens for n in lengths)
        )
        for row in actual
    )
