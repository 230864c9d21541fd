"""Test substring deduplication against a brute-force comparison of all word windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cabtally.llm import parcels, window_index
from cabtally.llm.substring_dedup import (
    find_long_factors,
    build_reference_blocks,
    remove_repeated_passages,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)


def compute_reference_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in get_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return results


def assert_matches_reference(docs, rows, window):
    results = remove_repeated_passages(docs, window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in results
    ]
    assert_same_rows(actual, compute_reference_dedup(rows, window))
    return results


@pytest.mark.parametrize(
    ("window", "words"), [(13, "ab"), (4, "abcdefg"), (1, range(3000))]
)
def test_random_small_vocabulary_texts_match_reference(
    spark, monkeypatch, many_tasks, small_batches, window, words
):
    monkeypatch.setattr(window_index, "OCCURRENCES_PER_STEP", 100)
    rng = random.Random(window)
    texts = [
        " ".join(map(str, rng.choices(words, k=rng.randrange(70)))) for _ in range(120)
    ]
    rows = [(rng.randrange(-50, 50) * 2**40, text) for text in texts + texts[:15]]
    results = assert_matches_reference(documents(spark, rows), rows, window)
    assert any(0 < row.n_removed < row.n_words for row in results)


def test_handles_bucket_count_above_fan_out(spark, monkeypatch, small_batches):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    monkeypatch.setattr(window_index, "BUCKET_BYTES", 400)
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices("abcdefg", k=50))) for doc_id in range(80)]
    assert_matches_reference(documents(spark, rows), rows, 4)


def test_handles_edge_case_long_and_periodic_texts(spark):
    long_text = " ".join(map(str, range(150_000)))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, long_text),
        (51, f"new {long_text} new"),
        (52, "la " * 30_000),
        (53, "la " * 40_000),
    ]
    rows += [
        (None, "p q r s"),
        (60, "p q r s"),
        (60, "p q r s"),
        (None, long_text[:99]),
    ]
    results = assert_matches_reference(
        with_conflicting_columns(
            documents(spark, rows), "target reference source fields spans"
        ),
        rows,
        3,
    )
    assert {(row.target, row.reference, row.fields) for row in results} == {
        ("target", "reference", "fields")
    }
    assert all((row.doc_id, row.text) in rows for row in results if not row.n_removed)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\ty a  b\nc\n\nz "), (3, "a b c\nx a b c w\na b c\n")]
    results = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in results] == ["a b c", " x\ty\n\nz ", "x w"]
    assert [list(map(tuple, row.spans)) for row in results] == [
        [],
        [(2, 5)],
        [(0, 3), (4, 7), (8, 11)],
    ]


def test_finds_match_spanning_factor_boundary():
    reference = b"a b c d \n c d e".split(b" ")
    assert list(find_long_factors(b"a b c d e f".split(), reference, 3)) == [
        (0, 4),
        (2, 5),
    ]


def test_shared_passage_is_fetched_once_per_document(spark, small_batches):
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "concat('own', id, ' one two three four') AS text"
    )
    assert_same_rows(
        build_reference_blocks(docs, 3),
        [(doc_id, "one two three four") for doc_id in range(1, 400)],
    )
    runs = window_index.find_shared_runs(
        docs.withColumn("text", F.col("text").cast("binary")), 3
    )
    assert runs.agg(F.max(F.size("runs"))).first()[0] <= 2
