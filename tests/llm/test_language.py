"""Tests for context trees against a reference PPM coder, and for held-out language identification accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabtally.llm.context_tree import ContextTree, extract_ngrams
from cabtally.llm.language import (
    fit_language_model,
    corpus_fold,
    identify_languages,
    filter_known_languages,
    languages_query,
)
from cabtally.llm.tables import read_documents
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, with_conflicting_columns

LABELLED_TEXTS = [
    ("en", "the quick brown fox jumps over the lazy dog and then the dog sleeps"),
    (
        "de",
        "der schnelle braune fuchs springt über den faulen hund und dann schläft der hund",
    ),
    (None, "καμία ετικέτα"),
    ("fr", None),
    ("es", "123"),
]
SMALL_ALPHABET_TEXTS = st.lists(
    st.text("abc", min_size=1, max_size=20).map(str.encode), min_size=1, max_size=4
)


def compute_reference_bits(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    counts = defaultdict(Counter)
    for padded in (bytes(order) + sample for sample in training_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                counts[padded[pos - depth : pos]][padded[pos]] += 1
    bits, padded = 0.0, bytes(order) + text
    for pos in range(order, len(padded)):
        excluded = set()
        for depth in range(order, -1, -1):
            if byte_counts := counts[padded[pos - depth : pos]]:
                total = sum(
                    count for byte, count in byte_counts.items() if byte not in excluded
                ) + len(byte_counts)
                bits -= math.log2(
                    byte_counts.get(padded[pos], len(byte_counts)) / total
                )
                if padded[pos] in byte_counts:
                    break
                excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def extract_all_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    return extract_ngrams(
        np.frombuffer(b"".join(texts), np.uint8),
        np.cumsum([0, *map(len, texts)]),
        order,
    )


@settings(deadline=None)
@given(
    SMALL_ALPHABET_TEXTS,
    st.lists(st.text("abcd", max_size=12).map(str.encode), max_size=3),
    st.integers(0, 6),
)
def test_code_lengths_match_reference_ppm_with_exclusion(training_texts, texts, order):
    tree = ContextTree(
        *np.unique(extract_all_ngrams(training_texts, order), return_counts=True), order
    )
    expected = sum(
        compute_reference_bits(training_texts, text, order) for text in texts
    )
    assert tree.code_lengths(extract_all_ngrams(texts, order)).sum() == pytest.approx(
        expected
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        spark.createDataFrame(LABELLED_TEXTS, "lang string, text string")
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions = (
        languages_query(spark, medium_dir)
        .join(read_documents(spark, medium_dir), "doc_id")
        .collect()
    )
    held_out_correct = [
        row.lang_pred == row.lang for row in predictions if row.held_out
    ]
    assert (
        0.2 < len(held_out_correct) / len(predictions) < 0.3
        and np.mean(held_out_correct) > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    relabelled_df = read_documents(spark, small_dir).withColumn(
        "lang", F.when(corpus_fold() == 2, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.withColumn("source", F.lit("other")).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        languages_query(spark, str(tmp_path)), languages_query(spark, small_dir)
    )


def test_handles_edge_case_texts_and_duplicate_rows(spark, model, small_batches):
    mostly_german = "the lazy dog " * 2000 + "der faule hund " * 40_000
    texts = [
        None,
        "",
        "12 - 34",
        "THE LAZY DOG",
        "der faule Hund",
        "der faule Hund",
        mostly_german,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, zip([0, 1, 2, None, 4, 4, 5], texts)), "score fields"
    )
    predictions = identify_languages(docs_df, model).collect()
    assert set(model.trees) == {"de", "en"}
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "de",
        "de",
        "de",
    ]
    assert [round(row.score, 2) for row in predictions] == [0, 0, 0, 1, 1, 1, 1]
    assert {row.fields for row in predictions} == {"fields"}


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(["the dog", "これは知らない言葉です", "42", None])),
        "language",
    )
    assert_same_rows(
        filter_known_languages(docs_df, model), [(0, "the dog", "language")]
    )
    empty_model = fit_language_model(docs_df.withColumn("lang", F.lit(None)))
    assert_same_rows(
        filter_known_languages(docs_df, empty_model).select("doc_id"), [(0,), (1,)]
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_df = spark.createDataFrame(
        [("b", "same words"), ("a", "same words")], "lang string, text string"
    )
    docs_df = documents(spark, [(1, "same words")])
    for labelled_df, expected in [
        (tied_df, ("a", 0.5)),
        (tied_df.limit(0), ("und", 0.0)),
    ]:
        assert_same_rows(
            identify_languages(docs_df, fit_language_model(labelled_df)).select(
                "lang_pred", "score"
            ),
            [expected],
        )


def test_training_sample_respects_limits_and_covers_every_language(spark):
    rows = [
        (lang, chr(base + offset) * 50)
        for lang, base in [("a", 97), ("b", 110)]
        for offset in range(10)
    ]
    labelled_df = spark.createDataFrame(rows, "lang string, text string")
    for limits, expected_count in [
        ({"texts_per_language": 3}, 3),
        ({"sample_bytes": 400}, 4),
        ({"sample_bytes": 1}, 1),
    ]:
        recognized_df = identify_languages(
            labelled_df, fit_language_model(labelled_df, **limits)
        ).where("bits_per_byte < 1")
        assert_same_rows(
            recognized_df.groupBy("lang_pred").count(),
            [("a", expected_count), ("b", expected_count)],
        )
