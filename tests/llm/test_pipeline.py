"""Tests that each pipeline stage handles its target data quality issue and leaves other documents unchanged."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cabtally.llm.tables import read_documents
from cabtally.workspace import store
from tests.comparing import assert_same_rows
from tests.llm.made_up import with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def prose(spark, medium_dir) -> list[str]:
    """Return 500-word passages with disjoint vocabularies."""
    english_rows = (
        read_documents(spark, medium_dir)
        .where("lang = 'en'")
        .orderBy("doc_id")
        .collect()
    )
    words = list(
        dict.fromkeys(
            word for row in english_rows for word in row.text.split() if word.isalpha()
        )
    )
    return [" ".join(words[start : start + 500]) for start in range(0, 6000, 500)]


def test_each_stage_changes_only_targeted_documents(
    spark, prose, tmp_path, library_tokenizer
):
    three_lines = "\n".join(prose[:3])
    texts = {
        1: three_lines,
        2: prose[3],
        3: f"{prose[4]}\n\n {prose[5]} ",
        4: "1234 5678",
        5: None,
        6: f"{prose[6]}\n{three_lines}",
        7: three_lines,
        8: prose[3].upper(),
        9: f"{prose[7]} {prose[4]} {prose[8]}",
        None: prose[9],
    }
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text))
        for doc_id, text in texts.items()
    ]
    source_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "row n_removed key"
    )
    source_df.write.parquet(f"{tmp_path}/documents.parquet")

    expected_changes = [
        ({4, 5}, {}),
        ({7}, {6: prose[6]}),
        ({8}, {}),
        (set(), {9: f"{prose[7]} {prose[8]}"}),
    ]
    docs_df = input_df = read_documents(spark, str(tmp_path))
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        assert docs_df.dtypes == input_df.dtypes
        expected = [
            (doc_id, text, len(text), "row", "n_removed", "key")
            for doc_id, text in texts.items()
        ]
        assert_same_rows(docs_df.drop("lang", "source"), expected)

    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert_same_rows(
        token_counts_df,
        [
            (doc_id, len(library_tokenizer.encode(text).ids) + 1)
            for doc_id, text in texts.items()
        ],
    )


def test_duplicate_rows_are_packed_once(spark, prose, tmp_path):
    source_df = spark.createDataFrame(
        [(1, prose[0][:200], "en", "a", 200)] * 3, DOCS_SCHEMA
    )
    source_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "piece"), [(1, 0)]
    )
