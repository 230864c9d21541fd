"""Tests for the corpus CLI, chaining commands so that one reads another's output."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabtally.llm.cli import main
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, tmp_path, small_dir):
    """Run a CLI command and read its output, expanding `~` to `tmp_path` and `@` to `small_dir`."""

    def run_and_read(command: str, options: str = ""):
        args = command.replace("~", str(tmp_path)).replace("@", small_dir).split()
        assert main([*args, *options.split()]) == 0
        return spark.read.parquet(args[-1])

    return run_and_read


def test_each_cleaning_step_reduces_total_text_length(run):
    steps = [
        "identify @/documents.parquet @/documents.parquet ~/0",
        "dedupe-documents ~/0 ~/1",
        "dedupe-lines ~/1 ~/2",
        "dedupe-passages ~/2 ~/3",
    ]
    sizes = [run(step).agg(F.sum(F.length("text"))).first()[0] for step in steps]
    assert sizes == sorted(set(sizes), reverse=True) and sizes[-1] > sizes[0] / 2


def test_tokens_round_trip_and_are_all_packed_within_limits(run, spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    run("encode @/documents.parquet ~/ids")
    assert_same_rows(run("decode ~/ids ~/texts").select(docs_df.columns), docs_df)
    totals = run("count-tokens ~/texts ~/lengths").first()
    sequences = run(
        "pack ~/texts ~/packed", "--tokens 512 --pieces 3 --attention 100000"
    ).collect()
    assert (
        sum(len(row.ids) // 4 for row in sequences)
        == totals.total_tokens + totals.total_documents
    )
    assert all(sum(row.lengths) <= 512 and len(row.lengths) <= 3 for row in sequences)
    assert all(sum(length**2 for length in row.lengths) <= 100_000 for row in sequences)


def test_extract_and_search_commands(run):
    assert run("extract @/pages.parquet ~/texts").agg(F.min("n_chars")).first()[0] > 0
    result_df = run(
        "search product @/embeddings.parquet @/embeddings.parquet ~/near", "-k 2"
    )
    assert_same_rows(
        result_df.groupBy("query_id").count().select("count").distinct(), [(2,)]
    )
