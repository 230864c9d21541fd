"""Tests for the corpus queries: parity with reference SQL, empty inputs and recovery from executor loss."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cabtally.llm import bpe, language, packing, simhash, site_templates, token_counts
from cabtally.llm.cosine_search import cosine_neighbours_query
from cabtally.llm.cosine_search_sql import COSINE_NEIGHBOURS
from cabtally.llm.line_dedup import unrepeated_lines_query
from cabtally.llm.line_dedup_sql import DEDUPLICATED_LINES
from cabtally.llm.substring_dedup import unrepeated_words_query
from cabtally.llm.substring_dedup_sql import DEDUPLICATED_WORDS
from cabtally.llm.voronoi_search import top_products_query
from cabtally.llm.voronoi_search_sql import TOP_PRODUCTS
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    cosine_neighbours_query: COSINE_NEIGHBOURS,
    top_products_query: TOP_PRODUCTS,
    unrepeated_lines_query: DEDUPLICATED_LINES,
    unrepeated_words_query: DEDUPLICATED_WORDS,
}
QUERIES_WITHOUT_SQL = [
    language.languages_query,
    simhash.near_duplicates_query,
    token_counts.length_histogram_query,
    site_templates.main_text_query,
    bpe.round_trip_query,
    packing.packing_plan_query,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "pages", "embeddings"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_before_and_after_shuffle_file_loss(
    spark, medium_dir, many_tasks, query
):
    result_df = query(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, QUERIES_WITH_SQL[query])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, medium_dir, QUERIES_WITH_SQL[query])


@pytest.mark.parametrize("query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
