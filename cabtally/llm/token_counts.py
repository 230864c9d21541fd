"""Corpus token statistics, derived from a single exact histogram of document lengths.

The corpus is tokenized once. The histogram has at most about sqrt(2 * total tokens) rows, and
suffix sums over it give totals, quantiles and the tokens retained under any context limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.llm.batches import apply_arrow_udf
from cabtally.llm.bpe import Tokenizer, read_tokenizer
from cabtally.llm.columns import sanitize_text
from cabtally.llm.tables import read_documents
from cabtally.workspace import store

# Cumulative sums are partitioned into length bands of this width. Lengths fit in 31 bits, so there are at most 2 ** 15 bands.
BAND_LENGTHS = 2**16


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full `text` (0 if null)."""

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts).value_lengths().cast(pa.int64())

    return docs.withColumn(
        "n_tokens",
        apply_arrow_udf(
            docs.sparkSession, count_batch_tokens, "bigint", sanitize_text()
        ),
    )


def length_histogram(token_counts_df: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct `n_tokens`.

    `documents` counts documents of exactly that length. `documents_from` and `tokens_from` total the
    documents of at least that length and their tokens. `share_up_to` is the fraction of documents of
    at most that length.

    `truncated_tokens` is the token total after truncating every document to that length. It drops by
    `documents_from` for each token the limit is lowered, down to `shorter_length` (the next smaller
    observed length, or 0), so the total for any limit can be derived.

    Null counts are treated as 0, duplicate rows are each counted, and empty input returns no rows.
    """
    by_length = token_counts_df.groupBy(
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens")
    )
    bins_df = store(by_length.agg(F.count("*").alias("documents"))).withColumns(
        {
            "tokens": F.col("n_tokens") * F.col("documents"),
            "band": F.floor(F.col("n_tokens") / BAND_LENGTHS),
        }
    )
    bands_df = bins_df.groupBy("band").agg(
        F.sum("documents").alias("documents"),
        F.sum("tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    band_window = Window.orderBy(F.desc("band"))
    higher_bands_window = band_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets_df = bands_df.select(
        "band",
        F.lead("longest", default=0).over(band_window).alias("longest_before"),
        *(
            F.coalesce(F.sum(name).over(higher_bands_window), F.lit(0)).alias(
                f"later_{name}"
            )
            for name in ("documents", "tokens")
        ),
        *(
            F.sum(name).over(all_bands_window).alias(f"total_{name}")
            for name in ("documents", "tokens")
        ),
    )

    length_desc_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    suffix_sums_df = bins_df.join(F.broadcast(band_offsets_df), "band").select(
        "n_tokens",
        F.coalesce(F.lead("n_tokens").over(length_desc_window), "longest_before").alias(
            "shorter_length"
        ),
        "documents",
        (F.sum("documents").over(length_desc_window) + F.col("later_documents")).alias(
            "documents_from"
        ),
        (F.sum("tokens").over(length_desc_window) + F.col("later_tokens")).alias(
            "tokens_from"
        ),
        "total_documents",
        "total_tokens",
    )
    return suffix_sums_df.withColumns(
        {
            "truncated_tokens": F.expr(
                "total_tokens - tokens_from + n_tokens * documents_from"
            ),
            "share_up_to": F.expr(
                "(total_documents - documents_from + documents) / total_documents"
            ),
        }
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of `n_tokens` for each `share` in [0, 1]."""
    if not all(0 <= share <= 1 for share in shares):
        raise ValueError(f"shares must be from 0 to 1, not {shares}")
    # Use decimals to avoid floating-point error: 0.07 of 100 documents must be exactly 7.
    decimal_shares = F.array(
        *(F.lit(Decimal(str(share))).cast("decimal(13,12)") for share in shares)
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_documents")), F.lit(1))
    n_shorter_docs = F.col("total_documents") - F.col("documents_from")
    contains_rank = rank.between(
        n_shorter_docs + 1, n_shorter_docs + F.col("documents")
    )
    quantiles_df = histogram.withColumn("share", F.explode(decimal_shares)).where(
        contains_rank
    )
    return quantiles_df.select(F.col("share").cast("double"), "n_tokens")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `kept_tokens`, `lost_tokens` and `cut_documents` after truncating to each positive `context_limit`."""
    if not all(limit > 0 for limit in limits):
        raise ValueError(f"limits must be positive, not {limits}")
    with_limits_df = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    # Select the bin of the shortest truncated documents, or of the longest documents if none are truncated.
    is_truncated = F.col("context_limit") < F.col("n_tokens")
    boundary_bins_df = with_limits_df.where("context_limit >= shorter_length").where(
        is_truncated | F.expr("documents = documents_from")
    )
    lost_tokens = F.expr("greatest(tokens_from - context_limit * documents_from, 0)")
    return boundary_bins_df.select(
        "context_limit",
        (F.col("total_tokens") - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        F.when(is_truncated, F.col("documents_from"))
        .otherwise(0)
        .alias("cut_documents"),
    )


def length_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `length_histogram` of all documents using the default tokenizer."""
    return length_histogram(
        count_tokens(read_documents(spark, data_dir), read_tokenizer())
    )
