"""Language identification: predict the language whose context tree encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.llm.batches import (
    limit_arrow_batch_size,
    flatten_bytes,
    apply_arrow_udf,
    to_struct_array,
)
from cabtally.llm.columns import unique_column_name, sanitize_text, with_struct_fields
from cabtally.llm.context_tree import MAX_ORDER, ContextTree, extract_ngrams
from cabtally.llm.tables import read_documents
from cabtally.operators.ordering import get_top_n_rows
from cabtally.workspace import store

UNDETERMINED = "und"
HELD_OUT_FOLD = 2
MAX_LANGUAGES = 2048
PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"

_LETTER_PATTERN = r"\p{L}"
# Digits, punctuation and whitespace carry little language signal, so map all non-letter ASCII to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language."""

    trees: dict[str, ContextTree]
    order: int

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column of `lang_pred`, `score` and `bits_per_byte`, computed over the full `text`.

        The score is the predicted language's probability, normalized over all languages plus a
        uniform-byte baseline, so text in an unknown script scores near 0. Ties are broken by language
        name. If the text is null or has no letters, or the model is empty, the prediction is `und`
        with score 0 and null `bits_per_byte`.
        """
        return apply_arrow_udf(spark, self._predict, PREDICTION_SCHEMA, sanitize_text())

    def _predict(self, texts: pa.Array) -> pa.Array:
        ngrams, offsets = _extract_text_ngrams(texts, self.order)
        lengths = np.diff(offsets)
        ngram_idx, unique_ngrams = pd.factorize(ngrams, sort=True)
        bits = np.zeros((max(len(self.trees), 1), len(texts)))
        for row, tree in zip(bits, self.trees.values()):
            row[lengths > 0] = np.add.reduceat(
                tree.code_lengths(unique_ngrams)[ngram_idx], offsets[:-1][lengths > 0]
            )

        min_bits = bits.min(axis=0)
        scores = np.exp2(
            -np.logaddexp2.reduce(min_bits - np.vstack([bits, 8 * lengths]))
        )
        has_prediction = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN)
        ) & bool(self.trees)
        labels = pa.array([UNDETERMINED, *self.trees]).take(
            np.where(has_prediction, bits.argmin(axis=0) + 1, 0)
        )
        bits_per_byte = pa.array(
            min_bits / np.maximum(lengths, 1), mask=~has_prediction
        )
        return to_struct_array(
            lang_pred=labels, score=scores * has_prediction, bits_per_byte=bits_per_byte
        )


def fit_language_model(
    labelled: DataFrame,
    order: int = 4,
    texts_per_language: int = 1000,
    sample_bytes: int = 16 * 2**20,
) -> LanguageModel:
    """Fit a model with contexts of up to `order` bytes on a bounded sample of `text` and `lang`.

    Whole texts are sampled round-robin across languages, in hash order, up to `texts_per_language`
    each and `sample_bytes` in total, which bounds the model size. Each language's first text is always
    included. Texts are deduplicated, and rows with no language or no letters are skipped. Raises
    ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}, not {order}")
    limit_arrow_batch_size(labelled.sparkSession)
    sample = _sample_training_texts(labelled, texts_per_language, sample_bytes)
    partial_counts = sample.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram bigint, times bigint"
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["times"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the `LanguageModel.prediction` fields as columns, replacing existing columns of the same names."""
    return with_struct_fields(docs, model.prediction(docs.sparkSession))


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows predicted to be in one of the model's languages with a score of at least `min_score`.

    Rows are returned unchanged. An empty model cannot classify, so it keeps every text with a letter.
    """
    if not model.trees:
        return docs.where(sanitize_text().rlike(_LETTER_PATTERN))
    prediction_col = unique_column_name(docs, "language")
    is_known = (F.col(prediction_col).lang_pred != UNDETERMINED) & (
        F.col(prediction_col).score >= min_score
    )
    return (
        docs.withColumn(prediction_col, model.prediction(docs.sparkSession))
        .where(is_known)
        .drop(prediction_col)
    )


def _sample_training_texts(
    labelled: DataFrame, texts_per_language: int, sample_bytes: int
) -> DataFrame:
    texts = labelled.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    texts = texts.where(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    ).withColumn("hash", F.xxhash64("text"))
    text_sizes = store(
        texts.select("lang", "hash", F.octet_length("text").alias("bytes")).distinct()
    )
    counts = text_sizes.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it can hardly name languages"
        )

    # Hashes are uniform, so prefilter to the lowest hash range expected to hold twice the texts needed.
    in_hash_range = F.col("hash") / 2.0**64 + 0.5 <= (
        2 * texts_per_language + 100
    ) / F.col("count")
    candidates = text_sizes.join(
        F.broadcast(labelled.sparkSession.createDataFrame(counts)), "lang"
    ).where(in_hash_range)
    ranked = get_top_n_rows(candidates, ["hash"], texts_per_language, by=["lang"])
    ranked = ranked.withColumn(
        "so_far", F.sum("bytes").over(Window.orderBy("position", "lang"))
    )
    sample_keys = ranked.where(
        (F.col("position") == 1) | (F.col("so_far") <= sample_bytes)
    ).select("lang", "hash")
    return (
        texts.join(F.broadcast(sample_keys), ["lang", "hash"])
        .select("lang", "text")
        .distinct()
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            ngrams, _ = _extract_text_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            )
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(unique_ngrams)),
                    "gram": unique_ngrams,
                    "times": counts,
                }
            )


def _extract_text_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-grams and per-text offsets, after lowercasing and collapsing word separators to one space."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = _BYTE_NORMALIZATION_TABLE[data]
    is_space = data == ord(" ")
    is_repeated_space = np.zeros(len(data) + 1, bool)
    is_repeated_space[1:-1] = is_space[1:] & is_space[:-1]
    is_repeated_space[offsets] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    return extract_ngrams(data[~is_repeated_space[:-1]], offsets, order), offsets


def corpus_fold() -> Column:
    """Assign each document to one of four roughly equal folds by hashing `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4


def languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, flagging those excluded from training as `held_out`."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"),
        fit_language_model(docs.where(corpus_fold() != HELD_OUT_FOLD)),
    )
    held_out = corpus_fold().eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")
