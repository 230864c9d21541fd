"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve
their input columns, regardless of name, and update `n_chars` when text is removed. Documents with no
words left after a removal are dropped. See each operator's docstring for how it handles null, empty and
very long texts, null IDs and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm.bpe import read_tokenizer
from cabtally.llm.language import fit_language_model, filter_known_languages
from cabtally.llm.line_dedup import remove_repeated_lines
from cabtally.llm.packing import SequenceCapacity, pack_documents
from cabtally.llm.simhash import drop_near_duplicates
from cabtally.llm.substring_dedup import remove_repeated_passages
from cabtally.llm.tables import read_documents
from cabtally.workspace import store


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match no language learned from the labelled documents."""
    return filter_known_languages(docs, fit_language_model(docs))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, keeping the first occurrence."""
    return _unpack_nonempty_rows(remove_repeated_lines(_pack_row(docs), window=3))


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def dedupe_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document."""
    return _unpack_nonempty_rows(remove_repeated_passages(_pack_row(docs), window=13))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token IDs and their checksum, to a 1,024-token sequence."""
    return pack_documents(
        docs, read_tokenizer(), SequenceCapacity(tokens=1024)
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedupe_lines),
    ("simhash_near_dedup", dedupe_documents),
    ("substring_dedup", dedupe_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in a struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_nonempty_rows(deduplicated_df: DataFrame) -> DataFrame:
    """Restore the columns with updated text and length, dropping rows that deduplication left with no words."""
    row_struct = F.col("row").withField("text", F.col("text"))
    if "n_chars" in deduplicated_df.schema["row"].dataType.names:
        row_struct = row_struct.withField(
            "n_chars", F.expr("if(n_removed > 0, length(text), row.n_chars)")
        )
    return (
        deduplicated_df.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
        .select(row_struct.alias("row"))
        .select("row.*")
    )
