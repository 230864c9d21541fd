"""Command-line interface for corpus processing. Each command reads Parquet input and writes a new table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabtally.cli.commands import NEW_OUTPUT_ARG, Commands, argument, run_command
from cabtally.llm import bpe, language, packing, simhash, token_counts
from cabtally.llm.cosine_search import nearest_by_cosine
from cabtally.llm.line_dedup import remove_repeated_lines
from cabtally.llm.site_templates import extract_main_text
from cabtally.llm.substring_dedup import remove_repeated_passages
from cabtally.llm.voronoi_search import top_inner_products
from cabtally.sinks.folders import create_table

commands = Commands()

DOCUMENTS_ARG = argument("documents", "a Parquet table with doc_id and text")
TOKENIZER_ARG = argument(
    "--tokenizer",
    f"a byte-level BPE file instead of $TOKENIZER_DIR/{bpe.DEFAULT_TOKENIZER_FILE}",
)
SEARCH_METHODS = {"cosine": nearest_by_cosine, "product": top_inner_products}


@commands.add(
    argument("pages", "a Parquet table with page_id, url and html"), NEW_OUTPUT_ARG
)
def extract(spark: SparkSession, pages: str, output: str) -> None:
    """Extract the main text of web pages."""
    create_table(extract_main_text(spark.read.parquet(pages)), output)


@commands.add(
    argument("labelled", "a Parquet table with text and lang to learn from"),
    DOCUMENTS_ARG,
    NEW_OUTPUT_ARG,
)
def identify(spark: SparkSession, labelled: str, documents: str, output: str) -> None:
    """Identify the language of each document."""
    model = language.fit_language_model(spark.read.parquet(labelled))
    create_table(
        language.identify_languages(spark.read.parquet(documents), model), output
    )


@commands.add(
    DOCUMENTS_ARG,
    NEW_OUTPUT_ARG,
    argument("--window", "the lines of a window", type=int, default=3),
)
def dedupe_lines(spark: SparkSession, documents: str, output: str, window: int) -> None:
    """Remove duplicate sequences of lines, keeping the first occurrence."""
    create_table(remove_repeated_lines(spark.read.parquet(documents), window), output)


@commands.add(
    DOCUMENTS_ARG,
    NEW_OUTPUT_ARG,
    argument("--radius", "the most bits in which copies differ", type=int, default=3),
)
def dedupe_documents(
    spark: SparkSession, documents: str, output: str, radius: int
) -> None:
    """Keep one document from each group of near-duplicates."""
    create_table(
        simhash.drop_near_duplicates(spark.read.parquet(documents), radius=radius),
        output,
    )


@commands.add(
    DOCUMENTS_ARG,
    NEW_OUTPUT_ARG,
    argument("--window", "the fewest words of a passage", type=int, default=13),
)
def dedupe_passages(
    spark: SparkSession, documents: str, output: str, window: int
) -> None:
    """Remove passages that appear in earlier documents."""
    create_table(
        remove_repeated_passages(spark.read.parquet(documents), window), output
    )


@commands.add(DOCUMENTS_ARG, NEW_OUTPUT_ARG, TOKENIZER_ARG)
def encode(
    spark: SparkSession, documents: str, output: str, tokenizer: str | None
) -> None:
    """Replace each text with its token ids."""
    create_table(
        bpe.encode_texts(
            spark.read.parquet(documents), bpe.read_tokenizer(tokenizer)
        ).drop("text"),
        output,
    )


@commands.add(
    argument("encoded", "a Parquet table with ids"), NEW_OUTPUT_ARG, TOKENIZER_ARG
)
def decode(
    spark: SparkSession, encoded: str, output: str, tokenizer: str | None
) -> None:
    """Replace token ids with the decoded text."""
    create_table(
        bpe.decode_ids(spark.read.parquet(encoded), bpe.read_tokenizer(tokenizer)).drop(
            "ids"
        ),
        output,
    )


@commands.add(DOCUMENTS_ARG, NEW_OUTPUT_ARG, TOKENIZER_ARG)
def count_tokens(
    spark: SparkSession, documents: str, output: str, tokenizer: str | None
) -> None:
    """Write a histogram of document lengths, with the tokens retained at each context limit."""
    counts = token_counts.count_tokens(
        spark.read.parquet(documents), bpe.read_tokenizer(tokenizer)
    )
    create_table(token_counts.length_histogram(counts), output)


@commands.add(
    DOCUMENTS_ARG,
    NEW_OUTPUT_ARG,
    TOKENIZER_ARG,
    argument(
        "--end-id",
        "the id that follows each document",
        type=int,
        default=packing.DEFAULT_EOS_ID,
    ),
    argument("--tokens", "the most tokens in a sequence", type=int, default=1024),
    argument("--pieces", "the most pieces of documents in a sequence", type=int),
    argument(
        "--attention",
        "the greatest sum of the squared lengths of a sequence's pieces",
        type=int,
    ),
)
def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str | None,
    end_id: int,
    **limits: int,
) -> None:
    """Pack documents into training sequences, one per row."""
    docs = spark.read.parquet(documents)
    capacity = packing.SequenceCapacity(**limits)
    pieces = packing.pack_documents(
        docs, bpe.read_tokenizer(tokenizer), capacity, end_id
    )
    create_table(packing.assemble_sequences(pieces), output)


@commands.add(
    argument(
        "measure",
        "cosine, or the inner product in steps of 1/1024",
        choices=list(SEARCH_METHODS),
    ),
    argument("queries", "a Parquet table with vec_id and embedding"),
    argument("candidates", "another such table, or the same"),
    NEW_OUTPUT_ARG,
    argument("-k", "the neighbours of each query", type=int, default=10),
)
def search(
    spark: SparkSession,
    measure: str,
    queries: str,
    candidates: str,
    output: str,
    k: int,
) -> None:
    """Find the k nearest neighbours of each query."""
    create_table(
        SEARCH_METHODS[measure](
            spark.read.parquet(queries), spark.read.parquet(candidates), k
        ),
        output,
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    return run_command(
        "cabtally.llm", "Text corpora for language models on Spark.", [commands], argv
    )
