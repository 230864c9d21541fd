"""Main text extraction for web pages by detecting and removing site templates.

Each block-level subtree is hashed, and Spark counts the pages per host that contain it. Subtrees found
on a large fraction of a host's pages form its template. Only hashes are shuffled, after partial
aggregation within each task. The threshold also bounds the template size: it cannot exceed the host's
average number of subtrees per page divided by that fraction.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm.batches import apply_arrow_udf
from cabtally.llm.columns import sanitize_text
from cabtally.llm.html_outline import PROSE_TAGS, parse_outline
from cabtally.llm.main_text import extract_article_text
from cabtally.llm.tables import read_pages
from cabtally.operators.lookups import LookupTable
from cabtally.workspace import store

_HASHES_SCHEMA = "page bigint, layout array<bigint>, prose array<bigint>"
_HASHES_ARROW_TYPE = pa.struct(
    {"page": pa.int64(), "layout": pa.list_(pa.int64()), "prose": pa.list_(pa.int64())}
)


class RecurrenceThreshold(NamedTuple):
    """Minimum count (`pages`) and fraction (`share`) of a host's pages that must contain a template subtree."""

    pages: int
    share: float

    def is_met(self) -> Column:
        return (F.col("pages") >= self.pages) & (
            F.col("pages") / F.col("host_pages") >= self.share
        )


LAYOUT_THRESHOLD = RecurrenceThreshold(pages=3, share=0.3)
# Articles quote and copy each other, so paragraphs and anything inside an article need a higher threshold.
PROSE_THRESHOLD = RecurrenceThreshold(pages=5, share=0.8)


def host() -> Column:
    """Extract the lowercase host from `url` without user info or port, or an empty string if it has none."""
    return F.lower(
        F.regexp_extract(
            sanitize_text("url"),
            r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?(\[.*?\]|[^/?#:]*)",
            1,
        )
    )


def detect_site_templates(
    pages: DataFrame,
    layout_threshold: RecurrenceThreshold = LAYOUT_THRESHOLD,
    prose_threshold: RecurrenceThreshold = PROSE_THRESHOLD,
) -> DataFrame:
    """Return the `template` subtree hashes for each `host` that has a template. Duplicate pages count once."""
    hashes = apply_arrow_udf(
        pages.sparkSession, _hash_subtrees, _HASHES_SCHEMA, sanitize_text("html")
    )
    hashed_pages = pages.where(host() != "").select(
        host().alias("host"), hashes.alias("hashes")
    )
    distinct_pages = store(
        hashed_pages.select("host", "hashes.*")
        .dropna()
        .dropDuplicates(["host", "page"])
    )
    host_page_counts = LookupTable(
        distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages")), ["host"]
    )

    subtrees = distinct_pages.unpivot(
        "host", ["layout", "prose"], "kind", "hashes"
    ).withColumn("hash", F.explode("hashes"))
    subtree_counts = subtrees.groupBy("host", "kind", "hash").agg(
        F.count("*").alias("pages")
    )
    recurring = host_page_counts.attach(
        subtree_counts.where(
            F.col("pages") >= min(layout_threshold.pages, prose_threshold.pages)
        )
    )
    in_template = F.when(F.col("kind") == "prose", prose_threshold.is_met()).otherwise(
        layout_threshold.is_met()
    )
    return (
        recurring.where(in_template)
        .groupBy("host")
        .agg(F.collect_list("hash").alias("template"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return the `page_id`, `url`, main `text` and `n_chars` of each row, ignoring other columns.

    Removes the site template and any menus, headers, footers, sidebars, notices, ads, forms, scripts
    and comments identifiable from markup. HTML character references are decoded, whitespace within a
    block is collapsed to one space, and each block or `<br>` starts a new line.

    If `templates` is not given, it is detected from `pages`. Pages whose `html` is null or has no text
    produce an empty string, and pages without a host have no template. Duplicate rows are preserved,
    long pages are never truncated, and empty input produces empty output.
    """
    lookup = LookupTable(
        detect_site_templates(pages) if templates is None else templates, ["host"]
    )
    joined = lookup.attach(
        pages.select("page_id", "url", "html", host().alias("host")), "left"
    )
    text = apply_arrow_udf(
        pages.sparkSession,
        _extract_text_batch,
        "string",
        sanitize_text("html"),
        "template",
    )
    return joined.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def _hash_subtrees(pages: pa.Array) -> pa.Array:
    page_hashes = []
    for html in pages.to_pylist():
        root, *elements = parse_outline(html).elements
        layout_hashes, prose_hashes = set(), set()
        for element in elements:
            if element.hash is not None:
                (
                    prose_hashes
                    if element.in_article or element.tag in PROSE_TAGS
                    else layout_hashes
                ).add(element.hash)
        page_hashes.append((root.hash, list(layout_hashes), list(prose_hashes)))
    return pa.array(page_hashes, _HASHES_ARROW_TYPE)


def _extract_text_batch(pages: pa.Array, templates: pa.Array) -> pa.Array:
    pairs = zip(pages.to_pylist(), templates.to_pylist())
    return pa.array(
        [
            extract_article_text(parse_outline(html), set(template or ()))
            for html, template in pairs
        ],
        pa.string(),
    )


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_pages(spark, data_dir))
