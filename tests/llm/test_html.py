"""Tests for main text extraction from synthetic and sample HTML pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabtally.llm.html_outline import parse_outline
from cabtally.llm.main_text import extract_article_text
from cabtally.llm.site_templates import extract_main_text, main_text_query
from cabtally.llm.tables import read_pages
from cabtally.operators import lookups
from tests.comparing import assert_same_rows
from tests.llm.made_up import with_conflicting_columns

ARTICLE_TEXT = "A story that is long enough to be the greater part of its page."
TAG_SOUP_PATTERN = (
    r"</?(p|li|td|h1|h2|a href|b|div|main|article|nav|form|script)>|[x <>'=&!-]"
)
PAGES = {
    "references and spaces": (
        "<p> a &amp;lt;\n\t&#x42;&nbsp;&eacute; <b>bo</b>ld 1 < 2</p>",
        "a &lt; B é bold 1 < 2",
    ),
    "open tags": (
        "<P>a<p><b>b<br>c<ul><li>d<li>e</ul>f</i></div><p",
        "a\nb\nc\nd\ne\nf",
    ),
    "scripts": (
        '<title>t</title><script>x="</p><p>"</script><!-- <p>c --><p title="a>b">shown<style>p{}',
        "shown",
    ),
    "hidden": (
        '<p hidden>a</p><p style="display: none">b</p><p title="hidden">c<svg/>d</p>',
        "cd",
    ),
    "furniture": (
        "<header><h1>Site</h1></header><nav>Menu</nav><div class=cookie-bar>Cookies</div><article><header><h1>Title"
        "</h1></header><p>Text</p><div id='adSlot'>Buy</div><aside>More</aside><form>Join</form><footer>Tags</footer>"
        "</article><section class='comments'><article>A much longer remark by a reader</article></section>",
        "Title\nText",
    ),
    "wrappers": (
        f"<form><div class='with-sidebar'><h1>Title</h1><p>{ARTICLE_TEXT}</p></div></form>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "plain boxes": (
        "<div><a href=/>Home</a> | <a href=/n>News</a></div>"
        f"<div class=x3ad9f><h1>Title</h1><p>{ARTICLE_TEXT}</div><div>Buy</div>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "no headline": (
        f"<div class='with-sidebar'><article class='tag-social'>{ARTICLE_TEXT}</article></div>",
        ARTICLE_TEXT,
    ),
    "only an advert": ("<div class=ad>Buy</div><article></article>", ""),
    "only a menu": ("<ul><li><a href=/>Home</a></ul>", ""),
    "deep": ("<div><b>" * 20_000 + "text" + "</i>" * 20_000, "text"),
    "a huge reference": (f"<p>a&#{'9' * 5000};", "a�"),
}


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_text_from_single_page(name):
    page_html, expected = PAGES[name]
    assert extract_article_text(parse_outline(page_html), set()) == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(st.from_regex(TAG_SOUP_PATTERN, fullmatch=True)))
def test_malformed_html_yields_normalized_non_empty_lines(fragments):
    text = extract_article_text(parse_outline("".join(fragments)), {0})
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_removes_template_text_per_host(
    spark, monkeypatch, many_tasks, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    template = "<div class=c{0}>Welcome</div><div><p><b>Note</b> {0}</p>{1}<p>Please subscribe</p></div>"
    quotes = ["<p>Quoted</p>" * (page_id < 5) for page_id in range(10)]
    rows = [
        (
            n,
            f"https://me@{'aA'[n % 2]}.example:8{n}/p {n}",
            template.format(n, quotes[n]),
        )
        for n in range(10)
    ]
    expected = [(n, f"Note {n}" + "\nQuoted" * (n < 5)) for n in range(10)]
    for page_id, url in enumerate(
        ["http://b.example/", *[None] * 6, *["no url"] * 6], 10
    ):
        rows.append((page_id, url, template.format(page_id, "")))
        expected.append((page_id, f"Welcome\nNote {page_id}\nPlease subscribe"))
    assert_same_rows(
        extract_main_text(pages(spark, rows)).select("page_id", "text"), expected
    )


def test_duplicate_pages_and_articles_are_not_treated_as_templates(spark):
    rows = [(1, "http://a.example/", "<div>Same page</div>")] * 9
    rows += [
        (
            2,
            "http://b.example/",
            f"<div>Visit {n}</div><article><p>Same article</article>",
        )
        for n in range(9)
    ]
    result_df = extract_main_text(pages(spark, rows)).select("page_id", "text")
    assert_same_rows(result_df, [(1, "Same page"), (2, "Same article")] * 9)


def test_handles_null_empty_and_very_long_pages(spark):
    rows = [
        (None, None, None),
        (1, "http://a.example", ""),
        (2, "http://a.example", "<p>é🙂" * 100_000),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "host template text hashes")
    )
    expected_texts = ["", "", "\n".join(["é🙂"] * 100_000)]
    assert_same_rows(
        result_df,
        [
            (page_id, url, text, len(text))
            for (page_id, url, _), text in zip(rows, expected_texts)
        ],
    )


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page_html in read_pages(spark, medium_dir).collect():
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(main_text_query(spark, medium_dir), expected)
