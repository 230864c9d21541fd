"""Article extraction for a single page, given the subtree hashes of its site template.

Template detection misses boilerplate that varies between pages, such as ads and comments, so this is
identified by its markup instead.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Collection, Iterable
from itertools import accumulate, groupby

from cabtally.llm.html_outline import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Outline,
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside dialog button select label template svg object".split()
)
BOILERPLATE_WORDS = frozenset(
    "navigation banner contentinfo complementary search dialog alert alertdialog "
    "nav navbar menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer "
    "sidebar aside widget related recommended share sharing social ad ads advert adverts advertisement "
    "advertising sponsor sponsored promo notice cookie cookies consent gdpr newsletter subscribe signup popup "
    "modal copyright comment comments reply replies".split()
)
# Link density at which a block is treated as a menu, on pages without an article element.
MENU_LINK_DENSITY = 0.6
# Minimum content around a headline, excluding the headline: a character count or a fraction of the page's text.
STORY_CHARACTERS, STORY_SHARE = 200, 0.2

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Ignore letters between digits, as in generated names such as "x3ad9f".
_NAME_WORD_PATTERN = re.compile(
    r"(?<![0-9])(?:[A-Z][a-z]++|(?<![A-Za-z])[a-z]++|[A-Z]++)(?![0-9]+[A-Za-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_article_text(outline: Outline, template_hashes: Collection[int]) -> str:
    """Return the article text with one block per line and whitespace collapsed."""
    page = _Page(outline)
    page.delete(
        element for element in outline.elements if element.hash in template_hashes
    )
    page.delete(page.furniture())
    content = page.story()
    if content.tag != "article" and template_hashes:
        # An article duplicated across pages can match the template, but is still this page's main content.
        fallback_page = _Page(outline)
        fallback_page.delete(fallback_page.furniture())
        if (article := fallback_page.story()).tag == "article":
            page, content = fallback_page, article
    blocks = groupby(
        page.runs[content.start : content.end], lambda run: run is not None
    )
    return "\n".join(
        filter(
            None,
            (" ".join("".join(runs).split()) for is_text, runs in blocks if is_text),
        )
    )


class _Page:
    """A page outline that supports deleting subtrees."""

    def __init__(self, outline: Outline) -> None:
        self.runs = list(outline.runs)
        self._elements = outline.elements
        self._root = outline.elements[0]
        self.delete([])

    def delete(self, elements: Iterable[Element]) -> None:
        """Clear the text of `elements`, which must be in document order."""
        cursor = 0
        for element in list(elements):
            for i in range(max(cursor, element.start), element.end):
                self.runs[i] = self.runs[i] and ""
            cursor = max(cursor, element.end)
        self._characters = [
            0,
            *accumulate(len(run.strip()) if run else 0 for run in self.runs),
        ]

    def size(self, element: Element) -> int:
        return self._characters[element.end] - self._characters[element.start]

    def _with_text(self, *tags: str) -> list[Element]:
        return [
            element
            for element in self._elements
            if element.tag in tags and self.size(element)
        ]

    def _starts(self, *tags: str) -> list[int]:
        return [element.start for element in self._with_text(*tags)]

    def furniture(self) -> Iterable[Element]:
        heading_starts = self._starts(*HEADING_TAGS)
        main_starts = self._starts("main")
        content_starts = self._starts("h1") or self._starts("article")[:1]
        for element in self._elements:
            if not (
                element.attributes
                or element.tag in BOILERPLATE_TAGS
                or element.tag == "form"
            ):
                continue
            is_hidden, signals = _get_boilerplate_signals(element)
            if (
                element.in_article
                and signals == {"header"}
                and _contains_any(element, heading_starts)
            ):
                signals = set()
            # A form or a class such as "with-sidebar" may wrap the whole page.
            may_be_content = element.in_article or 2 * self.size(element) > self.size(
                self._root
            )
            wraps_content = (
                _contains_any(element, main_starts)
                or may_be_content
                and _contains_any(element, content_starts)
            )
            if (
                is_hidden
                or signals
                and (element.tag in BOILERPLATE_TAGS or not wraps_content)
            ):
                yield element

    def story(self) -> Element:
        """Return the best `<article>` element, or remove menus and fall back to the content around the headline."""
        headline_starts = self._starts("h1")
        if articles := self._with_text("article"):
            return max(
                articles,
                key=lambda article: (
                    _contains_any(article, headline_starts),
                    self.size(article),
                ),
            )
        self.delete(self._menus())
        region = max(self._with_text("main"), key=self.size, default=self._root)
        min_chars = min(STORY_CHARACTERS, STORY_SHARE * self.size(region))
        region_headlines = [
            element
            for element in self._with_text("h1")
            if region.start <= element.start < region.end
        ]
        if len(region_headlines) != 1:
            return region
        content = headline = region_headlines[0]
        while (
            content is not region
            and content.parent
            and self.size(content) - self.size(headline) < min_chars
        ):
            content = content.parent
        return content

    def _menus(self) -> Iterable[Element]:
        link_chars, cursor = [0] * len(self.runs), 0
        for link in self._with_text("a"):
            for i in (
                range(max(cursor, link.start), link.end)
                if "href" in link.attributes.lower()
                else ()
            ):
                link_chars[i], cursor = (
                    self._characters[i + 1] - self._characters[i],
                    i + 1,
                )
        cumulative_link_chars = [0, *accumulate(link_chars)]
        for element in self._with_text(*(BLOCK_TAGS - PROSE_TAGS)):
            is_small = 2 * self.size(element) <= self.size(self._root)
            link_density = (
                cumulative_link_chars[element.end]
                - cumulative_link_chars[element.start]
            ) / self.size(element)
            if link_density == 1 or is_small and link_density >= MENU_LINK_DENSITY:
                yield element


def _contains_any(element: Element, starts: list[int]) -> bool:
    return bisect_left(starts, element.start) < bisect_left(starts, element.end)


def _get_boilerplate_signals(element: Element) -> tuple[bool, set[str]]:
    """Return whether the element is hidden, and any tag or keywords that suggest it is boilerplate."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(element.attributes)
    }
    has_hidden_style = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    signals = {
        word.lower() for word in _NAME_WORD_PATTERN.findall(names)
    } & BOILERPLATE_WORDS
    if element.tag in BOILERPLATE_TAGS or element.tag == "form":
        signals.add(element.tag)
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true",
        signals,
    )
