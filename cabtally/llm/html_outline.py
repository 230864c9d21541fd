"""Parse an HTML page into text runs and elements, with a subtree hash for each block element.

The parser is single-pass and non-recursive. It tolerates the malformed HTML of real pages, including
unclosed tags, unmatched end tags and input truncated in the middle of a tag.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new text block: prose elements and layout containers.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd td th tr pre blockquote caption figcaption address summary".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "main article section div center header footer nav aside menu hgroup form fieldset details dialog "
    "figure ul ol dl table thead tbody tfoot".split()
)
# Void elements, which have no end tag, and document-level elements, whose tags are optional.
_VOID_AND_ROOT_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning the text runs from `start` to `end`. `hash` is None unless it is a block with text."""

    tag: str
    attributes: str
    parent: Element | None
    start: int
    end: int = 0
    hash: int | None = None
    in_article: bool = False


@dataclass
class Outline:
    """A parsed page: decoded text `runs` with None between blocks, and `elements` in document order, root first."""

    runs: list[str | None] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    """Parse HTML into an outline, skipping comments, scripts, styles and other content not rendered as page text."""
    parser, position = _OutlineParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.text(html[position:])
    return parser.finish()


class _OutlineParser:
    """Builds an `Outline` from text and tag events.

    A block's hash covers its path of block tags, its words and the hashes of its child blocks.
    Attributes and inline markup are excluded because menus use them to highlight the current page.
    """

    def __init__(self) -> None:
        root = Element("", "", None, 0)
        self._outline = Outline(elements=[root])
        self._open, self._open_tags = [root], Counter()
        # Stack of open blocks: (element, path hash, accumulated text and child hashes).
        self._blocks: list[tuple[Element, int, list[str]]] = [(root, 0, [])]

    def text(self, text: str) -> None:
        # Truncate numeric character references to eight digits, which is already outside the Unicode
        # range. Thousands of digits would exceed Python's integer conversion limit.
        text = unescape(
            re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
        )
        self._outline.runs.append(text)
        self._blocks[-1][2].append(text)

    def start_tag(self, tag: str, attributes: str) -> None:
        runs = self._outline.runs
        if tag in BLOCK_TAGS or tag == "hr":
            while (
                block := self._blocks[-1][0]
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(block.tag)
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            runs.append(None)
        if (
            tag in _VOID_AND_ROOT_TAGS
            or tag in ("svg", "math")
            and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        element = Element(
            tag,
            attributes,
            parent,
            len(runs),
            in_article=parent.in_article or tag == "article",
        )
        self._outline.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(
                (element, xxh3_64_intdigest(tag.encode(), self._blocks[-1][1]), [])
            )

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            innermost = self._blocks[-1][0].tag
            self._close_through(
                innermost if tag in HEADING_TAGS and innermost in HEADING_TAGS else tag
            )
            self._outline.runs.append(None)
        elif self._open_tags[tag]:
            # An inline end tag must not close a block that was opened inside its element.
            while self._open[-1].tag not in BLOCK_TAGS and self._close() != tag:
                pass

    def finish(self) -> Outline:
        while self._open:
            self._close()
        return self._outline

    def _close_through(self, tag: str) -> None:
        while self._open_tags[tag] and self._close() != tag:
            pass

    def _close(self) -> str:
        element = self._open.pop()
        element.end = len(self._outline.runs)
        self._open_tags[element.tag] -= 1
        if element is self._blocks[-1][0]:
            _, path_hash, parts = self._blocks.pop()
            if normalized_text := " ".join("".join(parts).split()):
                element.hash = (
                    xxh3_64_intdigest(normalized_text.encode(), path_hash) >> 1
                )
                if self._blocks:
                    self._blocks[-1][2].append(f" <{element.hash}> ")
        return element.tag
