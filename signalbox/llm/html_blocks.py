"""Split an HTML page into blocks of visible text, each linked to its node in the element tree.

The parser makes a single pass over the tags and tolerates problems common in crawled pages:
unclosed and unmatched tags, markup inside scripts, and arbitrarily deep nesting.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(.*?)(?:</\1[^>]*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Names with a letter after a digit are auto-generated. Keep them whole so "e1ad4" won't match "ad".
_NAME_TOKEN_PATTERN = re.compile(
    r"(?<![^\W_])[A-Za-z]*+[0-9]++[A-Za-z][^\W_]*|[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{64,};?")

# Tags grouped by how they render: inline, void (no content), or skipped (no readable text).
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tokens in class, id and role attributes that identify an advert, including inline ones.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle adsense advert advertisement adverts sponsored".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})
# Minimum length for text to count as a paragraph without sentence-ending punctuation.
MIN_PARAGRAPH_CHARS = 80


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``first`` to ``end`` (exclusive).

    ``names`` contains the word and number tokens of its class, id and role attributes.
    """

    tag: str
    names: frozenset[str]
    parent: Element | None
    depth: int
    first: int = 0
    end: int = 0

    @property
    def size(self) -> int:
        return self.end - self.first


@dataclass(eq=False)
class Block:
    """Text between two block-level tags, with whitespace collapsed and HTML entities decoded."""

    text: str
    links: int
    link_chars: int
    element: Element

    @property
    def ends_sentence(self) -> bool:
        return self.text[-1] in ".!?。…”"

    @cached_property
    def is_paragraph(self) -> bool:
        if self.element.tag in HEADING_TAGS or 2 * self.link_chars > len(self.text):
            return False
        return (
            self.ends_sentence
            or len(self.text) - self.link_chars >= MIN_PARAGRAPH_CHARS
        )

    @property
    def is_links(self) -> bool:
        return 3 * self.link_chars > len(self.text) and not self.is_paragraph


def build_range_sum(block_values: Iterable[int]) -> Callable[[Element], int]:
    """Return a function that sums the per-block values within an element in constant time."""
    prefix_sums = [0, *accumulate(block_values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def covered(elements: Iterable[Element], n_blocks: int) -> list[bool]:
    """Return a mask marking the blocks contained in any of ``elements``."""
    deltas = [0] * (n_blocks + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def parse_page(page: str) -> tuple[list[Block], list[Element], str]:
    """Return the page's blocks and elements, both in document order, and its title."""
    parser, position, title = _BlockParser(), 0, ""
    for markup in _MARKUP_PATTERN.finditer(page):
        parser.read(page[position : markup.start()])
        position = markup.end()
        raw_tag, raw_content, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_content and not title and raw_tag.lower() == "title":
            title = " ".join(_unescape_html(raw_content.partition(">")[2]).split())
    parser.read(page[position:])
    parser.end_block()
    for _, element, _, _ in parser.stack:
        element.end = len(parser.blocks)
    return parser.blocks, parser.elements, title


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text)) if "&" in text else text
    )


class _BlockParser:
    """Build text blocks and elements from a stream of tags and text.

    ``stack`` has one ``(tag, block-level element, is_hidden, in_link)`` entry per open tag.
    """

    def __init__(self) -> None:
        self.elements = [Element("", frozenset(), None, 0)]
        self.blocks: list[Block] = []
        self.stack = [("", self.elements[0], False, False)]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.links = self.link_chars = 0

    def read(self, text: str) -> None:
        _, _, is_hidden, in_link = self.stack[-1]
        if text and not is_hidden:
            text = _unescape_html(text)
            self.parts.append(text)
            if in_link:
                self.link_chars += len(text.strip())

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                link_chars = min(self.link_chars, len(text))
                self.blocks.append(
                    Block(text, self.links, link_chars, self.stack[-1][1])
                )
                self.links = 0
            self.parts, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in SKIPPED_TAGS and attributes.endswith("/"):
            if tag not in INLINE_TAGS:
                self.read(" ")
            return
        if tag not in INLINE_TAGS and tag not in SKIPPED_TAGS and not self.stack[-1][2]:
            self.end_block()
        if tag not in INLINE_TAGS and tag not in SKIPPED_TAGS:
            while (
                parent_tag := self.stack[-1][1].tag
            ) == "p" or tag in IMPLICITLY_CLOSED_BY.get(parent_tag, ()):
                self.close(parent_tag)
        _, element, is_hidden, in_link = self.stack[-1]
        attrs = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        raw_names = " ".join(
            attrs[name] for name in ("class", "id", "role") if name in attrs
        )
        names = frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(raw_names)))
        if tag in INLINE_TAGS:
            is_hidden = is_hidden or not names.isdisjoint(ADVERT_NAMES)
        else:
            element = Element(tag, names, element, element.depth + 1, len(self.blocks))
            self.elements.append(element)
        hidden_by_attr = (
            "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
        )
        is_hidden = is_hidden or tag in SKIPPED_TAGS or bool(hidden_by_attr)
        is_link = tag == "a" and "href" in attrs
        self.links += is_link and not is_hidden
        self.stack.append((tag, element, is_hidden, in_link or is_link))
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self.open_tags[tag]:
            innermost_tag, element, is_hidden, _ = self.stack[-1]
            if innermost_tag not in INLINE_TAGS and not is_hidden:
                self.end_block()
            element.end = len(self.blocks)
            self.stack.pop()
            self.open_tags[innermost_tag] -= 1
            if innermost_tag == tag:
                return
        if tag not in INLINE_TAGS:
            self.read(" ")
