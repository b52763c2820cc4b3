"""Detect menus and comment threads from page structure when the markup does not label them."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from signalbox.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    covered,
    build_range_sum,
)

# Minimum number of links for an element to count as a menu.
MIN_MENU_LINKS = 3
# Tags in which a short line is ordinary content rather than a byline.
_SHORT_TEXT_TAGS = HEADING_TAGS | frozenset("caption dt figcaption p pre td th".split())


class Listings(NamedTuple):
    """``menus`` are link containers, ``threads`` are elements whose paragraphs all belong to entries
    with a byline, and ``repeated`` are the entries that have a sibling with the same structure.
    """

    menus: list[Element]
    threads: list[Element]
    repeated: set[Element]


def find_listings(blocks: list[Block], elements: list[Element]) -> Listings:
    """Find the menus and threads among ``elements``. Each listing includes its leading title."""
    count_links = build_range_sum(block.links for block in blocks)
    count_link_blocks = build_range_sum(block.is_links for block in blocks)
    count_paragraphs = build_range_sum(block.is_paragraph for block in blocks)
    menus, entry_groups = [], defaultdict(list)
    for element in elements:
        first_block = blocks[element.first]
        if not count_paragraphs(element):
            only_links = count_link_blocks(element) >= max(element.size - 1, 1)
            if only_links and (
                count_links(element) >= MIN_MENU_LINKS
                or _is_banner(first_block, element)
            ):
                menus.append(element)
        elif _is_byline(first_block, element):
            entry_groups[element.parent, element.tag, first_block.element.tag].append(
                element
            )

    repeated = {
        entry for group in entry_groups.values() if len(group) > 1 for entry in group
    }
    indices_after_heading = {
        element.first + 1
        for element in elements
        if element.size > 1 and blocks[element.first].element.tag in HEADING_TAGS
    }
    entries = repeated | {
        group[0]
        for group in entry_groups.values()
        if group[0].first in indices_after_heading
    }
    in_entry = covered(entries, len(blocks))
    count_non_entry = build_range_sum(
        block.is_paragraph and not is_entry for block, is_entry in zip(blocks, in_entry)
    )
    threads = [
        element
        for element in elements
        if count_paragraphs(element) and not count_non_entry(element)
    ]
    return Listings(menus, threads, repeated)


def _is_banner(block: Block, element: Element) -> bool:
    """Return whether ``element`` is a ``div`` with only link text, not wrapped in a paragraph or list."""
    is_bare_div = (
        element.tag == "div" and element.size == 1 and block.element is element
    )
    return is_bare_div and block.link_chars == len(block.text)


def _is_byline(block: Block, entry: Element) -> bool:
    """Return whether the first block of ``entry`` looks like a byline, such as an author or a date."""
    tag = block.element.tag
    if block.is_paragraph or tag == "li" and block.element is not entry:
        return False
    return tag not in _SHORT_TEXT_TAGS or tag == "p" and block.text.endswith(":")
