"""Classify a page's blocks into regions and locate its main content using the element tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import compress
from typing import NamedTuple

from signalbox.llm.html_blocks import (
    ADVERT_NAMES,
    HEADING_TAGS,
    Block,
    Element,
    covered,
    parse_page,
    build_range_sum,
)
from signalbox.llm.page_listings import MIN_MENU_LINKS, Listings, find_listings

# Tags and class/id/role tokens that identify page regions.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion foot footer gdpr legal login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply respond share sharing side sidebar signup social sponsor subscribe toolbar topbar "
    "widget".split()
)
CONTENT_TAGS = frozenset("article main".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
CONTENT_NAMES = ARTICLE_NAMES | {"content", "main"}
# Tokens indicating that a name such as "has-sidebar" describes a layout, not a region.
LAYOUT_NAMES = frozenset("has no with without".split())
# Tags that always belong to the surrounding text, and tags that may also split a page into sections.
TEXT_PART_TAGS = frozenset("blockquote dd dl figure li ol p pre ul".split())
SECTION_TAGS = frozenset("section table tbody thead tr".split())
# Score multiplier for a container that holds the headline.
HEADLINE_BONUS = 3
# Score weight for text inside a repeated entry, such as a comment.
ENTRY_SHARE = 0.1
_TITLE_SEPARATOR_PATTERN = re.compile(" (?:[|·•»–—-]|::) ")

CONTENT, UNMARKED, BOILERPLATE = 1, 0, -1


class PageLayout(NamedTuple):
    """Parallel lists with each block's region and text container, plus flags for whether it is main
    content, part of a menu or comment thread, or a headline candidate."""

    blocks: list[Block]
    regions: list[int]
    containers: list[Element]
    in_main: list[bool]
    in_listing: list[bool]
    is_headline: list[bool]


def analyze_layout(page: str) -> PageLayout:
    """Split a page into blocks and classify each one, in time linear in the page size."""
    blocks, elements, title = parse_page(page)
    headlines = _find_headlines(blocks, title)
    is_headline = [block.element in headlines for block in blocks]
    headline_ancestors = _with_ancestors(headlines)
    listings = find_listings(
        blocks, [e for e in elements if e.size and e not in headline_ancestors]
    )
    region_by_element = _classify_regions(blocks, elements, headline_ancestors)
    regions = [region_by_element[block.element] for block in blocks]
    container_by_element = _find_containers(
        blocks, elements, headlines, listings.repeated
    )
    containers = [container_by_element[block.element] for block in blocks]
    main_elements = _find_main_elements(
        blocks, elements, regions, containers, is_headline, listings
    )
    in_main = _extend_to_headline(
        blocks, regions, is_headline, covered(main_elements, len(blocks))
    )
    in_listing = _flag_listing_blocks(blocks, listings, main_elements, in_main)
    in_main = [
        is_main and not is_listing for is_main, is_listing in zip(in_main, in_listing)
    ]
    return PageLayout(blocks, regions, containers, in_main, in_listing, is_headline)


def _find_headlines(blocks: list[Block], title: str) -> set[Element]:
    """Return the ``h1`` elements and any headings that match the page title or a segment of it.

    A heading that is a link is usually the site name, so it is only used as a fallback.
    """
    title_parts = {
        part.casefold() for part in (title, *_TITLE_SEPARATOR_PATTERN.split(title))
    }
    candidates = [
        block
        for block in blocks
        if (tag := block.element.tag) == "h1"
        or tag in HEADING_TAGS
        and block.text.casefold() in title_parts
    ]
    return {
        block.element
        for block in [c for c in candidates if not c.is_links] or candidates
    }


def _classify_regions(
    blocks: list[Block], elements: list[Element], headline_ancestors: set[Element]
) -> dict[Element | None, int]:
    """Map each element to a region by its own and its ancestors' markup. Boilerplate is inherited."""
    prose_chars = build_range_sum(
        len(block.text) - block.link_chars for block in blocks
    )
    content_ancestors = headline_ancestors | _with_ancestors(
        element for element in elements if element.tag == "main"
    )
    # Ancestors of the article that contains the headline also wrap its sidebars and comments.
    article_ancestors = _with_ancestors(
        element.parent for element in headline_ancestors if element.tag == "article"
    )

    region_by_element: dict[Element | None, int] = {None: UNMARKED}
    for element in elements:
        tag = element.tag
        names = element.names
        parent_region = region_by_element[element.parent]
        is_header = tag == "header" or "header" in names
        has_boilerplate_markup = (
            is_header
            or tag in BOILERPLATE_TAGS
            or not names.isdisjoint(BOILERPLATE_NAMES)
        )
        # Article wrappers and the article's own header are not boilerplate.
        may_be_wrapper = element in content_ancestors or not names.isdisjoint(
            LAYOUT_NAMES
        )
        is_wrapper = may_be_wrapper and (
            tag in CONTENT_TAGS or 2 * prose_chars(element) > prose_chars(elements[0])
        )
        is_article_header = is_header and (
            parent_region == CONTENT or not names.isdisjoint(ARTICLE_NAMES)
        )
        is_exempt = is_wrapper or is_article_header or tag in ("html", "body")
        if parent_region == BOILERPLATE or has_boilerplate_markup and not is_exempt:
            region_by_element[element] = BOILERPLATE
        elif (
            tag in CONTENT_TAGS or tag != "body" and not names.isdisjoint(CONTENT_NAMES)
        ):
            region_by_element[element] = (
                parent_region if element in article_ancestors else CONTENT
            )
        else:
            region_by_element[element] = parent_region
    return region_by_element


def _find_containers(
    blocks: list[Block],
    elements: list[Element],
    headlines: set[Element],
    entries: set[Element],
) -> dict[Element, Element]:
    """Map each element to its nearest ancestor-or-self that is not just a fragment of a larger text."""
    direct_block_counts = Counter(block.element for block in blocks)
    headline_ancestors = _with_ancestors(headlines)
    headline_parents = {element.parent for element in headlines}
    root, *descendants = elements
    container_by_element = {root: root}
    for element in descendants:
        parent = element.parent
        is_text_part = (
            element.tag in TEXT_PART_TAGS
            or direct_block_counts[element] == element.size == 1
        )
        is_wrapper = (
            element.size == 1
            or element.tag in SECTION_TAGS
            and element not in headline_ancestors
        )
        is_page_section = parent.size == len(blocks) and parent not in headline_parents
        is_standalone = element.tag in CONTENT_TAGS or element in entries
        merge_into_parent = not is_standalone and (
            is_text_part or is_wrapper and not is_page_section
        )
        container_by_element[element] = (
            container_by_element[parent] if merge_into_parent else element
        )
    return container_by_element


def _find_main_elements(
    blocks: list[Block],
    elements: list[Element],
    regions: list[int],
    containers: list[Element],
    is_headline: list[bool],
    listings: Listings,
) -> list[Element]:
    """Return the container with the highest prose score and its siblings with the same names."""
    scores: Counter[Element] = Counter()
    in_entry = covered(listings.repeated, len(blocks))
    for block, region, container, is_entry in zip(
        blocks, regions, containers, in_entry
    ):
        if region != BOILERPLATE:
            scores[container] += (len(block.text) - block.link_chars) * (
                ENTRY_SHARE if is_entry else 1
            )
    for headline_container in scores.keys() & compress(containers, is_headline):
        scores[headline_container] *= HEADLINE_BONUS
    if not scores:
        return []
    best = max(scores, key=scores.get)
    if not best.names:
        return [best]
    return [
        other
        for other in elements
        if (other.parent, other.names) == (best.parent, best.names)
    ]


def _extend_to_headline(
    blocks: list[Block],
    regions: list[int],
    is_headline: list[bool],
    in_main: list[bool],
) -> list[bool]:
    """Extend main content that lacks a headline back to the preceding one, without crossing a menu."""
    if not any(in_main) or any(compress(is_headline, in_main)):
        return in_main
    main_start, link_count = in_main.index(True), 0
    for index in reversed(range(main_start)):
        link_count += blocks[index].links * blocks[index].is_links
        if link_count >= MIN_MENU_LINKS:
            break
        if is_headline[index] and regions[index] != BOILERPLATE:
            return (
                in_main[:index] + [True] * (main_start - index) + in_main[main_start:]
            )
    return in_main


def _flag_listing_blocks(
    blocks: list[Block],
    listings: Listings,
    main_elements: list[Element],
    in_main: list[bool],
) -> list[bool]:
    """Flag each block that belongs to a menu or a comment thread.

    A thread inside the main content only counts if it comes last and has its own heading. Otherwise
    it is more likely an interview, a glossary or a list of steps.
    """
    main_ancestors = _with_ancestors(main_elements)
    threads = [thread for thread in listings.threads if thread not in main_ancestors]
    in_thread = covered(threads, len(blocks))
    paragraph_indices = (
        i for i, block in enumerate(blocks) if block.is_paragraph and not in_thread[i]
    )
    last_main_paragraph = max(
        (i for i in paragraph_indices if in_main[i]), default=len(blocks)
    )

    def is_separate_from_main(thread: Element) -> bool:
        has_heading = blocks[thread.first].element.tag in HEADING_TAGS
        return (
            has_heading
            and thread.first > last_main_paragraph
            or not in_main[thread.first]
        )

    return covered(
        [*listings.menus, *filter(is_separate_from_main, threads)], len(blocks)
    )


def _with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
