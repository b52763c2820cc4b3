"""Extract the main text of web pages using a minimum cut over each page's text blocks.

A logistic classifier gives each block a cost for the content label and for the boilerplate label;
their difference is the block's capacity to the source or the sink. Edges between consecutive blocks
and between siblings penalize differing labels, with higher weights for blocks that are closer in
the element tree. The minimum cut therefore keeps a one-word paragraph inside an article and drops a
long sentence inside a menu.

The classifier needs no manual labels. It is trained on pages whose markup identifies their regions
and generalizes to pages without such markup, where menus and comment threads are detected by their
structure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.html_blocks import HEADING_TAGS, Element
from signalbox.llm.min_cut import solve_min_cut
from signalbox.llm.page_layout import (
    BOILERPLATE,
    CONTENT,
    UNMARKED,
    PageLayout,
    analyze_layout,
)
from signalbox.llm.text_arrays import to_list_array, pieces

PROSE_TAGS = frozenset("blockquote p pre".split())

# Per-region adjustment to a block's log odds of being content.
REGION_LOG_ODDS = {CONTENT: 3.0, UNMARKED: 0.0, BOILERPLATE: -20.0}
# Penalty for blocks outside the main container, if markup or a headline confirms that container.
OUTSIDE_ARTICLE_LOG_ODDS = -4.0
# Block features and their prior weights, used for both initialization and regularization.
PRIOR_WEIGHTS = {
    "bias": -5.5,
    "log_length": 0.5,
    "link_share": -5.0,
    "ends_sentence": 0.5,
    "prose_tag": 0.5,
    "heading": 0.5,
    "headline": 2.0,
    "copyright_sign": -3.0,
    "in_main_container": 4.5,
    "in_listing": -5.0,
}
PRIOR_STRENGTH = 0.05
BLOCKS_PER_TRAINING_PAGE = 256
_CAPACITY_SCALE = 100


def extract_main_text(
    pages: DataFrame, weights: np.ndarray | None = None, smoothness: float = 2.0
) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id, url, text, n_chars``.

    ``text`` is the content blocks in page order, joined by a single space. ``weights`` defaults to
    the result of `fit_block_classifier` on the same pages. ``smoothness`` is the penalty, in log
    odds, for labeling two adjacent siblings differently. Extraction does not shuffle the pages.

    Null, empty and content-free pages produce empty text. Long or deeply nested pages are not
    truncated. Ties are labeled as boilerplate. Each input row produces one output row regardless of
    its ID and URL, and empty input produces empty output. Other columns are ignored.
    """
    weights = fit_block_classifier(pages) if weights is None else weights

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, "html"):
            texts = [
                extract_page_text(html or "", weights, smoothness)
                for html in chunk[2].to_pylist()
            ]
            yield chunk.set_column(2, "text", pa.array(texts, chunk["html"].type))

    inputs = pages.select("page_id", "url", "html")
    extracted = inputs.mapInArrow(
        extract_batches, inputs.withColumnRenamed("html", "text").schema
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def fit_block_classifier(pages: DataFrame, max_pages: int = 1000) -> np.ndarray:
    """Fit weights for the `PRIOR_WEIGHTS` features on markup-labeled blocks.

    Up to ``max_pages`` pages are sampled by hash, and each contributes at most
    `BLOCKS_PER_TRAINING_PAGE` blocks.
    """
    hashed_pages = pages.select(F.xxhash64("html").alias("lot"), "html").filter(
        "html IS NOT NULL"
    )
    sampled_hashes = (
        hashed_pages.select("lot").distinct().orderBy("lot").limit(max_pages)
    )
    sample = hashed_pages.join(F.broadcast(sampled_hashes), "lot").dropDuplicates(
        ["lot"]
    )
    examples = sample.mapInArrow(
        _extract_labeled_blocks, "example array<double>"
    ).toArrow()["example"]
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    train_data = (
        examples.combine_chunks().flatten().to_numpy().reshape(-1, len(prior) + 1)
    )
    train_data = train_data[np.lexsort(train_data.T)]
    features = train_data[:, :-1]
    labels = train_data[:, -1]
    # Balance the classes so that long menus do not bias the model toward boilerplate.
    sample_weights = 0.5 / np.where(labels, labels.sum(), len(labels) - labels.sum())
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + PRIOR_STRENGTH * np.eye(len(prior))
    weights = prior
    for _ in range(100):
        error = (1 / (1 + np.exp(-features @ weights)) - labels) * sample_weights
        gradient = error @ features + PRIOR_STRENGTH * (weights - prior)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights


def _extract_labeled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for html in (value.as_py() for batch in batches for value in batch["html"]):
        layout = analyze_layout(html)
        labeled_indices = np.flatnonzero(layout.regions)
        labeled_indices = labeled_indices[
            :: 1 + len(labeled_indices) // BLOCKS_PER_TRAINING_PAGE
        ]
        examples = np.column_stack(
            [_build_block_features(layout), np.equal(layout.regions, CONTENT)]
        )[labeled_indices]
        yield pa.record_batch({"example": to_list_array(examples)})


def extract_page_text(html: str, weights: np.ndarray, smoothness: float) -> str:
    """Extract the main text of a single page."""
    layout = analyze_layout(html)
    features = _build_block_features(layout)
    has_feature = dict(zip(PRIOR_WEIGHTS, features.T > 0))
    in_main = has_feature["in_main_container"]
    in_content_region = np.equal(layout.regions, CONTENT)
    log_odds = features @ weights + [
        REGION_LOG_ODDS[region] for region in layout.regions
    ]
    if (in_main & (in_content_region | has_feature["headline"])).any():
        log_odds[~in_main & ~in_content_region] += OUTSIDE_ARTICLE_LOG_ODDS
    gains = np.rint(log_odds * _CAPACITY_SCALE).astype(int).tolist()
    content_mask = solve_min_cut(
        gains, _build_smoothness_edges(layout, smoothness * _CAPACITY_SCALE)
    )
    return " ".join(
        block.text
        for block, is_content in zip(layout.blocks, content_mask)
        if is_content
    )


def _build_block_features(layout: PageLayout) -> np.ndarray:
    """Build the feature matrix, with one row per block and columns in `PRIOR_WEIGHTS` order."""
    features = [
        (
            1.0,
            math.log(len(block.text)),
            block.link_chars / len(block.text),
            block.ends_sentence,
            block.element.tag in PROSE_TAGS,
            block.element.tag in HEADING_TAGS,
            is_headline,
            "©" in block.text,
            in_main,
            in_listing,
        )
        for block, is_headline, in_main, in_listing in zip(
            layout.blocks, layout.is_headline, layout.in_main, layout.in_listing
        )
    ]
    return np.array(features, float).reshape(-1, len(PRIOR_WEIGHTS))


def _build_smoothness_edges(
    layout: PageLayout, base_weight: float
) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to its predecessor, and to its previous sibling if not adjacent.

    Crossing a region boundary in the markup adds 2 to the tree distance between blocks.
    """
    last_sibling: dict[tuple[Element, int], int] = {}
    for index, sibling_key in enumerate(zip(layout.containers, layout.regions)):
        if index:
            container, region = sibling_key
            distance = _tree_distance(layout.containers[index - 1], container)
            distance += 2 * (region != layout.regions[index - 1])
            yield index - 1, index, round(base_weight / 2**distance)
        if last_sibling.get(sibling_key, index) < index - 1:
            yield last_sibling[sibling_key], index, round(base_weight / 2)
        last_sibling[sibling_key] = index


def _tree_distance(left: Element, right: Element, max_distance: int = 8) -> int:
    """Return the tree distance, capped at ``max_distance``, where edge weights are negligible."""
    distance = 0
    while left is not right and distance < max_distance:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
