"""Main content extraction from web pages using tag path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

An article's paragraphs share a tag path from the root, and that path has more text and punctuation than any other.
Both features are aggregated per path and smoothed over the DOM tree, so headings and short lists are boosted by the
surrounding paragraphs. Each path is scored by the geometric mean of the two, and blocks on high-scoring paths are kept.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.html_blocks import Block, Element, parse_page
from tallybook.llm.tasks import map_texts

PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
# Minimum score for a path to be kept, as a fraction of the page's highest score.
SCORE_THRESHOLD = 0.6
# Ratio multiplier applied inside an <article> or <main>, and applied again in a region that contains an <h1>.
ANCHOR_WEIGHT = 5
# Fraction of the parent's ratio that a <div> inherits: when nested in an article, and when directly under <body>.
BOX_DAMPING, COLUMN_DAMPING = 0.7, 0.3
# Tags that delimit a page region. All others, such as lists and quotations, belong to the enclosing region.
REGION_TAGS = frozenset("article body div form main td".split())

BlocksByPath = dict[int, list[Block]]


class ElementContext(NamedTuple):
    """An element's region, its nearest container with multiple blocks, and the weight of its text."""

    region: Element
    container: Element
    weight: float


def extract_main_text(
    pages: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add a `text` column with the main content of `html`, as blocks separated by blank lines. Requires no shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Malformed, deeply nested and very long pages are
    parsed in full, and all paths tied for the highest score are kept. Rows are processed independently, so duplicate
    rows and nulls in other columns pass through. An existing `text` column is overwritten. Empty input returns an
    empty DataFrame.
    """
    return pages.withColumn(
        "text",
        map_texts(F.col("html"), lambda html: main_text(html, threshold), "string"),
    )


def main_text(html: str, threshold: float = SCORE_THRESHOLD) -> str:
    """Extract the main content of a single page."""
    elements, blocks = parse_page(html)
    boilerplate = _find_boilerplate(elements, blocks)
    blocks = [block for block in blocks if block.element not in boilerplate]
    scores = _path_scores(elements, blocks)
    min_score = threshold * max(scores.values(), default=0)
    return "\n\n".join(
        block.text
        for block in blocks
        if scores.get(block.element.path, -1) >= min_score
    )


def _path_scores(elements: list[Element], blocks: list[Block]) -> dict[int, float]:
    """Score each path by text length and punctuation, excluding paths that are mostly links."""
    blocks_by_path: BlocksByPath = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)
    blocks_by_path = {
        path: path_blocks
        for path, path_blocks in blocks_by_path.items()
        if not _is_link_list(path_blocks)
    }
    contexts = _element_contexts(elements, blocks)
    length = _smooth_path_ratios(
        elements,
        blocks_by_path,
        contexts,
        lambda block: len(block.text) - block.link_chars,
    )
    punctuation = _smooth_path_ratios(
        elements,
        blocks_by_path,
        contexts,
        lambda block: len(PUNCTUATION.findall(block.text)),
    )
    return {
        path: math.sqrt(length[path] * punctuation[path]) for path in blocks_by_path
    }


def _is_link_list(blocks: list[Block]) -> bool:
    return (
        blocks[0].element.tag != "h1"
        and sum(2 * block.link_chars - len(block.text) for block in blocks) > 0
    )


def _smooth_path_ratios(
    elements: list[Element],
    blocks_by_path: BlocksByPath,
    contexts: dict[Element, ElementContext],
    metric: Callable[[Block], int],
) -> dict[int, float]:
    """Propagate each path's ratio up to its region root and back down, damping it at nested containers."""
    scores: dict[Element, float] = defaultdict(float)
    for blocks in blocks_by_path.values():
        # Normalise by container count: comments and teasers also total a lot of text, but each has its own container.
        ratio = (1 + sum(map(metric, blocks))) / len(
            {contexts[block.element].container for block in blocks}
        )
        for block in blocks:
            scores[block.element] = ratio * contexts[block.element].weight
    for element in reversed(elements):
        if contexts[element].region is not element:
            scores[element.parent] = max(scores[element.parent], scores[element])
    for element in elements[1:]:
        scores[element] = max(
            scores[element], scores[element.parent] * _damping(element)
        )
    return {
        path: max(scores[block.element] for block in blocks)
        for path, blocks in blocks_by_path.items()
    }


def _damping(element: Element) -> float:
    if element.tag not in ("article", "div") or element.parent.children == 1:
        return 1.0
    return COLUMN_DAMPING if element.parent.tag == "body" else BOX_DAMPING


def _element_contexts(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, ElementContext]:
    """Compute each element's context. An <article> or a headline's container forms one region with its descendants."""
    block_counts = _subtree_totals(elements, Counter(block.element for block in blocks))
    body = elements[0]
    headlines = [block.element for block in blocks if block.element.tag == "h1"]
    headline_regions = {
        next(
            (
                e
                for e in _self_and_ancestors(h1)
                if e.tag in REGION_TAGS and block_counts[e] > 1
            ),
            body,
        )
        for h1 in headlines
    } - {body}

    contexts = {body: ElementContext(body, body, 1.0)}
    for element in elements[1:]:
        region, container, weight = contexts[element.parent]
        in_content_region = region in headline_regions or region.tag == "article"
        is_boundary = (
            element.tag in REGION_TAGS or element.tag == "section" and region is body
        )
        if not in_content_region and is_boundary or element in headline_regions:
            region = element
            weight = ANCHOR_WEIGHT ** (
                element.in_article + (element in headline_regions)
            )
        else:
            weight *= _damping(element)
        contexts[element] = ElementContext(
            region, element if block_counts[element] > 1 else container, weight
        )
    return contexts


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements whose markup identifies them as boilerplate, along with their descendants.

    A form or an element with a name like "content-sidebar" may wrap the whole page. An element is treated as a page
    wrapper and kept if it contains the <main>, an article's headline, or any headline plus most of the text.
    """
    chars, headlines, anchors = (
        Counter(),
        Counter(),
        Counter(element for element in elements if element.tag == "main"),
    )
    for element, text, link_chars in blocks:
        if element.tag == "h1":
            headlines[element] += 1
            anchors[element] += element.in_article
        else:
            chars[element] += len(text) - link_chars
    chars, headlines, anchors = (
        _subtree_totals(elements, counts) for counts in (chars, headlines, anchors)
    )

    def is_page_wrapper(element: Element) -> bool:
        contains_article = (
            anchors[element]
            or headlines[element]
            and 2 * chars[element] > chars[elements[0]]
        )
        return element.tag in REGION_TAGS | {"section", "table"} and bool(
            contains_article
        )

    boilerplate = set()
    for element in elements:
        if (
            element.parent in boilerplate
            or element.announced
            and not is_page_wrapper(element)
        ):
            boilerplate.add(element)
    return boilerplate


def _subtree_totals(elements: list[Element], counts: Counter) -> Counter:
    for element in reversed(elements[1:]):
        if element in counts:
            counts[element.parent] += counts[element]
    return counts


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
