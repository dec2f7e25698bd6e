"""Main-text extraction by tag-path ratios (Wu, Li, Hu and Wu, CIKM 2013).

The paragraphs of an article share a few tag paths, and those paths have more text and more punctuation per node than
the paths of menus and notices. For each page:

1. *Aggregate* the node count, text length and punctuation count of every path, excluding link text from the length.
2. *Fuse* the totals and their per-node ratios into one score, weighted by the path's position in the markup.
3. *Smooth* the scores over neighbouring paths, so that headings and short lists score like the surrounding prose.
4. *Threshold* at a fraction of the best score. The nodes of the paths that pass are the main content.

Pages are processed independently, in a single pass with no shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.llm.batches import make_text_udf
from feewright.llm.html_blocks import (
    HEADINGS,
    TEXT_TAGS,
    Block,
    Page,
    TagPath,
    parse_page,
)

THRESHOLD = 0.4

_PUNCTUATION = ".,;:!?。，"
# Factor applied at each region boundary, both when smoothing and when weighting paths by distance from the headline.
_CROSS_REGION_DAMPING = 0.2
_WRAPPER_TAGS = ("div", "section", "form", "main", "article")


def extract_main_text(
    pages: DataFrame,
    threshold: float = THRESHOLD,
    keep_columns: Sequence[str] = ("page_id", "url"),
    html_column: str = "html",
) -> DataFrame:
    """Return `keep_columns`, the main `text` and its length `n_chars` for every row, including duplicates.

    Blocks are separated by a blank line. The text is empty if the HTML is null or contains only boilerplate.
    """
    text_udf = make_text_udf(
        pages.sparkSession,
        lambda htmls: [main_text(html, threshold) for html in htmls.to_pylist()],
        "string",
    )
    return pages.select(*keep_columns, text_udf(html_column).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    page = parse_page(html)
    blocks_by_path: dict[TagPath, list[Block]] = defaultdict(list)
    for block in page.blocks:
        blocks_by_path[block.path].append(block)
    fused_scores = {
        path: _compute_fused_score(blocks) for path, blocks in blocks_by_path.items()
    }

    boilerplate = _find_boilerplate_paths(page, fused_scores)
    headline = _find_headline(page, boilerplate)
    weights = _compute_path_weights(page, fused_scores, boilerplate, headline)
    scores = {
        path: weights[path] * score
        for path, score in fused_scores.items()
        if weights[path] * score
    }
    # Prefer a non-heading path for the cutoff, or a long heading could exclude short text in an adjacent region.
    best_path = max(
        scores, key=lambda path: (path.tag not in HEADINGS, scores[path]), default=None
    )
    cutoff = threshold * scores.get(best_path, 0)

    smoothed = _smooth_scores(
        page.paths, scores, _get_enclosing_article_paths(page, best_path)
    )
    content_paths = {
        path
        for path in blocks_by_path
        if weights[path] and smoothed[path] >= cutoff > 0
    }
    menus = {
        path
        for path in content_paths
        if _is_mostly_links(blocks_by_path[path]) and path.tag not in HEADINGS
    }
    content_blocks = (
        block
        for block in page.blocks
        if block is headline
        or block.path in content_paths
        and not (block.path in menus and _is_mostly_links([block]))
    )
    return "\n\n".join(block.text for block in content_blocks)


def _compute_fused_score(blocks: list[Block]) -> float:
    """Return the geometric mean of a path's text length, its punctuation count and their per-block averages."""
    text_length = sum(len(block.text) - block.link_chars for block in blocks)
    punct_count = 1 + sum(
        block.text.count(mark) for block in blocks for mark in _PUNCTUATION
    )
    return (
        math.prod(
            (
                text_length,
                text_length / len(blocks),
                punct_count,
                punct_count / len(blocks),
            )
        )
        ** 0.25
    )


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float], article: set[TagPath]
) -> dict[TagPath, float]:
    """Assign each path the maximum score over all paths, damped once per region boundary crossed."""
    smoothed = {path: scores.get(path, 0.0) for path in paths}
    edges = [
        (
            path,
            (
                1
                if path.parent in article or not _is_region(path)
                else _CROSS_REGION_DAMPING
            ),
        )
        for path in paths[1:]
    ]
    for path, damping in reversed(edges):
        smoothed[path.parent] = max(smoothed[path.parent], damping * smoothed[path])
    for path, damping in edges:
        smoothed[path] = max(smoothed[path], damping * smoothed[path.parent])
    return smoothed


def _find_boilerplate_paths(
    page: Page, fused_scores: dict[TagPath, float]
) -> set[TagPath]:
    """Return the paths under menus, comments and other boilerplate. Content wrappers are exempt regardless of name."""
    h1_ancestors = _collect_ancestors(
        [path for path in fused_scores if path.tag == "h1"]
    )
    main_paths = [
        path
        for path in page.paths
        if path.tag == "main" or path.is_article and path in h1_ancestors
    ]
    best_ancestors = _collect_ancestors(sorted(fused_scores, key=fused_scores.get)[-1:])
    wrappers = {
        path
        for path in _collect_ancestors(main_paths) | h1_ancestors & best_ancestors
        if path.tag in _WRAPPER_TAGS
    }
    return _collect_descendants(
        page.paths, {path for path in page.paths if path.is_furniture} - wrappers
    )


def _find_headline(page: Page, boilerplate: set[TagPath]) -> Block | None:
    """Return the longest heading matching the page title, or else the first `h1`, preferring those in an article."""
    article_paths = _collect_descendants(
        page.paths, {path for path in page.paths if path.is_article}
    )

    def score_title_match(block: Block) -> int:
        return (
            len(block.text)
            if page.title
            and (block.text in page.title or block.text.startswith(page.title))
            else 0
        )

    headings = (
        block
        for block in page.blocks
        if block.path.tag in HEADINGS and block.path not in boilerplate
    )
    candidates = (
        block
        for block in headings
        if block.path.tag == "h1" or score_title_match(block)
    )
    return max(
        candidates,
        key=lambda block: (block.path in article_paths, score_title_match(block)),
        default=None,
    )


def _compute_path_weights(
    page: Page,
    fused_scores: dict[TagPath, float],
    boilerplate: set[TagPath],
    headline: Block | None,
) -> dict[TagPath, float]:
    """Weight each path by its position in the markup.

    The weight decays for each region exited between the headline and the path. Boilerplate gets zero weight, as
    do paths outside the headline's `article` or `main` element.
    """
    start_path = (
        headline.path
        if headline
        else _find_best_article(page, fused_scores, boilerplate)
    )
    weights = {}
    weight = 1.0
    article_paths = _get_enclosing_article_paths(page, start_path)
    for path in _iter_ancestors(start_path):
        weights[path] = weight
        if headline and path.tag in ("article", "main"):
            weight = 0.0
        elif _is_region(path):
            weight *= _CROSS_REGION_DAMPING
    for path in page.paths:
        inherited_weight = (
            1.0
            if path in article_paths
            else weights.get(path, weights.get(path.parent, 1.0))
        )
        weights[path] = 0.0 if path in boilerplate else inherited_weight
    return weights


def _get_enclosing_article_paths(page: Page, path: TagPath | None) -> set[TagPath]:
    return _collect_descendants(
        page.paths,
        {ancestor for ancestor in _iter_ancestors(path) if ancestor.is_article},
    )


def _find_best_article(
    page: Page, fused_scores: dict[TagPath, float], boilerplate: set[TagPath]
) -> TagPath | None:
    totals = Counter(
        {path: score for path, score in fused_scores.items() if path not in boilerplate}
    )
    for path in reversed(page.paths):
        totals[path.parent] += totals[path]
    return max(
        (path for path in page.paths if path.is_article and totals[path]),
        key=totals.get,
        default=None,
    )


def _is_region(path: TagPath) -> bool:
    """Return whether a path is a layout region. Repeated paths and unnamed text-only divs count as paragraphs."""
    if path.tag in TEXT_TAGS:
        return path.tag == "td" and bool(path.children)
    if path.tag == "section" and path.parent.has_text_children:
        return False
    return path.elements == 1 and (
        path.tag != "div" or path.is_named or bool(path.children)
    )


def _is_mostly_links(blocks: list[Block]) -> bool:
    return sum(2 * block.link_chars - len(block.text) for block in blocks) > 0


def _iter_ancestors(path: TagPath | None) -> Iterator[TagPath]:
    while path:
        yield path
        path = path.parent


def _collect_ancestors(paths: list[TagPath]) -> set[TagPath]:
    ancestors: set[TagPath] = set()
    for path in paths:
        ancestors.update(
            list(
                takewhile(
                    lambda ancestor: ancestor not in ancestors, _iter_ancestors(path)
                )
            )
        )
    return ancestors


def _collect_descendants(paths: list[TagPath], roots: set[TagPath]) -> set[TagPath]:
    descendants = set(roots)
    for path in paths:
        if path.parent in descendants:
            descendants.add(path)
    return descendants
