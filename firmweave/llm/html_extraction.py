"""Extract a page's main text using tag-path ratios (after Wu et al., "Web news extraction via path ratios", 2013).

An article's blocks share a few tag paths that contain long, punctuated text, so text length and punctuation
counts are aggregated per path and fused into one score. Scores are smoothed over neighboring paths to
include the article's headings, lists and quotations, and paths scoring near the maximum are kept.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from firmweave.llm.batches import map_text_chunks
from firmweave.llm.html_blocks import HEADINGS, Block, TagPath, parse_blocks

# Fraction of a score propagated between a container and its parent. No decay applies within an article.
DECAY = 0.1
# Score multipliers for paths inside a main element, inside an article element, and in a container with the title.
MAIN_WEIGHT = 8.0
ARTICLE_WEIGHT = 16.0
TITLED_WEIGHT = 4.0
MAX_LINK_DENSITY = 0.6
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_LAYOUT_TAGS = frozenset("article center div main section".split())
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")


@dataclass
class _PathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    titles: int = 0

    def add(self, other: _PathStats) -> None:
        self.blocks += other.blocks
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.marks += other.marks
        self.titles += other.titles


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add the main text of each full page, excluding menus, headers, footers, sidebars, notices, ads, forms and comments.

    A path is kept if its smoothed score is at least `threshold` times the page's maximum. Character references
    are decoded, whitespace is collapsed, and blocks are joined in document order with one space. Null or empty
    HTML, or a page with no article, yields ''. Rows are processed independently, without a shuffle.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, threshold) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        output_col, map_text_chunks(extract_batch, pa.string(), html_col)
    )


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    paths, blocks = parse_blocks(html)
    article_paths = _get_subtree_paths(
        paths, {path for path in paths if path.tag == "article"}
    )
    boilerplate_paths = _find_boilerplate_paths(paths, blocks, article_paths)
    path_stats, subtree_stats = _aggregate_path_stats(
        paths, [block for block in blocks if block.path not in boilerplate_paths]
    )
    scores = _smooth_scores(
        paths, _compute_fused_scores(paths, path_stats, subtree_stats), article_paths
    )
    min_score = threshold * max(scores.values())

    content_texts, precedes_content = [], False
    for block in reversed(blocks):
        path, stats = block.path, path_stats[block.path]
        if path.tag in HEADINGS:
            # A heading may be just outside the container that holds its content.
            is_content = path not in boilerplate_paths and (
                precedes_content or scores[path] >= min_score > 0
            )
        else:
            is_content = (
                path not in boilerplate_paths
                and scores[path] >= min_score > 0
                and not _is_link_list(stats)
            )
        precedes_content = is_content and path.tag not in HEADINGS
        if is_content:
            content_texts.append(block.text)
    return " ".join(reversed(content_texts))


def _aggregate_path_stats(
    paths: list[TagPath], blocks: list[Block]
) -> tuple[dict[TagPath, _PathStats], dict[TagPath, _PathStats]]:
    """Aggregate statistics for each path, over its own blocks and over its whole subtree."""
    path_stats = defaultdict(_PathStats)
    subtree_stats = defaultdict(_PathStats)
    for path, text, link_chars in blocks:
        path_stats[path].add(
            _PathStats(
                1,
                len(text),
                link_chars,
                len(_PUNCTUATION.findall(text)),
                path.tag == "h1",
            )
        )
    for path in reversed(paths):
        subtree_stats[path].add(path_stats[path])
        subtree_stats[path.parent].add(subtree_stats[path])
    return path_stats, subtree_stats


def _get_subtree_paths(paths: list[TagPath], roots: set[TagPath]) -> set[TagPath]:
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _find_boilerplate_paths(
    paths: list[TagPath], blocks: list[Block], article_paths: set[TagPath]
) -> set[TagPath]:
    """Return the paths that the markup identifies as boilerplate.

    A form or an element with a boilerplate name is exempt if it wraps the title and most of the text.
    Headings in an article's own header are also kept.
    """
    _, subtree_stats = _aggregate_path_stats(paths, blocks)

    def is_boilerplate(path: TagPath) -> bool:
        if (
            path.tag in _BOILERPLATE_TAGS
            or path.tag == "header"
            and path not in article_paths
        ):
            return True
        wraps_page = (
            subtree_stats[path].titles
            and 2 * subtree_stats[path].chars > subtree_stats[paths[0]].chars
        )
        return (path.named_as_furniture or path.tag == "form") and not wraps_page

    header_paths = _get_subtree_paths(
        paths, {path for path in paths if path.tag == "header"}
    )
    return _get_subtree_paths(paths, set(filter(is_boilerplate, paths))) | {
        path for path in header_paths if path.tag not in HEADINGS
    }


def _is_page_region(path: TagPath) -> bool:
    return path.tag in _LAYOUT_TAGS and path.parent.parent is None


def _is_standalone_container(path: TagPath) -> bool:
    """Return whether an element counts as a container even with a single block, unlike a per-paragraph wrapper."""
    is_unique_container = path.elements == 1 and (
        path.tag == "td" or path.has_name and path.tag in _LAYOUT_TAGS
    )
    return (
        path.parent is None
        or path.tag in ("article", "main")
        or is_unique_container
        or _is_page_region(path)
    )


def _is_link_list(stats: _PathStats) -> bool:
    return stats.link_chars > MAX_LINK_DENSITY * stats.chars


def _compute_fused_scores(
    paths: list[TagPath],
    path_stats: dict[TagPath, _PathStats],
    subtree_stats: dict[TagPath, _PathStats],
) -> dict[TagPath, float]:
    """Fuse each path's ratios into a score and add it to the nearest standalone or multi-block container.

    Text per container distinguishes one long article from many comments, and text per block from many short labels.
    """
    main_paths, article_paths = (
        _get_subtree_paths(paths, {path for path in paths if path.tag == tag})
        for tag in ("main", "article")
    )
    container_by_path = {}
    scores = dict.fromkeys(paths, 0.0)
    for path in paths:
        container = container_by_path[path] = (
            path
            if _is_standalone_container(path)
            or subtree_stats[path].blocks > path.elements
            else container_by_path[path.parent]
        )
        stats = path_stats[path]
        if stats.blocks and not _is_link_list(stats):
            non_link_chars = stats.chars - stats.link_chars
            fused_score = (non_link_chars / container.elements) ** 0.75 * (
                non_link_chars / stats.blocks
            ) ** 0.25
            fused_score *= 1 + math.log1p(stats.marks / container.elements)
            has_title = (
                container.parent is not None and subtree_stats[container].titles > 0
            )
            semantic_weight = MAIN_WEIGHT ** (path in main_paths) * ARTICLE_WEIGHT ** (
                path in article_paths
            )
            scores[container] += (
                fused_score * semantic_weight * TITLED_WEIGHT**has_title
            )
    return scores


def _smooth_scores(
    paths: list[TagPath],
    fused_scores: dict[TagPath, float],
    article_paths: set[TagPath],
) -> dict[TagPath, float]:
    """Propagate maximum scores up and then down the path tree, applying decay at layout container boundaries."""
    scores = dict(fused_scores)
    for path in reversed(paths[1:]):
        is_boundary = path.parent not in article_paths and (
            path.tag in _LAYOUT_TAGS or path.tag == "td"
        )
        scores[path.parent] = max(
            scores[path.parent], scores[path] * DECAY**is_boundary
        )
    for path in paths[1:]:
        scores[path] = max(
            scores[path], scores[path.parent] * DECAY ** _is_page_region(path)
        )
    return scores
