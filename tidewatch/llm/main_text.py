"""Extract the main content of a web page using tag-path ratios (Wu et al., 2013).

An article's blocks share a few tag paths with high text and punctuation counts: in total, per block and per
parent container. These ratios are smoothed across related paths, so that headings and lists benefit from adjacent
paragraphs, and then combined into one score. A block is kept if its path scores close to the page's maximum.
Semantic markup, such as ``<nav>`` or ``class="comments"``, is used to weight each path's ratios.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tidewatch.functions.columns import ColumnOrName
from tidewatch.llm.batches import map_texts
from tidewatch.llm.columns import sanitize_text
from tidewatch.llm.tag_paths import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Page,
    TagPath,
    parse_page,
)

# Tokens in class, id and role attributes that identify article content or boilerplate.
ARTICLE_NAMES = frozenset("article post entry story".split())
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo".split()
)
HEADER_NAMES = frozenset("header head masthead topbar".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager pagination toolbar
    banner footer foot contentinfo copyright legal
    sidebar side aside rail complementary widget related recommended trending share sharing social tags
    notice alert cookie cookies consent gdpr popup modal overlay dialog paywall
    form search login signup subscribe newsletter
    comment comments reply replies respond responses disqus""".split()
)
# Stems that are often combined with a position prefix or a layout suffix, as in "topnav" and "commentlist".
COMPOUND_STEMS = "ad nav menu footer sidebar share cookie comment comments".split()
COMPOUND_PLACES = "top bottom left right main sub site page".split()
COMPOUND_SHAPES = "bar box list area block links banner wrap wrapper container".split()
BOILERPLATE_NAMES |= {
    prefix + stem for prefix in COMPOUND_PLACES for stem in COMPOUND_STEMS
}
BOILERPLATE_NAMES |= {
    stem + suffix for stem in COMPOUND_STEMS for suffix in COMPOUND_SHAPES
}

SCORE_THRESHOLD = 0.6
MAX_LINK_DENSITY = 0.6
# Weights for paths outside the page's article element and outside its headline's container, respectively.
OUTSIDE_ARTICLE, APART_FROM_HEADLINE = 0.05, 0.2
# Smoothing decay factors per parent-child step: within running text and between containers, respectively.
WITHIN_TEXT, BETWEEN_BOXES = 0.97, 0.2

_PUNCTUATION = re.compile("[.,;:!?…。、，；：！？،؛؟।]")


def main_text(html: ColumnOrName, threshold: float = SCORE_THRESHOLD) -> Column:
    """Extract each page's article text, with blocks in document order and separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null pages, empty pages and pages
    without an article return an empty string. Long, deeply nested and malformed pages are parsed in full.
    A path is selected if it scores at least ``threshold`` times the maximum, so tied paths are all kept.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, threshold) for page in pages.to_pylist()],
            pa.string(),
        )

    return map_texts(sanitize_text(html), extract_batch, "string")


def extract_main_text(html: str, threshold: float = SCORE_THRESHOLD) -> str:
    page = parse_page(html, ADVERT_NAMES)
    scores = score_paths(page)
    is_selected = (scores > 0) & (scores >= threshold * scores.max())
    return "\n\n".join(
        block.text for block in page.blocks if is_selected[block.path.number]
    )


def score_paths(page: Page) -> np.ndarray:
    """Score each path as the geometric mean of its smoothed ratios, or 0 if it has no candidate article text."""
    totals = [[0] * len(page.paths) for _ in range(4)]
    for path, text, link_length in page.blocks:
        for total, increment in zip(
            totals, (1, len(text), link_length, len(_PUNCTUATION.findall(text)))
        ):
            total[path.number] += increment
    block_counts, length, link_length, punctuation_counts = np.array(totals)

    is_eligible = (link_length < MAX_LINK_DENSITY * length) & ~_is_boilerplate(
        page.paths, length - link_length
    )
    sums = np.array([length - link_length, punctuation_counts + 1])
    parent_counts = [max((path.parent or path).elements, 1) for path in page.paths]
    ratios = np.vstack(
        [sums, sums / np.maximum(block_counts, 1), sums / parent_counts]
    ) * _compute_path_weights(page.paths, is_eligible)
    return (
        _smooth_ratios(page.paths, ratios.T.copy()).prod(axis=1) ** (1 / len(ratios))
        * is_eligible
    )


def _is_boilerplate(paths: list[TagPath], length: np.ndarray) -> np.ndarray:
    """Return a mask of the paths that pass through an element marked as boilerplate."""
    subtree_lengths = _sum_subtrees(paths, length.tolist())
    subtree_titles = _sum_subtrees(
        paths, [path.tag in ("h1", "main") for path in paths]
    )
    is_article = [
        _is_article(path) or bool(path.names & ARTICLE_NAMES) for path in paths
    ]
    in_article = _is_within(paths, is_article)

    def is_header(path: TagPath) -> bool:
        return path.tag == "header" or (
            path.tag not in HEADING_TAGS | TABLE_TAGS
            and bool(path.names & HEADER_NAMES)
        )

    def has_boilerplate_markup(path: TagPath) -> bool:
        if path.parent is None or path.tag in BOILERPLATE_TAGS:
            return path.tag in BOILERPLATE_TAGS
        is_content = (
            is_article[path.number]
            or "content" in path.names
            or 2 * subtree_lengths[path.number] > subtree_lengths[0]
        )
        if is_content and subtree_titles[path.number] and not is_header(path):
            # A form or "has-sidebar" container wrapping most of the page, or a "post tag-social", is not boilerplate.
            return False
        if path.tag == "form" or path.names & BOILERPLATE_NAMES:
            return True
        if in_article[path.number]:
            # Within an article's own header, keep the headline as content.
            return (
                is_header(path.parent)
                and path.tag not in HEADING_TAGS
                and not subtree_titles[path.number]
            )
        return is_header(path)

    return _is_within(
        paths, list(map(has_boilerplate_markup, paths))
    ) | _is_reader_comment(paths, length)


def _is_reader_comment(paths: list[TagPath], length: np.ndarray) -> np.ndarray:
    """Flag paths in reader comments, which HTML marks up as nested articles after the outer article's paragraphs."""
    nearest_articles: list[TagPath | None] = [None]
    articles_with_body, is_comment = set(), [False]
    for path in paths[1:]:
        outer_article = nearest_articles[path.parent.number]
        nearest_articles.append(path if path.tag == "article" else outer_article)
        is_comment.append(path.tag == "article" and outer_article in articles_with_body)
        if (
            outer_article
            and path.tag == "p"
            and path.elements > 1
            and length[path.number]
        ):
            articles_with_body.add(outer_article)
    return _is_within(paths, is_comment)


def _compute_path_weights(paths: list[TagPath], is_eligible: np.ndarray) -> np.ndarray:
    """Downweight paths outside the article element or the headline's container, provided those contain body text."""
    is_body = [
        eligible and path.tag != "h1"
        for path, eligible in zip(paths, is_eligible.tolist())
    ]
    body_counts = _sum_subtrees(paths, is_body)
    h1_containers = {
        path.parent for path in paths if path.tag == "h1" and is_eligible[path.number]
    }
    # A headline may have its own wrapper, as a sibling of the body's container.
    h1_containers = {
        container if body_counts[container.number] else container.parent
        for container in h1_containers
    }
    weights = is_eligible.astype(float)
    for is_landmark, penalty in (
        (_is_article, OUTSIDE_ARTICLE),
        (h1_containers.__contains__, APART_FROM_HEADLINE),
    ):
        landmarks = [
            is_landmark(path) and body_counts[path.number] > 0 for path in paths
        ]
        if any(landmarks):
            weights[~_is_within(paths, landmarks)] *= penalty
    return weights


def _smooth_ratios(paths: list[TagPath], ratios: np.ndarray) -> np.ndarray:
    """Propagate ratios up and then down the path tree, decaying them at each step and keeping the maximum."""
    in_article = _is_within(paths, [path.tag == "article" for path in paths]).tolist()
    has_text = ratios.any(axis=1).tolist()
    text_path_counts = _sum_subtrees(paths, has_text)
    headline_counts = _sum_subtrees(
        paths, [path.tag == "h1" and has_text[path.number] for path in paths]
    )
    edges = [
        (path, path.number, path.parent.number)
        for path in paths[1:]
        if text_path_counts[path.number]
    ]
    subtree_max = ratios.copy()
    for path, child, parent in reversed(edges):
        # Repeated sibling containers act as paragraphs or sections.
        is_prose = path.tag in PROSE_TAGS or path.elements > 1 or in_article[parent]
        ratios[parent] = np.maximum(
            ratios[parent], ratios[child] * (WITHIN_TEXT if is_prose else BETWEEN_BOXES)
        )
        subtree_max[parent] = np.maximum(subtree_max[parent], subtree_max[child])
    for path, child, parent in edges:
        is_leaf_div = path.tag == "div" and not path.children
        is_prose = (
            path.tag in PROSE_TAGS
            or path.tag in TABLE_TAGS
            or (in_article[parent] and not is_leaf_div)
        )
        # A headline inherits the ratios of adjacent content, regardless of nesting depth.
        is_headline = text_path_counts[child] == headline_counts[child] and (
            path.tag == "h1" or parent > 0
        )
        inherited = (
            np.maximum(ratios[parent], subtree_max[parent])
            if is_headline
            else ratios[parent]
        )
        ratios[child] = np.maximum(
            ratios[child],
            inherited * (WITHIN_TEXT if is_prose or is_headline else BETWEEN_BOXES),
        )
    return ratios


def _is_article(path: TagPath) -> bool:
    return path.tag in ("article", "main")


def _sum_subtrees(paths: list[TagPath], values: list[int]) -> list[int]:
    """Return the sum of ``values`` over each path and its descendants."""
    sums = list(values)
    for path in reversed(paths[1:]):
        sums[path.parent.number] += sums[path.number]
    return sums


def _is_within(paths: list[TagPath], flags: list[bool]) -> np.ndarray:
    """Return a mask of the paths that are flagged or have a flagged ancestor."""
    mask = list(flags)
    for path in paths[1:]:
        mask[path.number] |= mask[path.parent.number]
    return np.array(mask)
