"""Main content extraction from web pages using tag-path ratios.

Wu et al., "Web News Extraction via Path Ratios", 2013. Article paragraphs share a tag path with
high text and punctuation density per block, while menus and notices have low density. Each path's
ratios are smoothed across neighbouring paths to include headings, lists and short lines, then
combined into one score and compared with the page's highest score.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from voltledger.llm.html_blocks import ADVERT_NAMES, Block, TagPath, parse_blocks
from voltledger.llm.tasks import Columns, add_computed_columns

# Tags, and tokens in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo recommended related replies reply respond search "
    "share sharing sidebar signup social subscribe toolbar widget".split()
)
_PAGE_TAGS = frozenset({"", "body", "html"})
_CONTAINER_TAGS = _PAGE_TAGS | {
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "td",
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_PUNCTUATION = re.compile("[.,;:!?…。、，；：！？।؟،]")

# Decay factors for a ratio propagating out of, or into, a generic container.
_OUTWARD, _INWARD = 0.15, 0.6
_OUTSIDE_ARTICLE_WEIGHT = 0.02

Ratios = dict[TagPath, float]


def _find_subtree_paths(
    paths: list[TagPath], is_root: Callable[[TagPath], bool]
) -> set[TagPath]:
    """Return the paths that satisfy ``is_root`` and all their descendants."""
    matched = set()
    for path in paths:
        if path.parent in matched or is_root(path):
            matched.add(path)
    return matched


def _find_enclosing_paths(paths: list[TagPath], tag: str) -> set[TagPath]:
    """Return the paths with this tag and their ancestors up to the first boilerplate tag."""
    matched = {path for path in paths if path.tag == tag}
    for path in reversed(paths):
        if path in matched and path.tag not in _BOILERPLATE_TAGS:
            matched.add(path.parent)
    return matched


def _find_boilerplate_paths(blocks: list[Block], paths: list[TagPath]) -> set[TagPath]:
    """Return the paths identified as boilerplate by their tags or attribute tokens.

    Tokens are ignored on elements that wrap ``main``, or the title and most of the other text.
    """
    candidates = {
        path
        for path in paths
        if path.tag == "form"
        or path.tag not in _PAGE_TAGS
        and path.names & _BOILERPLATE_NAMES
    } - _find_enclosing_paths(paths, "main")
    untitled = candidates - _find_enclosing_paths(paths, "h1")
    boilerplate = _find_subtree_paths(
        paths, lambda path: path.tag in _BOILERPLATE_TAGS or path in untitled
    )
    n_chars = Counter()
    for block in blocks:
        n_chars[block.path] += (
            0 if block.path in boilerplate else len(block.text) - block.linked
        )
    for path in reversed(paths[1:]):
        n_chars[path.parent] += n_chars[path]
    banners = candidates - _find_subtree_paths(
        paths, lambda path: path.tag in ("article", "main")
    )
    return boilerplate | _find_subtree_paths(
        paths, lambda p: p in banners and 2 * n_chars[p] < n_chars[paths[0]]
    )


def _find_article_paths(blocks: list[Block], paths: list[TagPath]) -> set[TagPath]:
    """Return the paths in ``article``, falling back to ``main``; empty if neither contains text.

    A nested article without a title is treated as a user comment, as the HTML standard suggests.
    """
    articles = _find_subtree_paths(paths, lambda path: path.tag == "article")
    nested = {
        path for path in articles if path.tag == "article" and path.parent in articles
    }
    comments = nested - _find_enclosing_paths(paths, "h1")
    articles -= _find_subtree_paths(paths, lambda path: path in comments)
    rest_of_main = (
        _find_subtree_paths(paths, lambda path: path.tag == "main") - articles
    )
    with_text = {block.path for block in blocks}
    if with_text.isdisjoint(articles) or any(
        path.tag == "h1" for path in with_text & rest_of_main
    ):
        articles |= rest_of_main
    return set() if with_text.isdisjoint(articles) else articles


def _path_ratios(
    blocks: list[Block], content: set[TagPath]
) -> tuple[Ratios, Ratios, Ratios]:
    """Return each path's text ratio, punctuation ratio and fraction of non-link text.

    A ratio is the geometric mean of the path's total and its average per block.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    text, punctuation, non_link = {}, {}, {}
    for path, group in blocks_by_path.items():
        length = sum(len(block.text) for block in group)
        n_punctuation = sum(len(_PUNCTUATION.findall(block.text)) for block in group)
        non_link[path] = 1 - sum(block.linked for block in group) / length
        scale = (
            (1.0 if path in content else _OUTSIDE_ARTICLE_WEIGHT)
            * non_link[path]
            / len(group) ** 0.5
        )
        text[path], punctuation[path] = (
            length * scale,
            (n_punctuation + 1 + length / 200) * scale,
        )
    return text, punctuation, non_link


def _propagation_weights(
    paths: list[TagPath], content: set[TagPath]
) -> dict[TagPath, tuple[float, float]]:
    """Return each path's weights for propagating a ratio to and from its parent."""
    in_article = content & _find_subtree_paths(
        paths, lambda path: path.tag == "article"
    )

    def get_weights(path: TagPath) -> tuple[float, float]:
        scope = content if path.tag == "section" else in_article
        if path.tag not in _CONTAINER_TAGS or path in content and path.parent in scope:
            return 1.0, 1.0
        if (
            path.parent.tag in _PAGE_TAGS
            or path.parent in content
            and path not in content
        ):
            return _OUTWARD, _OUTWARD
        return _OUTWARD, 1.0 if path.tag == "td" else _INWARD

    return {path: get_weights(path) for path in paths[1:]}


def _smooth_ratios(
    ratios: Ratios, weights: dict[TagPath, tuple[float, float]]
) -> Ratios:
    """Propagate weighted ratios up the tree and back down, keeping the maximum at each path."""
    smoothed = defaultdict(float, ratios)
    for path, (outward, _) in reversed(weights.items()):
        smoothed[path.parent] = max(smoothed[path.parent], smoothed[path] * outward)
    for path, (_, inward) in weights.items():
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * inward)
    return smoothed


def _is_heading_for(heading: TagPath, next_path: TagPath) -> bool:
    """Check whether a heading is a sibling of the next block or of that block's container."""
    is_heading = heading.tag in _HEADING_TAGS and heading.parent.tag not in _PAGE_TAGS
    container = next_path.parent or next_path
    return is_heading and heading.parent in (container, container.parent)


def extract_main_blocks(html: str, threshold: float) -> list[str]:
    """Return the text of each block whose path scores at least ``threshold`` times the maximum."""
    blocks, paths = parse_blocks(html)
    boilerplate = _find_boilerplate_paths(blocks, paths)
    blocks = [block for block in blocks if block.path not in boilerplate]
    content = _find_article_paths(blocks, paths)
    text, punctuation, non_link = _path_ratios(blocks, content)
    weights = _propagation_weights(paths, content)
    text, punctuation = _smooth_ratios(text, weights), _smooth_ratios(
        punctuation, weights
    )
    scores = {
        path: (text[path] * punctuation[path]) ** 0.5 * non_link[path]
        for path in non_link
    }
    for next_path, path in pairwise(block.path for block in reversed(blocks)):
        if _is_heading_for(path, next_path):
            scores[path] = max(scores[path], scores[next_path] * non_link[path])
    min_score = threshold * max(scores.values(), default=0)
    return [block.text for block in blocks if scores[block.path] >= min_score > 0]


def extract_main_text(
    pages: DataFrame, threshold: float = 0.35, *, html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its ``n_blocks``, extracted from the full HTML.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null or empty HTML, and pages with only boilerplate or links, produce empty
    text. Malformed markup is parsed on a best-effort basis, and tied paths are all kept. Rows are
    processed independently, so duplicate rows get identical results. Other columns are preserved
    unless an output column has the same name, and an empty input returns no rows.
    """

    def extract_batch(raw_pages: pa.Array) -> Columns:
        decoded = (
            (raw or b"").decode(errors="replace") for raw in raw_pages.to_pylist()
        )
        extracted = [extract_main_blocks(html, threshold) for html in decoded]
        return ["\n\n".join(blocks) for blocks in extracted], [
            len(blocks) for blocks in extracted
        ]

    html_bytes = col(html_column).cast("binary")
    return add_computed_columns(
        pages, [html_bytes], extract_batch, "text string, n_blocks long"
    )
