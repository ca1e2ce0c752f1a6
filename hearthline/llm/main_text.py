"""Main text extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Each element gets a density: characters per tag, penalized for link characters and link tags. The element with the
highest sum of child densities is the content root. The lowest density on the path from it to the body is the
threshold for including additional content. Page furniture (boilerplate marked up as menus, adverts or comments) is
excluded first, along with threads of posts with bylines, because density cannot distinguish a long comment from a
paragraph.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.arrays import slice_by_bytes
from hearthline.llm.page_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    LANDMARK_TAGS,
    Node,
    PageTree,
)

# Density sum multipliers, indexed by how many apply: inside an article or main element; next to the headline.
_PREFERENCE = (1, 10, 1_000)
# Fraction of the content root's density sum that a differently structured element needs to count as article content.
_RELATED_CONTENT_SHARE = 0.5
# Link text ratios above which a list or container, and a single line of links, count as navigation.
_LINK_LIST_SHARE = 0.8
_LINK_BAR_SHARE = 0.4
_MAX_FORM_CHARS = 1_000
# Byline (leading name or date) heuristics, and the minimum prose that must precede posts to treat them as comments.
_BYLINE_TAGS = frozenset("a b cite div span strong time".split())
_MAX_BYLINE_CHARS = 30
_MIN_ARTICLE_CHARS = 150


class Measure:
    """Counts and derived text densities for an element's subtree, excluding boilerplate."""

    tags = link_tags = blocks = posts = post_chars = 0
    density = density_sum = layout_sum = 0.0
    has_headline = has_main = holds_headline = is_dropped = False
    byline, post_shapes = None, frozenset()

    def __init__(self, node: Node) -> None:
        self.chars = node.own_chars
        self.link_chars = node.own_chars if node.in_link else 0

    def add_child(self, node: Node, child: "Measure") -> None:
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.tags += child.tags + 1
        self.link_tags += child.link_tags + (node.tag == "a")
        self.blocks += child.blocks + (node.tag in BLOCK_TAGS and child.chars > 0)
        self.density_sum += child.density
        if node.tag in CONTAINER_TAGS and (child.blocks or node.has_breaks):
            self.layout_sum += child.density
        is_header = (
            node.is_headline or node.tag in ("header", "hgroup") or child.blocks == 1
        )
        self.holds_headline |= child.has_headline and is_header
        self.has_headline |= child.has_headline
        self.has_main |= child.has_main
        if child.chars:
            self._add_posts(node, child)

    def _add_posts(self, node: Node, child: "Measure") -> None:
        """Count children that start with a byline. They are visited in reverse, so the first child sets ``byline``."""
        may_be_byline = (
            node.tag == "a" if node.parent.tag == "p" else node.tag in _BYLINE_TAGS
        )
        is_byline = may_be_byline and child.chars <= _MAX_BYLINE_CHARS
        self.byline = None
        if node.is_leading and node.tag not in HEADING_TAGS:
            self.byline = node.tag if is_byline else child.byline
        if node.tag in ("ol", "ul"):
            self.posts, self.post_chars = (
                self.posts + child.posts,
                self.post_chars + child.post_chars,
            )
            self.post_shapes |= child.post_shapes
        elif child.byline and (
            node.tag == "p"
            or (child.blocks and (node.tag in CONTAINER_TAGS or node.tag == "li"))
        ):
            self.posts, self.post_chars = self.posts + 1, self.post_chars + child.chars
            self.post_shapes |= {
                (node.tag, node.classes.partition(" ")[0], child.byline)
            }


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_share: float
) -> float:
    """Compute composite text density as defined in the paper, treating zero denominators as 1."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_share * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _is_furniture(node: Node, measure: Measure, content_chars: int) -> bool:
    """Return whether an element marked up as boilerplate should be treated as such.

    Some layouts wrap the article in a form, or in an element with a name like "sidebar-left". Such a wrapper contains
    the headline or is a text-heavy form, and has more text than the ``content_chars`` outside all boilerplate.
    """
    if not node.is_furniture or measure.has_main:
        return False
    prose_chars = measure.chars - measure.link_chars
    may_be_wrapper = measure.has_headline or (
        node.tag == "form" and prose_chars > _MAX_FORM_CHARS
    )
    return node.tag in LANDMARK_TAGS or not (
        may_be_wrapper and measure.blocks > 1 and prose_chars > content_chars
    )


def _is_comment_thread(node: Node, measure: Measure) -> bool:
    """Return whether an element outside any article has only uniform posts with bylines and an optional heading."""
    if (
        node.tag not in CONTAINER_TAGS
        or node.in_article
        or measure.has_headline
        or measure.has_main
    ):
        return False
    return (
        measure.posts > 1
        and len(measure.post_shapes) == 1
        and measure.chars - measure.post_chars <= 2 * _MAX_BYLINE_CHARS
    )


def _is_link_list(node: Node, measure: Measure) -> bool:
    """Return whether an element is a container or list of mostly links, or a line of links such as a share bar."""
    if measure.has_headline or measure.has_main or not measure.link_tags:
        return False
    link_share = measure.link_chars / max(measure.chars, 1)
    has_multiple_links = measure.link_tags > 1
    if node.tag in CONTAINER_TAGS:
        return link_share > (
            _LINK_BAR_SHARE
            if has_multiple_links and not measure.blocks
            else _LINK_LIST_SHARE
        )
    return (
        node.tag in ("ul", "ol")
        and has_multiple_links
        and link_share > _LINK_LIST_SHARE
    )


def _measure_nodes(nodes: list[Node]) -> dict[Node, Measure]:
    """Measure all elements bottom-up, and mark boilerplate, comment threads and link lists as dropped."""
    measures = {node: Measure(node) for node in nodes}
    total_chars = sum(node.own_chars for node in nodes)
    link_share = max(sum(measure.link_chars for measure in measures.values()), 1) / max(
        total_chars, 1
    )
    content_lengths = (
        0 if node.in_link or node.in_furniture else node.own_chars for node in nodes
    )
    *content_offsets, content_chars = accumulate(content_lengths, initial=0)
    for node, preceding_chars in zip(reversed(nodes), reversed(content_offsets)):
        measure = measures[node]
        measure.density = composite_density(
            measure.chars,
            measure.tags,
            measure.link_chars,
            measure.link_tags,
            link_share,
        )
        measure.density_sum += composite_density(
            node.own_chars, 1, node.own_chars * node.in_link, 0, link_share
        )
        measure.has_headline |= node.is_headline and measure.chars > 0
        measure.has_main |= node.is_main or (
            node.tag == "article" and measure.has_headline
        )
        is_comment_thread = (
            preceding_chars >= _MIN_ARTICLE_CHARS and _is_comment_thread(node, measure)
        )
        is_boilerplate = is_comment_thread or _is_furniture(
            node, measure, content_chars
        )
        measure.is_dropped = is_boilerplate or _is_link_list(node, measure)
        if node.parent and not is_boilerplate and not node.is_unseen:
            measures[node.parent].add_child(node, measure)
    return measures


def _find_content_root(nodes: list[Node], measures: dict[Node, Measure]) -> Node:
    """Return the article, or else the innermost container, enclosing the element with the highest density sum.

    An element whose sum comes mostly from other containers is skipped as a layout wrapper, unless it has the headline.
    A headline surrounded mostly by links is treated as the site name above a menu and gets no score boost.
    """
    content_root, best_score = nodes[0], -1.0
    states = {None: (False, False, nodes[0])}
    for node in nodes:
        measure = measures[node]
        if measure.is_dropped or node.parent not in states:
            continue
        in_main_content, is_near_headline, container = states[node.parent]
        in_main_content |= node.is_main or node.tag == "article"
        is_masthead = (
            not in_main_content and measure.link_chars > _LINK_BAR_SHARE * measure.chars
        )
        is_near_headline |= (
            measure.holds_headline and node.parent is not None and not is_masthead
        )
        if container.tag != "article" and (
            node.tag in CONTAINER_TAGS or (node.tag == "td" and measure.blocks > 1)
        ):
            container = node
        states[node] = in_main_content, is_near_headline, container
        score = measure.density_sum * _PREFERENCE[in_main_content + is_near_headline]
        is_layout = 2 * measure.layout_sum > measure.density_sum and not (
            measure.holds_headline and node.parent
        )
        if score > best_score and not is_layout:
            content_root, best_score = container, score
    return content_root


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _article_parts(nodes: list[Node], measures: dict[Node, Measure]) -> Iterator[Node]:
    """Yield the article's elements in document order.

    These are the content root and, if it lacks the headline, related siblings along its path to the body.
    """
    content_root = _find_content_root(nodes, measures)
    threshold = min(
        measures[node].density for node in _iter_self_and_ancestors(content_root)
    )
    min_density_sum = _RELATED_CONTENT_SHARE * measures[content_root].density_sum
    # The article is bounded by the nearest enclosing element that is a main element or contains the headline.
    path = takewhile(
        lambda node: not measures[node].has_headline and node.tag != "main",
        _iter_self_and_ancestors(content_root),
    )
    path_child_by_parent = {node.parent: node for node in path}
    is_after_headline = False
    for node in nodes:
        measure = measures[node]
        sibling = path_child_by_parent.get(node.parent)
        if node is content_root:
            is_after_headline = False
            yield node
        if sibling in (None, node) or measure.is_dropped:
            continue
        in_article = node.parent.tag == "main" or (
            measures[node.parent].holds_headline and node.parent.parent
        )
        is_after_headline |= bool(
            measure.has_headline
            and node.first < content_root.first
            and (in_article or node.is_headline)
        )
        is_dense = (
            measure.density >= threshold and measure.density_sum >= min_density_sum
        )
        is_section = (
            node.classes
            or node.tag == "section"
            or (in_article and measure.blocks and not measure.layout_sum)
        )
        matches_sibling = is_section and (node.tag, node.classes) == (
            sibling.tag,
            sibling.classes,
        )
        is_prose = (
            in_article and node.tag in BLOCK_TAGS and node.tag not in CONTAINER_TAGS
        )
        is_related = (
            is_dense and node.tag == "article"
            if content_root.tag == "article"
            else is_dense or matches_sibling or is_prose
        )
        if is_after_headline or is_related:
            yield node


def main_text(html: str) -> str:
    """Extract the article text from one page, collapsing whitespace to single spaces."""
    page = PageTree(html)
    measures = _measure_nodes(page.nodes)
    cleared_until = 0
    for node in page.nodes:
        if measures[node].is_dropped and node.first >= cleared_until:
            page.pieces[node.first : node.end], cleared_until = [""] * (
                node.end - node.first
            ), node.end
    blocks = (
        "".join(page.pieces[part.first : part.end])
        for part in _article_parts(page.nodes, measures)
    )
    return " ".join(" ".join(blocks).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the article's ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, and blocks are joined with single spaces in document order. Each page is parsed
    in full by the task that scans it, regardless of size, depth or malformed markup, with no shuffle. Null pages and
    pages without an article produce empty text. Density ties for the content root resolve to the first element.
    Returns one row per input row, and replaces existing ``text`` or ``n_chars`` columns.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        batches = (htmls[rows].to_pylist() for rows in slice_by_bytes(htmls, 1 << 20))
        return pa.concat_arrays(
            [
                pa.array([main_text(html or "") for html in batch], pa.string())
                for batch in batches
            ]
        )

    extracted = pages.withColumn("text", extract(F.make_valid_utf8("html"))).drop(
        "html"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
