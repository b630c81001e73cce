"""Main text extraction from web pages by scoring their element trees.

Elements whose markup identifies them as boilerplate are removed first. Each remaining paragraph is
scored by length and comma count, and its score propagates to its ancestors with decreasing weights.
Scores are discounted by link density. The best container is kept, along with related siblings.
"""

import re
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.llm.batches import map_texts
from cursus.llm.frames import read_table
from cursus.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, TextRun, parse_html

# Tags grouped by their role in main text extraction.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist head iframe noembed noframes noscript object script select style "
    "svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption p pre".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset(
    "dl figure li ol table tbody td tfoot th thead tr ul".split()
)
# Words in classes, ids and roles that indicate user comments, other boilerplate, or content.
_COMMENT_WORDS = frozenset(
    "comment comments commentlist discussion disqus replies reply".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot "
    "footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice overlay "
    "pager pagination popup promo recommended related search share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Prefixes of modifier classes such as "has-sidebar", which do not indicate the element's role.
_STATE_WORDS = frozenset("category has is no tag with without".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile("[0-9][A-Za-z]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMAS = ",،、，"

ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARACTERS = 25
LANDMARK_BONUS = 25
MIN_SIBLING_SCORE = 10
SIBLING_SCORE_RATIO = 0.2
MAX_PROSE_LINK_DENSITY = 0.5
MENU_LINK_DENSITY = 0.6
MIN_MENU_LINKS = 3


def extract_main_text(html: Column | str) -> Column:
    """Extract each page's article text in document order, collapsing whitespace to single spaces.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and
    user comments are removed. Null, empty or boilerplate-only pages return an empty string.
    Malformed or truncated markup is parsed as far as possible, at any nesting depth. Rows are
    processed independently, so duplicate rows get the same result, an empty table stays empty
    and other columns are ignored.
    """
    return map_texts(
        lambda pages: pa.array(map(extract, pages.to_pylist()), pa.string()),
        html,
        "string",
    )


def extract(html: str) -> str:
    """Extract the main text of a single page. See :func:`extract_main_text`."""
    elements, runs = parse_html(html)
    nodes = _build_nodes(elements, runs)
    blocks = _build_blocks(nodes, runs)
    _compute_text_stats(nodes, blocks)
    blocks = [block for block in blocks if not block.owner.is_dropped]
    if not blocks:
        return ""
    for block in blocks:
        _propagate_score(block)
    best = max((node for node in nodes if node.points), key=attrgetter("score"))
    container = _find_article_container(best)
    for node in nodes:
        is_sibling = node.parent is container.parent and _should_include_sibling(
            node, container, best.score
        )
        node.is_kept = (
            node is container or is_sibling or bool(node.parent and node.parent.is_kept)
        )
    return " ".join(block.text for block in blocks if block.owner.is_kept)


@dataclass(slots=True, eq=False)
class _Node:
    element: Element
    parent: "_Node | None"
    words: frozenset[str]
    article: "_Node | None" = None
    is_dropped: bool = False
    is_kept: bool = False
    n_blocks: int = 0
    n_characters: int = 0
    n_linked: int = 0
    n_links: int = 0
    points: float = 0.0

    @property
    def tag(self) -> str:
        return self.element.tag

    @property
    def is_landmark(self) -> bool:
        has_content_hint = (
            bool(self.words & _CONTENT_WORDS) and not self.words & _BOILERPLATE_WORDS
        )
        return has_content_hint or self.tag in ("article", "main")

    @property
    def link_density(self) -> float:
        return self.n_linked / max(self.n_characters, 1)

    @property
    def score(self) -> float:
        bonus = LANDMARK_BONUS if self.points and self.is_landmark else 0
        return (self.points + bonus) * (1 - self.link_density)


@dataclass(slots=True)
class _TextBlock:
    text: str
    owner: _Node
    n_linked: int
    n_links: int


def _build_nodes(elements: list[Element], runs: list[TextRun]) -> list[_Node]:
    """Build the node tree, marking invisible and boilerplate nodes as dropped."""
    nodes: list[_Node] = []
    for element in elements:
        parent = nodes[element.parent] if nodes else None
        node = _Node(element, parent, _extract_attribute_words(element))
        if parent:
            node.article = parent if parent.tag == "article" else parent.article
        nodes.append(node)
    _mark_dropped(nodes, spared=set())
    if not any(node.is_landmark for node in nodes if not node.is_dropped):
        _mark_dropped(nodes, spared=_find_content_wrappers(nodes, runs))
    return nodes


def _extract_attribute_words(element: Element) -> frozenset[str]:
    words: set[str] = set()
    if element.tag not in ("html", "body", "main"):
        for attribute in element.attributes.keys() & {
            "class",
            "id",
            "role",
            "itemprop",
        }:
            # Skip heading ids, which are usually slugs of the title, such as "related-work".
            if attribute == "id" and element.tag in HEADING_TAGS:
                continue
            for name in (element.attributes[attribute] or "").split():
                parts = [part.lower() for part in _NAME_WORD.findall(name)]
                if (
                    parts
                    and parts[0] not in _STATE_WORDS
                    and not _GENERATED_NAME.search(name)
                ):
                    words.update(parts)
    return frozenset(words)


def _mark_dropped(nodes: list[_Node], spared: set[_Node]) -> None:
    for node in nodes[1:]:
        node.is_dropped = (
            node.parent.is_dropped
            or _is_invisible(node.element)
            or (_is_boilerplate(node) and node not in spared)
        )


def _is_invisible(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in _NON_TEXT_TAGS or (
        bool(attributes)
        and (
            "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
    )


def _is_boilerplate(node: _Node) -> bool:
    """Check for boilerplate markers. Article headers are exempt because they contain the title."""
    markers = node.words & _BOILERPLATE_WORDS | _BOILERPLATE_TAGS & {node.tag}
    return bool(markers - {"header"} if node.article else markers)


def _find_content_wrappers(nodes: list[_Node], runs: list[TextRun]) -> set[_Node]:
    """Seeming furniture that holds a landmark and most of the page, as a page-wide form does."""
    text_lengths = dict.fromkeys(nodes, 0)
    for run in runs:
        if not run.is_link and nodes[run.element].tag not in _NON_TEXT_TAGS:
            text_lengths[nodes[run.element]] += len(run.text.strip())
    content_ancestors: set[_Node] = set()
    for node in reversed(nodes[1:]):
        text_lengths[node.parent] += text_lengths[node]
        is_content = node.tag in ("article", "main", "h1") or (
            node.is_landmark and node.parent.tag == "form"
        )
        if (
            is_content or node in content_ancestors
        ) and not node.words & _COMMENT_WORDS:
            content_ancestors.add(node.parent)
    return {
        node
        for node in content_ancestors
        if 2 * text_lengths[node] > text_lengths[nodes[0]]
        and not node.words & (_COMMENT_WORDS | {"header", "masthead"})
        and node.tag not in ("aside", "footer", "header")
    }


def _build_blocks(nodes: list[_Node], runs: list[TextRun]) -> list[_TextBlock]:
    blocks = []
    retained_runs = (run for run in runs if not nodes[run.element].is_dropped)
    for _, line in groupby(retained_runs, attrgetter("line")):
        line_runs = list(line)
        if text := " ".join("".join(run.text for run in line_runs).split()):
            links = [" ".join(run.text.split()) for run in line_runs if run.is_link]
            owner = nodes[nodes[line_runs[0].element].element.block]
            blocks.append(
                _TextBlock(text, owner, sum(map(len, links)), sum(map(bool, links)))
            )
    return blocks


def _compute_text_stats(nodes: list[_Node], blocks: list[_TextBlock]) -> None:
    """Aggregate text statistics per subtree and drop link-dense blocks as menus, even if unlabeled."""
    for block in blocks:
        _add_text_stats(block.owner, 1, len(block.text), block.n_linked, block.n_links)
    for node in reversed(nodes[1:]):
        is_link_dense = (
            node.n_links >= MIN_MENU_LINKS and node.link_density > MENU_LINK_DENSITY
        )
        if (
            is_link_dense
            and node.tag in BLOCK_TAGS
            and node.tag not in _PARAGRAPH_TAGS | {"article"}
        ):
            node.is_dropped = True
        else:
            _add_text_stats(
                node.parent,
                node.n_blocks,
                node.n_characters,
                node.n_linked,
                node.n_links,
            )
    for node in nodes[1:]:
        node.is_dropped |= node.parent.is_dropped


def _add_text_stats(
    node: _Node, n_blocks: int, n_characters: int, n_linked: int, n_links: int
) -> None:
    node.n_blocks += n_blocks
    node.n_characters += n_characters
    node.n_linked += n_linked
    node.n_links += n_links


def _propagate_score(block: _TextBlock) -> None:
    length = len(block.text)
    points = min(length / FULL_PARAGRAPH_CHARACTERS, 1) + min(length / 100, 3)
    points += sum(map(block.text.count, _COMMAS))
    # A single-block element is the paragraph itself; a multi-block element is already its container.
    node = block.owner
    if node.n_blocks == 1 and node.parent and not node.is_landmark:
        node = node.parent
    for weight in ANCESTOR_SCORE_WEIGHTS:
        node.points += points * weight
        if not (node := node.parent):
            break


def _find_article_container(node: _Node) -> _Node:
    """Return the node's enclosing article, or else its outermost wrapper that adds no text.

    Lists, quotations and tables are only part of the content, so the search continues past them.
    It stops at a table cell, which may be a layout column.
    """
    if node.tag == "article" or node.article:
        return node.article or node
    while node.parent and node.tag != "td":
        if node.tag not in _PROSE_TAGS and node.parent.n_blocks > node.n_blocks:
            break
        node = node.parent
    return node


def _should_include_sibling(
    sibling: _Node, container: _Node, best_score: float
) -> bool:
    """Return whether a sibling is a prose element, continues the container or scores high enough."""
    if sibling.link_density > MAX_PROSE_LINK_DENSITY:
        return False
    is_similar = sibling.tag == container.tag and sibling.words == container.words
    has_high_score = sibling.score >= max(
        MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * best_score
    )
    if container.tag in ("article", "main", "td"):
        return is_similar and has_high_score
    classes = [node.element.attributes.get("class") for node in (sibling, container)]
    is_continuation = (
        is_similar
        and classes[0] == classes[1]
        and (classes[0] or sibling.tag == "section")
    )
    return sibling.tag in _PROSE_TAGS or bool(is_continuation) or has_high_score


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    return (
        read_table(spark, source, "pages")
        .select("page_id", "url", extract_main_text("html").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
