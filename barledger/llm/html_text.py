"""Extract a web page's main text using composite text density.

This follows Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's
density is its characters per tag, scaled down by its link density. A subtree's peak is the node
with the highest sum of child densities. The threshold is the minimum density on the path from the
body to the page's peak, and each subtree that meets it contributes its own peak as content.

Density cannot distinguish an article from other link-free prose, such as an advert or a comment,
so elements that the markup identifies as boilerplate are excluded from the tree.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.llm.rows import column, split_batches_by_size, text_of

# Void elements have no content. Inline elements style a run of text without ending its block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Elements without prose, then the tags, ARIA roles and class or id keywords that mark boilerplate.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sidebar social sponsor sponsored subscribe".split()
)
# Classes such as "has-sidebar" describe layout wrappers, which also contain the article.
_LAYOUT_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)
_WRAPPER_TAGS = frozenset({"html", "head", "body"})
_MENU_LINK_DENSITY = 0.7


def extract_main_text(
    pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Return the `keep` columns and the extracted `text` for every row, including duplicates.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in document order. Null or empty HTML and boilerplate-only pages yield an empty string.
    Malformed markup is parsed on a best-effort basis at any nesting depth, and invalid UTF-8 is
    replaced with U+FFFD. No shuffle is required.
    """
    passthrough_cols = [column(name) for name in keep if name.lower() != "text"]
    html_df = pages.select(
        *passthrough_cols, F.make_valid_utf8(text_of(html_col)).alias("text")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            texts = pa.array(
                map(main_text, batch["text"].to_pylist()), batch["text"].type
            )
            yield batch.set_column(batch.num_columns - 1, "text", texts)

    return html_df.mapInArrow(extract, html_df.schema)


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = _TreeBuilder().parse(html)
    _compute_node_stats(nodes)
    is_content = _select_content_nodes(nodes)
    return " ".join(
        node.text for node in nodes if node.text and is_content[node.number]
    )


@dataclass(slots=True, eq=False)
class _Node:
    """An element, or a run of text between block boundaries. Counts cover the whole subtree."""

    number: int
    parent: "_Node | None"
    tag: str
    article: "_Node | None" = None
    text: str = ""
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    peak: "_Node | None" = None


class _TreeBuilder(HTMLParser):
    """Parse a page into nodes in document order, skipping boilerplate. Node 0 is the body."""

    def __init__(self) -> None:
        super().__init__()
        self._nodes = [_Node(0, None, "body")]
        # Stack of open tags, each with the node that receives its content (None in boilerplate).
        self._open: list[tuple[str, _Node | None]] = [("body", self._nodes[0])]
        self._depth: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_parent = self._nodes[0]
        self._run_links = self._run_link_chars = 0

    def parse(self, html: str) -> list[_Node]:
        # HTMLParser raises on numeric character references with thousands of digits.
        self.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html))
        self.close()
        self._end_run()
        return self._nodes

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _WRAPPER_TAGS or (tag == "a" and "href" not in dict(attrs)):
            return
        if tag == "br":
            self.handle_data(" ")
            return
        is_block = self._parts_blocks(tag)
        if is_block:
            self._end_run()
            self.handle_endtag("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1][0])
        if tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS:
            return
        # Keep <main> even inside boilerplate: some sites wrap the whole page in a form, or in a
        # block named after its sidebar.
        node = self._open[-1][1] or (self._nodes[0] if tag == "main" else None)
        if node is None or self._is_furniture(tag, dict(attrs)):
            node = None
        elif is_block:
            node = self._add(node, tag)
        elif tag == "a":
            self._run_links += 1
        self._open.append((tag, node))
        self._depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._depth[tag]:
            return
        if tag in _INLINE_TAGS and self._open[-1][0] not in _INLINE_TAGS:
            # An inline tag opened before a block and closed inside it must not close the block.
            self._depth[tag] = 0
            return
        closed_tag = None
        while closed_tag != tag and (
            tag not in _INLINE_TAGS or self._open[-1][0] in _INLINE_TAGS
        ):
            closed_tag, _ = self._open.pop()
            self._depth[closed_tag] = max(0, self._depth[closed_tag] - 1)
        if self._parts_blocks(tag):
            self._end_run()

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._run_parent = self._open[-1][1]
            self._run.append(data)
            self._run_link_chars += len(data.strip()) if self._depth["a"] else 0

    def _parts_blocks(self, tag: str) -> bool:
        """Return whether `tag` is a block boundary.

        Tags inside non-text elements, such as icons or controls, do not end the paragraph.
        """
        in_non_text = self._open[-1][1] is None and any(
            map(self._depth.get, _NON_TEXT_TAGS)
        )
        return tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS and not in_non_text

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            text_node = self._add(self._run_parent, "")
            text_node.text, text_node.chars = text, len(text)
            text_node.link_chars = min(self._run_link_chars, len(text))
            text_node.tags = text_node.links = self._run_links
            self._run_links = 0
        self._run, self._run_link_chars = [], 0

    def _add(self, parent: _Node, tag: str) -> _Node:
        node = _Node(len(self._nodes), parent, tag)
        node.article = node if tag == "article" else parent.article
        self._nodes.append(node)
        return node

    def _is_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        in_content = self._depth["article"] or self._depth["main"]
        if (
            tag in _NON_TEXT_TAGS
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not in_content)
        ):
            return True
        if not attrs:
            return False
        style = (attrs.get("style") or "").replace(" ", "").lower()
        if (
            "hidden" in attrs
            or "display:none" in style
            or attrs.get("role") in _BOILERPLATE_ROLES
        ):
            return True
        if (
            tag == "main"
            or tag in _HEADING_TAGS
            or self._depth["pre"]
            or self._depth["code"]
        ):
            return False
        class_and_id = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        tokens = set(
            map(
                str.lower,
                re.findall(
                    "[A-Z]?[a-z]+|[A-Z]+", _LAYOUT_CLASS_PATTERN.sub("", class_and_id)
                ),
            )
        )
        return bool(tokens & _BOILERPLATE_KEYWORDS) or (
            "header" in tokens and not in_content
        )


def _compute_node_stats(nodes: list[_Node]) -> None:
    """Compute counts, densities and peaks in place. Reverse order visits children first."""
    for node in nodes[:0:-1]:
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.links += node.links
        parent.tags += node.tags + bool(node.tag)
    page_link_density = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in reversed(nodes):
        node.density = _composite_density(node, page_link_density)
        if node.peak is None or node.density_sum >= node.peak.density_sum:
            node.peak = node
        if parent := node.parent:
            parent.density_sum += node.density
            if parent.peak is None or node.peak.density_sum >= parent.peak.density_sum:
                parent.peak = node.peak


def _composite_density(node: _Node, page_link_density: float) -> float:
    """Compute the node's composite text density.

    The log base is clamped to at least e, since it would be 1 on a page without links.
    """
    if not node.chars:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    link_weight = chars / max(chars - node.link_chars, 1) * node.link_chars
    base = math.log(link_weight + page_link_density * chars + math.e)
    inverse_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    return chars / tags * math.log(inverse_link_ratio) / math.log(max(base, math.e))


def _select_content_nodes(nodes: list[_Node]) -> list[bool]:
    """Return a boolean mask of the nodes that are main content.

    A peak inside an `<article>` selects the whole article, preserving its headline and short
    paragraphs. Elsewhere, sibling headings before a peak are kept and menus inside it are dropped.
    """
    threshold, path_node = math.inf, nodes[0].peak
    while path_node:
        threshold = min(threshold, path_node.density)
        path_node = path_node.parent
    is_dense = [False] * len(nodes)
    is_content = [False] * len(nodes)
    last_peak_by_parent: dict[_Node | None, int] = {}
    for node in nodes:
        if node.density >= threshold and (
            not node.parent or is_dense[node.parent.number]
        ):
            peak = node.peak.article or node.peak
            is_dense[node.number] = is_content[peak.number] = True
            last_peak_by_parent[peak.parent] = max(
                peak.number, last_peak_by_parent.get(peak.parent, 0)
            )
    for node in nodes[1:]:
        is_peak_heading = (
            node.tag in _HEADING_TAGS
            and node.number < last_peak_by_parent.get(node.parent, 0)
        )
        is_content[node.number] |= is_peak_heading or (
            is_content[node.parent.number] and not _is_menu(node)
        )
    return is_content


def _is_menu(node: _Node) -> bool:
    """Return whether the node is mostly links and lies outside an article.

    A paragraph or heading consisting of a single link still counts as prose.
    """
    is_prose = node.links <= 1 and (node.tag in ("", "p") or node.tag in _HEADING_TAGS)
    return (
        node.link_chars > _MENU_LINK_DENSITY * node.chars
        and not node.article
        and not is_prose
    )
