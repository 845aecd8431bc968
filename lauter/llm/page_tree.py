"""Parse HTML into a tree of block elements, with browser-style recovery from malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rb rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
NON_CONTENT_TAGS = frozenset(
    [*RAW_TEXT_TAGS, *"audio button canvas object select svg template video".split()]
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements implicitly closed by each start tag. Any content block also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An HTML element. Parents precede their children in a page's node list."""

    parent: int
    tag: str
    attributes: dict[str, str | None]
    own_chars: int = 0
    own_link_chars: int = 0


class Page(NamedTuple):
    """A parsed page: its nodes and its (node index, text) runs in document order."""

    nodes: list[Node]
    runs: list[tuple[int, str]]

    def text_of(self, node_mask: list[bool]) -> str:
        """Return the text of the selected nodes, with single spaces between words and blocks."""
        return " ".join(
            "".join(text if node_mask[i] else " " for i, text in self.runs).split()
        )


def parse_page(html: str) -> Page:
    """Parse any string as HTML. Blocks, and inline elements with a class or id, become nodes."""
    builder = _TreeBuilder()
    builder.feed(OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.page


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_at: int
    is_link: bool
    is_shown: bool


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = RAW_TEXT_TAGS

    def __init__(self):
        super().__init__()
        self.page = Page([Node(-1, "", {})], [])
        self._open = [_OpenElement("", 0, 0, False, True)]
        self._open_at = defaultdict(list)

    def handle_starttag(self, tag, attrs):
        if tag in VOID or tag == "head":
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_block = tag not in INLINE_TAGS
        attributes = dict(attrs)
        if is_block and tag not in NON_CONTENT_TAGS:
            while (block := self._open[self._open[-1].block_at]).tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(block.block_at)
            self.handle_data(" ")
        _, node_idx, block_depth, is_link, is_visible = self._open[-1]
        is_visible = (
            is_visible and tag not in NON_CONTENT_TAGS and not _is_hidden(attributes)
        )
        if is_visible and (is_block or "class" in attributes or "id" in attributes):
            self.page.nodes.append(Node(node_idx, tag, attributes))
            node_idx = len(self.page.nodes) - 1
        block_depth = len(self._open) if is_block else block_depth
        self._open_at[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag, node_idx, block_depth, is_link or "href" in attributes, is_visible
            )
        )

    def handle_endtag(self, tag):
        open_depths = self._open_at[tag]
        if open_depths and (
            tag not in INLINE_TAGS or open_depths[-1] > self._open[-1].block_at
        ):
            self._close_from(open_depths[-1])
        if tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS and tag not in VOID:
            self.handle_data(" ")

    def handle_data(self, data):
        _, node_idx, _, is_link, is_visible = self._open[-1]
        if is_visible:
            node = self.page.nodes[node_idx]
            n_chars = len(data.strip())
            node.own_chars += n_chars
            node.own_link_chars += n_chars * is_link
            self.page.runs.append((node_idx, data))

    def parse_marked_section(self, i, report=1):
        """Skip `<![...>` as browsers do, where the base class would raise."""
        return self.parse_bogus_comment(i, report)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_at[self._open.pop().tag].pop()


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and HIDDEN_STYLE_PATTERN.search(style))
