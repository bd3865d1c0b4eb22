"""Parse HTML into a tree of block elements that can be aligned with other pages of the same site.

Inline markup is flattened into the enclosing block's text. Adjacent siblings with the same shape,
such as consecutive paragraphs, are merged into one node, so long and short pages share a structure.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text content elements, as opposed to layout elements.
PROSE_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption address".split()
)
_LAYOUT_TAGS = set(
    "div section article main center hgroup details summary fieldset "
    "table caption thead tbody tfoot tr td th".split()
)
# Without a class, two of these have different layout roles even if their structure matches.
GENERIC_CONTAINER_TAGS = frozenset("div table tr td".split())
# Label for an `h1` inside a header, which may be either the site name or the article title.
HEADER_TITLE = "h1 in a header"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "title script style noscript template svg canvas iframe object audio video "
    "button select textarea".split()
)

# Boilerplate (menus, notices, adverts, comments) is detected by tag, role, or class or id keyword.
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog search".split())
_BOILERPLATE_ROLES = set(
    "navigation menu menubar banner contentinfo complementary search form "
    "dialog alertdialog alert".split()
)
_BOILERPLATE_KEYWORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar "
    "footer sidebar aside widget cookie cookies consent gdpr notice popup modal banner "
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo "
    "newsletter subscribe signup share sharing social related recommended "
    "comment comments commentlist reply replies respond disqus".split()
)
# Names like `has-sidebar` or `entry-header` describe the article, not boilerplate.
_ARTICLE_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\b(?:article|entry|post|story)[-_]*header"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+$")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
# Elements nested deeper than this add their text to an ancestor, as in browsers.
_MAX_DEPTH = 100
_ARTICLE_CHARACTERS = 400


class Block(NamedTuple):
    """A text block with its position in the page and its number of characters outside links."""

    order: int
    text: str
    unlinked: int


class Node:
    """A block element, or merged siblings of the same shape. Boilerplate is kept without its text.

    Nodes are aligned across pages by `match_label`, falling back to `label` when it is unset.
    """

    def __init__(self, tag: str, label: str) -> None:
        self.tag = tag
        self.label = label
        self.match_label: str | None = None
        self.children: list[Node] = []
        self.blocks: list[Block] = []
        self.repeats = 1
        self.shape: tuple = ()
        self.has_heading = tag == "h1"
        self.slot = None

    def walk(self) -> Iterator[Node]:
        """Yield this node and all of its descendants."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def absorb(self, other: Node) -> None:
        """Recursively merge in the text blocks and repeat counts of a node with the same shape."""
        self.blocks += other.blocks
        self.repeats += other.repeats
        for child, other_child in zip(self.children, other.children):
            child.absorb(other_child)


def parse_page(html: str) -> Node:
    """Parse a string into a page tree, tolerating malformed HTML."""
    builder = _TreeBuilder()
    html = html.removeprefix("\N{BOM}")
    builder.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.finish()


def pack_tree(node: Node) -> tuple:
    """Convert a tree to JSON-serializable nested sequences."""
    children = [pack_tree(child) for child in node.children]
    return node.tag, node.label, node.repeats, node.has_heading, node.blocks, children


def unpack_tree(packed: Sequence) -> Node:
    """Rebuild a fully parsed tree from the output of `pack_tree`."""
    tag, label, repeats, has_heading, blocks, children = packed
    node = Node(tag, label)
    node.repeats, node.has_heading = repeats, has_heading
    node.blocks = [Block(*block) for block in blocks]
    node.children = [unpack_tree(child) for child in children]
    return node


class _OpenElement(NamedTuple):
    """An element that has not been closed yet, and the node that receives its text.

    `is_furniture` flags boilerplate, and `is_muted` means the element's text is skipped.
    """

    tag: str
    node: Node
    depth: int
    is_block: bool
    is_furniture: bool
    is_muted: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._stack = [
            _OpenElement("body", Node("body", "body"), 0, True, False, False, False)
        ]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._unlinked = 0
        self._blocks = 0

    def finish(self) -> Node:
        self._close_from(1)
        self._end_block()
        return self._stack[0].node

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._stack[-1].is_muted:
                self._end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in HEADINGS:
            # A heading's id is generated from its text, so it does not indicate a layout role.
            attributes.pop("id", None)
        is_block = tag in PROSE_TAGS or tag in _LAYOUT_TAGS or tag in _BOILERPLATE_TAGS
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or bool(attributes)
            and _has_boilerplate_attributes(attributes)
        )
        if is_block:
            self._close_implied(tag)
            if tag == "header" and (
                self._open_tags["article"] or self._open_tags["main"]
            ):
                is_boilerplate = False
        _, node, depth, _, _, skip_text, is_link = self._stack[-1]
        skip_text |= (
            tag in _NON_TEXT_TAGS
            or is_boilerplate
            and not is_block
            or _is_hidden(attributes)
        )
        if is_block and not skip_text:
            self._end_block()
            if depth < _MAX_DEPTH:
                node = _new_node(tag, attributes)
                depth = depth + 1
            else:
                skip_text = is_boilerplate
        is_link |= tag == "a" and "href" in attributes
        self._stack.append(
            _OpenElement(tag, node, depth, is_block, is_boilerplate, skip_text, is_link)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            index = len(self._stack) - 1
            while self._stack[index].tag != tag:
                index -= 1
            self._close_from(index)
        elif tag == "p" and not self._stack[-1].is_muted:
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_muted:
            self._pieces.append(data)
            if not element.is_link:
                self._unlinked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do; the base class may fail on it."""
        return self.parse_bogus_comment(i, report)

    def _close_implied(self, tag: str) -> None:
        if self._open_tags["p"]:
            self._close_nearest({"p"}, _NON_TEXT_TAGS)
        if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
            self._close_from(len(self._stack) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        for index in range(
            len(self._stack) - 1, max(len(self._stack) - _MAX_DEPTH, 0), -1
        ):
            if self._stack[index].tag in boundary_tags:
                return
            if self._stack[index].tag in tags:
                self._close_from(index)
                return

    def _close_from(self, index: int) -> None:
        while len(self._stack) > index:
            element = self._stack[-1]
            if element.is_block and not element.is_muted:
                self._end_block()
            self._stack.pop()
            self._open_tags[element.tag] -= 1
            if element.node is not self._stack[-1].node:
                _attach_node(element.node, self._stack[-1].node, element.is_furniture)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = Block(self._blocks, text, min(self._unlinked, len(text)))
                self._stack[-1].node.blocks.append(block)
                self._blocks += 1
            self._pieces, self._unlinked = [], 0


def _new_node(tag: str, attributes: dict[str, str]) -> Node:
    """Create a node labelled by tag and first class or id, minus any numeric suffix (`post-7`)."""
    if attributes.get("role") in ("main", "article"):
        tag = attributes["role"]
    names = attributes.get("class", "").split() or attributes.get("id", "").split()
    return Node(tag, f"{tag}.{_NUMERIC_SUFFIX.sub('', names[0])}" if names else tag)


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    names = _ARTICLE_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    tokens = {part.lower().rstrip("0123456789") for part in _NAME_PART.findall(names)}
    return attributes.get("role") in _BOILERPLATE_ROLES or not tokens.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = "style" in attributes and _HIDDEN_STYLE.search(
        attributes["style"]
    )
    return "hidden" in attributes or bool(hidden_by_style)


def _attach_node(node: Node, parent: Node, is_boilerplate: bool) -> None:
    if is_boilerplate and not _is_article_wrapper(node):
        node.children, node.blocks, node.has_heading = (
            _extract_header_titles(node),
            [],
            False,
        )
    parent.has_heading |= node.has_heading
    _convert_divs_to_paragraphs(node)
    _append_or_merge(node, parent.children)


def _extract_header_titles(boilerplate: Node) -> list[Node]:
    is_header = "header" in boilerplate.label.lower()
    titles = [
        node
        for node in boilerplate.walk()
        if node.tag == "h1" and node is not boilerplate
    ]
    for title in titles:
        title.label, title.shape = HEADER_TITLE, (HEADER_TITLE, *title.shape[1:])
    return titles if is_header else []


def _append_or_merge(node: Node, siblings: list[Node]) -> None:
    node.shape = (node.label, *(child.shape for child in node.children))
    can_merge = node.label not in GENERIC_CONTAINER_TAGS and node.tag != "article"
    if can_merge and siblings and siblings[-1].shape == node.shape:
        siblings[-1].absorb(node)
    else:
        siblings.append(node)


def _convert_divs_to_paragraphs(node: Node) -> None:
    """Convert bare text `div` children to `p` if they have an `h1` sibling or number at least three.

    Some sites use a bare `div` for each paragraph.
    """
    text_divs = [
        child for child in node.children if child.shape == ("div",) and _is_text(child)
    ]
    if len(text_divs) >= (
        1 if any(child.tag == "h1" for child in node.children) else 3
    ):
        for div in text_divs:
            div.tag = div.label = "p"
        children, node.children = node.children, []
        for child in children:
            _append_or_merge(child, node.children)


def _is_text(node: Node) -> bool:
    return any(2 * block.unlinked > len(block.text) for block in node.blocks)


def _is_article_wrapper(node: Node) -> bool:
    """Return whether a node flagged as boilerplate contains the article, e.g. a page-wide form."""
    tags = {
        descendant.tag for descendant in node.walk() if descendant.label != HEADER_TITLE
    }
    if "main" in tags or {"h1", "article"} <= tags:
        return True
    blocks = (block for descendant in node.walk() for block in descendant.blocks)
    return (
        "h1" in tags and sum(block.unlinked for block in blocks) >= _ARTICLE_CHARACTERS
    )
