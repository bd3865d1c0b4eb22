"""Induce a site's wrapper from its pages, and use it to extract each page's main content.

Each page's tree is aligned with the wrapper by simple tree matching (Yang, 1991), and unmatched
nodes become new slots (Zhai and Liu, "Web data extraction based on partial tree alignment", 2005).
Text that appears in a slot on most pages is boilerplate. The slot with the most variable text is
the article body, even on a page whose own article is short. A slot with a repeated byline-and-text
structure is treated as reader comments.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence

from heliospark.llm.page_copies import deduplicate_articles, hash_text
from heliospark.llm.page_trees import (
    GENERIC_CONTAINER_TAGS,
    HEADER_TITLE,
    HEADINGS,
    PROSE_TAGS,
    Block,
    Node,
    parse_page,
)
from heliospark.llm.tree_matching import Match, Shape, match_trees

# Boilerplate must appear in at least this many distinct articles and this share of a slot's pages.
MIN_SUPPORT = 2
MIN_SUPPORT_RATIO = 0.5

# A paragraph within prose is boilerplate only if at least this many distinct articles contain it.
_MIN_PROSE_SUPPORT = 5
_MENU_LINK_DENSITY = 0.8
_BYLINE_LENGTH = 60
_MARKED_CONTENT_BONUS = 4
# Comment section headings in English, French, German and Spanish, with an optional count.
_COMMENTS_HEADING = re.compile(
    r"(?i)[\d\W]*(?:reader\S* )?"
    r"(?:comments?|responses?|repl(?:y|ies)|commentaires?|kommentare?|comentarios?)[\d\W]*"
)


class Slot:
    """A position in the wrapper, with text statistics across the site's distinct articles."""

    def __init__(self, label: str) -> None:
        self.label = label
        self.children: list[Slot] = []
        self.pages = 0
        self.texts: Counter[int] = Counter()
        self.varies = False
        self.varying_prose = 0.0
        self.holds_comments = False

    def is_constant(self, text: str, *, in_prose: bool = False) -> bool:
        """Return whether the text appears on enough of this slot's pages to be boilerplate.

        A title in a header is assumed to be the site name unless it is seen to vary.
        """
        if self.label == HEADER_TITLE and not self.varies:
            return True
        min_count, min_ratio = (
            (_MIN_PROSE_SUPPORT, 0.9) if in_prose else (MIN_SUPPORT, MIN_SUPPORT_RATIO)
        )
        return self.texts[hash_text(text)] >= max(min_count, min_ratio * self.pages)


_SlotNodePairs = list[tuple[Slot, Node]]


def extract_main_texts(pages: Sequence[str]) -> list[str]:
    """Extract the article text of each page. All pages must come from the same site."""
    trees = {html: parse_page(html) for html in dict.fromkeys(pages)}
    _drop_unique_classes(list(trees.values()))
    wrapper = Slot("body")
    for tree in trees.values():
        _align(wrapper, tree)

    training_nodes = [
        node for tree in deduplicate_articles(trees.values()) for node in tree.walk()
    ]
    for node in training_nodes:
        node.slot.pages += 1
        node.slot.texts.update({hash_text(block.text) for block in node.blocks})
        node.slot.varies = len(node.slot.texts) > 1
        node.slot.holds_comments |= looks_like_comments(node)
    for node in training_nodes:
        if node.tag not in PROSE_TAGS:
            node.slot.varying_prose += (
                _own_prose_length(node) / node.repeats / node.slot.pages
            )

    articles = {html: extract_article_text(tree) for html, tree in trees.items()}
    return [articles[html] for html in pages]


def extract_article_text(tree: Node) -> str:
    """Extract the article text from a tree whose nodes have been assigned slots."""
    return "\n".join(block.text for block in sorted(_extract_article_blocks(tree)))


def align_shapes(
    shapes: Iterable[tuple[Shape, Container[str]]],
) -> tuple[Shape, list[list[int]]]:
    """Induce a wrapper from shapes, each paired with the classes unique to its page.

    Returns the wrapper's shape and, for each input shape, the wrapper index of every node. Both
    nodes and wrapper indices follow `Node.walk` order.
    """
    wrapper = Slot("body")
    trees = [_shape_to_tree(shape, unique_classes) for shape, unique_classes in shapes]
    for tree in trees:
        _align(wrapper, tree)
    shape = _slot_shape(wrapper)
    _align(wrapper, wrapper_tree := _shape_to_tree(shape, ()))
    slot_indices = {node.slot: index for index, node in enumerate(wrapper_tree.walk())}
    return shape, [[slot_indices[node.slot] for node in tree.walk()] for tree in trees]


def get_container_classes(tree: Node) -> set[str]:
    """Return the labels of the tree's named layout containers."""
    return {
        node.label
        for node in tree.walk()
        if node.tag not in PROSE_TAGS and node.label != node.tag
    }


def _shape_to_tree(shape: Shape, unique_classes: Container[str]) -> Node:
    label, *children = shape
    node = Node(label.partition(".")[0], label)
    node.match_label = f"{node.tag}.*" if label in unique_classes else None
    node.children = [_shape_to_tree(child, unique_classes) for child in children]
    return node


def _drop_unique_classes(trees: list[Node]) -> None:
    """Wildcard container classes unique to one page, since some sites generate names per page."""
    page_counts = Counter(
        label for tree in trees for label in get_container_classes(tree)
    )
    for tree in trees:
        for node in tree.walk():
            if page_counts[node.label] == 1:
                node.match_label = f"{node.tag}.*"


def _slot_shape(slot: Slot) -> Shape:
    return (slot.label, *map(_slot_shape, slot.children))


def tree_shape(node: Node) -> Shape:
    """Reduce a tree to the nested labels used for alignment."""
    return (node.match_label or node.label, *map(tree_shape, node.children))


def _assign_slots(slot: Slot, node: Node, match: Match) -> None:
    node.slot = slot
    for i, j, child_match in match.children:
        _assign_slots(slot.children[i], node.children[j], child_match)


def _align(wrapper: Slot, tree: Node) -> None:
    """Assign every node a slot. An unmatched node gets a new slot after its left sibling's."""
    _assign_slots(wrapper, tree, match_trees(_slot_shape(wrapper), tree_shape(tree)))
    for parent in tree.walk():
        new_slots: dict[Slot | None, list[Slot]] = {}
        anchor = None
        for child in parent.children:
            if child.slot:
                anchor = child.slot
            else:
                child.slot = Slot(child.match_label or child.label)
                new_slots.setdefault(anchor, []).append(child.slot)
        if new_slots:
            merged = new_slots.get(None, [])
            for slot in parent.slot.children:
                merged += [slot, *new_slots.get(slot, [])]
            parent.slot.children = merged


def looks_like_comments(node: Node) -> bool:
    """Return whether a node is a repeated container with a short byline next to other text."""
    if node.tag not in ("div", "li") or node.repeats < 2:
        return False
    text_nodes = [elem for elem in node.walk() if elem.blocks]
    has_div = any(elem.tag == "div" for elem in node.walk())
    if (
        not has_div
        or len(text_nodes) < 2
        or any(elem.tag not in ("div", "p") for elem in text_nodes)
    ):
        return False
    return (
        min(max(len(block.text) for block in elem.blocks) for elem in text_nodes)
        <= _BYLINE_LENGTH
    )


def _is_comments(node: Node) -> bool:
    """Return whether a node is in a comments slot or has containers under a comments heading."""
    if node.slot.holds_comments or not node.children:
        return node.slot.holds_comments
    heading, *rest = node.children
    return (
        heading.tag in HEADINGS - {"h1"}
        and len(heading.blocks) == 1
        and _COMMENTS_HEADING.fullmatch(heading.blocks[0].text) is not None
        and all(child.label != "p" for child in rest)
    )


def _own_prose_length(node: Node) -> int:
    """Count the characters in a node and its prose children, excluding links and boilerplate."""
    length = sum(
        block.unlinked for block in node.blocks if not node.slot.is_constant(block.text)
    )
    return length + sum(
        _own_prose_length(child) for child in node.children if child.tag in PROSE_TAGS
    )


def _total_prose_length(node: Node) -> int:
    length = sum(len(block.text) for block in node.blocks)
    return length + sum(
        _total_prose_length(child) for child in node.children if child.tag in PROSE_TAGS
    )


def _has_title(node: Node) -> bool:
    return any(elem.tag == "h1" and _own_prose_length(elem) for elem in node.walk())


def _iter_container_paths(path: list[Node]) -> Iterator[list[Node]]:
    """Yield the path from the root to each layout container."""
    yield path
    for child in path[-1].children:
        if child.tag not in PROSE_TAGS:
            yield from _iter_container_paths([*path, child])


def _body_score(path: list[Node]) -> tuple[bool, float, int]:
    """Score a body candidate: titled articles first, then variable text in the node and slot."""
    node = path[-1]
    if not (total_length := _total_prose_length(node)):
        return False, 0, 0
    semantic_nodes = [elem for elem in path if elem.tag in ("article", "main")]
    score = _own_prose_length(node) / node.repeats + node.slot.varying_prose
    if any(map(_is_comments, path)):
        score = 0
    elif semantic_nodes or any(
        elem.tag == "h1" and _own_prose_length(elem) for elem in node.children
    ):
        score *= _MARKED_CONTENT_BONUS
    return (
        any(elem.tag == "article" and elem.has_heading for elem in semantic_nodes),
        score,
        total_length,
    )


def _extract_article_blocks(tree: Node) -> Iterator[Block]:
    """Yield the blocks of the `article` enclosing the body, or else of the body and its title."""
    path = max(_iter_container_paths([tree]), key=_body_score)
    if article := next((node for node in path if node.tag == "article"), None):
        yield from _extract_content_blocks(article, is_marked=True)
        return

    yield from _extract_content_blocks(path[-1], is_marked=False)
    title_depths = [depth for depth, node in enumerate(path) if _has_title(node)]
    start_depth = title_depths[-1] if title_depths else max(len(path) - 2, 0)
    for parent, child in zip(path[start_depth:], path[start_depth + 1 :]):
        yield from (
            block for block in parent.blocks if not parent.slot.is_constant(block.text)
        )
        for sibling in _find_article_siblings(
            parent, child, is_titled_box=bool(title_depths) and parent is not tree
        ):
            yield from _extract_content_blocks(sibling, is_marked=False)


def _find_article_siblings(
    parent: Node, body: Node, *, is_titled_box: bool
) -> Iterator[Node]:
    """Yield the body's siblings that belong to the article: title, prose and same-label containers.

    A container with both title and body may also have a lead paragraph between them, and further
    paragraph containers separated from the body by an ad or another emptied container.
    """
    is_after_title = is_after_body = follows_empty = False
    for sibling in parent.children:
        has_title = _has_title(sibling)
        has_same_label = (
            sibling.label == body.label and body.label not in GENERIC_CONTAINER_TAGS
        )
        is_text_div = sibling.tag == "div" and all(
            child.label == "p" for child in sibling.children
        )
        is_lead = is_after_title and not is_after_body
        resumes_body = is_after_body and follows_empty and bool(sibling.children)
        extends_body = (
            has_same_label
            or is_titled_box
            and is_text_div
            and (is_lead or resumes_body)
        )
        if sibling is not body and (
            extends_body or sibling.tag in PROSE_TAGS or has_title
        ):
            yield sibling
        is_after_title |= has_title
        is_after_body |= sibling is body
        follows_empty = not sibling.blocks and not sibling.children


def _extract_content_blocks(
    node: Node, *, is_marked: bool, in_prose: bool = False
) -> Iterator[Block]:
    """Yield text blocks, skipping boilerplate, menus and comments (including nested articles)."""
    can_be_menu = (
        node.tag in ("div", "section") or node.tag in ("ul", "ol") and not is_marked
    )
    if can_be_menu and _is_mostly_links(node):
        return
    if node.label not in PROSE_TAGS:
        in_prose = node.tag == "article" or _own_prose_length(node) > 0
    for block in node.blocks:
        if not node.slot.is_constant(block.text, in_prose=in_prose):
            yield block
    for child in node.children:
        if (
            child.tag == "table"
            and in_prose
            and any(map(_own_prose_length, child.walk()))
        ):
            # Keep a data table's headers even if they are identical across articles.
            yield from (block for cell in child.walk() for block in cell.blocks)
        elif child.has_heading or not (child.tag == "article" or _is_comments(child)):
            yield from _extract_content_blocks(
                child, is_marked=is_marked, in_prose=in_prose
            )


def _is_mostly_links(node: Node) -> bool:
    """Return whether link density exceeds the menu threshold, ignoring boilerplate headings."""
    blocks = [
        block
        for elem in node.walk()
        for block in elem.blocks
        if not (elem.tag in HEADINGS and elem.slot.is_constant(block.text))
    ]
    link_length = sum(len(block.text) - block.unlinked for block in blocks)
    return link_length > _MENU_LINK_DENSITY * sum(len(block.text) for block in blocks)
