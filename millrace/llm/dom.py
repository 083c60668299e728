"""Lenient HTML parsing into a tree of block elements, and tree matching."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tag names grouped by their role in a page, as defined by the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
PROSE_TAGS = frozenset("blockquote h2 h3 h4 h5 h6 p pre".split())
_BLOCK_TAGS = frozenset(
    "address caption dd details dl dt fieldset figcaption figure h1 hgroup li ol summary tfoot th thead ul".split()
).union(_BOILERPLATE_TAGS, CONTAINER_TAGS, PROSE_TAGS)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies search share sidebar social sponsor sponsored subscribe widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<![\w-])(?:category|has|no|tag|with|without)[-_]\S*")
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')?|[^>=]++)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# An out-of-range numeric character reference. Python raises when converting very long digit strings to int.
_LONG_NUMBER = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Text from more deeply nested elements is added to the ancestor at this depth.
_MAX_DEPTH = 100

Shape = tuple[str, tuple["Shape", ...]]


class Block(NamedTuple):
    """Text between block boundaries, with its position in the page and its number of link characters."""

    place: int
    text: str
    linked: int


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or merged siblings such as an article's paragraphs, with the text it directly contains.

    ``records`` counts the repeated items, such as reader comments or teasers, merged into this node.
    ``furniture`` flags the node as boilerplate.
    """

    tag: str
    label: str
    furniture: bool = False
    blocks: list[Block] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)
    shape: Shape = ("", ())
    records: int = 1

    def walk(self) -> Iterator[Node]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def fold(self) -> None:
        """Merge adjacent children with the same shape, so that a page's shape does not depend on list lengths."""
        merged_children: list[Node] = []
        for child in self.children:
            child.fold()
            # Adjacent unnamed containers are separate page regions, not list items.
            if (
                merged_children
                and merged_children[-1].shape == child.shape
                and child.label not in ("div", "td")
            ):
                is_record = bool(child.children) and child.tag in (
                    "article",
                    "div",
                    "li",
                )
                for target, source in zip(merged_children[-1].walk(), child.walk()):
                    target.blocks += source.blocks
                    target.records += source.records if is_record else 0
            elif child.blocks or child.children:
                merged_children.append(child)
        self.children = merged_children
        self.shape = (self.label, tuple(child.shape for child in merged_children))


def parse(html: str) -> Node:
    """Parse a page's visible text into a tree with repeated siblings merged. Accepts any string."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            builder.end_element(markup["tag"].lower())
        elif markup["tag"]:
            builder.start_element(markup["tag"].lower(), markup["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    builder.root.fold()
    return builder.root


def match_trees(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Return a maximum matching of same-label nodes that preserves parent-child relationships and sibling order.

    Uses simple tree matching (Yang, 1991). Leading children with the same shape always belong to an optimal
    matching, so pages with the same layout are matched in linear time.
    """
    if left.label != right.label:
        return []
    pairs, prefix_length = [(left, right)], 0
    for left_child, right_child in zip(left.children, right.children):
        if left_child.shape != right_child.shape:
            break
        pairs += zip(left_child.walk(), right_child.walk())
        prefix_length += 1
    return pairs + _match_in_order(
        left.children[prefix_length:], right.children[prefix_length:]
    )


def _match_in_order(left: list[Node], right: list[Node]) -> list[tuple[Node, Node]]:
    subtree_matches = [
        [match_trees(left_node, right_node) for right_node in right]
        for left_node in left
    ]
    scores = [[0] * (len(right) + 1)]
    for row in subtree_matches:
        previous_row, current_row = scores[-1], [0]
        for column, pairs in enumerate(row):
            current_row.append(
                max(
                    current_row[column],
                    previous_row[column + 1],
                    previous_row[column] + len(pairs),
                )
            )
        scores.append(current_row)
    pairs, row, column = [], len(left), len(right)
    while row and column:
        if scores[row][column] == scores[row - 1][column]:
            row -= 1
        elif scores[row][column] == scores[row][column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            pairs += subtree_matches[row][column]
    return pairs


class _OpenElement(NamedTuple):
    """An unclosed element, with the node that receives its text and the state its descendants inherit."""

    tag: str
    node: Node
    muted: bool = False
    in_link: bool = False
    in_article: bool = False


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("body", "body")
        self._open = [_OpenElement("", self.root)]
        self._parts: list[str] = []
        self._linked = self._places = 0

    def start_element(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].node.tag, ()):
                self.end_element(self._open[-1].node.tag)
        _, node, skip_text, in_link, in_article = self._open[-1]
        too_deep = len(self._open) > _MAX_DEPTH and (
            skip_text or tag not in _INVISIBLE_TAGS
        )
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or too_deep
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        words, is_hidden, is_link = (
            _read_attributes(attributes) if attributes else ((), False, False)
        )
        markers = _BOILERPLATE_WORDS.intersection(words) | ({tag} & _BOILERPLATE_TAGS)
        # An article's own header contains its headline, so it is not boilerplate.
        is_boilerplate = bool(
            markers - {"header"}
            if in_article or _ARTICLE_WORDS.intersection(words)
            else markers
        )
        if tag in _BLOCK_TAGS:
            node.children.append(
                Node(
                    tag,
                    ".".join([tag, *words[:2]])[:40] + "!" * is_boilerplate,
                    is_boilerplate,
                )
            )
            node = node.children[-1]
        skip_text = (
            skip_text
            or is_hidden
            or tag in _INVISIBLE_TAGS
            or is_boilerplate
            and tag not in _BLOCK_TAGS
        )
        self._open.append(
            _OpenElement(
                tag,
                node,
                skip_text,
                in_link or is_link,
                in_article or tag in ("article", "main"),
            )
        )

    def end_element(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return
            # Closing a formatting element does not close block elements opened inside it.
            if self._open[depth].tag in _BLOCK_TAGS and tag in (
                "b",
                "em",
                "font",
                "i",
                "strong",
                "u",
            ):
                return

    def add_text(self, text: str) -> None:
        if not self._open[-1].muted:
            self._parts.append(
                unescape(_LONG_NUMBER.sub("\ufffd", text)) if "&" in text else text
            )
            self._linked += len(text) if self._open[-1].in_link else 0

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self._open[-1].node.blocks.append(
                Block(self._places, text, min(self._linked, len(text)))
            )
            self._places += 1
        self._parts, self._linked = [], 0


def _read_attributes(text: str) -> tuple[list[str], bool, bool]:
    """Return the words in an element's class, id and role, whether it is hidden, and whether it is a link."""
    attributes = {name.lower(): value for name, value in _ATTRIBUTE.findall(text)}
    names = [
        _MODIFIER_CLASS.sub("", attributes[name])
        for name in ("class", "id", "role")
        if name in attributes
    ]
    is_hidden = (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDING_STYLE.search(attributes["style"]))
    )
    return (
        [word.lower() for name in names for word in _NAME_WORD.findall(name)],
        is_hidden,
        "href" in attributes,
    )
