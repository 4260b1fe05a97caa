"""Parse HTML pages into simplified DOM trees and compute node features.

A node is a block element, a text run, or an inline element between blocks whose attributes indicate its purpose.
Inline elements within a sentence are kept or dropped with their block. Nodes are numbered in document order, so
each subtree is a contiguous index range and subtree sums can be computed from prefix sums.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from enum import IntFlag, auto
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np

from forecourt.functions.markup import (
    VOID_TAGS,
    attributes,
    closes_itself,
    resolve_entities,
    split_markup,
    tag_name,
)

LABEL_ATTRIBUTE = "data-main"  # training label: "1" on main content elements, "0" on excluded elements inside them


class NodeFlag(IntFlag):
    """Flags derived from an element's tag and from keywords in its attributes."""

    MAIN_TAG = auto()
    CHROME_TAG = auto()
    HEADER_TAG = auto()
    FORM_TAG = auto()
    HEADLINE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    ITEM = auto()
    MAIN_WORD = auto()
    CHROME_WORD = auto()
    HEADER_WORD = auto()
    COMMENT_WORD = auto()
    # A single keyword can mislead, as in "has-sidebar". These flags describe whole names; an element may have several.
    MAIN_NAME = auto()  # a name contains only main content keywords
    FRAME_NAME = (
        auto()
    )  # a name contains only known keywords, at least one of which indicates boilerplate
    OTHER_NAME = auto()  # a name contains an unknown word
    ANCHOR = auto()  # the only name is an id, as is typical of section anchors


# HTML tags grouped by their role in a page.
TAG_FLAGS = {
    NodeFlag.MAIN_TAG: "article main",
    NodeFlag.CHROME_TAG: "aside dialog footer menu nav",
    NodeFlag.HEADER_TAG: "header",
    NodeFlag.FORM_TAG: "fieldset form label",
    NodeFlag.HEADLINE: "h1",
    NodeFlag.HEADING: "h2 h3 h4 h5 h6",
    NodeFlag.PARAGRAPH: "blockquote figcaption p pre",
    NodeFlag.ITEM: "dd dt li td th",
}
# Keywords commonly used in classes, ids and roles.
WORD_FLAGS = {
    NodeFlag.MAIN_WORD: "article body content entry main post prose story text",
    NodeFlag.CHROME_WORD: """ad ads adsbygoogle advert advertisement advertising alert aside banner bottom breadcrumb
        breadcrumbs byline complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer
        gdpr legal links login menu meta modal nav navbar navigation newsletter notice pager pagination popular popup
        promo rail recommended related search share sharing side sidebar signup skip social sponsor sponsored
        subscribe tags teaser toolbar trending widget""",
    NodeFlag.HEADER_WORD: "brand head header logo masthead top topbar",
    NodeFlag.COMMENT_WORD: "comment comments discussion feedback replies reply respond responses",
}
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Elements whose content is not rendered as body text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object select svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_FLAG_BY_WORD = {
    word: flag for flag, keywords in WORD_FLAGS.items() for word in keywords.split()
}
_WORD_FLAGS_MASK = int(sum(WORD_FLAGS))
_TEXT_BLOCKS = frozenset("h1 h2 h3 h4 h5 h6 p pre".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Tag(NamedTuple):
    name: str
    is_end: bool
    is_empty: bool
    is_link: bool
    is_silent: bool
    marks: int
    label: bool | None


def _get_name_flags(name: str) -> NodeFlag:
    flags = {
        _FLAG_BY_WORD.get(word.lower(), NodeFlag.OTHER_NAME)
        for word in _NAME_WORD.findall(name)
    } or {NodeFlag.OTHER_NAME}
    if NodeFlag.OTHER_NAME not in flags:
        flags.add(
            NodeFlag.MAIN_NAME if flags == {NodeFlag.MAIN_WORD} else NodeFlag.FRAME_NAME
        )
    return NodeFlag(sum(flags))


def _parse_tag(markup: str) -> _Tag | None:
    if not (name := tag_name(markup)):
        return None
    attrs = attributes(markup)
    flags = sum(flag for flag, names in TAG_FLAGS.items() if name in names.split())
    if name not in ("html", "body"):  # their classes describe the whole page
        names = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split()
        flags = reduce(
            or_,
            map(_get_name_flags, names),
            flags | NodeFlag.ANCHOR * (names == [attrs.get("id")]),
        )
    is_hidden = name not in ("html", "body") and (
        "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
    )
    return _Tag(
        name,
        is_end=markup.startswith("</"),
        is_empty=name in VOID_TAGS or closes_itself(markup),
        is_link=name == "a" and "href" in attrs,
        is_silent=name in NON_CONTENT_TAGS or bool(is_hidden),
        marks=int(flags),
        label={"1": True, "0": False}.get(attrs.get(LABEL_ATTRIBUTE)),
    )


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state inherited by the text inside it."""

    name: str
    node: int
    block_name: str
    is_link: bool
    is_silent: bool
    label: bool


class DomTrees:
    """DOM nodes for a batch of pages, stored in parallel lists. Each root is its own parent; `ends` are exclusive."""

    def __init__(self, pages: Iterable[str]):
        self.roots: list[int] = []
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.marks: list[int] = []
        self.pieces: list[tuple[int, str, bool, bool]] = (
            []
        )  # text fragments as (node, text, is_link, label)
        self._tags: dict[str, _Tag | None] = {}
        for html in pages:
            self._add_page(html)

    def _add_node(self, parent: int, flags: int = 0) -> int:
        self.parents.append(parent)
        self.marks.append(flags)
        self.ends.append(len(self.parents))
        return len(self.parents) - 1

    def _add_page(self, html: str) -> None:
        self.roots.append(root := self._add_node(len(self.parents)))
        self._open, self._n_open = [
            _OpenElement("", root, "", False, False, False)
        ], Counter({"": 1})
        self._run, self._gap = None, ""
        parts = split_markup(html.removeprefix("\ufeff"))
        for text, markup in zip(parts[::2], [*parts[1::2], ""]):
            if text:
                self._add_text(text)
            if markup not in self._tags:
                self._tags[markup] = _parse_tag(markup)
            if tag := self._tags[markup]:
                self._follow(tag)
        self._close("")

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.is_silent:
            return
        text = resolve_entities(text)
        if text.isspace():
            self._gap = " "
            return
        if self._run is None:
            self._run = self._add_node(parent.node)
        self.pieces.append((self._run, self._gap + text, parent.is_link, parent.label))
        self._gap = ""

    def _follow(self, tag: _Tag) -> None:
        is_block = tag.name in BLOCK_TAGS and not self._open[-1].is_silent
        if is_block or tag.name == "br":
            self._gap = " "
        if tag.is_end:
            if self._n_open[tag.name]:
                self._close(tag.name)
            return
        while is_block and self._open[-1].block_name in (
            "p",
            *IMPLIED_END_TAGS.get(tag.name, "").split(),
        ):
            self._close(self._open[-1].block_name)
        if not tag.is_empty:
            _, node, block_name, is_link, is_silent, label = self._open[-1]
            if (
                is_block
                or tag.marks & _WORD_FLAGS_MASK
                and self._run is None
                and block_name not in _TEXT_BLOCKS
            ):
                node, self._run = self._add_node(node, tag.marks), None
            state = (
                is_link or tag.is_link,
                is_silent or tag.is_silent,
                label if tag.label is None else tag.label,
            )
            self._open.append(
                _OpenElement(
                    tag.name, node, tag.name if is_block else block_name, *state
                )
            )
            self._n_open[tag.name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name and any elements still open inside it."""
        while True:
            closed = self._open.pop()
            self._n_open[closed.name] -= 1
            if not self._open or closed.node != self._open[-1].node:
                self.ends[closed.node], self._run = len(self.parents), None
                self._gap = " " if closed.name in BLOCK_TAGS else self._gap
            if closed.name == name:
                return

    def per_node(self, values: Iterable[float]) -> np.ndarray:
        """Sum `values`, one per text fragment, by the node that contains the fragment."""
        nodes = np.array([fragment[0] for fragment in self.pieces], int)
        return np.bincount(nodes, np.fromiter(values, float), len(self.parents)).astype(
            float
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def labels(self) -> np.ndarray:
        """Return each node's training label: whether its subtree contains main content."""
        return self.below(self.per_node(label for *_, label in self.pieces)) > 0


def node_features(trees: DomTrees) -> np.ndarray:
    """Build one feature row per node: subtree text density, surrounding flags, depth, position and sibling stats."""
    return np.fromiter(_feature_columns(trees), (np.float32, (len(trees.parents),))).T


def _feature_columns(trees: DomTrees) -> Iterator[np.ndarray]:
    parents, ends, flags = map(np.array, (trees.parents, trees.ends, trees.marks))
    nodes = np.arange(len(parents))
    roots = np.repeat(trees.roots, ends[trees.roots] - trees.roots)
    is_child = nodes != roots

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def has_flag(mask: NodeFlag) -> np.ndarray:
        return flags & int(mask) > 0

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[roots]

    def group_max(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(nodes))
        np.maximum.at(maxima, groups, values)
        return maxima[groups]

    lengths = np.array(
        [len(" ".join(text.split())) for _, text, _, _ in trees.pieces], float
    )
    node_length = trees.per_node(lengths)
    node_nonlink_len = trees.per_node(
        lengths * [not is_link for _, _, is_link, _ in trees.pieces]
    )
    n_punctuation = trees.below(
        trees.per_node(sum(map(text.count, ".,。、")) for _, text, _, _ in trees.pieces)
    )
    is_text = node_length > 0
    length = trees.below(node_length)
    nonlink_len = trees.below(node_nonlink_len)
    element = np.where(is_text, parents, nodes)
    container = parents[element]

    # A flagged element that contains the headline is more likely a page wrapper than boilerplate.
    is_ambiguous = has_flag(NodeFlag.MAIN_NAME | NodeFlag.ANCHOR) & ~has_flag(
        NodeFlag.FRAME_NAME
    )
    is_boilerplate = (
        has_flag(NodeFlag.CHROME_TAG | NodeFlag.FORM_TAG)
        | has_flag(NodeFlag.CHROME_WORD | NodeFlag.COMMENT_WORD) & ~is_ambiguous
    )
    in_boilerplate = (
        trees.above(is_boilerplate & (trees.below(has_flag(NodeFlag.HEADLINE)) == 0))
        > 0
    )
    content_len = node_nonlink_len * ~in_boilerplate
    container_content_len = np.bincount(container, content_len, len(nodes))
    is_densest = (container_content_len > 0) & (
        container_content_len == group_max(container_content_len, roots)
    )

    density = [
        np.log1p(length),
        ratio(length - nonlink_len, length),
        ratio(length, trees.below(is_text)),
    ]
    density += [
        ratio(nonlink_len, nonlink_len[roots]),
        ratio(trees.below(content_len), trees.below(content_len)[roots]),
    ]
    next_sibling = np.where(ends < ends[parents], ends, -1)
    prev_sibling = np.full(len(nodes), -1)
    prev_sibling[next_sibling[next_sibling >= 0]] = nodes[next_sibling >= 0]
    landmarks = [
        is_densest,
        *(
            has_flag(flag) & ~in_boilerplate
            for flag in (NodeFlag.MAIN_TAG, NodeFlag.MAIN_WORD, NodeFlag.HEADLINE)
        ),
    ]

    yield from (is_text, in_boilerplate, trees.above(np.ones(len(nodes))))
    yield from (ratio(n_punctuation, length), ratio(length, ends - nodes))
    yield ratio(sum_preceding(node_length), length[roots])
    yield ratio(length[roots] - sum_preceding(node_length) - length, length[roots])
    yield np.bincount(parents, is_child, len(nodes))[container]
    yield ratio(nonlink_len, group_max(nonlink_len * is_child, parents))[element]
    sibling_group = np.unique(parents << len(NodeFlag) | flags, return_inverse=True)[
        1
    ]  # siblings with the same flags
    yield ratio(
        np.bincount(sibling_group, nonlink_len * is_child)[sibling_group],
        nonlink_len[parents],
    )[element]
    paragraph_ratio = ratio(
        trees.below(
            node_length
            * (trees.above(has_flag(NodeFlag.PARAGRAPH | NodeFlag.ITEM)) > 0)
        ),
        length,
    )
    yield from (
        paragraph_ratio,
        paragraph_ratio[container],
        trees.below(has_flag(NodeFlag.HEADING)),
    )
    yield from density
    yield from (values[container] for values in density)
    for sibling in (prev_sibling, next_sibling):
        yield from (np.append(values, -1)[sibling[element]] for values in density[:2])
    yield from (has_flag(flag)[element] for flag in NodeFlag)
    yield from (trees.above(has_flag(flag)) for flag in NodeFlag)
    for landmark in landmarks:
        counts = trees.below(landmark)
        yield from (
            trees.above(landmark),
            counts,
            counts[container],
            counts[roots],
            sum_preceding(landmark.astype(int)),
        )
