"""HTML extraction with `select_html`, a `from_json` equivalent for malformed HTML that Spark's XML functions reject.

A `Shape` specifies the values to extract from a page and the schema of the resulting nested column::

    Each("div.card", Fields(title=Text("h2 a"), links=Each("a", Attribute("href"))))

This is the only step that handles markup. Downstream column expressions interpret the extracted strings.

Selectors support tag names, classes, descendants, children (`>`) and selector lists (`,`). An end tag closes
the nearest matching open element and its open descendants; unclosed elements extend to the end of the
page. Comments, scripts and styles yield no text or elements. Parsing never raises, whatever the input.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache, partial
from html import unescape
from html.entities import html5
from itertools import accumulate, chain, pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.functions.batches import map_pages
from forecourt.functions.text import WHITE_SPACE

# HTML elements that never have an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
MAX_KNOWN_TAGS = 2048

_MARKUP = re.compile(
    r"""(<(?: !--.*?(?:-->|\Z)
            | (?i:script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*+>?|\Z))
            | (?i:style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*+>?|\Z))
            | [a-zA-Z][^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+>?
            | [/!?][^>]*+>? ))""",
    re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"</?(?!(?:script|style)[\s/>])([a-z][^\s/>]*)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_REFERENCE = re.compile(r"&(?:#[xX]?[0-9a-fA-F]+;?|([a-zA-Z0-9]+[;=]?))")


def split_markup(html: str) -> list[str]:
    """Split HTML into alternating text and markup, with text at both ends. A comment, script or style is one token."""
    return _MARKUP.split(html)


def tag_name(markup: str) -> str | None:
    """Return the lowercase name of a complete start or end tag, or None for other markup."""
    match = _TAG.match(markup)
    return match[1].lower() if match and markup.endswith(">") else None


def closes_itself(tag: str) -> bool:
    """Check whether a tag is self-closing. A slash in an unquoted value, as in `<a href=/cars/>`, does not count."""
    return (
        tag.endswith("/>")
        and max(match.end() for match in _ATTRIBUTE.finditer(tag)) < len(tag) - 1
    )


def resolve_entities(text: str) -> str:
    """Unescape HTML character references."""
    try:
        return unescape(text)
    except (
        ValueError
    ):  # Numeric reference with thousands of digits; substitute the equally invalid 0
        return unescape(re.sub("&#[0-9]{100,}", "&#0", text))


def _resolve_attribute_entity(reference: re.Match) -> str:
    """Unescape an attribute entity unless its name is followed by letters, digits or `=`, as in `?a=1&copy=2`."""
    return (
        html5.get(reference[1], reference[0])
        if reference[1]
        else resolve_entities(reference[0])
    )


def attributes(tag: str) -> dict[str, str]:
    """Return a start tag's attributes keyed by lowercase name, keeping the first of any duplicates."""
    pairs = reversed(_ATTRIBUTE.findall(tag)[1:])
    return {
        name.lower(): _REFERENCE.sub(_resolve_attribute_entity, "".join(values))
        for name, *values in pairs
    }


def _parse_tag(tag: str) -> tuple[str, frozenset[str] | None, bool] | None:
    """Return a tag's name, selector tokens (name and `.class`; start tags only) and void flag, or None if not a tag."""
    if not (name := tag_name(tag)):
        return None
    if tag.startswith("</"):
        return name, None, False
    classes = attributes(tag).get("class", "").split() if "class" in tag.lower() else ()
    return (
        name,
        frozenset([name, *[f".{css_class}" for css_class in classes]]),
        name in VOID_TAGS or closes_itself(tag),
    )


_SelectorPath = tuple[tuple[bool, frozenset[str]], ...]


def _parse_selector(selector: str) -> tuple[_SelectorPath, ...]:
    """Parse each comma-separated selector into a path of (child-only flag, required tokens) steps."""
    paths = (re.findall(r"(>?)\s*([^\s>]+)", path) for path in selector.split(","))
    tokenize = re.compile(r"\.?[^.]+").findall
    return tuple(
        tuple(
            (bool(child_only), frozenset(tokenize(step))) for child_only, step in path
        )
        for path in paths
    )


class _Page:
    """A parsed page stored as flat lists. Elements are identified by start tag index; -1 is the document root."""

    def __init__(self, html: str, parse_tag: Callable):
        parts = split_markup(html)
        self.tags = parts[1::2]
        self.pieces = [
            text
            and (resolve_entities(text) if "&" in text else text).strip(WHITE_SPACE)
            for text in parts[2::2]
        ]
        self.ends = ends = [len(self.tags)] * (len(self.tags) + 1)
        self.parents = parents = [-1] * len(self.tags)
        self._selected: dict[tuple[_SelectorPath, ...], list[int]] = {}

        # Pages repeat a few dozen tags many times, so parse each distinct tag only once.
        self._starts: list[tuple[frozenset[str], list[int]]] = []
        state_by_tag, open_by_name = {}, defaultdict(list)
        for tag in set(self.tags):
            if parsed_tag := parse_tag(tag):
                name, tokens, is_void = parsed_tag
                positions = [] if tokens else None
                state_by_tag[tag] = (open_by_name[name], positions, is_void)
                if tokens:
                    self._starts.append((tokens, positions))

        innermost = -1
        for position, state in enumerate(map(state_by_tag.get, self.tags)):
            if state is None:
                continue
            open_stack, positions, is_void = state
            if positions is not None:
                positions.append(position)
                parents[position] = innermost
                if is_void:
                    ends[position] = position
                else:
                    open_stack.append(innermost := position)
            elif open_stack:
                closed = open_stack.pop()
                while innermost != closed:
                    state_by_tag[self.tags[innermost]][0].pop()
                    ends[innermost], innermost = position, parents[innermost]
                ends[closed], innermost = position, parents[closed]

    def select(self, selector: tuple[_SelectorPath, ...]) -> list[int]:
        """Return all matching elements in document order."""
        if selector not in self._selected:
            first, *others = map(self._follow, selector)
            self._selected[selector] = (
                sorted(set(chain(first, *others))) if others else first
            )
        return self._selected[selector]

    def _follow(self, path: _SelectorPath) -> list[int]:
        selected = [-1]
        for child_only, required_tokens in path:
            matches = sorted(
                chain(
                    *[
                        positions
                        for tokens, positions in self._starts
                        if required_tokens <= tokens
                    ]
                )
            )
            if child_only:
                parents = set(selected)
                selected = [
                    match for match in matches if self.parents[match] in parents
                ]
            elif selected == [-1]:
                selected = matches
            else:
                max_ends = [
                    -1,
                    *accumulate([self.ends[ancestor] for ancestor in selected], max),
                ]
                selected = [
                    match
                    for match in matches
                    if match < max_ends[bisect_left(selected, match)]
                ]
        return selected


class Text:
    """Joins the trimmed text nodes of the first match (null if none), or of the current element if no selector."""

    type = pa.string()

    def __init__(self, selector: str | None = None, separator: str = " "):
        self.selector = selector and _parse_selector(selector)
        self.separator = separator

    def read(self, page: _Page, starts: list[int], ends: list[int]) -> list[str | None]:
        join = self.separator.join
        text_nodes = page.pieces
        if not self.selector:
            return [
                join(filter(None, text_nodes[start:end]))
                for start, end in zip(starts, ends)
            ]
        matches = [
            *page.select(self.selector),
            len(page.tags),
        ]  # Sentinel: the page end is outside every element
        firsts = [matches[bisect_right(matches, start)] for start in starts]
        return [
            join(filter(None, text_nodes[i : page.ends[i]])) if i < end else None
            for i, end in zip(firsts, ends)
        ]


class Attribute:
    """Extracts an attribute from the current element, or null if it is missing."""

    type = pa.string()

    def __init__(self, name: str):
        self.name = name

    def read(self, page: _Page, starts: list[int], ends: list[int]) -> list[str | None]:
        return [attributes(page.tags[start]).get(self.name) for start in starts]


class Fields:
    """Extracts a struct by applying each field's shape to the current element."""

    def __init__(self, **fields: "Shape"):
        self.fields = list(fields.values())
        self.type = pa.struct({name: shape.type for name, shape in fields.items()})

    def read(self, page: _Page, starts: list[int], ends: list[int]) -> list[tuple]:
        return list(zip(*[shape.read(page, starts, ends) for shape in self.fields]))


class Each:
    """Extracts one array item per match. If `can_nest` is false, an unclosed match ends where the next starts."""

    def __init__(
        self, selector: str, item: "Shape | None" = None, can_nest: bool = True
    ):
        self.selector = _parse_selector(selector)
        self.item = item or Text()
        self.can_nest = can_nest
        self.type = pa.list_(self.item.type)

    def read(self, page: _Page, starts: list[int], ends: list[int]) -> list[list]:
        matches = page.select(self.selector)
        groups = [
            matches[bisect_right(matches, start) : bisect_left(matches, end)]
            for start, end in zip(starts, ends)
        ]
        item_starts = list(chain.from_iterable(groups))
        item_ends = [page.ends[match] for match in item_starts]
        if not self.can_nest:
            limits = chain.from_iterable(
                [*group, end][1:] for group, end in zip(groups, ends)
            )
            item_ends = list(map(min, item_ends, limits))
        items = self.item.read(page, item_starts, item_ends)
        return [
            items[first:last]
            for first, last in pairwise(accumulate(map(len, groups), initial=0))
        ]


# A shape processes all of a page's selected elements in one call and returns one value per element.
Shape = Text | Attribute | Fields | Each


def select_html(body: Column, charset: Column, shape: Shape) -> Column:
    """Decode each page body and extract the values specified by `shape`. A null body is treated as an empty page."""

    def parse_page(parse_tag: Callable, raw: bytes | None, encoding: str):
        page = _Page((raw or b"").decode(encoding, "replace"), parse_tag)
        return shape.read(page, [-1], [len(page.tags)])[0]

    def parse_pages(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
        parse_tag = lru_cache(MAX_KNOWN_TAGS)(
            _parse_tag
        )  # Pages from the same site share most of their tags
        return map_pages(partial(parse_page, parse_tag), shape.type, bodies, charsets)

    return F.arrow_udf(parse_pages, from_arrow_type(shape.type))(body, charset)
