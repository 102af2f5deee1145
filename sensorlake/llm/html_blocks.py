"""Split an HTML page into DOM leaf blocks and extract features for each block.

Like a browser, the parser tolerates missing end tags, unmatched end tags and truncated pages. It
runs in time linear in the page length, even on deeply nested or malformed markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from typing import NamedTuple

LABEL_ATTRIBUTE = "data-main"

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is never rendered as page text.
_NON_CONTENT_TAGS = (
    "iframe noembed noframes noscript script select style svg template textarea title"
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_LANDMARK_TAGS = frozenset(
    ("article", "aside", "footer", "form", "header", "main", "nav")
)
_CONTAINER_TAGS = _LANDMARK_TAGS | {"div", "section", "td"}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}(?![\w-])[^>]*>?")
    for tag in _NON_CONTENT_TAGS.split()
}
_HINT_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile("&#0*[1-9][0-9]{8,};?|(&#)0+(?=[0-9])")


@dataclass(slots=True, eq=False)
class _Element:
    """An open block element, with the features and label derived from it and its ancestors."""

    tag: str
    parent: _Element | None = None
    ancestry: frozenset[str] = frozenset()
    nearest: tuple[str, ...] = ()
    is_main: bool = False
    is_marked: bool = False
    children: int = 0
    prose: int = 0


class Block(NamedTuple):
    text: str
    features: list[str]
    beside_previous: bool
    is_main: bool


def leaf_blocks(page: str, known: Container[str] | None = None) -> list[Block]:
    """Return non-empty blocks in page order, limiting ancestry features to ``known`` if given.

    ``is_main`` is the label: whether the nearest enclosing ``data-main`` attribute is 1.
    """
    leaves = _BlockParser(known).parse(page)
    containers = [_find_grouping_ancestor(element) for _, _, element in leaves]
    for (text, link_chars, _), container in zip(leaves, containers):
        container.prose += len(text) - link_chars
    max_prose_chars = max((container.prose for container in containers), default=0) or 1
    total_prose_chars = (
        sum(len(text) - link_chars for text, link_chars, _ in leaves) or 1
    )
    ancestries = {element.ancestry for _, _, element in leaves}
    landmarks = [f"in:{tag}" for tag in ("article", "main")]
    landmarks = [
        name for name in landmarks if any(name in ancestry for ancestry in ancestries)
    ]
    headline_index = next(
        (i for i, leaf in enumerate(leaves) if leaf[2].tag == "h1"), None
    )

    blocks = []
    for i, ((text, link_chars, element), container) in enumerate(
        zip(leaves, containers)
    ):
        features = [
            f"leaf:{element.tag}",
            f"length:{min(len(text).bit_length(), 10)}",
            f"links:{-(-4 * link_chars // len(text))}",
            f"prose:{4 * container.prose // max_prose_chars}",
            f"sentence:{text[-1] in '.!?。'}",
            f"copyright:{'©' in text}",
            f"above_headline:{headline_index is not None and i < headline_index}",
            f"most_prose:{container.prose == max_prose_chars},marked:{bool(element.nearest)}",
            f"most_prose:{container.prose == max_prose_chars},headline:{headline_index is not None}",
            f"most_prose:{container.prose == max_prose_chars},landmarks:{bool(landmarks)}",
            f"page_prose:{4 * container.prose // total_prose_chars}",
            *element.ancestry,
            *element.nearest,
            *[f"not_{name}" for name in landmarks if name not in element.ancestry],
        ]
        blocks.append(
            Block(
                text,
                features,
                i > 0 and containers[i - 1] is container,
                element.is_main,
            )
        )
    return blocks


def _find_grouping_ancestor(element: _Element) -> _Element:
    """Walk up to the first element that has multiple children, is marked, or is the root."""
    while element.children < 2 and element.parent and not element.is_marked:
        element = element.parent
    return element


class _BlockParser:
    """Parses HTML into one (text, link text length, enclosing element) tuple per leaf block."""

    def __init__(self, known: Container[str] | None):
        self._known = known
        self._leaves: list[tuple[str, int, _Element]] = []
        self._open = _Element("body")
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._in_link, self._linked = False, 0

    def parse(self, page: str) -> list[tuple[str, int, _Element]]:
        position = 1 if page.startswith("\N{BYTE ORDER MARK}") else 0
        while markup := _MARKUP_PATTERN.search(page, position):
            if markup.start() > position:
                self._add_text(page[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_leaf()
                if closing_slash:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            elif tag == "a":
                self._in_link = not closing_slash and "href" in attributes.lower()
            elif tag == "br":
                self._parts.append(" ")
            elif (
                tag in _END_TAG_PATTERNS
                and not closing_slash
                and not attributes.endswith("/")
            ):
                end_tag = _END_TAG_PATTERNS[tag].search(page, position)
                position = end_tag.end() if end_tag else len(page)
        self._add_text(page[position:])
        self._end_leaf()
        return self._leaves

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHARREF_PATTERN.sub(
                    lambda match: match[1] or "&#xFFFD;", text
                )
            )
        self._parts.append(text)
        if self._in_link:
            self._linked += len(text)

    def _end_leaf(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._leaves.append((text, min(self._linked, len(text)), self._open))
                self._open.children += 1
            self._parts, self._linked = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        if tag in ("html", "body", "hr"):
            return
        parent, hints = self._open, [tag] if tag in _LANDMARK_TAGS else []
        is_main = parent.is_main
        if raw_attributes:
            matches = _ATTRIBUTE_PATTERN.findall(raw_attributes)
            attributes = {name.lower(): "".join(value) for name, *value in matches}
            hints += _extract_hints(attributes)
            is_main = (
                attributes[LABEL_ATTRIBUTE] == "1"
                if LABEL_ATTRIBUTE in attributes
                else is_main
            )
        own_features = [f"in:{hint}" for hint in (tag, *hints)]
        nearest = tuple(f"nearest:{hint}" for hint in dict.fromkeys(hints))
        if self._known is not None and hints:
            own_features = [name for name in own_features if name in self._known]
        ancestry = parent.ancestry
        if not ancestry.issuperset(own_features):
            ancestry = ancestry.union(own_features)
        is_marked = bool(hints) and tag in _CONTAINER_TAGS
        self._open = _Element(
            tag, parent, ancestry, nearest or parent.nearest, is_main, is_marked
        )
        parent.children += 1
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, self._open = self._open.tag, self._open.parent
        self._open_tags[tag] -= 1
        return tag


def _extract_hints(attributes: dict[str, str]) -> list[str]:
    """Return the words in attributes such as class and id, plus "hidden" for a hidden element."""
    hint_text = " ".join(attributes.get(name, "") for name in _HINT_ATTRIBUTES)
    hints = [f".{word.lower()}" for word in _HINT_WORD_PATTERN.findall(hint_text)]
    style = attributes.get("style", "").replace(" ", "")
    return (
        [*hints, "hidden"]
        if "hidden" in attributes or "display:none" in style
        else hints
    )
