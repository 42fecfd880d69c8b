"""Parse possibly malformed HTML into a tree of block-level elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag categories: block-level elements, void elements (no end tag), and raw-text elements (content is skipped).
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr li main menu nav ol p pre section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = "iframe noscript script style textarea title".split()
# Open elements that each start tag implicitly closes, and implied tags that are omitted from the tree.
_IMPLICITLY_CLOSED_BY = {
    "div": set(),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_TAGS = frozenset("body head html tbody tfoot thead".split())

# Boilerplate markers: tag names, and keywords in an element's class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    widget""".split()
)

_MAX_DEPTH = 100
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in _RAW_TAGS
}
# Python refuses to parse integers with thousands of digits; eight digits already exceed the largest code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Element:
    """A block-level element spanning the page's text blocks from ``start`` to ``end`` (exclusive).

    ``label`` combines its tag and class name tokens, and ``marks`` holds its boilerplate markers.
    As in browsers, elements nested beyond the maximum depth become siblings.
    """

    def __init__(
        self,
        tag: str,
        label: str,
        marks: frozenset[str],
        parent: Element | None,
        start: int,
    ):
        if parent and parent.depth == _MAX_DEPTH:
            parent, marks = parent.parent, marks | parent.marks
        self.tag = tag
        self.label = label
        self.marks = marks
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.children = []
        self.start = start
        self.end = start
        if parent:
            parent.children.append(self)

    def closest(self, *tags: str) -> Element | None:
        """Return this element or its nearest ancestor matching one of ``tags``, or None."""
        element = self
        while element and element.tag not in tags:
            element = element.parent
        return element


class Block(NamedTuple):
    """A run of text directly inside an element; ``prose`` is its number of non-link characters."""

    element: Element
    text: str
    prose: int


class Page:
    """A parsed page, with its ``elements`` in document order (root first) and its text ``blocks``."""

    def __init__(self, html: str):
        self.elements = [Element("body", "body", frozenset(), None, 0)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag, its own or enclosing block element, whether its text is hidden).
        self._open = [("body", self.elements[0], False)]
        self._open_counts = Counter()
        self._pieces = []
        self._prose = 0
        self._after_break = False
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._close(tag)
            elif tag in _RAW_END_PATTERNS:
                position = (
                    end_tag.end()
                    if (end_tag := _RAW_END_PATTERNS[tag].search(html, position))
                    else len(html)
                )
            elif tag and tag not in _IMPLIED_TAGS:
                self._start(tag, attributes)
        self._add_text(html[position:])
        while len(self._open) > 1:
            self._close(self._open[-1][0])
        self._end_block()
        self.elements[0].end = len(self.blocks)

    def _add_text(self, raw_text: str) -> None:
        if not self._open[-1][2]:
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if not self._open_counts.get("a"):
                self._prose += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(self._open[-1][1], text, self._prose))
            self._pieces, self._prose = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single line break counts as whitespace; two consecutive breaks end the block.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._close("a")
        elif tag in _BLOCK_TAGS:
            self._close("p")
            while (current_tag := self._open[-1][1].tag) in _IMPLICITLY_CLOSED_BY.get(
                tag, HEADINGS
            ):
                self._close(current_tag)
            self._end_block()
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        label, marks = _classify_element(tag, attributes)
        _, element, is_hidden = self._open[-1]
        if tag in _BLOCK_TAGS:
            self.elements.append(
                element := Element(tag, label, marks, element, len(self.blocks))
            )
        elif marks and not self._open_counts["pre"] and not self._open_counts["code"]:
            is_hidden = True
        self._open.append((tag, element, is_hidden))
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_counts.get(tag):
            closed_tag, element, _ = self._open[-1]
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
                element.end = len(self.blocks)
            self._open.pop()
            self._open_counts[closed_tag] -= 1


def _classify_element(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    marks = _BOILERPLATE_TAGS & {tag}
    if not attributes:
        return tag, marks
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attr_values or _HIDDEN_STYLE.search(attr_values.get("style", "")):
        marks |= {"hidden"}
    tokens = _NAME_WORD.findall(
        " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
    )
    label = ".".join([tag, *_NAME_WORD.findall(attr_values.get("class", ""))])
    return label, marks | _BOILERPLATE_WORDS.intersection(map(str.lower, tokens))
