"""Executor-side helpers for ``html_extraction``: DOM tree alignment and article extraction."""

import re
from collections import Counter
from collections.abc import Collection
from itertools import accumulate, chain
from typing import NamedTuple

import xxhash

from salesmart.llm.dom import HEADINGS, Element, Page

# Tree structure without text: (label, node count, children). Nodes are numbered in preorder.
Shape = tuple[str, int, tuple]

# Elements that belong to the text flow of their parent.
_FLOW_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Leading captions that identify a container as boilerplate.
_BOILERPLATE_CAPTION = re.compile(
    r"[\d\W]*(advertisement|(reader )?comments?|leave a reply|related( \w+)?|replies|share this|sponsored)[\d\W]*",
    re.IGNORECASE,
)
_HEADLINE_BONUS = 4
_MENU_PROSE_SHARE = 0.3
_PARAGRAPH_CHARS = 80


def simple_tree_matching(left: Shape, right: Shape) -> list[tuple[int, int]]:
    """Return a maximum matching of nodes that preserves labels, parents and sibling order.

    See Yang, "Identifying Syntactic Differences", 1991.
    """
    if left[0] != right[0]:
        return []
    left_children = _numbered_children(left)
    right_children = _numbered_children(right)
    pairs = [(0, 0)]
    # Identical leading and trailing children belong to some optimal matching, which keeps long uniform lists cheap.
    for end in (0, -1):
        while (
            left_children
            and right_children
            and left_children[end][1] == right_children[end][1]
        ):
            (left_start, left_child), (right_start, _) = left_children.pop(
                end
            ), right_children.pop(end)
            pairs += [
                (left_start + node, right_start + node) for node in range(left_child[1])
            ]
    # Each dynamic programming cell holds the best match count so far and a backpointer to the matched children.
    current_row = [(0, None)] * (len(right_children) + 1)
    for left_start, left_child in left_children:
        previous_row = current_row
        current_row = [(0, None)]
        for column, (right_start, right_child) in enumerate(right_children):
            child_pairs = simple_tree_matching(left_child, right_child)
            matched = (
                previous_row[column][0] + len(child_pairs),
                (previous_row[column][1], left_start, right_start, child_pairs),
            )
            current_row.append(
                max(
                    previous_row[column + 1],
                    current_row[column],
                    matched,
                    key=lambda cell: cell[0],
                )
            )
    backpointer = current_row[-1][1]
    while backpointer:
        backpointer, left_start, right_start, child_pairs = backpointer
        pairs += [
            (left_start + left_offset, right_start + right_offset)
            for left_offset, right_offset in child_pairs
        ]
    return pairs


def _numbered_children(shape: Shape) -> list[tuple[int, Shape]]:
    return list(
        zip(
            accumulate((child[1] for child in shape[2]), initial=1),
            shape[2],
            strict=False,
        )
    )


class Article(NamedTuple):
    """An extracted article: its container's slot, its block indices and its headline."""

    slot: int
    blocks: list[int]
    headline: str | None


class SlottedPage:
    """A parsed page whose elements map to slots (node indices) in its ``shape``.

    Leaf siblings with the same label share a slot. ``fillings`` holds each block's slot and text hash,
    and ``visible`` holds the indices of the non-boilerplate blocks.
    """

    def __init__(self, html: str | None):
        page = Page(html or "")
        self.elements = page.elements
        self.blocks = page.blocks
        self.slots: dict[Element, int] = {}
        self.shape = self._shape(page.elements[0], 0)
        self.fillings = [
            (self.slots[element], xxhash.xxh32_intdigest(text.encode()))
            for element, text, _ in page.blocks
        ]
        self.visible = self._outside_furniture()

    def article(
        self, template_indices: Collection[int] = (), slot: int | None = None
    ) -> Article:
        """Extract the article, locating its container from the blocks that are not in ``template_indices``.

        If the headline does not confirm that container, fall back to ``slot``, the host's usual article slot.
        """
        content_indices = [
            index for index in self.visible if index not in template_indices
        ]
        headline_index = self._headline(content_indices)
        container, is_confirmed = self._likeliest_holder(
            content_indices, headline_index
        )
        if slot is not None and not is_confirmed:
            candidates = (
                element for element in self.elements if self.slots[element] == slot
            )
            container = max(
                candidates,
                key=lambda element: sum(
                    block.prose for block in self.blocks[element.start : element.end]
                ),
            )
        block_indices = [
            index for index in self.visible if container.start <= index < container.end
        ]
        if headline_index is None:
            return Article(self.slots[container], block_indices, None)
        if headline_index < container.start and self._headline(block_indices) is None:
            block_indices.insert(0, headline_index)
        return Article(
            self.slots[container], block_indices, self.blocks[headline_index].text
        )

    def _headline(self, block_indices: list[int]) -> int | None:
        """Return the block index of the first ``h1`` inside ``article`` or ``main``.

        Falls back to the first ``h1`` with non-link text, since a link-only one is usually the site name.
        """
        h1_indices = [
            index for index in block_indices if self.blocks[index].element.tag == "h1"
        ]
        article_h1_indices = (
            index
            for index in h1_indices
            if self.blocks[index].element.closest("article", "main")
        )
        return next(
            chain(
                article_h1_indices,
                (index for index in h1_indices if self.blocks[index].prose),
            ),
            None,
        )

    def _shape(self, element: Element, slot: int) -> Shape:
        self.slots[element] = slot
        size, children, leaves = 1, [], {}
        for child in element.children:
            if child.children or leaves.setdefault(child.label, child) is child:
                children.append(self._shape(child, slot + size))
                size += children[-1][1]
            else:
                self.slots[child] = self.slots[leaves[child.label]]
        return element.label, size, tuple(children)

    def _outside_furniture(self) -> list[int]:
        """Return the indices of the blocks that the markup does not identify as boilerplate."""
        excluded, headers = set(), set()
        for element in self.elements[1:]:
            if element.parent in excluded:
                excluded.add(element)
            elif element.marks == {"header"} and element.closest("article", "main"):
                headers.add(element)
            elif self._is_furniture(element):
                excluded.add(element)
            elif element.parent in headers:
                headers.add(element)
        # Keep only the headings from an article's own header.
        excluded.update(element for element in headers if element.tag not in HEADINGS)
        return [
            index
            for index, block in enumerate(self.blocks)
            if block.element not in excluded
        ]

    def _is_furniture(self, element: Element) -> bool:
        if (
            not element.marks
            and element.tag in _FLOW_TAGS
            and (not element.children or element.closest("article"))
        ):
            return False
        blocks = self.blocks[element.start : element.end]
        tags = {block.element.tag for block in blocks}
        if element.marks:
            # A page-wide form, or a wrapper with a class such as "has-sidebar", contains the article itself.
            is_wrapper = (
                element.tag in ("article", "div", "form", "main")
                and {"h1", "p"} <= tags
            )
            return not is_wrapper or bool(
                element.marks & {"banner", "header", "hidden", "masthead"}
            )
        if (
            not blocks
            or "h1" in tags
            or element.tag in ("article", "main", "td", "th", "tr")
        ):
            return False
        is_menu = sum(block.prose for block in blocks) < _MENU_PROSE_SHARE * sum(
            len(block.text) for block in blocks
        )
        first_block = blocks[0]
        return is_menu or bool(
            first_block.element.parent is element
            and _BOILERPLATE_CAPTION.fullmatch(first_block.text)
        )

    def _likeliest_holder(
        self, content_indices: list[int], headline_index: int | None
    ) -> tuple[Element, bool]:
        """Return the most likely article container and whether the headline confirms it.

        Containers are scored by their non-template prose, with a bonus for the one following the headline.
        """
        if headline_index is not None and (
            article := self.blocks[headline_index].element.closest("article")
        ):
            return article, True
        scores, lead_container = Counter(), None
        for index in content_indices:
            element = self.blocks[index].element
            container = (
                element.parent
                if not element.children and element.end - element.start == 1
                else element
            )
            while container and container.tag in _FLOW_TAGS:
                container = container.parent
            container = element.closest("article") or container or element
            scores[container] += self.blocks[index].prose
            is_paragraph = (
                element.tag == "p" or self.blocks[index].prose >= _PARAGRAPH_CHARS
            )
            if (
                lead_container is None
                and headline_index is not None
                and index > headline_index
                and is_paragraph
            ):
                lead_container = container
        if not scores:
            return self.elements[0], False
        container = max(
            scores,
            key=lambda element: scores[element]
            * (_HEADLINE_BONUS if element is lead_container else 1),
        )
        # An article may be split across similar sibling sections, or have part of its text in a nested element.
        while (parent := container.parent) and container.tag not in ("article", "main"):
            sections = [
                sibling
                for sibling in parent.children
                if sibling.label == container.label and scores[sibling]
            ]
            if (
                len(sections) < 2 or container.label in ("div", "td")
            ) and parent is not lead_container:
                break
            container = parent
        return (
            container,
            lead_container is not None
            and container.start <= lead_container.start < container.end,
        )
