"""Match a page against its site's wrapper, and classify each slot using the wrapper's statistics.

The wrapper provides information that a single page cannot: which blocks are constant, how much variable text a slot
usually contains, and which parts repeat. Constant text counts as template boilerplate only if the pages containing it
have different main content. Duplicates therefore never turn an article into boilerplate, while two distinct articles
are enough to detect it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field
from typing import NamedTuple

from twinsift.llm.furniture import HEADING_TAGS
from twinsift.llm.html_tokens import LINKS
from twinsift.llm.wrappers import GROUP_LABEL, Node, align

# Elements such as headings, labels and table cells, whose text can be identical in every article and still be content.
_LABEL_AND_CELL_TAGS = HEADING_TAGS | {
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "summary",
    "td",
    "th",
}
_BOX_TAGS = frozenset({"article", "div"})

Block = tuple[int, str]


class SlotLayout(NamedTuple):
    """The ``weight``, parent ``tag`` and ``depth`` of the slot with the most variable text in a part."""

    weight: float = 0.0
    tag: str = ""
    depth: int = 0
    is_run: bool = False


@dataclass(slots=True, eq=False)
class PagePart:
    """An element or slot of a page, excluding boilerplate identified by its markup.

    Attributes:
        blocks: the text blocks of a slot. Other parts keep their text in ``parts``, to avoid copies when deeply nested.
        notices: the blocks classified as template boilerplate.
        recurrences: the total number of times those blocks occurred after their first page.
        weight: the amount of variable text it contains on an average page of the site. Zero for links.
        in_records: the portion of ``weight`` inside repeated containers, such as comments and teasers.
        headline: its first ``h1`` that varies across pages.
        is_declared: whether it is or contains an ``article`` or ``main`` element.
        has_text: whether it contains anything other than links.
    """

    label: str
    tag: str
    blocks: list[Block] = field(default_factory=list)
    notices: list[Block] = field(default_factory=list)
    recurrences: int = 0
    parts: list[PagePart] = field(default_factory=list)
    weight: float = 0.0
    in_records: float = 0.0
    form: SlotLayout = SlotLayout()
    headline: PagePart | None = None
    is_declared: bool = False
    has_text: bool = False


def checksum(text: str) -> int:
    """Return the CRC-32 checksum of the UTF-8 encoded text."""
    return zlib.crc32(text.encode())


def match_page(page: Node, wrapper: Node) -> PagePart:
    """Return the tree of page parts that contain text, at any depth. Group members count as repeated siblings."""
    root = PagePart(page.label, page.tag)
    stack = [(root, page, wrapper, False, False)]
    visited = []
    while stack:
        part, node, wrapper_node, in_group, headline_only = stack.pop()
        pairs = (
            zip(node.children, node.children)
            if wrapper_node is node
            else align(wrapper_node.children, node.children)
        )
        for wrapper_child, child in pairs:
            if child is None:
                continue
            wrapper_child = wrapper_child or child
            tag = child.tag
            if tag == GROUP_LABEL:
                stack.append((part, child, wrapper_child, True, headline_only))
                continue
            is_boilerplate = child.is_furniture and not _is_article_container(
                child, node
            )
            if is_boilerplate and not (
                part.tag in ("article", "main") and "header" in child.label
            ):
                continue
            visited.append(
                (
                    child_part := PagePart(child.label, tag),
                    part,
                    in_group or wrapper_child.repeated,
                )
            )
            if child.children:
                stack.append(
                    (
                        child_part,
                        child,
                        wrapper_child,
                        False,
                        (headline_only or is_boilerplate) and tag != "h1",
                    )
                )
            elif child.blocks and not headline_only:
                _classify_slot(child_part, child.blocks, wrapper_child, part.tag)
    first_positions: dict[PagePart, int] = {}
    for part, parent, is_repeated in [*reversed(visited), (root, None, False)]:
        part.parts.sort(key=first_positions.get)
        if part.blocks or part.parts:
            first_positions[part] = (
                min(part.blocks)[0] if part.blocks else first_positions[part.parts[0]]
            )
            _aggregate_child_stats(part, is_repeated)
            if parent:
                parent.parts.append(part)
    return root


def _classify_slot(
    slot: PagePart, blocks: list[Block], wrapper_node: Node, parent_tag: str
) -> None:
    slot.blocks, slot.has_text = blocks, slot.tag != LINKS
    fixed_checksums = set(wrapper_node.fixed) if wrapper_node.pages > 1 else ()
    fixed_blocks = (
        [block for block in blocks if checksum(block[1]) in fixed_checksums]
        if fixed_checksums
        else []
    )
    avg_chars = wrapper_node.chars / wrapper_node.pages or _count_chars(blocks)
    fixed_chars = _count_chars(fixed_blocks)
    if slot.has_text and len(fixed_blocks) < len(blocks):
        slot.weight = max(avg_chars - fixed_chars, 1)
        slot.form = SlotLayout(slot.weight, parent_tag)
    # If most of a variable slot is identical across pages, treat them as versions of one text rather than boilerplate.
    is_boilerplate_candidate = avg_chars == fixed_chars or avg_chars > 2 * fixed_chars
    has_distinct_articles = wrapper_node.story is not None and not wrapper_node.story
    if (
        has_distinct_articles
        and is_boilerplate_candidate
        and not (slot.has_text and parent_tag in _LABEL_AND_CELL_TAGS)
    ):
        slot.notices, slot.recurrences = fixed_blocks, len(fixed_checksums) * (
            wrapper_node.pages - 1
        )


def _aggregate_child_stats(part: PagePart, is_repeated: bool) -> None:
    """Aggregate a part's statistics from its children, which must already be aggregated."""
    for child in part.parts:
        part.weight += child.weight
        part.in_records += child.in_records
        part.headline = part.headline or child.headline
        part.is_declared |= child.is_declared
        part.has_text |= child.has_text
        if child.form.weight > part.form.weight:
            part.form = child.form._replace(depth=child.form.depth + 1)
    part.is_declared |= part.tag in ("article", "main")
    if part.tag == "h1" and part.weight:
        part.headline = part
    if is_repeated and part.form.depth <= 1:
        part.form = part.form._replace(is_run=True)
    elif is_repeated and part.tag in _BOX_TAGS:
        part.in_records = part.weight


def _is_article_container(node: Node, parent: Node) -> bool:
    """Return whether a node contains an ``h1`` or ``main`` element and more than half of its parent's non-link text.

    Some sites wrap the whole page in a form, or in an element named after its sidebar.
    """
    return any(
        descendant.tag in ("h1", "main") for descendant in node.walk()
    ) and 2 * _text_size(node) > _text_size(parent)


def _text_size(node: Node) -> int:
    return sum(
        _count_chars(descendant.blocks)
        for descendant in node.walk()
        if descendant.label != LINKS
    )


def _count_chars(blocks: list[Block]) -> int:
    return sum(len(text) for _, text in blocks)
