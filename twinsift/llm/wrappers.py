"""Wrapper induction: infer a union-free regular expression that describes a site's pages.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). The first page is the initial wrapper, and each subsequent
page is aligned with it. Mismatches generalise the wrapper: variable text becomes a *slot*, repeating tags become a
*repeated* group, tags present on only one side become an *optional* group, and elements with the same shape but
different labels keep only their shared names. There is no alternation, so ``describe`` returns expressions such as
``<article>(<h1>#text</h1>)?(<p>#text</p>)+</article>``. When too many optional groups accumulate, as in a body with
paragraphs, lists and quotations in arbitrary order, they are collapsed into one repeated group of optional members.
A wrapper therefore stops growing once it has seen every kind of element on a site.

Markup can be nested arbitrarily deep, so trees are traversed with explicit stacks instead of recursion.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from operator import attrgetter

import xxhash

from twinsift.llm.html_tokens import CLOSE, BOILERPLATE_MARKER, OPEN, tokenize

GROUP_LABEL = "group"

_UNORDERED_GROUP_LABEL = f"{GROUP_LABEL} *"
_MAX_OPTIONAL_SIBLINGS = 32
_SERIALIZED_FIELDS = (
    "label",
    "optional",
    "repeated",
    "pages",
    "chars",
    "fixed",
    "story",
)


@dataclass(slots=True)
class Node:
    """An element, group or slot, with statistics from the pages seen so far.

    Attributes:
        pages: the number of pages that contain this node.
        chars: the total length of a slot's text across those pages.
        fixed: checksums of the text blocks that appear in a slot on all of those pages.
        story: the fingerprints shared by the articles on all of those pages. Empty once the articles are known to
            differ, and None until one of the pages has an article.
        blocks: the position and text of each block in a slot, used while processing a single page.
        opening, shape: hashes of the labels and of the bare tags on the path to the first slot. They distinguish a menu
            from an article when both are plain ``div`` elements, and are only compared within a single process.
    """

    label: str
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    fixed: Sequence[int] = ()
    story: Sequence[int] | None = None
    children: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)
    opening: int = 0
    shape: int = 0

    @property
    def tag(self) -> str:
        """The first word of the label."""
        return self.label.partition(" ")[0]

    @property
    def is_furniture(self) -> bool:
        """Whether the markup identifies this node as boilerplate."""
        return self.label.endswith(BOILERPLATE_MARKER)

    def sealed(self) -> Node:
        """Compute the ``opening`` and ``shape`` hashes and return this node. Its children must already be hashed."""
        first_child = self.children[0] if self.children else None
        while first_child and first_child.label.startswith(GROUP_LABEL):
            first_child = first_child.children[0]
        opening, shape = (
            (first_child.opening, first_child.shape) if first_child else (0, 0)
        )
        self.opening, self.shape = hash((self.label, opening)), hash(
            (self.tag, self.is_furniture, shape)
        )
        return self

    def walk(self) -> Iterator[Node]:
        """Yield this node and all its descendants."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children


def parse_page(html: str) -> Node:
    """Parse a page into a wrapper that matches it, collapsing repetitions and storing its text in the slots."""
    stack = [_RepeatFolder(Node(GROUP_LABEL))]
    for position, (kind, value) in enumerate(tokenize(html)):
        if kind == OPEN:
            stack.append(_RepeatFolder(Node(value)))
        else:
            node = (
                stack.pop().parent
                if kind == CLOSE
                else Node(kind, blocks=[(position, value)])
            )
            stack[-1].append(node.sealed())
    return stack[0].parent


def generalise(wrapper: Node, other: Node) -> Node:
    """Merge ``other`` into ``wrapper`` in place so it covers both. Their tags must be equal; ``other`` is consumed."""
    stack = [(wrapper, other)]
    while stack:
        target, source = stack.pop()
        if target.label != source.label and target.tag != GROUP_LABEL:
            target.label = " ".join(
                filter(set(source.label.split()).__contains__, target.label.split())
            )
        target.optional |= source.optional
        target.repeated |= source.repeated
        target.pages += source.pages
        if not target.children and not source.children:
            target.chars += source.chars
            target.fixed, target.story = _intersect_sorted(
                target.fixed, source.fixed
            ), _intersect_sorted(target.story, source.story)
            target.blocks += source.blocks
            continue
        is_ordered = not (
            _is_unordered(target.children) or _is_unordered(source.children)
        )
        pairs = (
            align(
                _wrap_single_occurrences(target.children, source.children),
                source.children,
            )
            if is_ordered
            else []
        )
        if (
            not pairs
            or sum(
                not (existing and new) or existing.optional for existing, new in pairs
            )
            > _MAX_OPTIONAL_SIBLINGS
        ):
            stack += _merge_as_unordered_group(target, source)
            continue
        target.children = [existing or new for existing, new in pairs]
        for existing, new in pairs:
            if existing and new:
                stack.append((existing, new))
            else:
                (existing or new).optional = True
    return wrapper


def align(
    existing: list[Node], new: list[Node]
) -> list[tuple[Node | None, Node | None]]:
    """Align two node sequences by ``opening``, then ``label``, then ``shape``. Unmatched nodes pair with None."""
    if _is_unordered(existing):
        members = {member.label: member for member in existing[0].children}
        return [
            (members.get(node.label) or members.get(_base_label(node)), node)
            for node in _flatten_groups(new)
        ]
    if _labels(existing) == _labels(new):
        return list(zip(existing, new))
    return _align_by(
        [attrgetter(key) for key in ("opening", "label", "shape")],
        existing,
        _wrap_single_occurrences(new, existing),
    )


def structure_hash(wrapper: Node) -> int:
    """Return a 63-bit hash of the labels and nesting. Merging wrappers with equal structure is order-independent."""
    serialized = "".join(
        f"<{node.label}>{len(node.children)}" for node in wrapper.walk()
    )
    return xxhash.xxh3_64_intdigest(serialized.encode()) >> 1


def describe(node: Node) -> str:
    """Format a wrapper as a regular expression over tags and slots."""
    parts: list[str] = []
    stack: list[Node | str] = [node]
    while stack:
        if isinstance(item := stack.pop(), str):
            parts.append(item)
            continue
        start = end = ""
        if item.tag != GROUP_LABEL:
            start, end = (
                (item.label, "")
                if item.label.startswith("#")
                else (f"<{item.label}>", f"</{item.tag}>")
            )
        if item.repeated:
            start = f"({start}"
            end = f"{end})*" if item.optional else f"{end})+"
        elif item.optional:
            start, end = f"({start}", f"{end})?"
        parts.append(start)
        stack += [end, *reversed(item.children)]
    return "".join(parts)


def dumps(wrapper: Node) -> str:
    """Serialize a wrapper as a flat JSON list of nodes in post-order, each with its child count."""
    get_fields = attrgetter(*_SERIALIZED_FIELDS)
    return json.dumps(
        [(len(node.children), *get_fields(node)) for node in wrapper.walk()][::-1],
        separators=(",", ":"),
    )


def loads(text: str) -> Node:
    """Deserialize a wrapper from the output of ``dumps``."""
    stack: list[Node] = []
    for n_children, *field_values in json.loads(text):
        start = len(stack) - n_children
        stack[start:] = [Node(*field_values, children=stack[start:]).sealed()]
    return stack[0]


class _RepeatFolder:
    """Collects the children of an open element, collapsing each trailing repetition into a repeated group."""

    __slots__ = ("_group_sizes", "_spelt", "parent")

    def __init__(self, parent: Node) -> None:
        # Encode each child as one character so that substring search can find repeats.
        self.parent = parent
        self._spelt = ""
        self._group_sizes = ()

    def append(self, node: Node | None) -> None:
        nodes = self.parent.children
        while node:
            self._spelt = self._spelt[: len(nodes)] + chr(node.opening % 2**16)
            nodes.append(node)
            node = self._fold_end(nodes) if len(nodes) > 1 else None

    def _fold_end(self, nodes: list[Node]) -> Node | None:
        """Remove a trailing repetition, if any, and return it as a single node."""
        previous = nodes[-2]
        if previous.opening == nodes[-1].opening:
            return self._take(nodes, -2, 1)
        for size in self._group_sizes:
            if (
                size < len(nodes)
                and nodes[-size - 1].tag == GROUP_LABEL
                and _have_same_openings(nodes[-size - 1].children, nodes[-size:])
            ):
                return self._take(nodes, -size - 1, size)
        if size := self._period(nodes):
            self._group_sizes = sorted({*self._group_sizes, size})
            return self._take(nodes, -2 * size, size)
        # A group's last member may itself repeat, like the paragraphs in (heading, paragraphs)+.
        if (
            previous.tag == GROUP_LABEL
            and previous.children[-1].opening == nodes[-1].opening
        ):
            generalise(previous.children[-1], nodes.pop()).repeated = True
        return None

    def _period(self, nodes: list[Node]) -> int:
        """Return the length of the shortest multi-node suffix that occurs twice in a row, or 0 if there is none.

        The period is at least the distance to the nearest earlier occurrence of any shorter suffix.
        """
        size, encoded = 2, self._spelt
        while (
            2 * size <= len(encoded)
            and (start := encoded.rfind(encoded[-size:], 0, -size)) >= 0
        ):
            distance = len(encoded) - size - start
            if distance == size and _have_same_openings(
                nodes[-2 * size : -size], nodes[-size:]
            ):
                return size
            size = max(distance, size + 1)
        return 0

    @staticmethod
    def _take(nodes: list[Node], start: int, size: int) -> Node:
        previous = _make_group(nodes[start:-size])
        last = _make_group(nodes[-size:])
        previous.repeated = True
        del nodes[start:]
        return generalise(previous, last)


def _is_unordered(nodes: list[Node]) -> bool:
    return bool(nodes) and nodes[0].label == _UNORDERED_GROUP_LABEL


def _merge_as_unordered_group(target: Node, source: Node) -> list[tuple[Node, Node]]:
    """Combine the children of two nodes into one unordered group, and return the pairs that still need merging.

    A child present on every page so far remains a separate member. All others are merged by tag.
    """
    existing = (
        target.children[0].children
        if _is_unordered(target.children)
        else target.children
    )
    preserved_labels = {
        node.label
        for node in existing
        if existing is not target.children or not node.optional
    }
    members, pairs = {}, []
    for node in _flatten_groups(target.children + source.children):
        node.label, node.optional = (
            node.label if node.label in preserved_labels else _base_label(node)
        ), True
        if (member := members.setdefault(node.label, node)) is not node:
            pairs.append((member, node))
    target.children = [
        Node(
            _UNORDERED_GROUP_LABEL,
            repeated=True,
            pages=target.pages,
            children=list(members.values()),
        )
    ]
    return pairs


def _base_label(node: Node) -> str:
    return node.tag + BOILERPLATE_MARKER * node.is_furniture


def _flatten_groups(nodes: list[Node]) -> Iterator[Node]:
    stack = nodes[::-1]
    while stack:
        if (node := stack.pop()).label.startswith(GROUP_LABEL):
            stack += node.children[::-1]
        else:
            yield node


def _intersect_sorted(
    left: Sequence[int] | None, right: Sequence[int] | None
) -> Sequence[int] | None:
    if left is None or right is None:
        return right if left is None else left
    return left and sorted(set(left).intersection(right))


def _have_same_openings(left: list[Node], right: list[Node]) -> bool:
    return [node.opening for node in left] == [node.opening for node in right]


def _labels(nodes: list[Node]) -> list[str]:
    return [node.label for node in nodes]


def _make_group(nodes: list[Node]) -> Node:
    if len(nodes) == 1:
        return nodes[0]
    return Node(
        " ".join([GROUP_LABEL, *(node.tag for node in nodes)]),
        pages=nodes[0].pages,
        children=nodes,
    ).sealed()


def _wrap_single_occurrences(nodes: list[Node], reference: list[Node]) -> list[Node]:
    """Wrap single occurrences of the groups repeated in ``reference`` in group nodes, so they can be aligned."""
    for pattern in [
        _labels(node.children)
        for node in reference
        if node.label.startswith(GROUP_LABEL) and len(node.children) > 1
    ]:
        regrouped = []
        for node in nodes:
            regrouped.append(node)
            if (
                node.label == pattern[-1]
                and _labels(regrouped[-len(pattern) :]) == pattern
            ):
                regrouped[-len(pattern) :] = [_make_group(regrouped[-len(pattern) :])]
        nodes = regrouped
    return nodes


def _align_by(
    key_funcs: list[Callable], existing: list[Node], new: list[Node]
) -> list[tuple[Node | None, Node | None]]:
    if not (key_funcs and existing and new):
        return [(node, None) for node in existing] + [(None, node) for node in new]
    pairs = []
    # Disable autojunk, which stops frequent keys from starting a match in sequences of 200 or more items.
    matcher = SequenceMatcher(
        None,
        list(map(key_funcs[0], existing)),
        list(map(key_funcs[0], new)),
        autojunk=False,
    )
    for opcode, start, end, new_start, new_end in matcher.get_opcodes():
        segments = existing[start:end], new[new_start:new_end]
        pairs += (
            zip(*segments) if opcode == "equal" else _align_by(key_funcs[1:], *segments)
        )
    return pairs
