"""Extract the main article text from a web page.

Extraction descends to the container with the headline or most of the non-template text (see ``slots``), and includes
siblings that continue that text. No part is dropped based on size alone. Within the article, everything is kept except
boilerplate identified by name, menus, and notices that the site's wrapper identifies as template text.
"""

from __future__ import annotations

from collections.abc import Iterator

from twinsift.llm.slots import Block, PagePart, checksum, match_page
from twinsift.llm.wrappers import Node, parse_page

_CONTAINER_TAGS = frozenset(
    {"article", "center", "div", "form", "main", "section", "table", "td", "tr"}
)
_MENU_TAGS = frozenset({"center", "div", "dl", "ol", "section", "table", "ul"})

# Length thresholds in characters: the minimum for a block to count as article text, the maximum for a possible
# timestamp or counter, and the maximum for an article header, including its summary and byline.
_MIN_ARTICLE_CHARS = 48
_MAX_BYLINE_CHARS = 120
_MAX_HEADER_CHARS = 300
# An edited copy of a block usually retains a prefix or suffix of this length.
_MARK_CHARS = 24
# Articles often share a stock phrase or two, so up to this many repeats in the article body are treated as coincidental.
_MAX_CHANCE_RECURRENCES = 2


def first_wrapper(html: str) -> Node:
    """Build an initial wrapper from a single page, replacing its text with statistics and checksums."""
    page = parse_page(html)
    longest_text = max(
        (text for _, text in _extract_article_blocks(match_page(page, page))),
        key=len,
        default="",
    )
    fingerprints = sorted(
        {checksum(longest_text[:_MARK_CHARS]), checksum(longest_text[-_MARK_CHARS:])}
    )
    for node in page.walk():
        node.pages = 1
        if node.blocks:
            texts = [text for _, text in node.blocks]
            node.chars, node.fixed, node.blocks = (
                sum(map(len, texts)),
                sorted(set(map(checksum, texts))),
                [],
            )
            node.story = (
                fingerprints if len(longest_text) >= _MIN_ARTICLE_CHARS else None
            )
    return page


def main_text(html: str, wrapper: Node | None) -> str:
    """Return the article's text blocks in document order, one per line.

    If no wrapper is given, the page is used as its own wrapper. Ties between candidate containers go to the first.
    """
    page = parse_page(html)
    root = match_page(page, wrapper or page)
    if (
        wrapper
        and not root.headline
        and root.form.weight <= _MAX_BYLINE_CHARS
        and not _has_boilerplate(root)
    ):
        # Almost no text varies, so treat the site's pages as duplicates of one article rather than as empty.
        root = match_page(page, page)
    return "\n".join(text for _, text in _extract_article_blocks(root))


def _has_boilerplate(root: PagePart) -> bool:
    stack = [root]
    while stack and not stack[-1].notices:
        stack += stack.pop().parts
    return bool(stack)


def _extract_article_blocks(page: PagePart) -> list[Block]:
    """Collect blocks from the article's innermost containers, including a headline located outside them."""
    blocks, stack = set(), [(page, None, True)]
    while stack:
        part, headline, is_outermost = stack.pop()
        headline = part.headline or headline
        if main_container := _find_main_container(part, is_outermost):
            stack.append(
                (
                    main_container,
                    headline,
                    is_outermost
                    and len(part.parts) == 1
                    and not main_container.is_declared,
                )
            )
            stack += (
                (sibling, None, False)
                for sibling in _iter_continuation_siblings(part, main_container)
            )
        else:
            blocks.update(
                _iter_content_blocks(part),
                _iter_content_blocks(headline) if headline else (),
            )
    return sorted(blocks)


def _find_main_container(parent: PagePart, is_outermost: bool) -> PagePart | None:
    """Return the child container that holds the article, or None if ``parent`` itself is the article container."""

    def score_container(part: PagePart) -> tuple:
        return (
            part.is_declared + bool(part.headline),
            part.weight - part.in_records,
            part.weight,
        )

    containers = (
        part
        for part in parent.parts
        if part.is_declared or (part.weight and part.tag in _CONTAINER_TAGS)
    )
    if parent.tag == "article" or not (
        best := max(containers, key=score_container, default=None)
    ):
        return None
    non_containers = [
        part for part in parent.parts if part.weight and part.tag not in _CONTAINER_TAGS
    ]
    if best.is_declared or not non_containers:
        return best
    if best.headline:
        is_sibling_text_negligible = (
            not any(part.form.is_run for part in non_containers)
            and sum(part.weight for part in non_containers) <= _MAX_BYLINE_CHARS
        )
        return (
            best
            if is_sibling_text_negligible and best.weight > _MAX_BYLINE_CHARS
            else None
        )
    # A page-level headline does not imply that all of its siblings belong to the article.
    return (
        best
        if is_outermost and all(part.tag == "h1" for part in non_containers)
        else None
    )


def _iter_continuation_siblings(
    parent: PagePart, main_container: PagePart
) -> Iterator[PagePart]:
    """Yield siblings that continue the article, skipping any before its headline. Explicitly marked-up articles have none."""
    if main_container.is_declared:
        return
    dominant_form = main_container.form
    total_weight = main_container.weight
    for part in parent.parts[
        parent.parts.index(main_container) if main_container.headline else 0 :
    ]:
        if part is main_container or not (
            part.is_declared or (part.weight and part.tag in _CONTAINER_TAGS)
        ):
            continue
        if 2 * part.in_records > part.weight:
            has_similar_structure = (
                part.label == main_container.label
                and part.form.depth == dominant_form.depth
            )
        else:
            has_nested_run = part.form.is_run and part.form.depth > 1
            has_similar_structure = has_nested_run or (
                part.form.tag,
                part.form.depth,
            ) == (dominant_form.tag, dominant_form.depth)
        if has_similar_structure or (
            total_weight <= _MAX_HEADER_CHARS
            and (part.is_declared or part.weight > total_weight)
        ):
            dominant_form = max(dominant_form, part.form)
            total_weight = total_weight + part.weight
            yield part


def _iter_content_blocks(region: PagePart) -> Iterator[Block]:
    """Yield a region's content blocks. For an ``article`` element, also keep links and possibly coincidental repeats."""
    is_article = region.tag == "article"
    stack = [region]
    while stack:
        part = stack.pop()
        if part.tag in _MENU_TAGS and not (part.has_text or is_article):
            continue
        stack += part.parts
        may_be_coincidental = (
            part.weight and part.recurrences <= _MAX_CHANCE_RECURRENCES
        )
        yield from (
            part.blocks
            if is_article and may_be_coincidental
            else set(part.blocks).difference(part.notices)
        )
