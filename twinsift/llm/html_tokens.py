"""Tokenize possibly malformed HTML into a balanced stream of block-level tags and text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

from twinsift.llm.furniture import is_furniture

OPEN, CLOSE, TEXT, LINKS = "open", "close", "#text", "#links"
BOILERPLATE_MARKER = " !"

# Standard HTML elements that start a new block. Void elements that do so are listed in ``_BREAK_TAGS``.
_BLOCK_TAGS = frozenset(
    "address article aside audio blockquote button canvas caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav object ol p pre section "
    "select summary svg table td template th tr ul video".split()
)
# On these tags, ids identify layout regions. On other tags they are mostly link anchors, which vary by page.
_TAGS_LABELLED_BY_ID = frozenset({"div", "table", "td"})
_BREAK_TAGS = frozenset({"br", "hr"})
_ALLOWED_IN_PARAGRAPHS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PATTERN = re.compile(r"[a-z]+(?:[-_]+[a-z]+)*", re.IGNORECASE | re.ASCII)


def tokenize(html: str) -> Iterator[tuple[str, str]]:
    """Yield ``(OPEN, label)``, ``(CLOSE, tag)`` and ``(TEXT, block)``, or ``(LINKS, block)`` for link-dense blocks.

    A label is the tag followed by its class, id and role names with digits removed, plus ``BOILERPLATE_MARKER`` if the
    element is hidden or boilerplate. A block is the decoded text between two block-level tags or line breaks, with
    whitespace collapsed. Scripts, styles and comments are skipped.
    """
    open_tags: list[str] = []
    open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
    fragments: list[str] = []
    link_chars, in_link = 0, False
    parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
    # The split returns each text followed by a tag's four capture groups. A sentinel <br> flushes the last block.
    for text, _, slash, tag, attributes in zip(
        *[iter([*parts, None, "", "br", ""])] * 5
    ):
        if text:
            fragments.append(_decode_entities(text))
            link_chars += in_link * len(fragments[-1].strip())
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not slash and "href" in attributes.lower()
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            continue
        if fragments:
            if block := " ".join("".join(fragments).split()):
                yield LINKS if 3 * link_chars > 2 * len(block) else TEXT, block
            fragments, link_chars = [], 0
        if slash:
            closed_tag = None
            while closed_tag != tag and open_counts.get(tag):
                open_counts[closed_tag := open_tags.pop()] -= 1
                yield CLOSE, closed_tag
        elif tag in _BLOCK_TAGS:
            while open_tags and _implicitly_closes(tag, open_tags[-1]):
                open_counts[closed_tag := open_tags.pop()] -= 1
                yield CLOSE, closed_tag
            open_tags.append(tag)
            open_counts[tag] += 1
            yield OPEN, (
                _build_label(tag, attributes) if attributes else _BARE_LABELS[tag]
            )
    for tag in reversed(open_tags):
        yield CLOSE, tag


def _implicitly_closes(tag: str, open_tag: str) -> bool:
    return (
        tag not in _ALLOWED_IN_PARAGRAPHS
        if open_tag == "p"
        else open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
    )


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Avoid Python's digit limit for int parsing. Without leading zeros, 8+ digits are never a valid code point.
        text = re.sub(r"&#[0-9]{8,};?", "\ufffd", re.sub(r"&#0+(?=[0-9])", "&#", text))
    return unescape(text)


def _build_label(tag: str, attributes: str) -> str:
    classes, ids, is_hidden = [], [], False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            (ids if name == "id" else classes).extend(_NAME_PATTERN.findall(value))
        is_hidden |= name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        )
    label = " ".join(
        [tag, *sorted({*classes, *(ids if tag in _TAGS_LABELLED_BY_ID else ())})]
    )
    return (
        label + BOILERPLATE_MARKER
        if is_hidden or is_furniture(tag, classes, ids)
        else label
    )


_BARE_LABELS = {tag: _build_label(tag, "") for tag in _BLOCK_TAGS}
