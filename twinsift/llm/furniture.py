"""Markup heuristics for detecting boilerplate around an article, such as menus, ads, notices and comments.

These rules only supplement wrapper inference, so they err on the side of keeping text. A name must describe
boilerplate, not merely contain a boilerplate keyword: ``related-posts`` matches, but ``related-work`` does not.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer footer gdpr header hidden masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that only describe an element's position or shape, as in ``top-nav`` and ``cookie-bar``.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box btn button buttons col column container content form icons inner "
    "item items left link links list main outer page panel post posts primary right row section site slot stories text "
    "thread top unit wrap wrapper".split()
)
# Class name prefixes that describe an element's state or topic, as in ``has-sidebar``.
_MODIFIERS = frozenset({"category", "has", "is", "no", "tag", "with", "without"})
# A section's id is usually derived from its heading, which can be on any topic, so only these keywords apply to it.
_SECTION_WORDS = frozenset(
    {"comment", "comments", "footer", "nav", "replies", "respond", "sidebar"}
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_furniture(tag: str, classes: Iterable[str], ids: Iterable[str]) -> bool:
    """Return whether an element's tag, class, role or id marks it as boilerplate. Headings never match."""
    if tag in _BOILERPLATE_TAGS or tag in HEADING_TAGS:
        return tag in _BOILERPLATE_TAGS
    id_keywords = _SECTION_WORDS if tag == "section" else _BOILERPLATE_WORDS
    class_matches = any(
        words and words[-1] in _BOILERPLATE_WORDS and words[0] not in _MODIFIERS
        for words in map(_extract_keywords, classes)
    )
    return class_matches or any(
        words and id_keywords.issuperset(words) for words in map(_extract_keywords, ids)
    )


def _extract_keywords(name: str) -> list[str]:
    return [
        word
        for word in map(str.lower, _WORD_PATTERN.findall(name))
        if word not in _LAYOUT_WORDS
    ]
