"""Splits a web page into text blocks, each with the facts about its place that tell content from boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>))|[^>]*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.I)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
TAG_START = re.compile(r"<[a-z/!?]", re.I)
TOKENS = re.compile(r"[a-z0-9]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form button menu dialog head".split())
#: Words in class, id or role that mark what readers or third parties add; nothing inside is the article.
FOREIGN_WORDS = frozenset("comment comments commentlist reply replies respond disqus related recommended nav navigation".split())
#: Words that mark page furniture; an article element inside still counts as content.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion sidebar navbar menu "
    "breadcrumb breadcrumbs footer masthead header cookie cookies consent notice notices alert popup modal "
    "newsletter subscribe subscription share sharing social widget toolbar pagination pager login signup search "
    "copyright legal disclaimer contentinfo complementary".split()
)
#: Words that around most of a page's text only tell which parts the page has, as in "has-sidebar".
LAYOUT_WORDS = FURNITURE_WORDS | {"nav", "navigation"}
#: Words that go with the others in a name and do not change what it means, as in "sidebar-left" or "comment-list".
FILLER_WORDS = frozenset(
    "area bar block bottom box center column container content form group inner item items left link links list main "
    "outer page panel right row section site slot top wrap wrapper".split()
)
CONTENT_WORDS = frozenset("article articlebody content entry main post story body text".split())
LAYOUT_OR_FOREIGN = FURNITURE_WORDS | FOREIGN_WORDS

NEUTRAL, CONTENT, HINTED, DOUBTED, FURNITURE, FOREIGN = range(6)


class Block(NamedTuple):
    """A run of text between block boundaries."""

    text: str
    tag: str
    place: int  # NEUTRAL, CONTENT, HINTED or DOUBTED (by a name only), FURNITURE or FOREIGN
    parent: int  # number of the element that holds the block's own element
    linked: float  # share of the text that is links


class Element(NamedTuple):
    """An element that can hold blocks."""

    tag: str
    attributes: str
    parent: int


def _place(tag: str, attributes: str, outer: int, wraps_page: bool) -> int:
    """The place of an element inside one whose place is ``outer``."""
    if outer == FOREIGN or tag in ("html", "body"):
        return outer
    words: set[str] = set()
    doubted = False
    if attributes:
        for found in NAMED.findall(attributes):
            for name in "".join(found).lower().split():
                parts = set(TOKENS.findall(name))
                if parts & LAYOUT_OR_FOREIGN and not parts <= LAYOUT_OR_FOREIGN | FILLER_WORDS:
                    # "social-effects" may be about anything, and "article-header" holds a title.
                    doubted = doubted or not ("header" in parts and parts & CONTENT_WORDS)
                else:
                    words |= parts
        if HIDDEN.search(attributes) or HIDDEN_ATTRIBUTE.search(QUOTED.sub("", attributes)):
            return FOREIGN
        if wraps_page:
            words -= LAYOUT_WORDS
    if tag in BOILERPLATE_TAGS or words & FOREIGN_WORDS:
        return FOREIGN
    if words & FURNITURE_WORDS:
        # An article's own header holds its title.
        return outer if tag == "header" and outer == CONTENT else FURNITURE
    if tag in ("article", "main"):
        return CONTENT
    if tag == "header" and outer != CONTENT:
        return FURNITURE
    if doubted and not wraps_page and outer != FURNITURE:
        return DOUBTED
    if outer == NEUTRAL and words & CONTENT_WORDS:
        return HINTED
    return outer


def without_open_tag(html: str) -> str:
    """A page up to a tag that its end cuts off; every other tag has an end, so finding it takes no second look."""
    cut_off = TAG_START.search(html, html.rfind(">") + 1)
    return html[: cut_off.start()] if cut_off else html


def page_title(html: str) -> str:
    """The text of a page's first title element, with white space as in its blocks; empty if there is none."""
    for m in MARKUP.finditer(without_open_tag(html)):
        if m[1] and m[1].lower() == "title":
            return " ".join(unescape(m[0].partition(">")[2].rpartition("</")[0]).split())
    return ""


def _places(elements: list[Element], sizes: list[int] | None = None) -> list[int]:
    """The place of every element; with the ``sizes`` of their texts, one around most of the page is not judged by layout words."""
    places = [NEUTRAL]
    for i, (tag, attributes, parent) in enumerate(elements[1:], 1):
        places.append(_place(tag, attributes, places[parent], sizes is not None and 2 * sizes[i] > sizes[0]))
    return places


def page_blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in page order.

    Scripts, styles, comments and titles are left out, character references
    decoded, and white space inside a block becomes one space. Elements left
    open end with the element around them; a new paragraph ends an open one.
    """
    html = without_open_tag(html)
    found: list[tuple[str, int, float]] = []  # text, element, share of links
    elements = [Element("", "", 0)]
    stack = [0]
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        text = "".join(parts)
        parts.clear()
        if text and not text.isspace():
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                found.append((text, stack[-1], min(1.0, linked / len(text))))
        linked = 0

    for m in MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            if in_link:
                linked += m.start() - at
        at = m.end()
        tag = m[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not m[2]
        if tag in ("br", "hr"):
            parts.append(" ")
        if tag in INLINE or tag in VOID:
            continue
        end_block()
        if m[2]:
            while still_open[tag]:
                closed = elements[stack.pop()].tag
                still_open[closed] -= 1
                if closed == tag:
                    break
        else:
            inner = elements[stack[-1]].tag
            if inner == "p" or inner == tag == "li":
                stack.pop()
                still_open[inner] -= 1
            if not m[4].endswith("/"):
                elements.append(Element(tag, m[4], stack[-1]))
                stack.append(len(elements) - 1)
                still_open[tag] += 1
    parts.append(html[at:])
    end_block()

    places = _places(elements)
    if all(places[e] != CONTENT for _, e, _ in found):
        # No article or main element shows where the content is.
        sizes = [0] * len(elements)
        for text, e, _ in found:
            sizes[e] += len(text)
        for e in range(len(elements) - 1, 0, -1):
            sizes[elements[e].parent] += sizes[e]
        places = _places(elements, sizes)
    return [Block(text, elements[e].tag, places[e], elements[e].parent, links) for text, e, links in found]
