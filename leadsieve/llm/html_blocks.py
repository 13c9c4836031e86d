"""Parse a web page into blocks of visible text, each annotated with its markup context."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML tag names, grouped by role.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# A class such as "has-sidebar" describes a layout or a topic rather than the element itself.
_QUALIFIER_PREFIXES = ("has-", "no-", "with-", "without-", "tag-", "category-")
_MAX_ANCESTOR_CONTAINERS = 4

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}


class Container(NamedTuple):
    """An element that can contain an article. Siblings of the same tag and class share a ``kind``."""

    number: int = 0
    kind: tuple = ()


class ElementContext(NamedTuple):
    """The markup context that text inherits from its enclosing elements.

    Elements are numbered from 1. ``containers`` holds the nearest few containers, innermost first.
    """

    tag: str = ""
    containers: tuple[Container, ...] = (Container(),)
    article: int = 0
    is_main: bool = False
    is_furniture: bool = False
    is_header: bool = False


class TextBlock(NamedTuple):
    """The text between two block boundaries, with its link character count and markup context."""

    text: str
    link_chars: int
    context: ElementContext

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.context.tag in _HEADING_TAGS

    @property
    def is_mostly_links(self) -> bool:
        """Whether more than half of the block is link text."""
        return 2 * self.link_chars > len(self.text)

    @property
    def is_furniture(self) -> bool:
        """Whether markup marks the block as boilerplate. An article header's heading is exempt."""
        context = self.context
        is_title = self.is_heading and (context.article > 0 or context.is_main)
        is_menu_entry = context.tag == "li" and self.link_chars >= len(self.text)
        return (
            context.is_furniture
            or is_menu_entry
            or (context.is_header and not is_title)
        )


def extract_text_blocks(markup: str) -> list[TextBlock]:
    """Return a page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    Tolerates unclosed and unmatched tags, and runs in time linear in the length of the page.
    """
    parser, position = _BlockParser(), 0
    while match := _MARKUP_PATTERN.search(markup, position):
        if match.start() > position:
            parser.text(markup[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in _END_TAG_PATTERNS:
            position = _END_TAG_PATTERNS[tag].search(markup, position).end()
        else:
            parser.open(tag, attributes)
    parser.text(markup[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._open = [ElementContext()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._elements = self._link_chars = 0
        self._in_link = False

    def text(self, raw_text: str) -> None:
        self._parts.append(html.unescape(raw_text))
        if self._in_link:
            self._link_chars += len(self._parts[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a"
        else:
            self.end_block()
            if self._open[-1].tag == "p":
                self.close("p")
            if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
                self.close(tag)
            if tag not in _VOID_TAGS and not attributes.endswith("/"):
                self._elements += 1
                self._open.append(
                    _child_context(self._open[-1], tag, attributes, self._elements)
                )
                self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
        elif self._open_tags[tag]:
            self.end_block()
            self._in_link, closed_tag = False, None
            while closed_tag != tag:
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(TextBlock(text, self._link_chars, self._open[-1]))
            self._parts, self._link_chars = [], 0


def _child_context(
    parent: ElementContext, tag: str, attributes: str, element_id: int
) -> ElementContext:
    keywords: set[str] = set()
    is_hidden = is_main = False
    if attributes and tag not in ("html", "body", "main"):
        for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
            value = value.strip("\"'")
            is_main |= (attribute, value) in (
                ("role", "main"),
                ("itemprop", "articlebody"),
            )
            is_hidden |= attribute == "hidden"
            is_hidden |= attribute == "style" and "display:none" in value.replace(
                " ", ""
            )
            for token in value.split() if attribute in ("class", "id", "role") else ():
                if not token.startswith(_QUALIFIER_PREFIXES):
                    keywords.update(re.findall("[a-z]+", token))
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    is_main |= tag == "main"
    containers = parent.containers
    if tag in _CONTAINER_TAGS:
        kind = (containers[0].number, tag, frozenset(keywords))
        containers = (
            Container(element_id, kind),
            *containers[: _MAX_ANCESTOR_CONTAINERS - 1],
        )
    return ElementContext(
        tag,
        containers,
        parent.article or (element_id if tag == "article" else 0),
        parent.is_main or is_main,
        # Ancestors of the main element are layout wrappers, so their flags are not inherited.
        (parent.is_furniture and not is_main) or is_boilerplate,
        (parent.is_header and not is_main) or tag == "header" or "header" in keywords,
    )
