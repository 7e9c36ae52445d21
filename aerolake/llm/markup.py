"""Parse HTML into layout boxes and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in text extraction.
_RAW_TEXT_TAGS = set("script style title textarea noscript iframe".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = set(
    """article aside audio button canvas center dialog div footer form header main menu nav object ol
    section select svg td template ul video""".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | set(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr
    li p pre summary table tbody tfoot th thead tr""".split()
)
_OPTIONAL_END_TAGS = set("dd dt li p td th tr".split())

# Tags and class, id or role keywords that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?
           | !--.*?(?:-->|\Z) | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False, repr=False)
class LayoutBox:
    """A layout element. ``node`` hashes the tags, keywords and positions on its path from the root.

    ``article`` is the nearest ``<article>`` or ``<main>`` box, either this one or an ancestor.
    ``chrome`` is true if this box or an ancestor is marked as boilerplate. ``children`` counts the
    direct child blocks and boxes. Boxes are numbered in document order, and ``span`` covers the
    indices of this box and all its descendants.
    """

    node: int
    span: range
    parent: LayoutBox | None = None
    article: LayoutBox | None = None
    chrome: bool = False
    has_headline: bool = False
    is_list: bool = False
    children: Counter[str] = field(default_factory=Counter)

    def holds(self, other: LayoutBox) -> bool:
        """Return whether ``other`` is this box or one of its descendants."""
        return other.span.start in self.span


class TextBlock(NamedTuple):
    """A block of text, such as a paragraph, with the number of its characters inside links."""

    box: LayoutBox
    text: str
    linked: int


def signed_hash(text: str, seed: int = 0) -> int:
    """Return a signed 64-bit hash that fits Spark's ``long``."""
    return xxh3_64_intdigest(text.encode(errors="replace"), seed % (1 << 64)) - (
        1 << 63
    )


def parse_text_blocks(html: str, site: str) -> list[TextBlock]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser(site)
    for text, closing, tag, attributes in _tokenize_html(html):
        if text:
            parser.add_text(unescape(text))
        if closing:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    return parser.finish()


def _tokenize_html(html: str) -> Iterator[tuple[str, str | None, str, str]]:
    """Yield each tag with its preceding text. Comments have no tag name; raw text is skipped."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        closing, tag, attributes = match.groups("")
        text = html[position : match.start()]
        position = match.end()
        tag = tag.lower()
        if tag in _RAW_TEXT_TAGS:
            if not closing and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            tag = ""
        yield text, closing, tag, attributes
    yield html[position:], "", "", ""


class _BlockParser:
    """Stack-based parser for block elements. Inline tags skip the stack, so they may be unclosed."""

    def __init__(self, site: str):
        self.box = LayoutBox(signed_hash(site), range(1))
        self.boxes, self.blocks = [], []
        self.stack: list[tuple[str, LayoutBox]] = []
        self.depths: Counter[str] = Counter()
        self.parts = []
        self.linked = 0
        self.in_link = False
        self.heart: LayoutBox | None = None

    def add_text(self, text: str) -> None:
        self.parts.append(text)
        if self.in_link:
            self.linked += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag == "br":
            self.parts.append(" ")
        if tag not in _BLOCK_TAGS:
            return
        self._end_block()
        if self.stack and self.stack[-1][0] == "p":
            self.close("p")
        if tag in _OPTIONAL_END_TAGS and self.stack and self.stack[-1][0] == tag:
            self.close(tag)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        self.stack.append((tag, self.box))
        self.depths[tag] += 1
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ([], False)
        )
        label = " ".join([tag, *keywords])
        self.box.children[label] += 1
        if tag in _LAYOUT_TAGS or keywords or is_hidden:
            self._open_box(tag, label, keywords, is_hidden)
        self.box.has_headline |= tag == "h1"
        if not self.heart and (tag == "main" or (tag == "h1" and self.box.article)):
            self.heart = self.box

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            target_depth = self.depths[tag] - 1
            while self.depths[tag] > target_depth >= 0:
                closed_tag, self.box = self.stack.pop()
                self.depths[closed_tag] -= 1
                self.in_link &= closed_tag not in _LAYOUT_TAGS

    def finish(self) -> list[TextBlock]:
        self._end_block()
        # A wrapper such as "has-sidebar" is not boilerplate if it contains <main> or the headline.
        while self.heart:
            self.heart.chrome, self.heart = False, self.heart.parent
        for box in self.boxes:
            box.chrome |= box.parent.chrome
        for box in reversed(self.boxes):
            box.parent.span = range(
                box.parent.span.start, max(box.parent.span.stop, box.span.stop)
            )
        return self.blocks

    def _open_box(
        self, tag: str, label: str, keywords: list[str], is_hidden: bool
    ) -> None:
        parent = self.box
        is_page_header = not parent.article and (
            tag == "header" or "header" in keywords
        )
        is_boilerplate = (
            is_hidden
            or is_page_header
            or tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint(keywords)
        )
        path_hash = signed_hash(f"{label} {parent.children[label]}", parent.node)
        box_count = len(self.boxes)
        self.box = LayoutBox(
            path_hash,
            range(box_count + 1, box_count + 2),
            parent,
            parent.article,
            is_boilerplate,
        )
        self.box.is_list = tag in ("ol", "ul")
        if tag in ("article", "main"):
            self.box.article = self.box
        self.boxes.append(self.box)

    def _end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(
                    TextBlock(self.box, text, min(self.linked, len(text)))
                )
            self.parts, self.linked = [], 0


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role keywords (without digits) and whether it is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        sorted({word.lower() for word in _NAME_WORD_PATTERN.findall(identifiers)}),
        is_hidden,
    )
