"""Parse a web page into a flat list of text blocks, tolerating malformed or truncated HTML."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# A block's region, inferred from its enclosing elements. FURNITURE means boilerplate. Forms count
# as boilerplate, except for content elements nested inside them.
FURNITURE = -1
UNMARKED = 0
CONTENT = 1
_FORM = 2
_HIDDEN = 3

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())

# Tags and class, id or role keywords that identify boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright foot footer masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "share side sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names such as has-sidebar or tag-social describe the layout or topic, not the element itself.
_QUALIFIERS = frozenset("category has layout no tag with without".split())

_INSIDE_TAG = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_INSIDE_TAG})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate to stay under Python's int conversion limit. Eight digits already exceed Unicode's range.
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """Text between two block-level tags. ``link_density`` is the fraction of it inside links."""

    text: str
    words: int
    link_density: float
    region: int
    heading: bool


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    region: int = UNMARKED
    link: bool = False
    heading: bool = False


def text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in order, with entities decoded and whitespace normalized."""
    parser, offset = _ParserState(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > offset:
            parser.add_text(html[offset : markup.start()])
        offset = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(html[offset:])
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Tracks completed blocks, the current block's text and the stack of open elements."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open, self._depths = [_Element()], Counter()
        self._runs: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.region != _HIDDEN:
            self._runs.append(
                unescape(_DECIMAL_ENTITY.sub(r"&#\1", text)) if "&" in text else text
            )
            if element.link:
                self._linked += sum(map(len, self._runs[-1].split()))

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            self._close("p")
            if tag in _OPTIONAL_END_TAGS and tag == self._open[-1].block_tag:
                self._close(tag)
        elif tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        parsed_attributes = {
            name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
        }
        is_link = tag == "a" and "href" in parsed_attributes
        is_heading = tag in _HEADING_TAGS
        self._depths[tag] += 1
        self._open.append(
            _Element(
                tag,
                tag if is_block else parent.block_tag,
                _classify_region(tag, parsed_attributes, parent.region),
                parent.link or is_link,
                is_heading or (parent.heading and not is_block),
            )
        )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def end_block(self) -> None:
        if self._runs and (words := "".join(self._runs).split()):
            text, element = " ".join(words), self._open[-1]
            link_density = self._linked / (len(text) - len(words) + 1)
            region = next(
                ancestor.region
                for ancestor in reversed(self._open)
                if ancestor.region != _HIDDEN
            )
            region = FURNITURE if region == _FORM else region
            self.blocks.append(
                Block(text, len(words), link_density, region, element.heading)
            )
        self._runs, self._linked = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._depths[self._open.pop().tag] -= 1


def _classify_region(tag: str, attributes: dict[str, str], parent_region: int) -> int:
    """Return an element's region. Boilerplate is inherited until a main element overrides it."""
    if tag in ("html", "body"):
        return parent_region
    if parent_region == _HIDDEN or tag in _HIDDEN_TAGS or "hidden" in attributes:
        return _HIDDEN
    if "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]):
        return _HIDDEN
    if tag not in _BLOCK_TAGS:
        return parent_region
    if tag == "main" or attributes.get("role", "").strip("\"'") == "main":
        return CONTENT
    words = _extract_name_words(attributes) | {tag}
    is_page_header = "header" in words and parent_region != CONTENT
    if (
        parent_region == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or is_page_header
        or words & _BOILERPLATE_WORDS
    ):
        return FURNITURE
    if tag == "form":
        return _FORM
    return CONTENT if words & _CONTENT_WORDS else parent_region


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    words = set()
    for attribute in attributes.keys() & ("class", "id", "role", "itemprop"):
        for name in attributes[attribute].split():
            name_words = set(map(str.lower, _NAME_WORD.findall(name)))
            if not name_words & _QUALIFIERS:
                words |= name_words
    return words
