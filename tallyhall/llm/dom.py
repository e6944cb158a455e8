"""A lenient HTML parser that builds a tree of block-level elements and their visible text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "section table tbody td tfoot thead tr".split()
)
_BLOCKS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        "address blockquote caption dd dl dt figcaption figure legend li ol p pre summary th ul".split()
    )
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Start tag -> (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Markers of boilerplate outside the main content: tag names, then keywords found in role, class
# and id attributes.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright disclaimer footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments discussion replies reply respond responses".split()
)

# Classes such as "category-social" or "has-sidebar" do not describe the element itself.
_IGNORED_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag|has|with|no)-\S*")

FURNITURE = "furniture"
COMMENTS = "comments"
HIDDEN = "hidden"

# Elements beyond this depth are flattened; their text is attached to the deepest open element.
_MAX_DEPTH = 100


class Block(NamedTuple):
    position: int
    text: str
    link_chars: int


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. Its markup-based ``hint`` is FURNITURE (boilerplate), COMMENTS, HIDDEN or empty."""

    tag: str
    name: str = ""
    hint: str = ""
    blocks: list[Block] = field(default_factory=list)
    children: list[Element] = field(default_factory=list)


def parse(html: str) -> Element:
    parser = _DomParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.root


class _DomParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Element("body")
        self._open = [self.root]
        self._unseen: list[str] = []
        self._parts: list[str] = []
        self._link_chars = self._position = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID or tag in ("html", "body"):
            if tag in ("br", "hr") and not self._unseen:
                self.end_block()
            return
        name, hint = _classify_element(tag, dict(attrs))
        skip_inline = (
            tag not in _BLOCKS and hint and (hint == HIDDEN or not self._in_prose())
        )
        if self._unseen or tag in _NON_CONTENT_TAGS or skip_inline:
            self._unseen[_MAX_DEPTH:] = [tag]
        elif tag in _BLOCKS:
            self.end_block()
            self._close_implied(tag)
            if len(self._open) < _MAX_DEPTH:
                self._open[-1].children.append(Element(tag, name, hint))
                self._open.append(self._open[-1].children[-1])
        elif tag == "a":
            self._in_link = any(key == "href" for key, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
        elif tag in _BLOCKS:
            self._close(HEADINGS if tag in HEADINGS else {tag}, ())
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._position += 1
                link_chars = min(self._link_chars, len(text))
                self._open[-1].blocks.append(Block(self._position, text, link_chars))
            self._parts, self._link_chars = [], 0

    def _in_prose(self) -> bool:
        return self._open[-1].tag not in CONTAINERS and len(self._open) > 1

    def _close_implied(self, tag: str) -> None:
        if self._open[-1].tag == "p" or self._open[-1].tag in HEADINGS:
            self._open.pop()
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])

    def _close(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in boundary_tags:
                return
            if self._open[depth].tag in tags:
                self.end_block()
                del self._open[depth:]
                self._unseen, self._in_link = [], False
                return


def _classify_element(tag: str, attrs: dict[str, str | None]) -> tuple[str, str]:
    """Return an element's name, used for alignment, and its classification hint."""
    if not attrs:
        return _classify_by_names(tag, "", "")
    style = (attrs.get("style") or "").replace(" ", "").lower()
    if "hidden" in attrs or "display:none" in style or "visibility:hidden" in style:
        return "", HIDDEN
    return _classify_by_names(
        tag, f"{attrs.get('class') or ''} {attrs.get('id') or ''}", attrs.get("role")
    )


@lru_cache(maxsize=4096)
def _classify_by_names(tag: str, names: str, role: str | None) -> tuple[str, str]:
    attr_text = f"{_IGNORED_CLASS_PATTERN.sub('', names)} {role or ''}"
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", attr_text)}
    name = re.sub(r"\d+", "", "".join(names.split()[:1]))
    if words & _COMMENT_WORDS:
        return name, COMMENTS
    return name, (
        FURNITURE if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS else ""
    )
