"""Parse HTML, including malformed markup, into a tree of block elements and their text blocks."""

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# HTML elements that start a new text block, and elements whose content is never treated as text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_NON_CONTENT_TAGS = (
    "script|style|title|textarea|noscript|template|iframe|svg|select|button"
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Tags, and keywords in class, id or role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies foot footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar social
    sponsor sponsored subscribe widget""".split()
)
_LAYOUT_TAGS = frozenset(["div", "table", "tr", "td"])
_MAX_DEPTH = 200

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<unseen>{_NON_CONTENT_TAGS})(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=unseen)\s*>|\Z))
    |<(?P<ends>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """A block element, with the ``path`` of elements from the page root down to itself.

    ``role`` is a hash of that path and is stable across pages with the same layout. ``furniture``
    marks definite boilerplate, and ``suspect`` marks likely boilerplate based on tag or keywords.
    """

    __slots__ = (
        "parent",
        "tag",
        "role",
        "furniture",
        "suspect",
        "in_article",
        "siblings",
        "path",
    )

    def __init__(
        self,
        parent: "Element | None",
        tag: str,
        keywords: str = "",
        hidden: bool = False,
    ):
        self.parent = parent
        self.tag = tag
        self.siblings = None
        self.role = 0
        self.furniture = False
        self.suspect = False
        self.in_article = False
        self.path = (*parent.path, self) if parent else (self,)
        if parent is None:
            return
        if not keywords and tag in _LAYOUT_TAGS:
            # Layout elements with no class, id or role can only be distinguished by sibling order.
            parent.siblings = parent.siblings or Counter()
            parent.siblings[tag] += 1
            keywords = str(parent.siblings[tag])
        self.role = token(parent.role, f"<{tag} {keywords}")
        self.in_article = parent.in_article or tag in ("article", "main")
        is_site_header = tag == "header" and not self.in_article
        self.furniture = (
            parent.furniture or hidden or is_site_header or tag in _BOILERPLATE_TAGS
        )
        self.suspect = tag == "form" or not _BOILERPLATE_KEYWORDS.isdisjoint(
            keywords.split()
        )


class Block(NamedTuple):
    """The text between block tags, with the number of its characters that are inside links."""

    element: Element
    text: str
    linked: int


def token(path_hash: int, content: str) -> int:
    """Return a 63-bit hash of a tag or text, seeded with the hash of its path in the page."""
    return xxhash.xxh3_64_intdigest(content.encode("utf-8", "replace"), path_hash) >> 1


def parse_page(page: str) -> list[Element | Block]:
    """Return a page's elements and text blocks in document order, with HTML entities decoded."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > offset:
            parser.text(page[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(page[offset:])
    parser.end_block()
    return parser.items


class _PageParser:
    def __init__(self):
        self.items = []
        self._open = [Element(None, "page")]
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._skipped_tag, self._skipped_depth = None, 0

    def text(self, raw_text: str) -> None:
        if not self._skipped_depth:
            self._parts.append(html.unescape(raw_text))
            self._linked += len(raw_text) * self._in_link

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ("p",))
            while self._open[-1].tag in tags_to_close or len(self._open) > _MAX_DEPTH:
                self._open.pop()
            self._open.append(Element(self._open[-1], tag, *_names(attributes)))
            self.items.append(self._open[-1])
        elif tag in ("br", "hr"):
            self.end_block()
        elif self._skipped_depth:
            self._skipped_depth += tag == self._skipped_tag
        elif tag not in _VOID_TAGS and tag not in _PAGE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            keywords, hidden = _names(attributes)
            if hidden or (
                keywords and not _BOILERPLATE_KEYWORDS.isdisjoint(keywords.split())
            ):
                self._skipped_tag, self._skipped_depth = tag, 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag == tag:
                    del self._open[depth:]
                    break
            self._in_link &= tag in ("p", "h2", "h3", "h4")
        elif self._skipped_depth:
            self._skipped_depth -= tag == self._skipped_tag
        self._in_link &= tag != "a"

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.items.append(Block(self._open[-1], text, min(self._linked, len(text))))
        self._parts, self._linked, self._skipped_depth = [], 0, 0


def _names(attributes: str) -> tuple[str, bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    keywords, hidden = [], False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes) if attributes else ():
        name = name.lower()
        if name in ("class", "id", "role"):
            keywords += _NAME_WORD_PATTERN.findall(value)
        hidden |= name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        )
    return " ".join(keywords).lower(), hidden
