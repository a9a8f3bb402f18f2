"""Segment an HTML page into blocks of visible text, each with its DOM path."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "li": {"li"},
    "tr": {"td", "th", "tr"},
}
# Generic containers, identified by sibling position when they have no class or id.
LAYOUT_TAGS = frozenset("div table td tr".split())

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr "
    "header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Ignore names that describe an element's context or topic ("has-sidebar") and auto-generated names ("x4ad9").
_IGNORED_NAME_PATTERN = re.compile(
    r"^(?:has|no|with|without|tag|category)[-_]|[0-9][A-Za-z]"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False)
class Element:
    """A block-level element. Elements with the same tags and attribute tokens from the root down share a `path`."""

    tag: str
    parent: "Element | None" = None
    path: int = 0
    announced: bool = False
    """Whether the tag, class, id or role marks this element as boilerplate."""
    in_article: bool = False
    """Whether this element is an <article> or <main>, or a descendant of one."""
    children: int = 0


class Block(NamedTuple):
    """A contiguous run of visible text. `link_chars` counts the characters inside links or inline boilerplate."""

    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    hidden: bool
    linked: bool


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into elements and text blocks, tolerating malformed HTML.

    Elements start with the body and list parents before children. Blocks are in document order.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements, self.blocks = [Element("body")], []
        self._stack = [_OpenElement("body", self.elements[0], False, False)]
        self._open = Counter()
        self._paths: dict[tuple, int] = {}
        self._parts: list[str] = []
        self._link_chars, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self._handle_break(tag)
            return
        while tag in BLOCK_TAGS and self._is_ended_by(tag):
            self._pop_through(self._stack[-1].element.tag)

        top, attributes = self._stack[-1], dict(attrs)
        attr_tokens = _attribute_tokens(attributes) if attrs else ()
        hidden = (
            top.hidden
            or tag in INVISIBLE_TAGS
            or bool(attrs)
            and _is_hidden(attributes)
        )
        if tag in BLOCK_TAGS:
            if not top.hidden:
                self.end_block()
            self._stack.append(
                _OpenElement(
                    tag,
                    self._new_element(tag, attr_tokens, top.element),
                    hidden,
                    top.linked,
                )
            )
        else:
            linked = (
                top.linked
                or "href" in attributes
                or not BOILERPLATE_KEYWORDS.isdisjoint(attr_tokens)
            )
            self._stack.append(_OpenElement(tag, top.element, hidden, linked))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        # A misnested inline end tag must not close blocks that were opened inside its element.
        current = self._stack[-1].element
        if (
            tag in BLOCK_TAGS
            or tag in INVISIBLE_TAGS
            or any(
                entry.tag == tag and entry.element is current
                for entry in self._stack[-32:]
            )
        ):
            self._pop_through(tag)

    def handle_data(self, data: str) -> None:
        top = self._stack[-1]
        if not top.hidden:
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if top.linked else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a block for the current element."""
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(self._stack[-1].element, text, self._link_chars))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _handle_break(self, tag: str) -> None:
        """Treat a single <br> as whitespace. End the block on an <hr> or two consecutive <br> tags."""
        if self._stack[-1].hidden:
            return
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def _is_ended_by(self, tag: str) -> bool:
        top = self._stack[-1]
        return top.tag not in INVISIBLE_TAGS and (
            top.element.tag == "p" or top.element.tag in IMPLIED_END_TAGS.get(tag, ())
        )

    def _new_element(
        self, tag: str, attr_tokens: tuple[str, ...], parent: Element
    ) -> Element:
        parent.children += 1
        path_key = (
            parent.path,
            tag,
            attr_tokens or tag in LAYOUT_TAGS and parent.children,
        )
        boilerplate_markers = BOILERPLATE_KEYWORDS.intersection(
            attr_tokens
        ) | BOILERPLATE_TAGS.intersection([tag])
        # Unlike the page header, an article's header contains the headline and is not boilerplate.
        is_boilerplate = bool(
            boilerplate_markers - {"header"}
            if parent.in_article
            else boilerplate_markers
        )
        in_article = parent.in_article or tag in ("article", "main")
        path_id = self._paths.setdefault(path_key, len(self._paths) + 1)
        self.elements.append(Element(tag, parent, path_id, is_boilerplate, in_article))
        return self.elements[-1]

    def _pop_through(self, tag: str) -> None:
        while True:
            if self._stack[-1].tag in BLOCK_TAGS and not self._stack[-1].hidden:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return


def _attribute_tokens(attributes: dict[str, str | None]) -> tuple[str, ...]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    return tuple(
        token.lower()
        for name in names
        if not _IGNORED_NAME_PATTERN.search(name)
        for token in _NAME_TOKEN_PATTERN.findall(name)
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_style_match)
    )
