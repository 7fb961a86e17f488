"""Convert HTML parser events into lines of text, each with its tag count and link character count."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories from the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "head": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "a": {"a"},
}

# Tags, ARIA roles and class/id keywords that mark the boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo promoted recommended related "
    "replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe teaser teasers "
    "toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Keywords indicating that a class describes a layout or topic, as in "has-sidebar" or "tag-social".
MODIFIER_WORDS = frozenset("category has no tag with without".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    parent: int | None
    first: int
    end: int = 0
    is_furniture: bool = False
    is_content: bool = False
    in_content: bool = False
    unseen: bool = False


@dataclass
class Line:
    text: str
    link_characters: int
    tags: int
    element: int


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into text lines and elements. Elements are in document order, after a synthetic root."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", "", None, 0)]
        self._open = [0]
        self._blocks = [0]
        self._open_tags = Counter()
        self._parts = []
        self._link_characters = 0
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag in IMPLICITLY_CLOSED_BY.get(
                self.elements[self._blocks[-1]].tag, ()
            ):
                self._close(self.elements[self._blocks[-1]].tag)
        elif tag in IMPLICITLY_CLOSED_BY.get(self.elements[self._open[-1]].tag, ()):
            self._close(tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._open.append(len(self.elements))
            self._blocks.append(
                len(self.elements) if tag in BLOCK_TAGS else self._blocks[-1]
            )
            self._open_tags[tag] += 1
            self.elements.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.elements[self._open[-1]].unseen:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_characters += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat "<![" as the start of a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = (
                ""  # Discard a truncated tag or comment so it is not emitted as text.
            )
        super().close()
        self._end_line()
        for index in self._open:
            self.elements[index].end = len(self.lines)

    def _element(self, tag: str, attrs: dict[str, str]) -> Element:
        parent = self.elements[self._open[-2]]
        element = Element(tag, attrs.get("class", ""), self._open[-2], len(self.lines))
        element.is_content = tag in ("article", "main") or attrs.get("role") in (
            "article",
            "main",
        )
        element.is_furniture = (
            tag in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES
        )
        is_header = tag == "header"
        for (
            name
        ) in f"{element.classes} {attrs.get('id', '') if tag not in HEADING_TAGS else ''}".split():
            words = {word.lower() for word in _WORD.findall(name)}
            if not words & MODIFIER_WORDS:
                element.is_furniture |= bool(words & BOILERPLATE_WORDS)
                element.is_content |= bool(words & CONTENT_WORDS)
                is_header |= "header" in words and not words & (
                    CONTENT_WORDS - {"main"}
                )
        element.is_furniture |= is_header and not parent.in_content
        element.is_content &= not element.is_furniture
        element.in_content = parent.in_content or element.is_content
        is_hidden = (
            "hidden" in attrs
            or "style" in attrs
            and bool(_HIDDEN_STYLE.search(attrs["style"]))
        )
        is_inline_boilerplate = (
            element.is_furniture
            and tag in ("span", "ins", "a")
            and not self._open_tags["pre"]
        )
        element.unseen = (
            parent.unseen or tag in NON_TEXT_TAGS or is_hidden or is_inline_boilerplate
        )
        return element

    def _close(self, tag: str) -> None:
        while True:
            element = self.elements[self._open[-1]]
            if element.tag in BLOCK_TAGS:
                self._end_line()
            element.end = len(self.lines)
            self._open.pop()
            self._blocks.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                Line(text, self._link_characters, self._tags, self._blocks[-1])
            )
            self._tags = 0
        self._parts, self._link_characters = [], 0
