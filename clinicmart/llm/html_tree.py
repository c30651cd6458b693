"""Parse an HTML page into a tree of block elements and their text blocks. Tolerates any malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that do not interrupt a run of text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "script small span strike strong style sub sup time tt u var wbr".split()
)
# Elements whose start tag closes an open paragraph.
_PARAGRAPH_CLOSING_TAGS = HEADINGS | frozenset(
    "address article aside blockquote dd details dialog div dl dt fieldset figure footer form header hr li main menu "
    "nav ol p pre section table td th tr ul".split()
)
# For elements whose end tag is optional: the open elements that their start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements and ARIA roles that contain no article text.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Words in a class or id that suggest boilerplate, and words that suggest article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond responses share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as "has-sidebar" or "tag-social" describe the page and not the element.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|without|no|tag|category)[-_]\S+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block element.

    ``furniture`` marks definite boilerplate (by tag, role or style); ``suspect`` marks likely boilerplate (by name).
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    furniture: bool = False
    suspect: bool = False
    promising: bool = False


@dataclass(slots=True)
class Block:
    """A run of whitespace-normalized text and the number of its characters that are inside links."""

    element: Element
    text: str
    link_chars: int


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into block elements (root first, parents before children) and text blocks in document order."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


def _build_element(
    tag: str, parent: Element, attributes: list[tuple[str, str | None]]
) -> Element:
    element = Element(
        tag,
        parent,
        "",
        tag in _BOILERPLATE_TAGS,
        tag == "form",
        tag in ("article", "main"),
    )
    if attributes and tag not in ("html", "body"):
        attr_map = {name: value or "" for name, value in attributes}
        element.classes = attr_map.get("class", "")
        names = _STATE_CLASS_PATTERN.sub(
            "", f"{element.classes} {'' if tag in HEADINGS else attr_map.get('id', '')}"
        )
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
        role = attr_map.get("role", "").lower()
        hidden = (
            "hidden" in attr_map
            or attr_map.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        element.furniture |= bool(hidden) or role in _BOILERPLATE_ROLES
        element.suspect |= not words.isdisjoint(_BOILERPLATE_WORDS)
        element.promising |= role in ("article", "main") or not words.isdisjoint(
            _ARTICLE_WORDS
        )
        if role in ("article", "main"):
            element.tag = role
        elif tag == "div" and "header" in words:
            element.tag = "header"
    return element


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("root")]
        self.blocks: list[Block] = []
        # Stack of open tags as (tag, enclosing block element, is inside a link, is hidden).
        self._open: list[tuple[str, Element, bool, bool]] = [
            ("", self.elements[0], False, False)
        ]
        self._open_count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _PARAGRAPH_CLOSING_TAGS and self._open[-1][1].tag == "p":
            self.handle_endtag("p")
        while self._open[-1][1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1][1].tag)
        if tag in _VOID_TAGS:
            if tag not in _INLINE_TAGS:
                self.end_block()
            return
        _, parent, in_link, hidden = self._open[-1]
        element = _build_element(tag, parent, attrs)
        if tag in _INLINE_TAGS:
            in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
            self._open.append(
                (tag, parent, in_link, hidden or element.furniture or element.suspect)
            )
        else:
            self.end_block()
            self.elements.append(element)
            self._open.append((tag, element, in_link, hidden))
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        if not self._open_count[tag]:
            return
        while True:
            if self._open[-1][0] not in _INLINE_TAGS:
                if tag in _INLINE_TAGS:
                    # As in browsers, an inline end tag does not close the block elements opened inside it.
                    return
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_count[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        _, _, in_link, hidden = self._open[-1]
        if not hidden:
            self._pieces.append(data)
            if in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, because the standard parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0
