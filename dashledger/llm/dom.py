"""Parse an HTML page into a tree of block-level elements, with text blocks in document order."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
TEXT_TAGS = frozenset(
    "h1 h2 h3 h4 h5 h6 p pre blockquote ul ol li dl dt dd figure figcaption caption hr".split()
)
_CONTAINER_TAGS = frozenset(
    "article main section div center details summary address table tr td th fieldset "
    "header footer nav menu aside dialog form".split()
)
_BOILERPLATE_TAGS = frozenset("header footer nav menu aside dialog form".split())
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video button select textarea label".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset("html head body thead tbody tfoot".split())

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead banner footer contentinfo "
    "sidebar aside complementary widget related recommended share sharing social "
    "cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login search "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "comment comments reply replies discussion".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_DEPTH = 100


@dataclass(eq=False)
class Element:
    """A block-level element. ``label`` holds its tag and its class tokens, falling back to its id tokens."""

    tag: str
    label: tuple[str, ...] = ()
    depth: int = 0
    is_furniture: bool = False
    children: list["Element"] = field(default_factory=list)
    blocks: list["Block"] = field(default_factory=list)


class Block(NamedTuple):
    """A run of text uninterrupted by block-level tags. ``place`` is its index in document order."""

    place: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_unread: bool


def parse_page(html: str) -> tuple[Element, str]:
    """Parse a page and return its root element and title. Accepts any string, including malformed HTML."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_block()
    return builder.root, builder.title


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root, self.title = Element(""), ""
        self._stack = [_OpenElement("", self.root, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._blocks = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS:
            return
        is_block = tag in TEXT_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self.end_block()
            while (
                innermost := self._stack[-1].element.tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(innermost)
        elif tag == "a":
            self.handle_endtag(tag)
        label_tokens, has_boilerplate_attr, is_hidden = (
            _parse_attributes(attrs) if attrs else ((), False, False)
        )
        _, element, skip_text = self._stack[-1]
        if is_block and element.depth < _MAX_DEPTH:
            is_article_header = (
                tag == "header"
                and self._open_tags["article"] + self._open_tags["main"] > 0
            )
            is_boilerplate = has_boilerplate_attr or (
                tag in _BOILERPLATE_TAGS and not is_article_header
            )
            element.children.append(
                Element(tag, (tag, *label_tokens), element.depth + 1, is_boilerplate)
            )
            element = element.children[-1]
        skip_text |= (
            is_hidden
            or tag in _NON_CONTENT_TAGS
            or (has_boilerplate_attr and not is_block and element.tag != "pre")
        )
        self._stack.append(_OpenElement(tag, element, skip_text))
        self._open_tags[tag] += 1
        if tag == "hr":
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in TEXT_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            if self._stack[-1].element is not self._stack[-2].element:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._stack[-1].tag == "title":
            self.title += data
        elif not self._stack[-1].is_unread:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...`` sections as browsers do; the standard library parser raises on most of them."""
        return self.parse_bogus_comment(start)

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and end the block on a second consecutive one."""
        if self._after_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = True

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._stack[-1].element.blocks.append(
                Block(self._blocks, text, min(self._link_chars, len(text)))
            )
            self._blocks += 1
        self._pieces, self._link_chars = [], 0


def _parse_attributes(
    attributes: list[tuple[str, str | None]],
) -> tuple[list[str], bool, bool]:
    """Return an element's label tokens, whether its attributes mark it as boilerplate, and whether it is hidden.

    Modifiers such as ``has-sidebar`` are ignored because they describe an element's contents or topic, not its role.
    """
    values = {name: value or "" for name, value in attributes}
    classes, ids, roles = (
        (
            [
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", values[name])
                )
            ]
            if name in values
            else []
        )
        for name in ("class", "id", "role")
    )
    is_hidden = "hidden" in values or (
        "style" in values and bool(_HIDDEN_STYLE_PATTERN.search(values["style"]))
    )
    return (
        classes or ids,
        not _BOILERPLATE_KEYWORDS.isdisjoint(classes + ids + roles),
        is_hidden,
    )
