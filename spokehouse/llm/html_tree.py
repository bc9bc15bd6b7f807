"""Parse HTML into an element tree and the paragraphs in its block elements, tolerating unclosed and stray tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that begin and end a paragraph.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Optional end tags: start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# Truncate long numeric references: eight digits already exceed Unicode, and ``int()`` rejects thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    # Elements are numbered in document order, so an element's subtree spans ``number`` through ``last``.
    number: int
    last: int = 0


@dataclass(slots=True)
class Paragraph:
    """Text between two block boundaries, stored as the enclosing block and ``(text, element, is_link)`` runs."""

    block: Element
    runs: list[tuple[str, Element, bool]]


def parse_page(html: str) -> tuple[list[Element], list[Paragraph]]:
    """Return the elements in document order (root first) and the paragraphs, with character references decoded."""
    parser = _TreeBuilder()
    # Like browsers, treat marked sections as comments and drop a tag or comment truncated by the end of the input.
    parser.feed(_OVERSIZED_CHAR_REF.sub(r"&#\1", html).replace("<![", "<! ["))
    if not re.match("<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    for element in reversed(parser.elements):
        element.last = max(element.last, element.number)
        if element.parent:
            element.parent.last = max(element.parent.last, element.last)
    return parser.elements, parser.paragraphs


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = (
        "script",
        "style",
        "textarea",
        "iframe",
        "noembed",
        "noframes",
    )

    def __init__(self) -> None:
        super().__init__()
        root = Element("", {}, None, 0)
        self.elements, self.paragraphs = [root], []
        self._open, self._open_blocks = [root], [root]
        self._open_tags: Counter[str] = Counter()
        self._runs: list | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Skip <head>: its end tag is optional, and its children's own tags already mark them as invisible.
        if tag == "head":
            return
        if tag == "br":
            # A single <br> counts as whitespace; two in a row end the paragraph.
            if self._after_break:
                self._runs = None
            self.handle_data(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._runs = None
            self._close("p")
        if tag in _IMPLIED_END_TAGS and any(
            map(self._open_tags.get, _IMPLIED_END_TAGS[tag][0])
        ):
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            nearest_tag = next(
                ancestor.tag
                for ancestor in reversed(self._open)
                if ancestor.tag in tags_to_close or ancestor.tag in scope_tags
            )
            if nearest_tag in tags_to_close:
                self._close(nearest_tag)
        if tag not in _VOID_TAGS:
            element = Element(tag, dict(attrs), self._open[-1], len(self.elements))
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._runs = None
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._after_break = False
            if self._runs is None:
                self._runs = []
                self.paragraphs.append(Paragraph(self._open_blocks[-1], self._runs))
        if self._runs is not None:
            self._runs.append((data, self._open[-1], self._open_tags["a"] > 0))

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._open_blocks.pop()
                self._runs = None
            if closed_tag == tag:
                return
