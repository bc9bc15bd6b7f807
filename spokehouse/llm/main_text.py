"""Extract the main text of web pages by scoring the DOM tree.

Boilerplate is removed first. Each remaining paragraph is scored by length and comma count, and the score is propagated
to its ancestors, whose totals are discounted by link density. The highest-scoring container is kept, along with any
siblings that belong to the same article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.llm.batches import apply_in_slices
from spokehouse.llm.columns import sanitise_text
from spokehouse.llm.html_tree import HEADINGS, Element, Paragraph, parse_page

# Tags and ARIA roles that are never part of an article.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe menu nav noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
# Class and id keywords that indicate reader comments, other boilerplate, and article content.
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie
    cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Paragraph-level tags, and tags that only group paragraphs. Score propagation skips both.
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_STRUCTURAL_TAGS = frozenset(
    "blockquote dl figure header hgroup ol tbody tfoot thead tr ul".split()
)

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes that describe an element's topics or features rather than its purpose.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)-\S+|comments-(?:closed|open)\b)"
)
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:reader |user )?comments?(?: ?\(\d+\))?:?|leave a (?:comment|reply)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Fraction of a paragraph's score added to each enclosing container, innermost first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_ARTICLE_FACTOR = 2
# A sibling must reach this fraction of the top score, and score higher than a one-sentence notice.
_SIBLING_SHARE, _LEAST_SIBLING_SCORE = 0.2, 4
_LINK_LIST_DENSITY = 0.5


def with_main_text(
    pages_df: DataFrame, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add or replace the ``text`` column by applying :func:`main_text` to each full page, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. All rows are kept, including duplicates.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, batch.to_pylist()), pa.string())

    return pages_df.withColumn(
        text, apply_in_slices(extract, sanitise_text(html), "string")
    )


def main_text(html: str) -> str:
    """Return the article's paragraphs in document order, one per line. Score ties go to the first container."""
    elements, paragraphs = parse_page(html)
    is_boilerplate = _flag_boilerplate(elements, paragraphs)
    blocks = [
        block
        for paragraph in paragraphs
        if (block := _extract_visible_block(paragraph, is_boilerplate)).text
    ]
    if not blocks:
        return ""
    tree = _ScoredTree.of(elements, blocks)
    is_content = tree.article()
    return "\n".join(block.text for block in blocks if is_content[block.element.number])


class _Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


def _extract_visible_block(paragraph: Paragraph, is_boilerplate: list[bool]) -> _Block:
    runs = [
        (text, is_link)
        for text, element, is_link in paragraph.runs
        if not is_boilerplate[element.number]
    ]
    link_chars = sum(len(" ".join(text.split())) for text, is_link in runs if is_link)
    return _Block(
        paragraph.block, " ".join("".join(text for text, _ in runs).split()), link_chars
    )


def _name_words(element: Element) -> set[str]:
    if not element.attributes or element.tag in ("html", "body"):
        return set()
    # Ignore heading ids: they repeat the heading text and do not indicate its purpose.
    names = (
        element.attributes.get(attr) or ""
        for attr in (["class"] if element.tag in HEADINGS else ["class", "id"])
    )
    return {
        word.lower()
        for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", " ".join(names)))
    }


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    )


def _subtree_totals(
    elements: list[Element], counts: list[tuple[Element, int]]
) -> list[int]:
    totals = [0] * len(elements)
    for element, count in counts:
        totals[element.number] += count
    for element in elements[:0:-1]:
        totals[element.parent.number] += totals[element.number]
    return totals


def _flag_boilerplate(
    elements: list[Element], paragraphs: list[Paragraph]
) -> list[bool]:
    """Return a mask of boilerplate elements and their descendants.

    A form, a header or an element with a name like ``layout-sidebar`` may actually wrap the whole page. It is treated
    as a wrapper if it contains the ``main`` element, or most of the prose plus either the title or the only article
    marker. Reader comments are excluded from the prose count because they are often longer than the article.
    """
    is_boilerplate = [False] * len(elements)
    in_article = [False] * len(elements)
    candidates = []
    comment_sections = set(_find_comment_sections(paragraphs))
    for element in elements[1:]:
        in_article[element.number] = in_article[element.parent.number] or _is_article(
            element
        )
        is_boilerplate[element.number] = is_boilerplate[
            element.parent.number
        ] or _is_always_boilerplate(element)
        if element in comment_sections or _is_likely_boilerplate(
            element, in_article[element.number]
        ):
            candidates.append(element)
    comment_sections.update(
        element for element in candidates if _name_words(element) & _COMMENT_WORDS
    )

    def flag_subtree(element: Element) -> None:
        is_boilerplate[element.number : element.last + 1] = [True] * (
            element.last + 1 - element.number
        )

    def count_per_subtree(tag: str) -> list[int]:
        matches = (
            element
            for element in elements
            if element.tag == tag and not is_boilerplate[element.number]
        )
        return _subtree_totals(elements, [(element, 1) for element in matches])

    main_counts = count_per_subtree("main")
    title_counts = count_per_subtree("h1")
    for element in candidates:
        if element in comment_sections and not (
            is_boilerplate[i := element.number] or main_counts[i] or title_counts[i]
        ):
            flag_subtree(element)

    runs = (run for paragraph in paragraphs for run in paragraph.runs)
    prose = [
        (element, len(text))
        for text, element, is_link in runs
        if not (is_link or is_boilerplate[element.number])
    ]
    char_counts = _subtree_totals(elements, prose)
    articles = count_per_subtree("article")
    for element in candidates:
        i, words = element.number, _name_words(element)
        has_article = articles[i] == articles[0] and (
            articles[i] or words & _ARTICLE_WORDS and not title_counts[0]
        )
        has_most_prose = 2 * char_counts[i] > char_counts[0] and element.tag != "header"
        is_wrapper = (
            main_counts[i] or has_most_prose and (title_counts[i] or has_article)
        )
        if not (is_boilerplate[i] or is_wrapper):
            flag_subtree(element)
    return is_boilerplate


def _find_comment_sections(paragraphs: list[Paragraph]) -> Iterator[Element]:
    """Yield non-article elements that follow other text and start with a subheading such as "12 comments"."""
    for previous, paragraph in pairwise(paragraphs):
        heading = paragraph.block
        is_leading_heading = (
            heading.tag in HEADINGS and heading.parent.number > previous.block.number
        )
        if (
            is_leading_heading
            and heading.tag != "h1"
            and not _is_article(heading.parent)
        ):
            if _COMMENTS_HEADING.fullmatch(
                " ".join("".join(run[0] for run in paragraph.runs).lower().split())
            ):
                yield heading.parent


def _is_always_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _is_likely_boilerplate(element: Element, in_article: bool) -> bool:
    """Return whether the element is a form, has a boilerplate class or id, or is a page (not article) header."""
    words = _name_words(element)
    is_header = element.tag == "header" or "header" in words
    is_page_header = (
        is_header and not in_article and not words & _ARTICLE_WORDS - {"main"}
    )
    return is_page_header or element.tag == "form" or bool(words & _BOILERPLATE_WORDS)


@dataclass(frozen=True)
class _ScoredTree:
    elements: list[Element]
    chars: list[int]
    link_chars: list[int]
    points: dict[Element, float]
    # Total score of each container's own paragraphs, excluding nested containers.
    own_points: list[float]

    @classmethod
    def of(cls, elements: list[Element], blocks: list[_Block]) -> _ScoredTree:
        containers = elements[:1]
        for element in elements[1:]:
            is_passthrough = (
                element.tag in _PARAGRAPH_TAGS or element.tag in _STRUCTURAL_TAGS
            )
            containers.append(
                containers[element.parent.number] if is_passthrough else element
            )
        points: dict[Element, float] = defaultdict(float)
        own_points = [0.0] * len(elements)
        for element, text, _ in blocks:
            score = (
                min(len(text) / 25, 1)
                + min(len(text) / 100, 3)
                + sum(map(text.count, ",、，"))
            )
            own_points[containers[element.number].number] += score
            for weight in _ANCESTOR_WEIGHTS:
                container = containers[element.number]
                points[container] += score * weight
                if (element := container.parent) is None:
                    break
        chars = _subtree_totals(
            elements, [(block.element, len(block.text)) for block in blocks]
        )
        link_chars = _subtree_totals(
            elements, [(block.element, block.link_chars) for block in blocks]
        )
        return cls(elements, chars, link_chars, dict(points), own_points)

    def link_density(self, element: Element) -> float:
        return self.link_chars[element.number] / max(self.chars[element.number], 1)

    def score(self, element: Element) -> float:
        factor = (
            _ARTICLE_FACTOR
            if _is_article(element) or _name_words(element) & _ARTICLE_WORDS
            else 1
        )
        return self.points.get(element, 0) * factor * (1 - self.link_density(element))

    def article(self) -> list[bool]:
        """Return a mask of the elements in the best container or a qualifying sibling, excluding link lists."""
        top = max(
            self._contenders(),
            key=lambda element: (self.score(element), -element.number),
        )
        best = self._widened(top)
        min_score = max(_SIBLING_SHARE * self.score(top), _LEAST_SIBLING_SCORE)
        is_content = []
        for element in self.elements:
            if element is best or element.parent is None:
                is_content.append(element is best)
            elif element.parent is best.parent:
                is_content.append(self._belongs_with(best, element, min_score))
            else:
                is_content.append(
                    is_content[element.parent.number]
                    and not self._is_link_list(element)
                )
        return is_content

    def _contenders(self) -> list[Element]:
        """Return scored containers, restricted to the article or ``main`` element containing the title, if any."""
        ancestor = next(
            (
                title
                for title in self.elements
                if title.tag == "h1" and self.chars[title.number]
            ),
            None,
        )
        while ancestor and not _is_article(ancestor):
            ancestor = ancestor.parent
        scope = ancestor or self.elements[0]
        return [
            element
            for element in self.points
            if scope.number <= element.number <= scope.last
        ] or [scope]

    def _widened(self, best: Element) -> Element:
        """Return the ``article`` element enclosing ``best``, or else its outermost wrapper that adds no text."""
        ancestor = best
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor:
            return ancestor
        while (
            best.parent
            and not _is_article(best)
            and self.chars[best.parent.number] == self.chars[best.number]
        ):
            best = best.parent
        return best

    def _belongs_with(self, best: Element, sibling: Element, min_score: float) -> bool:
        if (density := self.link_density(sibling)) > _LINK_LIST_DENSITY:
            return False
        # Use the subtree's highest container score, not the sum, so many short posts cannot qualify as article content.
        meets_threshold = (
            max(self.own_points[sibling.number : sibling.last + 1]) * (1 - density)
            >= min_score
        )
        if _is_article(best):
            return (
                meets_threshold
                and sibling.tag == best.tag
                or sibling.tag == "h1"
                and _is_article(best.parent)
            )
        same_markup = sibling.tag == best.tag and sibling.attributes.get(
            "class", 0
        ) == best.attributes.get("class", 1)
        return (
            meets_threshold
            or same_markup
            or sibling.tag in _PARAGRAPH_TAGS | _STRUCTURAL_TAGS | {"section"}
        )

    def _is_link_list(self, element: Element) -> bool:
        is_group = element.tag in ("div", "dl", "ol", "section", "table", "ul")
        return is_group and self.link_density(element) > _LINK_LIST_DENSITY
