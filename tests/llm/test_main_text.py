"""Test main-text extraction on synthetic HTML pages."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.main_text import main_text, with_main_text
from tests.llm.corpus import extras_survive, with_clashing_columns

FIRST_PARAGRAPH = "The ferry left at dawn, crossed the bay, and reached the island before the market had opened its stalls."
SECOND_PARAGRAPH = "Its passengers, mostly farmers, carried baskets of plums, pears and walnuts up the steep road to town."
ASIDE = "Readers wrote in, at length, about this, that, and the other, with many, many commas, and no restraint at all."
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{number}">Section number {number}, with news</a>'
    for number in range(30)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article><footer>{ASIDE}</footer>",
    "named": f'<div id="topMenu">{ASIDE}</div><div class="post">{STORY}</div><div class="side_bar ad">{ASIDE}</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{STORY}</div><div>All rights kept</div>",
    "longer comments": f'<article>{STORY}<div id="comments">{f"<article><p>{ASIDE}</article>" * 9}</div></article>',
    "split by an advert": f'<div><div><p>{FIRST_PARAGRAPH}</div><div class="advert">{ASIDE}</div><div><p>{SECOND_PARAGRAPH}</div></div>',
    "sections": f"<article><section><div><p>{FIRST_PARAGRAPH}</div></section><section><div>{SECOND_PARAGRAPH}</div></section></article>",
    "wrapped parts": f"<div><div><div><p>{FIRST_PARAGRAPH}</div></div><div><div><p>{SECOND_PARAGRAPH}</div></div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
    "misleading wrapper": f'<form><div class="has-sidebar"><main>{STORY}</main><aside>{ASIDE}</aside></div></form>',
    "misnamed article": f'<div class="content with-sidebar">{STORY}</div><div class="sidebar-content">{ASIDE}</div>',
    "unnamed notice": f"<div><p>We use cookies, and you agree.</div><div>{STORY}</div>",
    "unnamed comments": f"<div>{STORY}</div><div>{'<div><b>Kim</b><p>A fine piece, and well told.</div>' * 5}</div>",
    "furniture inside": f"""<article><p>{FIRST_PARAGRAPH}<script>var end = "</p>";</script><style>p {{}}</style><ul>{LINKS}</ul>
        <form><p>{ASIDE}</p><input></form><div role="alert">{ASIDE}</div><p hidden>{ASIDE}<!-- <p>note</p> -->
        <p style="DISPLAY: none">{ASIDE}<p>{SECOND_PARAGRAPH}<span class="share">Share</span></article>""",
    "unclosed": f"<html><head><title>{ASIDE}</title><body><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i><a href='/cut",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_all_article_blocks_in_document_order():
    page = f"""<article><header><h1 id="related-work">Fish &amp; chips</h1></header>Loose <em>te</em>xt<p>Ok.</p>
        <ul><li>one<ul><li>inner</ul><li>two</ul><blockquote>a &lt;b&gt;\n\t &#233;&#x1F6B2;&nbsp;&amp;amp;</blockquote>
        <p><a href="/">All a link</a><pre>x\n  y</pre><table><tr><th>k<td>v</table>line<br>break<p>{FIRST_PARAGRAPH}</article>"""
    expected = [
        "Fish & chips",
        "Loose text",
        "Ok.",
        "one",
        "inner",
        "two",
        "a <b> é\U0001f6b2 &amp;",
        "All a link",
    ]
    assert main_text(page).split("\n") == [
        *expected,
        "x y",
        "k",
        "v",
        "line break",
        FIRST_PARAGRAPH,
    ]


def test_prefers_short_or_empty_article_over_long_advert():
    assert (
        main_text(f'<div class="ad">{ASIDE}</div><article><p>Yes.</article>') == "Yes."
    )
    assert (
        main_text(f"<div>{ASIDE}</div><article><h1>Title</h1><p>Yes.</article>")
        == "Title\nYes."
    )
    assert (
        main_text(
            f'<div class="ad">{ASIDE}</div><article></article><footer>{ASIDE}</footer>'
        )
        == ""
    )


@pytest.mark.parametrize(
    "around",
    [
        '<article class="post tag-social category-advertising">{}</article>',
        '<div class="entry tag-cookies comments-open">{}</div>',
        '<div class="layout-sidebar"><article>{}</article></div>',
        '<form id="page"><article>{}</article></form>',
    ],
)
def test_extracts_article_in_boilerplate_like_wrapper_despite_longer_comments(around):
    page = (
        around.format(f"<h1>Title</h1>{STORY}")
        + f'<div id="comments">{f"<p>{ASIDE}" * 9}</div>'
    )
    assert main_text(page) == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_treats_titled_sidebar_teaser_as_boilerplate():
    teaser = (
        f'<div class="sidebar"><article><h1>Elsewhere</h1><p>{ASIDE}</article></div>'
    )
    assert (
        main_text(f"{teaser}<article><h1>Title</h1>{STORY}</article>")
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert (
        main_text(f"{teaser}<div>{STORY}</div>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "heading",
    ["Comments", "12 comments", "Reader Comments (3)", "Leave a <b>reply</b>"],
)
def test_detects_comment_section_by_heading_alone(heading):
    comments = f"<section><h2>{heading}</h2>{f'<p>{ASIDE}' * 5}</section>"
    assert (
        main_text(f"<article>{STORY}{comments}</article>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert (
        main_text(f"<div>{STORY}</div>{comments}")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_preserves_article_headings_that_only_mention_comments():
    page = f"<article><h1>Comments</h1><p>{FIRST_PARAGRAPH}<section><h2>Comments on the plan</h2><p>{SECOND_PARAGRAPH}</section></article>"
    assert main_text(page).split("\n") == [
        "Comments",
        FIRST_PARAGRAPH,
        "Comments on the plan",
        SECOND_PARAGRAPH,
    ]
    assert (
        main_text(
            f"<nav>{LINKS}</nav><article><h2>Comment</h2><p>{FIRST_PARAGRAPH}</article>"
        )
        == f"Comment\n{FIRST_PARAGRAPH}"
    )


def test_selects_first_container_on_tie():
    assert (
        main_text(
            "<div><article><p>first</article></div><div><article><p>other</article></div>"
        )
        == "first"
    )


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert main_text("<div>" * 50_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert main_text("<ul><li>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert main_text(f"<article>{STORY * 20_000}</article>").count("\n") == 39_999


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> </div> <a> <![ <!-- <? <script> <br/> &# < > / x ' \0".split()
        )
    )
)
def test_handles_arbitrary_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip() and "\n\n" not in text


def test_out_of_range_character_reference_becomes_replacement_character():
    assert main_text(f"<p>a&#{'9' * 5000};b") == "a�b"


def test_with_main_text_populates_text_for_every_row(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, "bare text"),
        (3, "bare text"),
        (4, LAYOUTS["semantic"]),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(pages, "page_id bigint, html string"), "text"
    )
    rows = with_main_text(df).orderBy("page_id").collect()
    assert [row.text for row in rows] == [
        "",
        "",
        "bare text",
        "bare text",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ]
    assert all(map(extras_survive, rows))
    assert with_main_text(df.limit(0)).collect() == []
