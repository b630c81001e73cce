"""Tests for main text extraction. All pages and their reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cursus.llm.frames import read_table
from cursus.llm.main_text import extract, extract_main_text, page_texts
from cursus.sources.tables import create_literal_table
from tests.llm.corpus import get_executed_plan, make_prose

FIRST, SECOND, THIRD = (
    f"{make_prose(25, n)}, {make_prose(20, -n)}, {make_prose(9, n + 9)}."
    for n in (1, 2, 3)
)
FILLER_TEXT = ", ".join(make_prose(12, n) for n in range(10, 60))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title {FIRST} Yes. {SECOND}"
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{make_prose(6, n)}, more</a>" for n in range(30))
    + "</ul>"
)
BOILERPLATE_HTML = (
    f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><aside><p>{FILLER_TEXT}</p></aside>"
    f"<div class='cookie-notice'><p>{THIRD}</p></div><form><label>Find</label><input></form>"
    f"<div id='comments'><article><p>{FILLER_TEXT}</p></article></div><footer>{THIRD}</footer>"
)

LAYOUTS = {
    "article": f"{BOILERPLATE_HTML}<article>{ARTICLE_HTML}</article>",
    "named container": f"<div class='postBody'>{ARTICLE_HTML}</div>{BOILERPLATE_HTML}",
    "no names": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All rights kept.</div>",
    "bare body": f"<head><title>T</title><body><div>{LINKS_HTML}</div>{ARTICLE_HTML}",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Small print</table>",
    "page-wide form": f"<form><nav>{LINKS_HTML}</nav><div id='content'>{ARTICLE_HTML}</div></form>",
    "misleading wrapper": f"<div class='sidebar-layout'><main>{ARTICLE_HTML}</main><aside>x</aside></div>",
    "described wrapper": f"<div class='has-sidebar'>{ARTICLE_HTML}</div>",
    "parts around an advert": (
        f"<div><div class='part'><h1>Title</h1><p>{FIRST}</p></div><div class='ad'>{THIRD}</div>"
        f"<div class='part'><p>Yes.</p></div><p>{SECOND}</p></div><div>Tiny promise</div>"
    ),
    "sibling parts": (
        f"<h1>Title</h1><div class='text'><p>{FIRST}</p><p>Yes.</p></div>"
        f"<div class='text'><p>{SECOND}</p></div><div>Tiny promise</div>"
    ),
    "sections": (
        f"<article><header><h1>Title</h1></header><section><div><p>{FIRST}</div></section>"
        f"<section>Yes.</section><div class='share'>Share</div><section><p>{SECOND}</section>"
        f"<section class='comments'><p>{FILLER_TEXT}</p></section><footer>Tags</footer></article>"
    ),
    "line breaks": f"<div>{LINKS_HTML}</div><div>Title<br>{FIRST}<br><br>Yes.<hr>{SECOND}</div>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><article><a href=/>{THIRD}</a></article></main>",
    "cut off": f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}<p class='la",
    "very deep": "<div>" * 20_000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a&amp;b &eacute;&#233;&#x1F600; &lt;p&gt; &amp;lt;",
            "a&b éé\U0001f600 <p> &lt;",
        ),
        (
            "<p> in<b>line</b>\n\t and <a href=x>linked</a> </p><p>next",
            "inline and linked next",
        ),
        ("<p>a<script>var t='</p>x';</script><style>p{}</style><!-- b -->c", "ac"),
        (
            "<p>a<span hidden>b</span><i style='display: none'>c</i><button>d</button>",
            "a",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>3<td>4</table><pre>5\n 6</pre>",
            "one two 3 4 5 6",
        ),
        (
            "<p><b>open<br><p>more</i></div><h2 id='related-work'>Work</h2>",
            "open more Work",
        ),
    ],
)
def test_converts_article_markup_to_plain_text(markup, text):
    assert extract(f"<article>{markup}</article><footer>no</footer>") == text


@pytest.mark.parametrize(
    "page", ["", " ", "<html></html>", BOILERPLATE_HTML, LINKS_HTML]
)
def test_returns_empty_text_for_pages_without_an_article(page):
    assert extract(page) == ""


HTML_FRAGMENTS = "<p> </p> <a> <li> <td> <article> <form> <nav> </div> <div <![ <!-- <? &# & > x , <script>"


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(), " ", "\x00", "9" * 5000, ";"]),
        max_size=25,
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_oversized_numeric_character_references():
    assert extract(f"<p>a&#{'9' * 5000};b &#{'0' * 5000}65;") == "a�b A"


def test_handles_null_duplicate_and_very_long_pages(spark):
    paragraphs = [make_prose(30, n) for n in range(15_000)]
    pages = [
        None,
        "plain text",
        "plain text",
        "<div>" + "".join(f"<p>{text}" for text in paragraphs),
    ]
    df = create_literal_table(
        spark, ((page, "mine") for page in pages), "html string, text string"
    )
    actual = df.select(extract_main_text("html"))
    assert "Exchange" not in get_executed_plan(actual)
    assert [row[0] for row in actual.collect()] == [
        "",
        "plain text",
        "plain text",
        " ".join(paragraphs),
    ]
    assert df.limit(0).select(extract_main_text("html")).collect() == []


def test_page_texts_match_article_element_text(spark, medium_tables):
    pages = dict(
        read_table(spark, medium_tables, "pages").select("page_id", "html").collect()
    )
    actual = page_texts(spark, medium_tables).collect()
    assert len(actual) == len(pages)
    for row in actual:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]+>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
