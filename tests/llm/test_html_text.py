"""Tests for main text extraction from synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegate.llm import queries
from pulsegate.llm.html_text import main_text, with_main_text
from tests.llm.made_up import make_documents, sorted_rows

FIRST_PARAGRAPH = "The ferry to the outer islands will sail twice a day from March, the harbour office said on Monday."
SECOND_PARAGRAPH = "Tickets stay at their present price, and bicycles still travel free of charge on all crossings."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Why?</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Ferry news\n\n{FIRST_PARAGRAPH}\n\nWhy?\n\n{SECOND_PARAGRAPH}"
LINKS = "<ul>" + '<li><a href="/x">A section of this site</a>' * 12 + "</ul>"
READER_COMMENTS = (
    "<p>A reader goes on about something else entirely, at far greater length than the writer did.</p>"
    * 5
)
HTML_FRAGMENTS = [
    *"<>/='\"& x",
    "<p>",
    "</p>",
    "<div",
    "</div>",
    "<a href",
    "</a>",
    "<nav>",
    "<!--",
    "<main>",
]

PAGES = {
    "semantic": f"""<header><h1>The Site</h1></header><nav>{LINKS}</nav><main>
        <article><header><h1>Ferry news</h1></header>
        {BODY}<footer>Filed under boats</footer><section id="comments"><article>{READER_COMMENTS}</article></section></article>
        </main><aside><article>{READER_COMMENTS}</article></aside><footer>{READER_COMMENTS}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="header"><h1>The Site</h1></div>
        <div class="cookieNotice">{READER_COMMENTS}</div>
        <div class="page with-sidebar"><div class="post"><h1>Ferry news</h1><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Buy now</div>
        <p>Why?</p><form><p>Your address <input name=a></p></form><p>{SECOND_PARAGRAPH}</p></div>
        <div class="comment-list">{READER_COMMENTS}</div><div class=sidebar>{READER_COMMENTS}</div></div>""",
    "unnamed": f"""<div class=a>{LINKS}</div><div class=b>We use small files.</div>
        <div class=t><h1>Ferry news</h1></div>
        <div class=c>{BODY}</div><div class=d><p>Nice one!</p></div><div class=e>{LINKS}</div>
        <div class=f>(c) The Site</div>""",
    "bare": f"""<div>{LINKS}</div><div>We use small files.</div><div><h1>Ferry news</h1>{BODY}</div>
        <div><p>Nice one!</p></div><div>(c) The Site</div>""",
    "unnamed comments": f"<div class=n>{READER_COMMENTS}</div><div class=c><h1>Ferry news</h1>{BODY}</div><div class=r>"
    + READER_COMMENTS.replace("<p>", "<div class=u><b>Kim</b><p>")
    .replace("</p>", "</p></div>")
    .replace(" entirely", ""),
    "menu inside": f"<article><h1>Ferry news</h1><p>{FIRST_PARAGRAPH}</p>{LINKS}<p><a href=x>Why?</a></p><p>{SECOND_PARAGRAPH}</article>",
    "wrapped blocks": "<div class=top>Welcome</div><div class=story><h1>Ferry news</h1>"
    + BODY.replace("<p>", "<div class=row><div class=cell>").replace(
        "</p>", "</div></div>"
    )
    + "</div><div class=end>Bye</div>",
    "table": f"""<table><tr><td>{LINKS}
        <td><H1>Ferry news</H1>{FIRST_PARAGRAPH}<br> <br>Why?<BR><br/>{SECOND_PARAGRAPH}<td>Weather: dry</table>""",
    "inside a form": f"<form><div>Hello</div><article><h1>Ferry news</h1>{BODY}</article></form><div>Small print</div>",
    "teasers": f"""<article><h2><a href="/1">Other news</a></h2><p>In brief.</p></article>
        <article><h1>Ferry news</h1>{BODY}</article><article><p>More in brief.</p></article>""",
    "unclosed": f"""<title>x</title><script>if (a<b) write("</p><p>no")</script><!-- <p>no --><style>p{{}}</style>
        <div hidden>{READER_COMMENTS}</div><article data-x="a>b"><h1>Ferry news</h1>
        <p><b>{FIRST_PARAGRAPH}<br><p>W<i>hy</i>?<p>{SECOND_PARAGRAPH}""",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert main_text(PAGES[layout]) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;lt;\n\t&#233;&nbsp;&#x1F600; 1 < 2<br>b </p>",
            "a &lt; é 😀 1 < 2 b",
        ),
        (
            f'<div class="ad">{FIRST_PARAGRAPH}</div><article><p>Hi.</p></article><footer>{SECOND_PARAGRAPH}</footer>',
            "Hi.",
        ),
        (f"<nav>Home</nav>{LINKS}<footer>{FIRST_PARAGRAPH}</footer>", ""),
        (
            f"<article><p>{FIRST_PARAGRAPH}</p>{LINKS}<p>End.</p></article>",
            f"{FIRST_PARAGRAPH}\n\nEnd.",
        ),
        ("plain words", "plain words"),
        ("<p>cut<script>var a = '<p>", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(7),
)
def test_extracts_text_from_html_snippets(page, text):
    assert main_text(page) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_edge_case_rows_and_very_long_pages(spark):
    deeply_nested_html = "<div>" * 30_000 + "<p>Line.</p>" * 30_000 + "<a x='" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (3, "﻿<p>y"),
        (3, "﻿<p>y"),
        (4, deeply_nested_html),
    ]
    pages_df = make_documents(spark, rows, "page_id BIGINT, html STRING").selectExpr(
        "*", "7 AS text"
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (3, "y"),
        (3, "y"),
        (4, "\n\n".join(["Line."] * 30_000)),
    ]
    assert sorted_rows(
        with_main_text(pages_df).select("page_id", "text")
    ) == sorted_rows(expected)
    assert with_main_text(pages_df.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_tables):
    expected = []
    for page in queries.read_corpus_table(spark, sample_tables, "pages").collect():
        html_blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in html_blocks
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.extract_main_text(spark, sample_tables).collect()) == sorted(
        expected
    )
