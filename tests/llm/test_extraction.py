"""Tests for main text extraction from HTML. All pages in this module are synthetic."""

import html
import re
import time

import pytest

from nextpick.llm import queries
from nextpick.llm.extraction import extract_main_text, extract_page_text
from tests.llm.corpus import create_corpus_df, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows

FIRST_PARAGRAPH = (
    "The river rose in the night, and by morning it had reached the steps of the mill. "
    * 3
).strip()
SECOND_PARAGRAPH = (
    "Nobody in the village was hurt, but the bridge will be closed for the rest of the year. "
    * 3
).strip()
NAV_LINKS_HTML = '<div><a href="/">Home</a> | <a href="/news">News</a> | <a href="/about">About us</a></div>'


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{SECOND_PARAGRAPH}</nav>",
        f"<header><p>{SECOND_PARAGRAPH}</p></header>",
        f"<footer>{SECOND_PARAGRAPH}</footer>",
        f"<aside><article><p>{SECOND_PARAGRAPH}</p></article></aside>",
        f'<div class="cookie-notice">{SECOND_PARAGRAPH}</div>',
        f"<div id=mainSidebar><div class=content>{SECOND_PARAGRAPH}</div></div>",
        f'<section id="comments"><article><p>{SECOND_PARAGRAPH}</p></article></section>',
        f'<p class="ad">{SECOND_PARAGRAPH}',
        f"<form><label>{SECOND_PARAGRAPH}</label><select><option>a</select><textarea></form></textarea></form>",
        f'<div style="display: none">{SECOND_PARAGRAPH}</div><div hidden>{SECOND_PARAGRAPH}</div>',
        '<script>if (a<b) write("</p><p>x")</script><style>p {}</style><!-- <p>x</p> --><svg><text>x</text></svg>',
        NAV_LINKS_HTML,
    ],
)
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_removes_boilerplate_around_and_within_main_text(furniture, tag):
    page = f"<body>{furniture}<{tag}><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{furniture}<p>The end.</p></{tag}>{furniture}"
    assert extract_page_text(page) == f"Flood\n{FIRST_PARAGRAPH}\nThe end."


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    blocks = [
        NAV_LINKS_HTML,
        "Sign in",
        NAV_LINKS_HTML,
        FIRST_PARAGRAPH,
        "Why?",
        "Nobody knows.",
        SECOND_PARAGRAPH,
        "Print",
        NAV_LINKS_HTML,
        "Top",
    ]
    page = "".join(f"<div><p>{block}</p></div>" for block in blocks)
    assert (
        extract_page_text(page)
        == f"{FIRST_PARAGRAPH}\nWhy?\nNobody knows.\n{SECOND_PARAGRAPH}"
    )


def test_drops_long_blocks_without_stop_words():
    keywords = "cheap flights hotels cars deals " * 10
    assert (
        extract_page_text(
            f"<div><p>{FIRST_PARAGRAPH}</p></div>{NAV_LINKS_HTML}<div><p>{keywords}</p></div>"
        )
        == FIRST_PARAGRAPH
    )


def test_teaser_is_not_selected_as_main_text():
    page = f"<div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>{NAV_LINKS_HTML}<article><p>More on floods</p></article>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_main_text_with_layout_classes_and_article_header():
    header = "<header><h1>Flood</h1><p>By the desk</p></header>"
    page = f'<body class="sidebar"><div class="has-sidebar"><article>{header}<p>Short.</p></article></div>'
    assert extract_page_text(page) == "Flood\nShort."


@pytest.mark.parametrize(
    "wrapper",
    [
        '<form id="page">{}</form>',
        '<div class="content-sidebar-wrap">{}</div>',
        '<article class="post tag-social comments-open">{}</article>',
        '<form><div class="container sidebar-left">{}',
    ],
)
def test_keeps_main_text_inside_boilerplate_like_wrapper(wrapper):
    inner_html = f'{NAV_LINKS_HTML}<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></div><div class="sidebar-content"><p>{SECOND_PARAGRAPH}</p></div>'
    assert (
        extract_page_text(
            f"<header><h1>The Daily</h1></header>{wrapper.format(inner_html)}"
        )
        == f"Flood\n{FIRST_PARAGRAPH}"
    )


def test_long_titled_boilerplate_next_to_article_is_not_treated_as_wrapper():
    comments = f'<div class="comments-container"><h1>Your say</h1>{f"<p>{SECOND_PARAGRAPH}</p>" * 9}</div>'
    header = (
        f'<div class="header-wrap"><h1>The Daily</h1><p>{SECOND_PARAGRAPH}</p></div>'
    )
    assert (
        extract_page_text(
            f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></article>{comments}"
        )
        == f"Flood\n{FIRST_PARAGRAPH}"
    )
    assert extract_page_text(f"{header}<article><p>Short.</p></article>") == "Short."


@pytest.mark.parametrize(
    "heading", ["Comments", "12 comments", "Kommentare (3)", "<b>Leave a reply</b>"]
)
@pytest.mark.parametrize("section", ["<div>{}</div>", "{}"])
def test_detects_comment_section_by_heading_alone(heading, section):
    comments = section.format(
        f"<h3>{heading}</h3><div><h4>Jo</h4><p>{SECOND_PARAGRAPH}</p></div><p>{SECOND_PARAGRAPH}</p>"
    )
    assert (
        extract_page_text(
            f"<main><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{comments}</main>"
        )
        == f"Flood\n{FIRST_PARAGRAPH}"
    )


def test_comment_count_above_main_text_does_not_truncate_it():
    page = f"<article><h1>Flood</h1><p>By the desk</p><h4>12 comments</h4><p>{FIRST_PARAGRAPH}</p></article>"
    assert extract_page_text(page) == f"Flood\nBy the desk\n{FIRST_PARAGRAPH}"


def test_article_sections_and_code_are_not_treated_as_boilerplate():
    page = (
        '<article><h1>3 replies</h1><h2 id="comments"><a class="header" href="#comments">Comments</a></h2>'
        f'<p>{FIRST_PARAGRAPH}</p><pre>x = 1 <span class="comment"># one</span></pre></article>'
    )
    assert (
        extract_page_text(page)
        == f"3 replies\nComments\n{FIRST_PARAGRAPH}\nx = 1 # one"
    )


def test_handles_character_references_whitespace_and_malformed_markup():
    page = '<ARTICLE><P title="a>b">a &amp;amp; &lt;b&gt;\n\t&#233;<b>x</b>y<br>1 < 2<br> <br>next<li>one<li>two &am'
    assert extract_page_text(page) == "a &amp; <b> éxy 1 < 2\nnext\none\ntwo &am"


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<",
        "<a b='",
        '<a b="',
        "<!--",
        "</b>",
        "<script>",
        "&#9",
        "<p><b>x",
        "<form><h1>x",
    ],
)
def test_parses_malformed_pages_in_linear_time(unit):
    start = time.process_time()
    extract_page_text(unit * 100_000)
    assert time.process_time() - start < 10


def test_replaces_out_of_range_character_reference():
    assert (
        extract_page_text(f"<article>a &#{'9' * 5000}; &#{'0' * 5000}65;</article>")
        == "a \ufffd A"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}</p>" * 5000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<article>😀</article>"),
        (2, "u", "<article>😀</article>"),
    ]
    pages = with_conflicting_columns(
        create_corpus_df(spark, "pages", [*rows, (3, "u", long_page)]),
        "text",
        "n_chars",
    )
    long_text = "\n".join([FIRST_PARAGRAPH] * 5000)
    expected = [
        (1, "", 0),
        (None, "", 0),
        (2, "😀", 1),
        (2, "😀", 1),
        (3, long_text, len(long_text)),
    ]
    assert extract_main_text(pages).columns == pages.columns
    assert_same_rows(
        extract_main_text(pages).select("page_id", "text", "n_chars"), expected
    )
    assert extract_main_text(create_corpus_df(spark, "pages", [])).collect() == []


def test_extracts_exact_article_text_from_standard_pages(spark, large_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_table_rows(large_dir, "pages")
    ]
    assert_same_rows(
        queries.page_main_text(spark, large_dir).select("page_id", "text"), expected
    )
