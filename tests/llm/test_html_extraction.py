"""Tests for HTML main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotlake.llm import queries
from lotlake.llm.html_extraction import (
    Weights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from lotlake.llm.html_tokens import tokenize, assign_zones
from tests.llm.corpora import keeps_extra_columns, generate_text, table
from tests.support import assert_rows_equal, connect_duckdb, data_dir

FIRST, SECOND, CHATTER = (generate_text(seed, 40) for seed in range(3))
MENU_HTML = "<ul>" + '<li><a href="/x">Some section</a>' * 6 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<div class='ad-slot'>Buy <b>now</b></div><p>{SECOND}</p><p>End.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{CHATTER}</aside>",
    "unnamed remarks": f"<article>{ARTICLE_HTML}</article><div><p>{CHATTER}<p>{CHATTER}<p>{CHATTER}</div>",
    "nested remarks": f"<article>{ARTICLE_HTML}<article><p>{CHATTER}</article><form>Reply <input></form></article>",
    "classes": f"<div id=top-menu>{MENU_HTML}</div><div class='has-sidebar'>{ARTICLE_HTML}</div><ol id=comments><li>{CHATTER}",
    "bare": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>All rights reserved</div>",
    "one form": f"<form><nav>{MENU_HTML}<main>{ARTICLE_HTML}</main></nav></form><p class=cookie-notice>{CHATTER}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        Weights().main_text(f"<title>Tab</title><body>{LAYOUTS[layout]}")
        == f"Title {FIRST} {SECOND} End."
    )


@pytest.mark.parametrize(
    ("content", "text"),
    [
        (
            "a &amp;lt; b&#233;&#x1F600; &copy &unknown;",
            "a &lt; bé\U0001f600 © &unknown;",
        ),
        (
            "<p> in<b>line</b>\n\t <i>tags</i> <br>break<p>next",
            "inline tags break next",
        ),
        ("a<script>x = '</p><p>'</SCRIPT>b<!-- <p>c -->d<style>p {}</style>", "abd"),
        ("<a title='x > y' href=/z/>1 < 2</a><img alt=\">\"> <3", "1 < 2 <3"),
        (
            "<table><tr><td>one<td>two</table></div></span>three<p hidden>four",
            "one two three",
        ),
        ("<pre><span class=comment># kept</span></pre>", "# kept"),
        (f"&#{'9' * 5_000};&#{'0' * 5_000}65;", "\ufffdA"),
        ("cut <a href='never closed", "cut"),
    ],
)
def test_decodes_and_normalizes_text(content, text):
    assert Weights().main_text(f"<article>{content}") == text


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_fitted_weights_generalize_to_held_out_pages(spark):
    def make_labelled_page(seed):
        """Return the HTML and main text of a page with its article in table cells and a teaser in a paragraph."""
        cells = [generate_text(seed + offset, 30) for offset in (100, 200)]
        teaser = generate_text(seed, 25)
        return (
            f"<div><p>{teaser}</div><table><tr><td>{cells[0]}<td>{cells[1]}</table>",
            " ".join(cells),
        )

    invalid_rows = [(None, "x"), ("<p>x", None), ("<p>x", "not on the page")]
    weights = fit_weights(
        table(
            spark,
            "html string, main_text string",
            [*map(make_labelled_page, range(30)), *invalid_rows],
        )
    )
    for held_out_page, label in map(make_labelled_page, range(30, 40)):
        assert (
            Weights().main_text(held_out_page)
            != label
            == weights.main_text(held_out_page)
        )
    tokens = tokenize(make_labelled_page(0)[0] + LAYOUTS["semantic"])
    for token, zone in zip(tokens, assign_zones(tokens)):
        assert (
            weights.score(token, zone) > 0
            if token.text
            else weights.score(token, zone) < 0
        )


def test_handles_edge_case_pages_and_preserves_columns(spark):
    long_text = generate_text(0, 200_000)
    nested_tags = "<div><b>" * 20_000
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav>", ""),
        ("plain", "plain"),
        ("plain", "plain"),
        (nested_tags + long_text, long_text),
    ]
    pages_df = table(
        spark,
        "page_id bigint, html string, text int",
        [(None, page, 7) for page, _ in cases],
    )
    result_df = extract_main_text(pages_df, fit_weights(label_by_markup(pages_df)))
    assert_rows_equal(result_df.select("html", "text"), cases)
    assert keeps_extra_columns(result_df)


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages_df = table(spark, "html string", [])
    assert fit_weights(label_by_markup(pages_df)) == Weights()
    assert extract_main_text(pages_df, Weights()).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article_text(page):
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = (
        connect_duckdb(data_dir("sf0.01"))
        .sql("SELECT page_id, url, html FROM pages")
        .fetchall()
    )
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.main_texts(spark, data_dir("sf0.01")), expected)
