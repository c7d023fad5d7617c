"""Test main-text extraction on handwritten pages and sample pages with the article tag masked. All are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitmetry.llm import queries
from pitmetry.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_text,
    fit_weights,
)
from pitmetry.llm.tables import read_table
from tests.llm.corpus import (
    colliding_columns_preserved,
    make_df,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)

SCHEMA = "page_id long, html string"
FIRST = random_text(1, 60)
SECOND = random_text(2, 40)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))


def extract_expected_article(page):
    article_html = re.search(
        "<article>(.*?)(</article>|$)", page or "<article>", re.DOTALL
    )[1]
    blocks = (
        html.unescape(re.sub("<.*?>", " ", block)).split()
        for block in re.split("</?(?:p|h1)>", article_html)
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_has_largest_sum(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[slice(*find_max_subarray(scores))]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([0, 2, -5, 2]) == (1, 2)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("plain  text\nonly", ["plain text only"]),
        (
            "<P>un<b>break</b>able &amp;&nbsp;&#233; 1 < 2<br>next &lt;p&gt;",
            ["unbreakable & é 1 < 2 next <p>"],
        ),
        (
            '<p title="a > b">one two<!-- <p>no --><script>x = "</p>no"</SCRIPT> three<style>no',
            ["one two three"],
        ),
        (f"<nav><ul>{LINKS}</ul></nav><footer>{FIRST}</footer>", []),
        (
            f"<div><ul>{LINKS}</ul></div><div><p>{FIRST}<p>End.</div><div><div>Legal note</div></div>",
            [FIRST, "End."],
        ),
        (
            f'<div class="page has-sidebar"><p class="ad">Buy now<p>{FIRST}<p hidden>secret<p>{SECOND}',
            [FIRST, SECOND],
        ),
        (
            f'<header>Site</header><div id="cookie-notice">{random_text(3, 30)}</div>'
            f"<article><header><h1>Big news</h1></header><p>{FIRST}</p>"
            f'<div class="ad-slot"><a href="/">Buy now</a></div><p>{SECOND}</p><form>Sign up</form></article>'
            f'<section class="comments"><article><p>{random_text(4, 500)}</p></article></section><aside>{LINKS}</aside>',
            ["Big news", FIRST, SECOND],
        ),
    ],
    ids=[
        "no markup",
        "inline",
        "unseen",
        "no article",
        "unmarked",
        "unclosed",
        "furniture",
    ],
)
def test_default_weights_extract_article(page, blocks):
    assert TokenWeights().main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "layout",
    [
        '<form id="page"><nav>{menu}</nav><form>Search</form><div>{article}</div><footer>Legal</footer></form>',
        '<header>Site</header><div class="content-sidebar-wrap"><div>{article}</div><aside>{menu}</aside></div>',
        '<nav>{menu}</nav><article class="post category-social tag-cookies">{article}</article>',
    ],
    ids=["form", "wrapper", "topics"],
)
def test_article_wrapper_is_not_treated_as_boilerplate(layout):
    page = layout.format(
        menu=LINKS,
        article=f"<h1>Big news</h1><p>{FIRST}</p><div class='ad'>Buy</div><p>{SECOND}</p>",
    )
    assert TokenWeights().main_text(page) == "\n\n".join(["Big news", FIRST, SECOND])


@pytest.mark.parametrize(
    "page",
    [
        f"<form>{SECOND}</form><header><h1>Site</h1></header><footer>{FIRST}</footer>",
        f'<div class="masthead"><h1>Site</h1><p>{SECOND}</p></div><div class="comment-content">{FIRST}</div>',
        f'<form><header><h1>Site</h1></header><ul class="category-menu">{LINKS}</ul></form>',
    ],
    ids=["search", "masthead", "empty frame"],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert TokenWeights().main_text(page) == ""


@pytest.mark.parametrize(
    ("digits", "character"),
    [
        ("9" * 5000, "\ufffd"),
        ("0" * 5000 + "233", "é"),
        ("0" * 5000, "\ufffd"),
        ("128512", "😀"),
    ],
    ids=["beyond Unicode", "leading zeros", "zero", "ordinary"],
)
def test_decodes_character_references_of_any_length(digits, character):
    assert TokenWeights().main_text(f"<p>one &#{digits}; two") == f"one {character} two"


@pytest.mark.parametrize(
    "opening",
    [
        f"<div class=sidebar data-url=/side/>{SECOND}</div>",
        f"<script src=/code/>{SECOND}</script>",
        '<script src="/code/"/>',
        "<div class=sidebar />",
        "<aside/>",
    ],
    ids=["bare value", "bare script", "quoted", "spaced", "no attributes"],
)
def test_self_closing_tag_requires_slash_outside_attribute_value(opening):
    assert TokenWeights().main_text(f"{opening}<p>{FIRST}") == FIRST


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<!--",
        '<a b="',
        "<div>",
        "<form>",
        "</i>",
        "<",
        "<script>",
        "<a b=' c=\">",
    ],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    TokenWeights().main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_weights_learn_from_labels_when_markup_is_ambiguous(spark):
    def make_page(seed):
        return f'<div class="x1">{random_text(seed, 30)}</div><div class="x2">{random_text(-seed, 90)}</div>'

    train_df = make_df(
        spark,
        [(make_page(n), random_text(n, 30)) for n in range(1, 30)],
        "html string, gold string",
    )
    assert TokenWeights().main_text(make_page(99)) != random_text(99, 30)
    assert fit_weights(train_df, label="gold").main_text(make_page(99)) == random_text(
        99, 30
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [FIRST] * 5000
    cases = {
        None: "",
        "": "",
        "<p> </p>": "",
        "<p>😀": "😀",
        "<main>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    pages_df = with_colliding_columns(
        make_df(spark, [(None, page) for page in cases] * 2, SCHEMA)
    ).selectExpr("*", "1 AS text")
    rows = extract_text(pages_df, fit_weights(pages_df)).collect()
    assert len(rows) == 2 * len(cases) and colliding_columns_preserved(rows)
    assert all(
        (row.text, row.n_chars) == (cases[row.html], len(cases[row.html]))
        for row in rows
    )


def test_empty_table(spark):
    pages_df = make_df(spark, [], SCHEMA)
    assert extract_text(pages_df, fit_weights(pages_df)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {
        row["page_id"]: extract_expected_article(row["html"])
        for row in read_sample_rows(sample_dir, "pages")
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    } == expected


def test_weights_generalize_to_unseen_pages_without_article_tag(spark, sample_dir):
    weights = fit_weights(
        read_table(spark, sample_dir, "pages").filter("page_id % 2 = 0")
    )
    for page in (
        row["html"]
        for row in read_sample_rows(sample_dir, "pages")
        if row["page_id"] % 2 and row["html"]
    ):
        assert weights.main_text(
            page.replace("article>", "div>")
        ) == extract_expected_article(page)
