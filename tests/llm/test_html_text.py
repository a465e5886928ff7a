"""Tests for main-text extraction. The pages are synthetic and share no layout with the labelled training pages."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from caremill.llm import queries
from caremill.llm.html_blocks import extract_text_blocks
from caremill.llm.html_text import BlockClassifier
from caremill.llm.labelled_pages import generate_labelled_pages
from tests.llm.support import get_executed_plan
from tests.support import to_multiset, make_df, rows_of, collect_sorted_values

FIRST, SECOND, OTHER = (
    " ".join([word] * count) + "."
    for word, count in [("river", 60), ("stone", 35), ("noise", 45)]
)
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))

PAGES = {
    f"""<header><h1>The Site</h1><p>Since 1901</p></header><div id="cookieBanner">{OTHER}</div>
    <nav><ul>{MENU_HTML}</ul></nav>
    <main><article class="post tag-social"><header><h1>Title</h1></header><p>{FIRST}<p>Yes.<div class="ad">Buy now</div>
    <ul><li>one<li>two</ul><p>See <a href="/x">this page</a> for more of it.</p><form>Join <input> our list</form>
    <section id="comments"><article><p>{OTHER}</p></article></section></article></main><aside>{OTHER}</aside>
    <footer>&copy; us</footer>""": f"Title {FIRST} Yes. one two See this page for more of it.",
    f"""<body class="sidebar-left"><div class="wrap has-sidebar"><div class="navbar"><ul>{MENU_HTML}</ul></div>
    <div class="entry-content"><h2>Title</h2><p>{FIRST}</p><p>Short one.</p></div><div class="sidebar">{OTHER}</div>
    <div class="comment-list"><div class="content">{OTHER}</div></div></div>""": f"Title {FIRST} Short one.",
    f"""<table><tr><td><ul>{MENU_HTML}</ul><td><h1>A title</h1><p>{FIRST}</p><p>{SECOND}</p></table><ul>{MENU_HTML}</ul>
    <div>All rights reserved</div>""": f"A title {FIRST} {SECOND}",
    f"<div>{OTHER}</div><article><p>{FIRST}</p></article><div>{OTHER}</div>": FIRST,
    f"""<form><div class="main-header">The Site</div><div id="content"><p>{FIRST}</div><p>{OTHER}</form>""": FIRST,
    """<title>no</title><article><h1>Caf&eacute; &#x26;amp; <b>b</b>ar</h1><script>a = "</p>no";</script><!-- no -->
    <style>p {}</style><p><b>a&lt;b\n\t c<br>d<p hidden>no</p>
    <p>e<span style="display: none">no</span>""": "Café &amp; bar a<b c d e",
    f'<p class="notice"><b>{OTHER}<article><p>{FIRST}<button><div>no</div></button></article>': FIRST,
    f'<div class="content-sidebar-wrap"><div role="main"><p>{FIRST}</div><div class="sidebar">{OTHER}</div>': FIRST,
    f'<article><h2 id="social-history">Social history</h2><p>{FIRST}<h3 id="comments">No': f"Social history {FIRST}",
    f"<article>{f'<p>{SECOND}' * 5000}": " ".join([SECOND] * 5000),
    f"{'<div>' * 20_000}<article><p>{FIRST}{'</span>' * 20_000}": FIRST,
    f"<nav><ul>{MENU_HTML}</ul></nav>": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def classifier(spark) -> BlockClassifier:
    return BlockClassifier.fit(generate_labelled_pages(spark))


def test_extracts_only_article_text_from_unseen_layouts(classifier):
    pages = make_df("page_id long, html string", list(enumerate(PAGES))).withColumn(
        "text", lit(0)
    )
    extracted = classifier.extract(pages)
    assert [row.text for row in extracted.orderBy("page_id").collect()] == list(
        PAGES.values()
    )
    assert (
        "Exchange" not in get_executed_plan(extracted)
        and get_executed_plan(extracted).count("ArrowEvalPython") == 1
    )
    assert classifier.extract(pages.limit(0)).count() == 0


def test_decision_tree_fits_labels_using_neighbouring_block_features(spark):
    """In this training set, a block is main text if and only if the next block is a link."""
    template = '<p>h i<p>j k<p>{} a<p><a href="/">b c</a><p>d e<p>f g'
    train_df = make_df(
        "html string, main_blocks array<string>",
        [(template.format(n), [f"{n} a"]) for n in range(20)],
    )
    model = BlockClassifier.fit(
        train_df.union(
            make_df("html string, main_blocks array<string>", [(None, None)])
        )
    )
    assert model.tree.feature == "next_link_density"
    assert collect_sorted_values(
        model.extract(make_df("html string", [('<p>x y<p>u v<p><a href="/">w</a>',)])),
        "text",
    ) == ["u v"]


def test_blocks_include_text_word_count_and_link_density():
    blocks = extract_text_blocks(
        'one <a href="/">two three</a> four<div><a name="top">five</a></div>'
    )
    assert [block[:3] for block in blocks] == [
        ("one two three four", 4, 0.5),
        ("five", 1, 0.0),
    ]


@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;\"'= x!-[?", "<p", "</a", "<![", "<script>", "&#" + "9" * 5000]
        )
    ).map("".join)
)
def test_parser_handles_malformed_markup(markup):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_text_blocks(markup)
    )


def test_page_texts_returns_text_of_each_article_element(spark, data_dir):
    def extract_article(page_html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert rows_of(queries.page_texts(spark, data_dir)) == to_multiset(expected)
