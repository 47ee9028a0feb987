"""Tests for main text extraction across HTML layouts. All pages here are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from martsmith.llm.html_blocks import text_blocks
from martsmith.llm.main_text import (
    SplitNode,
    extract_main_text,
    extract_page_blocks,
    train_block_tree,
)
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

MENU = "<ul>" + "<li><a href='/'>Front page</a>" * 4 + "</ul>"

# Each layout has placeholders for the article ({0}) and boilerplate text ({1}).
SEMANTIC_LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main>{{0}}</main><aside>{{1}}</aside><footer>{{1}}",
    f"<body class='has-sidebar'>{MENU}<div>{{1}}</div><article>{{0}}</article><div>{{1}}</div>",
    "<div id=cookieBar>{1}</div><div class='post tag-social'>{0}<div class=ad-slot>{1}</div></div>",
    "<article>{0}<section id=comments><article><div class=content>{1}</div></article></section>",
    "<form><label>{1}</label><div role=main>{0}<form>{1}<button>Send</button></form></div></form>",
]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("a<b>b</b>c<br>d<p> e\n f <div>g", ["abc d", "e f", "g"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("&amp;lt; &#233;&#xe9; &copy &nosuch; 1 < 2", ["&lt; éé © &nosuch; 1 < 2"]),
        ("<P TITLE='a>b'>a</P></div>b<a href='cut", ["a", "b"]),
        ("<p hidden>a<p>b<span style='display: none'>c</span><svg/>d<script>e", ["bd"]),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div><b>" * 20_000 + "</i>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_parses_malformed_html_into_flat_blocks(page, blocks):
    assert [block.text for block in text_blocks(page)] == blocks


def test_semantic_markup_yields_exact_article_for_any_block_length(spark):
    rows = []
    for layout in SEMANTIC_LAYOUTS:
        for sizes in ([1], [3, 1, 1], [2, 400, 2], [30, 30, 5, 90], [8, 14, 8, 14, 20]):
            title, *paragraphs = (
                generate_text(seed, size) for seed, size in enumerate(sizes)
            )
            article = f"<h1>{title}</h1>" + "".join(
                f"<p>{text}</p>" for text in paragraphs
            )
            text = "\n\n".join([title, *paragraphs])
            rows += [
                (layout.format(article, "other " * n), text)
                for n in (1, 9, 25, 60, 500)
            ]
    pages_df = create_df(spark, "html string, article string", rows)
    assert extract_main_text(pages_df).filter("text != article").collect() == []


def test_falls_back_to_word_and_link_features_without_semantic_markup(spark):
    paragraphs = [generate_text(seed, size) for seed, size in enumerate([70, 45, 110])]
    body = "".join(f"<div>{text}</div>" for text in paragraphs)
    pages_df = create_df(
        spark, "html string", [(f"{MENU}{body}{MENU}<div>All rights reserved</div>",)]
    )
    assert_rows_equal(extract_main_text(pages_df), [("\n\n".join(paragraphs),)])


def test_trains_block_tree_on_custom_labels(spark):
    pages_df = create_df(spark, "html string", [("<p>a<p>a b c<p>a b c<p>a",)] * 4)
    blocks_df = pages_df.select(extract_page_blocks(F.col("html")).alias("blocks"))
    labelled_df = blocks_df.withColumn("wanted", F.lit([True, False, False, True]))
    assert train_block_tree(labelled_df) == SplitNode("words", 2, True, False)
    assert train_block_tree(labelled_df.limit(0)) is True


def test_preserves_rows_and_columns_of_edge_case_pages(spark):
    schema = "page_id long, html string, text string"
    long_page = "<main>" + "<p>word" * 30_000
    rows = [
        (None, None, None),
        (1, "", "old"),
        (1, "", "old"),
        (2, "<", None),
        (3, long_page, None),
    ]
    expected = [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, "<"),
        (3, "\n\n".join(["word"] * 30_000)),
    ]
    pages_df = with_conflicting_columns(create_df(spark, schema, rows))
    actual_df = extract_main_text(pages_df).select("page_id", "text", "blocks")
    assert_rows_equal(actual_df, [(*row, "extra") for row in expected])
    assert extract_main_text(pages_df.limit(0)).isEmpty()
