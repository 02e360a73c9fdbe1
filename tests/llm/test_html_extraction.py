import html
import random
import re
from collections import Counter

import pytest

from riskloom.llm.example_pages import generate_example_pages
from riskloom.llm.html_blocks import FEATURES, extract_features, flatten
from riskloom.llm.html_extraction import (
    extract_main_text,
    label_blocks,
    train_block_classifier,
)
from riskloom.sources.tables import read_table
from tests.llm.corpora import to_multiset, generate_text, with_conflicting_columns

# All pages in this module are synthetic test data.
FIRST, SECOND, OTHER = (
    " ".join(generate_text(random.Random(seed), 60).split()) for seed in range(3)
)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
ARTICLE_HTML = f"<h1>Big news</h1><p>{FIRST}<p>Indeed.<p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<title>Site</title><header><h1>Site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}
        <div class="share-bar">Share this</div><form><label>Your mail<input></label></form></article>
        <section class="comments"><article><p>{OTHER}</p></article></section></main><aside>{OTHER}</aside>
        <footer>{OTHER}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="cookieBanner">{OTHER}</div><div class="wrap with-sidebar">
        <div class="entry-content">{ARTICLE_HTML}<p class="ad">{OTHER}</div><div class="sidebar"><div class="post">{OTHER}""",
    "headline in a header": f"""<article><header><h1>Big news</h1></header><p>{FIRST}</p><!-- <p>{OTHER}</p> -->
        <script>document.write("</p>{OTHER}")</script><p>In<b>deed</b>.</p><p hidden>{OTHER}</p><p>{SECOND}</p>""",
    "one big form": f"""<form><div id="menu">{NAV_LINKS_HTML}</div><div id="story">{ARTICLE_HTML}</div><form>{OTHER}</form></form>""",
    "bare table": f"""<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<td><ul>{NAV_LINKS_HTML}</ul></table>
        <div>Copyright 1999 by us</div>""",
    "meaningless classes": f"""<div class="x1">{OTHER}</div><div class="x2"><ul>{NAV_LINKS_HTML}</ul></div><div class="x3">
        <div class="x4">{ARTICLE_HTML}</div><div class="x5"><div><p>{OTHER}</div><div><p>{OTHER}</div></div></div>""",
    "headline apart from its text": f"""<div><div><h1>Big news</h1></div>
        <div><p>{FIRST}<p>Indeed.<p>{SECOND}</div></div><div>{OTHER}</div>""",
    "sections": f"""<div><section><h1>Big news</h1><p>{FIRST}</section><section><p>Indeed.<p>{SECOND}</section></div>
        <div>{OTHER}</div>""",
    "comments under a heading": f"""<ul>{NAV_LINKS_HTML}</ul>{ARTICLE_HTML}<h3>5 Comments</h3>{f"<p>{OTHER}" * 5}""",
    "comments inside the article": f"""<article>{ARTICLE_HTML}<h2>Kommentare (1)</h2><p>{OTHER}</article>""",
    "comments announced in a sidebar": f"""<article><h1>Big news</h1><p>{FIRST}<aside><h3>Comments</h3>{OTHER}</aside>
        <p>Indeed.<p>{SECOND}</article>""",
    "no hints at all": f"""<ul>{NAV_LINKS_HTML}</ul>{ARTICLE_HTML.replace("h1", "h2")}<ul>{NAV_LINKS_HTML}</ul><p>Copyright 1999 by us""",
}


@pytest.fixture(scope="module", params=[0, 1])
def tree(spark, request):
    """Train a decision tree per seed, so that results do not depend on a single training sample."""
    return train_block_classifier(generate_example_pages(spark, seed=request.param))


def test_features_include_word_count_and_link_density_of_block_and_neighbors():
    blocks = flatten(
        "<div><a href='/'>ab</a> cd</div>one <i>t</i>wo<br>\n three &amp;&#x20AC;<p></p></b>"
    )
    assert [block.text for block in blocks] == ["ab cd", "one two three &€"]
    assert extract_features(blocks)[:, :6].tolist() == [
        [2, 0.5, 0, 0, 4, 0],
        [4, 0, 2, 0.5, 0, 0],
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_content_from_unseen_layouts(tree, layout):
    blocks = flatten(LAYOUTS[layout])
    content_texts = [
        block.text
        for block, is_content in zip(blocks, tree.classify(extract_features(blocks)))
        if is_content
    ]
    assert content_texts == ["Big news", FIRST, "Indeed.", SECOND]


def test_accuracy_on_held_out_pages(spark, tree):
    blocks_pdf = label_blocks(
        generate_example_pages(spark, pages_per_style=30, seed=99)
    ).toPandas()
    assert (
        tree.classify(blocks_pdf[list(FEATURES)].to_numpy()) == blocks_pdf["label"]
    ).mean() > 0.99


def test_extracts_full_articles_from_stored_pages(spark, tree, small_dir):
    for page in extract_main_text(
        read_table(spark, small_dir, "pages"), tree
    ).collect():
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        assert page.text == " ".join(html.unescape(article).split())


def test_handles_edge_case_pages(table, tree):
    expected = [
        (None, ""),
        ("", ""),
        ("<![bogus]><script>never closed", ""),
        ("<article>Same", "Same"),
        ("<article>Same", "Same"),
        ("<article>" + "<div><b>deep " * 20_000, " ".join(["deep"] * 20_000)),
    ]
    pages_df = table(
        "page_id long, html string", *((None, raw_html) for raw_html, _ in expected)
    )
    assert to_multiset(
        extract_main_text(with_conflicting_columns(pages_df, "text"), tree),
        "html",
        "text",
    ) == Counter(expected)
    assert extract_main_text(table("html string"), tree).count() == 0
