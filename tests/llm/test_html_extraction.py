"""Tests for main-text extraction from HTML. All pages in this module are synthetic."""

import html
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventsieve.llm import html_extraction, queries
from eventsieve.llm.html_extraction import (
    WEIGHTS,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from eventsieve.llm.min_cut import source_side
from tests.llm.corpus import to_multiset, generate_text

ONE, TWO, OTHER, LONG = (
    generate_text(seed, size).replace("\n", " ")
    for seed, size in enumerate((60, 45, 30, 150))
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
MENU_HTML = "".join(
    f"<li><a href='/{word}'>{word}</a>" for word in ("Home", "News", "About")
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <b> </b> <br> <li> <h1> <article> <svg> </svg> <![ <!-- < > &# x".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>",
    "named divs": f"<div id=topMenu>{MENU_HTML}</div><div class='cookie-bar'>{OTHER}</div><div class=post>{ARTICLE_HTML}</div>"
    f"<div id=comments>{f'<article><p>{LONG}</p></article>' * 5}</div>",
    "bare divs": f"<div><ul>{MENU_HTML}</ul></div><div>We use cookies.</div><div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>More</h3><ul>{MENU_HTML}</ul><p>{OTHER}</p></div></div><div><p>© Somebody.</p></div>",
    "bare comments": f"<div>{ARTICLE_HTML}</div><div><h3>Replies</h3>{f'<div><b>Reader</b><p>{OTHER}</p></div>' * 6}</div>",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<td><a href=x>Buy now</a><tr><td>© Somebody</table>",
    "line breaks": f"<div>{MENU_HTML}</div><div><h1>Title</h1>{ONE}<br><br>Yes.<br> <br/>{TWO}</div><div>Contact</div>",
    "misleading wrappers": f"<body class=sidebar><form><div class='page has-sidebar'><nav>{MENU_HTML}</nav>"
    f"<article class='tag-social'>{ARTICLE_HTML}</article></div></form></body>",
    "inserts": f"<article><header><h1>Title</h1><p>By somebody</p></header><p>{ONE}</p><div class=ad>{OTHER}</div>"
    f"<p>Yes.<p><span class=share>Tell a friend</span><p hidden>{OTHER}</p><form><p>{OTHER}</p></form><p>{TWO}</p>"
    f"<ul>{MENU_HTML}</ul><section class=comments><p>{LONG}</p></section></article>",
    "flat": f"<body><div><a href=x>Home</a> | <a href=y>News</a></div>{ARTICLE_HTML}<div>© Somebody</div></body>",
    "cut in two": f"<div class=part><h1>Title</h1><p>{ONE}</div><div class=topbanner><p>{OTHER}</p></div>"
    f"<div class=part><p>Yes.<p>{TWO}</div><div id=sitefooter><p>{LONG}</p><p>{LONG}</p></div>",
    "sections": f"<ul>{MENU_HTML}</ul><div><h1>Title</h1><div><p>{ONE}</div><div><p>Yes.</div><div><p>{TWO}</div></div>",
    "bare notices": f"<div>{OTHER}</div><div><ul>{MENU_HTML}</ul></div><div>{ARTICLE_HTML}</div><div><p>{OTHER}</p></div>",
    "site name in a column": f"<div><h1>Site</h1><ul>{MENU_HTML}</ul><p>{LONG}<p>{LONG}</div><div>{ARTICLE_HTML}</div>",
    "title above body": f"<ul>{MENU_HTML}</ul><div><h1>Title</h1><div><p>{ONE}<p>Yes.<p>{TWO}</div></div><div>Contact</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == f"Title\n\n{ONE}\n\nYes.\n\n{TWO}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text", "just text"),
        (
            "<p> a\n\t<b>b</b>c<br>d&nbsp;&amp;amp; &#x1F600;&eacute; &lt;p&gt; 1 < 2</p>",
            "a bc d &amp; 😀é <p> 1 < 2",
        ),
        (
            "<title>t</title><script>x='<p>no</p>'</script><style>p{}</style><!-- <p>no --><p>yes<![if x]>",
            "yes",
        ),
        ("<ul><li>one<li>two</ul><p>cut off<a href='", "one\n\ntwo\n\ncut off"),
        (
            f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><footer>{OTHER}</footer>",
            "",
        ),
        (f"<ul>{MENU_HTML}</ul>", ""),
    ],
    ids=range(6),
)
def test_strips_markup_decodes_entities_and_normalizes_whitespace(page, text):
    assert extract_page_text(page) == text


def test_neighbour_cost_retains_link_rejected_by_classifier(monkeypatch):
    page = f"<article><p>{ONE}</p><p><a href=x>The source</a></p><p>{TWO}</p></article>"
    assert "The source" in extract_page_text(page)
    monkeypatch.setattr(html_extraction, "NEIGHBOUR_COST", 0)
    assert "The source" not in extract_page_text(page)


def test_fitted_weights_handle_layout_misclassified_by_defaults(spark):
    def make_link_list_example(seed):
        links = [generate_text(f"{seed} {link}", 4) for link in range(3 + seed % 4)]
        items = "".join(f"<li><a href=x>{link}</a>" for link in links)
        page = f"<ul>{MENU_HTML}</ul><article><p>{generate_text(seed, 20)}</p><ul>{items}</ul></article><p>{OTHER}</p>"
        return page, "\n\n".join([generate_text(seed, 20), *links])

    pages = [make_link_list_example(seed) for seed in range(60)]
    train_df, held_out_df = (
        spark.createDataFrame(split, ["html", "text"])
        for split in (pages[:40], pages[40:])
    )
    assert not to_multiset(extract_main_text(held_out_df)) & to_multiset(held_out_df)
    assert to_multiset(
        extract_main_text(held_out_df, fit_weights(train_df, max_blocks=200))
    ) == to_multiset(held_out_df)
    assert fit_weights(train_df.limit(0)) == WEIGHTS


def test_long_deeply_nested_pages_are_not_truncated():
    page = (
        "<div>" * 5000
        + "<article>"
        + "<p><b>A line." * 20_000
        + "</article>"
        + MENU_HTML * 5000
    )
    assert extract_page_text(page) == "\n\n".join(["A line."] * 20_000)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n\n")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_smallest_optimal_source_set(gains, edges):
    def compute_objective(selected):
        return sum(gains[node] for node in selected) - sum(
            w for a, b, w in edges if (a in selected) != (b in selected)
        )

    assert source_side(gains, edges) == set(
        max(
            (c for n in range(8) for c in combinations(range(7), n)),
            key=compute_objective,
        )
    )


def test_query_extracts_article_blocks_from_each_page(spark, corpus_dir):
    expected = []
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
            for part in article.split("<p>")
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(queries.page_texts(spark, corpus_dir)) == to_multiset(expected)
