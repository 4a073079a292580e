"""Test text extraction on handwritten HTML pages, and the min-cut solver against brute force."""

import html
import re
from dataclasses import replace
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellfade.llm import queries
from cellfade.llm.html_text import (
    BlockWeights,
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from cellfade.llm.mincut import solve_min_cut
from tests.helpers import assert_same_rows, table
from tests.llm.helpers import prose, with_clashing_columns

A, B, NOISE = (f"{prose(40, seed)}." for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>No.</p><p>{B}</p>"
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Item {n}</a>' for n in range(5)) + "</ul>"
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{NOISE}</footer>",
    "classes": f'<div id="top-menu">{MENU_HTML}</div><div class="post">{ARTICLE_HTML}</div><div class="sideBar"><p>{NOISE}</div>',
    "unmarked": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>&copy; 2024 Site</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "page in a form": f'<body class="no-sidebar"><form><div class="has-sidebar">{MENU_HTML}<div>{ARTICLE_HTML}</div></div></form>',
    "unmarked notice": f"<div><p>{NOISE}</p></div><main>{ARTICLE_HTML}</main>",
    "long comments": f'<div>{ARTICLE_HTML}</div><section id="comments">{f"<article><p>{NOISE}</p></article>" * 9}</section>',
    "nested comments": f"<article>{ARTICLE_HTML}<section>{f'<article><p>{NOISE}</p></article>' * 3}</section></article>",
    "interrupted": (
        f'<article><header><h1>Title</h1></header><p>{A}<div class="ad-slot">{NOISE}</div><p>No.<aside>{NOISE}</aside>'
        f"<p>{B}<form><label>{NOISE}</label><input></form><p hidden>{NOISE}</p>{MENU_HTML}</article>"
    ),
    "unmarked comments": f"<div><p>{NOISE}</div><div>{ARTICLE_HTML}</div><div>{f'<div><b>Ann</b><p>{NOISE}</div>' * 6}</div>",
    "tagged post": f'<div class="tag-social comments-open">{ARTICLE_HTML}</div><ol class="comments">{f"<li>{NOISE}" * 9}</ol>',
    "stray end tag": f"<b>{MENU_HTML}<article>{ARTICLE_HTML.replace('No.', 'No.</b>')}</article>",
    "longer comment": f"<article>{ARTICLE_HTML}</article><article><p>{NOISE * 5}</p></article>",
    "sections": f"{MENU_HTML}<div><h1>Title</h1><div><p>{A}<p>No.</div><div><p>{B}</div></div><div><p>{NOISE}</div>",
    "line breaks": f"{MENU_HTML}<div><h1>Title</h1>{A}<br><br>No.<br> <br>{B}</div><div>Imprint</div>",
    "headline outside": f"{MENU_HTML}<div><h1>Title</h1></div><article><p>{A}<p>No.<p>{B}</article>",
}
MARKUP = [
    "<p>",
    "</p>",
    "<div ",
    "<a href=x>",
    "</a>",
    "<b>",
    "</b>",
    "<![",
    "<!--",
    "-->",
    ">",
    "<",
    "&#",
    "&amp",
]
MARKUP += [
    "<li>",
    "<td>",
    "<article>",
    "<script>",
    "</script>",
    "<svg>",
    "<br/>",
    "<p hidden>",
    " ",
    "\x00",
    "9x",
    ";",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == f"Title\n\n{A}\n\nNo.\n\n{B}"


def test_handles_entities_whitespace_and_inline_markup():
    page = (
        '<title>T</title><style>p{}</style><script>var end = "</p>";</script><article><p> caf&eacute;\n &amp;lt; '
        "<b>bo</b>ld<br>&#x1F600; <!-- no --><a href=x>link</a>.<script>x</script> <p><i>1 < 2</article>"
    )
    assert extract_page_text(page) == "café &lt; bold 😀 link.\n\n1 < 2"


def test_smoothness_keeps_ambiguous_block_between_content():
    page = f'<article><p>{A}</p><p><a href="/x">The full report</a></p><p>{B}</p></article>'
    assert extract_page_text(page) == f"{A}\n\nThe full report\n\n{B}"
    assert (
        extract_page_text(page, replace(BlockWeights(), adjacency=0, proximity=0))
        == f"{A}\n\n{B}"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=12
    ),
)
def test_min_cut_matches_brute_force(scores, edges):
    def cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if (score > 0) != label
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ), sum(labels)

    assert cost(solve_min_cut(scores, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP), max_size=30).map("".join))
def test_malformed_html_does_not_raise(page):
    assert isinstance(extract_page_text(page), str)


def test_classifier_learns_to_keep_link_lists_as_content(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        titles = [prose(3, 10 * seed + i) for i in range(4)]
        links = "".join(f'<li><a href="/x">{title}</a>' for title in titles)
        return (
            f"<nav>{MENU_HTML}</nav><article><p>{A}</p><ul>{links}</ul></article>{MENU_HTML}",
            "\n\n".join([A, *titles]),
        )

    train_df = table(
        spark,
        "html string, text string",
        [*map(make_labelled_page, range(20)), (None, ""), (MENU_HTML, None)],
    )
    unseen_page, expected = make_labelled_page(99)
    assert (
        extract_page_text(unseen_page) == A
        and extract_page_text(unseen_page, fit_block_weights(train_df)) == expected
    )
    assert fit_block_weights(train_df.limit(0)) == BlockWeights()


def test_handles_edge_case_pages(spark):
    long_page = f"<article>{f'<p>{A}' * 5000}"
    nested_page = f"{'<div><b>' * 5000}<p>{A}"
    rows = [
        (1, None),
        (2, ""),
        (None, f"<nav>{MENU_HTML}</nav>"),
        (3, long_page),
        (4, nested_page),
        (5, A),
        (5, A),
    ]
    pages_df = with_clashing_columns(
        table(spark, "page_id long, html string, text string", rows)
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, ""),
        (3, "\n\n".join([A] * 5000)),
        (4, A),
        (5, A),
        (5, A),
    ]
    assert_same_rows(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_element_text_from_sample_pages(spark, sample_tables):
    expected = []
    for page_id, url, page in spark.read.parquet(
        f"{sample_tables.folder}/pages.parquet"
    ).collect():
        parts = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(sample_tables.run(queries.main_texts), expected)
