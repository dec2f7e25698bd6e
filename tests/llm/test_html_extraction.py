"""Tests for HTML main-text extraction. The pages and malformed markup defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feewright.llm.html_extraction import extract_main_text, main_text
from feewright.llm.queries import page_texts
from tests.llm.support import create_df, generate_text
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_table_rows

BLOCKS = [
    "A made-up headline",
    generate_text(1, 70),
    "Short.",
    "Part two",
    "an item",
    "a quote",
    generate_text(2, 50),
    "1",
    "2",
]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}<p class=note>{}</p><h2>{}</h2><ul><li>{}</ul><blockquote><p>{}</blockquote><p>{}"
    "<table><tr><td>{}<td>{}</table>"
).format(*BLOCKS)
HEADLINE = ARTICLE_HTML[: ARTICLE_HTML.index("<p>")]
BODY = ARTICLE_HTML[ARTICLE_HTML.index("<p>") :]
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{generate_text(n, 4)}</a>" for n in range(20))
    + "</ul>"
)
FILLER_HTML = "".join(
    f"<div><p>{generate_text(n, 120)}</p></div>" for n in range(10, 20)
)
LINE = generate_text(30, 12)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}<aside>{LINE}</aside>
        <footer>{LINE}</footer><article>{FILLER_HTML}</article></article><section>{FILLER_HTML}</section></main>""",
    "named regions": f"""<div id=cookieBar>{LINE}</div><div class="layout has-sidebar"><div class=post>{ARTICLE_HTML}
        <div class=ad-slot>{LINE}</div><h3 class=comments-title>Replies</h3></div>
        <div class=sidebar>{FILLER_HTML}</div><div id=comments>{FILLER_HTML}</div></div>""",
    "meaningless names": f"""<div class=aa>{MENU_HTML}</div><div class=bb>{LINE}</div><div class=cc>{ARTICLE_HTML}</div>
        <div class=dd>{FILLER_HTML}</div><div class=ee><p>{LINE}</p></div>""",
    "no names": f"<div>{MENU_HTML}</div><div><p>{LINE}</p></div><div>{ARTICLE_HTML}</div><div>{FILLER_HTML}</div><div>{LINE}</div>",
    "numbered names": f"<div class=c1><p>{LINE}</div><div class=c2>{ARTICLE_HTML}</div><div class=c3><p>{LINE}</div>",
    "table layout": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><p>{LINE}</table>",
    "headline apart": f"<div class=top>{HEADLINE}</div><div class=text>{BODY}</div><div class=end>{LINE}</div>",
    "article in sections": f"<article><header>{HEADLINE}</header><section><div>{BODY}</div></section>{MENU_HTML}</article>",
    "wrapped in a form": f"<form><div class=menu>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "teasers first": f"<article><h2>Other</h2><p>{LINE}</article><article>{ARTICLE_HTML}</article>",
    "site name as h1": f"""<title>{BLOCKS[0]} | Site</title><div class=top><h1>Site</h1></div>
        <div class=text>{ARTICLE_HTML.replace("h1>", "h2>")}</div>""",
    "divs as paragraphs": f"""<div class=aa>{LINE}</div>
        <div class=bb>{HEADLINE}{"".join(f"<div class=text>{block}</div>" for block in BLOCKS[1:])}</div>""",
    "nameless divs as paragraphs": f"""<div>{LINE}</div>
        <div>{HEADLINE}{"".join(f"<div>{block}</div>" for block in BLOCKS[1:])}</div>""",
    "headline above the article": f"""<header><p>{LINE}</header><main><header>{HEADLINE}</header>
        <article><div class=one>{BODY.replace("<table>", "</div><div class=two><table>")}</div></article></main>""",
    "named sections": f"""<div class=text>{HEADLINE}
        <section id=one>{BODY.replace("<table>", "</section><section id=two><table>")}</section></div>""",
    "bare body": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_every_layout(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>").split(
            "\n\n"
        )
        == BLOCKS
    )


def test_ratio_heuristics_find_main_text_without_headline():
    page = f"<div class=a>{MENU_HTML}</div><div class=b><p>{LINE}</div><div class=c>{BODY}</div><div class=d>{LINE}</div>"
    assert main_text(page).split("\n\n") == BLOCKS[1:]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;amp; &#x1F600;&nbsp; &lt;b&gt;\n\t<b>c</b>d<br>e ",
            "a &amp; 😀 <b> cd e",
        ),
        (
            "<p>a<script>'</p><p>x'</script><style>x</style><!-- <p>x --> b<span hidden>x</span>",
            "a b",
        ),
        ("<p><b>a<p>b</b> c</i></div> d", "a\n\nb c d"),
        ("<b><p>a</b> b</p>", "a b"),
        ("<p>a <![odd]> b <a href='broken", "a b"),
        ("<p>see <a href=x>this</a> and 1 < 2 &amp", "see this and 1 < 2 &"),
        (
            "<p>a</p><noscript><p>x</p></noscript><div style='display: none'><p>x</div><p>b",
            "a\n\nb",
        ),
    ],
)
def test_handles_malformed_markup(markup, text):
    assert main_text(markup) == text


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>", "".join(LAYOUTS.values()))
            + ["x.", "<", "<![", "&#", "<svg>"]
        )
    )
)
def test_arbitrary_tag_sequences_do_not_raise(pieces):
    assert all(
        block == block.strip() for block in main_text("".join(pieces)).split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 70_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (MENU_HTML, ""),
        ("plain", "plain"),
        ("plain", "plain"),
    ]
    cases += [(f"<p>{long_text}", long_text), ("<div>" * 20_000 + "deep", "deep")]
    cases += [
        ("<b>" * 30_000 + "<p>bold" + "</b>" * 30_000, "bold"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
    ]
    rows = [(n // 2 or None, None, page) for n, (page, _) in enumerate(cases)]
    schema = "page_id long, url string, html string, text string, n_chars string"
    expected = [(*row[:2], text, len(text)) for row, (_, text) in zip(rows, cases)]
    assert_rows_equal(extract_main_text(create_df(spark, rows, schema)), expected)
    assert extract_main_text(create_df(spark, [], schema)).collect() == []


def test_query_extracts_full_text_of_each_sample_article(spark, medium_data):
    expected = []
    for page in read_table_rows(medium_data, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        blocks = [
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        ]
        expected.append((page["page_id"], "\n\n".join(blocks)))
    assert_rows_equal(
        page_texts(spark, medium_data).select("page_id", "text"), expected
    )
