"""Tests for article extraction across HTML layouts. All pages and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.html_blocks import Page
from airtally.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    UNDECIDED,
    BlockThresholds,
    extract_text,
    propagate_labels,
    extract_main_text,
)
from airtally.llm.inputs import read_table
from tests.builders import table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import get_physical_plan, generate_prose, with_conflicting_columns

LINES = [
    "A title",
    generate_prose(1, 60),
    "Short.",
    "Bade | kilo | munape | riso | tuvézo | ghalin | terba | deki | lomuna.",
]
LINES += [generate_prose(2, 50), "The end."]
BODY = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}</p>" for line in LINES[1:])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
OTHER_PARAGRAPH = f"<p>{generate_prose(3, 60)}</p>"
LAYOUTS = {
    "semantic": f"<header>Site{LINKS}</header><main><article>{BODY}</article>{OTHER_PARAGRAPH}</main><aside>{OTHER_PARAGRAPH}</aside>",
    "named": f'<div id="topMenu">{LINKS}</div><div class="post-body">{BODY}</div><div class=comments>{OTHER_PARAGRAPH * 5}</div>',
    "unnamed": f"<div>{LINKS}</div><div><div>{BODY}</div><div>{OTHER_PARAGRAPH}</div></div><div>© Site</div>",
    "flat": f"Welcome{LINKS}{BODY}{LINKS}<div>© Site. All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>",
    "wrapped": f'<body class="has-sidebar"><form><div class="with-sidebar">{BODY}</div></form><form>{OTHER_PARAGRAPH}</form>',
    "interrupted": "<article>"
    + BODY.replace("<p>Short", f'<div class="ad">{OTHER_PARAGRAPH}</div><p>Short')
    + "</article>",
    "trailed": f"<article>{BODY}<h3>Read more</h3>{LINKS}<section id=comments><article>{OTHER_PARAGRAPH}</section></article>",
    "hidden": f'<article>{BODY}<div hidden>{OTHER_PARAGRAPH}</div><p style="display: none">x<button>Like</button></article>',
    "title above": f'<h1>{LINES[0]}</h1><div class="entry">{BODY.partition("</h1>")[2]}</div>{LINKS}',
    "unclosed": "<ARTICLE>" + BODY.replace("</p>", "").replace("<p>", "<P><b>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>Tab</title><script>s = "<p>";</script><style>p{}</style></head><!-- <p>x -->'
    assert extract_main_text(head + LAYOUTS[layout]).split("\n") == LINES


@pytest.mark.parametrize(
    "body", ['<div class="post-body">', '<div class="text">', "<section>"]
)
@pytest.mark.parametrize(
    "header", ['<div class="post-header">{}</div>', "<article>{}</article>"]
)
@pytest.mark.parametrize(
    "lead", ["By Ann Example", generate_prose(4, 200)], ids=["byline", "summary"]
)
def test_keeps_body_in_sibling_of_title_container(lead, header, body):
    header_html = header.format(f"<h1>{LINES[0]}</h1><p>{lead}</p>")
    page = f"{LINKS}{header_html}{body}{BODY.partition('</h1>')[2]}{LINKS}<div>© Site</div>"
    assert extract_main_text(page).split("\n") == [LINES[0], lead, *LINES[1:]]


def test_keeps_short_lines_in_post_body_next_to_header():
    page = '<div class="post-header"><h1>A poem</h1>By Ann Example</div><div class="post-body"><p>Rain<p>Roof</div>'
    assert extract_main_text(page).split("\n") == [
        "A poem",
        "By Ann Example",
        "Rain",
        "Roof",
    ]


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="post-intro">{BODY}</div><div class="post-body">{OTHER_PARAGRAPH}</div>',
        f"<article><p>{LINES[1]}</article><article><p>{LINES[4]}</article><div><h1>A title</h1>{OTHER_PARAGRAPH}</div>",
    ],
    ids=["after an introduction", "after teasers"],
)
def test_keeps_single_paragraph_body(page):
    assert extract_main_text(page).split("\n")[-1] == generate_prose(3, 60)


def test_keeps_prose_before_and_after_article_element():
    first, second, third = (generate_prose(seed, 60) for seed in (4, 5, 6))
    page = f"<p>{first}</p><article>{BODY}</article>{LINKS}<p>{second}<p>{third}</p><div>{'bade kilo ' * 30}</div>"
    assert extract_main_text(page).split("\n") == [first, *LINES, second, third]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<article><p title="a>b"> 1 &lt; 2\n&amp;amp; <i>caf</i>&eacute;<br>&#x263A;&nbsp;3 < 4 <a href=x>y</a> </p>'
    assert extract_main_text(page) == "1 < 2 &amp; café ☺ 3 < 4 y"


def test_classifies_blocks_by_length_links_and_stop_words():
    texts = [
        generate_prose(1, 60),
        generate_prose(1, 20),
        "Short.",
        "bade kilo " * 30,
        f"<a href=x>{generate_prose(1, 60)}</a>",
    ]
    blocks = Page("".join(f"<p>{text}" for text in texts)).blocks
    labels = [BlockThresholds().classify(block, in_article=False) for block in blocks]
    assert labels == [GOOD, NEAR_GOOD, UNDECIDED, UNDECIDED, BAD]


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ("g??g", "gggg"),
        ("b?nb", "bbbb"),
        ("g??b", "gbbb"),
        ("g?n?b", "gggbb"),
        ("?n?g", "bggg"),
    ],
)
def test_propagates_neighbour_labels_to_undecided_blocks(before, after):
    label_by_code = {"g": GOOD, "b": BAD, "n": NEAR_GOOD, "?": UNDECIDED}
    blocks = Page("<div>x</div>" * len(before)).blocks
    assert propagate_labels(
        blocks, [label_by_code[code] for code in before], edge=BAD
    ) == [label_by_code[code] for code in after]


@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <a href= " <!-- <li> <h1> <article> </html> <svg/> &# x'.split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_main_text("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "flood", ["<div>", "<b>x", "<a ", "<!--", "</x>", '<p a="', "&#1111111111"]
)
def test_handles_large_amounts_of_malformed_markup(flood):
    assert (
        extract_main_text(f"<article>{BODY}</article>" + flood * 30_000).split("\n")
        == LINES
    )


def test_handles_edge_case_long_and_duplicate_pages_without_shuffle(spark):
    paragraphs = [generate_prose(n, 50) for n in range(3000)]
    rows = [
        (0, None),
        (1, ""),
        (2, LINKS),
        (3, "<p>".join(["", *paragraphs])),
        (None, BODY),
        (None, BODY),
    ]
    pages = with_conflicting_columns(
        table(spark, "page_id bigint, html string", rows), "text"
    )
    result_df = extract_text(pages).select("page_id", "text")
    assert_rows(
        result_df,
        [
            (0, ""),
            (1, ""),
            (2, ""),
            (3, "\n".join(paragraphs)),
            *[(None, "\n".join(LINES))] * 2,
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_text(pages.limit(0)).isEmpty()


def test_query_extracts_articles_from_sample_data(spark, sample):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = collect_rows(read_table(spark, sample.folder, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(queries.page_texts(spark, sample.folder), expected)
