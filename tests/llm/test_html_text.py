"""Test main text extraction on synthetic HTML pages with different layouts."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from viewlake.llm import queries
from viewlake.llm.html_text import extract_main_text, html_to_main_text

FIRST = "The harbour reopened on Monday after the storm. " * 4 + "Good."
SECOND = "Boats left at dawn. " * 8 + "Fine."
ARTICLE_HTML = (
    f"<h1>Harbour news</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>The end</p>"
)
EXPECTED_TEXT = f"Harbour news\n\n{FIRST}\n\nYes.\n\n{SECOND}\n\nThe end"
NAV_LINKS_HTML = (
    "<ul>" + "<li><a href='/'>Another section of the site</a>" * 9 + "</ul>"
)
BOILERPLATE_TEXT = "I have a great deal to say about this, and at some length. " * 12

PAGES = {
    "semantic": f"<header>Site</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_TEXT}</aside>"
    f"<section id='comments'><article><p>{BOILERPLATE_TEXT}</p></article></section><footer>© Site</footer>",
    "named": f"<body class='sidebar'><div class='site-header'>Site</div><div class='cookie_notice'>{BOILERPLATE_TEXT}</div>"
    f"<div class='post has-sidebar'>{ARTICLE_HTML}</div><div class='comment-list'><p>{BOILERPLATE_TEXT}</div>",
    "anonymous": f"<div><div>Site name</div></div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>"
    f"<div>{NAV_LINKS_HTML}</div><div><div>All rights reserved.</div></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td><td>{NAV_LINKS_HTML}</td></tr></table><center>Imprint</center>",
    "main": "<header>Site</header><main class='category-social'><header><div><h1>Harbour news</h1></div></header>"
    f"<div><div><p>{FIRST}<p>Yes.<p>{SECOND}</div></div><div><div>The end</div></div></main><div>{NAV_LINKS_HTML}</div>",
    "wrapped": f"<form><div class='sidebar-left'>{BOILERPLATE_TEXT}<main>{ARTICLE_HTML}<div class='ad'>Buy now</div></main></div>"
    f"{BOILERPLATE_TEXT}</form><template><main>{BOILERPLATE_TEXT}</main></template><div hidden><main>{BOILERPLATE_TEXT}</main></div>",
    "teasers": f"<div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><article>Read this too</article>",
    "interrupted": "<article><header><h1>Harbour news</h1></header>"
    f"<div><p>{FIRST}</div><div class='ad'>Buy now</div><p>Yes.<form><label>Mail</label><input></form>"
    f"<script>var end = '</p></article>';</script><!-- <p>note</p> --><p hidden>Unseen<p>{SECOND}<p>The end",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert (
        html_to_main_text(
            f"<html><head><title>Title</title><style>p {{}}</style></head>{PAGES[layout]}"
        )
        == EXPECTED_TEXT
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p> a &amp;lt; b\n\t&eacute;&#233;&#x1F600; <b>bo</b>ld<br>next <a href='>'>link</a> 1 < 2 </p>"
    assert html_to_main_text(page) == "a &lt; b éé😀 bold next link 1 < 2"


def test_handles_malformed_and_edge_case_pages(spark):
    long_page = f"<p>{FIRST}</p>" * 5000
    nested_page = "<div>" * 5000 + "😀"
    pages = [
        None,
        "",
        "<nav>menu</nav>",
        "bare text",
        "<![if]></b></p><p",
        nested_page,
        f"&#{'9' * 5000};",
        long_page,
    ]
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)] + [
        (None, "u", "x")
    ] * 2
    result_df = extract_main_text(
        with_conflicting_columns(
            make_df(spark, "page_id bigint, url string, html string", rows)
        )
    )
    expected_texts = [
        "",
        "",
        "",
        "bare text",
        "",
        "😀",
        "\ufffd",
        "\n\n".join([FIRST] * 5000),
    ]
    assert collect_sorted_rows(result_df) == [(None, "u", "x", 1)] * 2 + [
        (i, None, text, len(text)) for i, text in enumerate(expected_texts)
    ]


def test_sample_page_text_matches_article_element(spark, data_root):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = (
        pq.read_table(f"{data_root}/sf0.01/pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    actual = collect_sorted_rows(
        queries.page_texts(spark, f"{data_root}/sf0.01"), "page_id", "text"
    )
    assert actual == [
        (page["page_id"], extract_article_text(page["html"])) for page in pages
    ]
