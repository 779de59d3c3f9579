"""Tests for main text extraction from HTML. All pages here are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.helpers import table, values
from tests.llm.corpus import with_conflicting_columns
from tidewatch.llm.main_text import extract_main_text, main_text
from tidewatch.llm.queries import page_texts

TITLE = "Tides explained"
FIRST_PARAGRAPH = "The moon pulls on the sea, and the sea follows. Twice a day it rises, and twice it falls, on most coasts."
SECOND_PARAGRAPH = "The sun helps, too. When both line up, as they do at full moon, the tide runs higher, and sailors take care."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>Spring tides</h2><p>{SECOND_PARAGRAPH}</p><ul><li>High</li><li>Low</li></ul><p>End</p>"
EXPECTED_ARTICLE = "\n\n".join(
    [TITLE, FIRST_PARAGRAPH, "Spring tides", SECOND_PARAGRAPH, "High", "Low", "End"]
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(9))
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>I disagree, strongly, and I will say why at great length, with many commas, again and again. </p>"
    * 9
)
COMMENT_THREAD_HTML = COMMENTS_HTML.replace(
    "<p>", "<div class=c9><b>Someone</b><p>"
).replace("</p>", "</p></div>")

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>Our motto.</p></header><nav>{NAV_LINKS_HTML}</nav>
        <main><article><header><h1>{TITLE}</h1><p>Posted today</p></header>{BODY_HTML}<footer>Share this.</footer></article>
        <aside>{COMMENTS_HTML}</aside></main><footer>All rights reserved.</footer>""",
    "named boxes": f"""<div id="siteHeader"><h1>Site</h1></div><div class="cookie-notice">{COMMENTS_HTML}</div>
        <div class="post"><h1>{TITLE}</h1><div class="ad">Buy now, pay later.</div>{BODY_HTML}
        <form><p>Your address, please.</p></form></div><div id="comments"><article>{COMMENTS_HTML}</article></div>""",
    "meaningless names": f"""<div class="xa">{NAV_LINKS_HTML}</div><div class="xb">Buy now.</div>
        <div class="xc"><h1>{TITLE}</h1><div class="xd">{BODY_HTML}</div></div>
        <div class="xe"><h3>More</h3><p>About us</p></div><div class="xf">Made in 2020</div>""",
    "numbered names": f"""<div class="c1"><p>We use cookies, as everyone does. Do you agree, or not?</p></div>
        <div class="c2"><div class="c3"><h1>{TITLE}</h1></div><div class="c4">{BODY_HTML}<div class="c5">Buy now.</div></div>
        </div><div id="b1"><p>{FIRST_PARAGRAPH[::-1]}</p></div><div id="b2"><h3>Replies</h3>{COMMENT_THREAD_HTML}</div>""",
    "tagged post": f"""<div class="post tag-social"><div class="post-header"><h1>{TITLE}</h1><p>Today</p></div>
        <div class="text">{BODY_HTML}</div></div><div class="comments">{COMMENT_THREAD_HTML}</div>""",
    "loose text in the article": f"<article><h1>{TITLE}</h1><div class=x>Buy now.</div><div>{BODY_HTML}</div></article>",
    "no names": f"<div>{NAV_LINKS_HTML}</div><div><h1>{TITLE}</h1>{BODY_HTML}</div><div>Made in 2020</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<p>Hello</p><td><h1>{TITLE}</h1>{BODY_HTML}<td><p>Buy now.</table>",
    "misleading wrapper": f"""<form><div class="page has-sidebar"><div><h1>{TITLE}</h1>{BODY_HTML}</div>
        <div class="sidebar">Elsewhere.</div></div></form>""",
    "misleading box": f'<div class="content with-sidebar"><h1>{TITLE}</h1>{BODY_HTML}</div><aside>{COMMENTS_HTML}</aside>',
    "run-together names": f"""<article><h1>{TITLE}</h1><div class="adbox"><p>Buy now.</p></div>{BODY_HTML}
        <p class="sharebar">Tell a friend.</p><ol class="commentlist"><li>{COMMENTS_HTML}</ol></article>""",
    "comments as inner articles": f"<article><h1>{TITLE}</h1>{BODY_HTML}<div><article>{COMMENTS_HTML}</article></div></article>",
    "body as an inner article": f"<article><h1>{TITLE}</h1><article>{BODY_HTML}</article></article>",
    "unmarked comments": f"<article><h1>{TITLE}</h1>{BODY_HTML}</article><div><div>{COMMENTS_HTML}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_text(page) == EXPECTED_ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;amp; &lt;b&gt;&#33;&#x21;\n\t&eacute;<br>c</p>",
            "a &amp; <b>!! é c",
        ),
        (
            "<p>in<b>li</b>ne <a href='x>y'>link</a> text, kept</p>",
            "inline link text, kept",
        ),
        ("<P><B>open<P>tags</i></div>", "open\n\ntags"),
        ('<p>a<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->b', "ab"),
        (
            "<p>a <span hidden>no</span><i style='display: none'>no</i><button>no</button><svg/>b",
            "a b",
        ),
        ("<p>1 < 2, and 3 > 2</p><p>cut <a href='", "1 < 2, and 3 > 2\n\ncut"),
        ("<div>before<p>inside</p>after</div>", "before\n\ninside\n\nafter"),
        (
            "<div class=a>Tied, once.</div><div class=b>Tied, also.</div>",
            "Tied, once.\n\nTied, also.",
        ),
        (f"<p>&#{'9' * 5000};", "�"),
        ("just text", "just text"),
        (f"<nav>Home</nav>{NAV_LINKS_HTML}<footer>All rights reserved.</footer>", ""),
    ],
    ids=range(11),
)
def test_markup_rules(page, text):
    assert extract_main_text(page) == text


def test_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        "<p>same",
        "<p>same",
        "<div>" * 20_000 + "deep",
        f"<p>{FIRST_PARAGRAPH}" * 20_000,
    ]
    pages_df = with_conflicting_columns(
        table(spark, "n int, html string", list(enumerate(pages)))
    )
    extracted_df = pages_df.withColumn("text", main_text("html"))
    assert values(extracted_df, "text", by="n") == [
        "",
        "",
        "same",
        "same",
        "deep",
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert values(extracted_df.limit(0), "text") == []


def test_job_extracts_article_text_from_sample_pages(spark, samples):
    def extract_article(page_html):
        blocks = re.split(
            "</?p>|</?h1>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = (
        pq.read_table(samples / "sf0.01/pages.parquet").sort_by("page_id").to_pylist()
    )
    expected = [
        (
            page["page_id"],
            page["url"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in pages
    ]
    assert values(page_texts(spark, str(samples / "sf0.01"))) == expected
