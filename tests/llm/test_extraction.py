"""Tests for main-text extraction. All pages and reader comments are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import index_by_id, create_df, prose, read_sample_table
from tillbook.llm.extraction import extract_main_text, main_text
from tillbook.llm.queries import page_texts

PAGES_SCHEMA = "page_id long, url string, html string"
STORY, OTHER = prose(1, 40), prose(2, 60)
LINKS = "".join(f'<li><a href="/{n}">section {n}</a>' for n in range(5))

CASES = {
    "furniture": (
        f"""<title>t</title><body class="has-sidebar"><header><h1>Site</h1></header>
        <nav>{LINKS}</nav><div id="cookieNotice">{OTHER}</div>
        <div class="page with-comments"><main><article>
        <header><h1>Title</h1></header><div class="body"><p>{STORY}<span class="ad">Buy</span>
        <div class="ad-slot-3">{OTHER}</div><p hidden>secret</p><form><label>Name</label></form>
        <div><ul>{LINKS}</ul></div><p>End.</div><footer>Share</footer>
        <section class="comments"><article><p>{OTHER} {OTHER}</article></section></article></main>
        <aside>{OTHER}</aside></div><footer>{OTHER}</footer>""",
        f"Title\n{STORY}\nEnd.",
    ),
    "references and white space": (
        "<p> a &amp;amp;\n\t b&nbsp;&#x1F600; &lt;p&gt; &am <b>bo</b>ld<br>next 1 < 2 </p><p> </p>",
        "a &amp; b 😀 <p> &am bold\nnext 1 < 2",
    ),
    "markup inside scripts, comments and attributes": (
        '<script>var t="</p><p>no";</script><!-- <p>no --><P title="a>b">yes<STYLE>p{}</STYLE>',
        "yes",
    ),
    "lists, tables, quotes and links belong to the article": (
        f"""<div class=story><p>{STORY}<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>
        <blockquote>{OTHER} {OTHER}</blockquote><p><a href=x>source</a></p>tail</div>
        <div>x</div>""",
        f"{STORY}\none\ntwo\na\nb\nc\n{OTHER} {OTHER}\nsource\ntail",
    ),
    "a layout table": (
        f"<table><tr><td><p>About us</td><td><p>{STORY}<p>End.</td><td>Imprint</td></table>",
        f"{STORY}\nEnd.",
    ),
    "a headline above the body, among unnamed boxes": (
        f"""<div><p>Welcome</div><div><h1>Title</h1><div><p>{STORY}</div></div>
        <div><div><p>{prose(3, 30)}</div><div><p>Me too</div></div>""",
        f"Title\n{STORY}",
    ),
    "instalments": (
        f"<div class=text><p>{STORY}</div><div class=x><p>Buy</div><div class=text><p>End.</div>",
        f"{STORY}\nEnd.",
    ),
    "divisions as paragraphs": (
        f"<div><div>{STORY}</div><div>End.</div></div>",
        f"{STORY}\nEnd.",
    ),
    "a page inside one form": (
        f"<form><nav>x</nav><main><p>{STORY}</main></form>",
        STORY,
    ),
    "a wrapper named after the sidebar that it also holds": (
        f"""<div class="site fixed-header"><div class="content-sidebar-wrap">
        <main><p>{STORY}</main><div class=sidebar><p>{OTHER}</div></div></div>""",
        STORY,
    ),
    "an article named after its open discussion": (
        f"""<header><h1>Site</h1></header><div class="nav-closed">
        <article class="post comments-open"><h1>Title</h1><p>{STORY}
        <div class=comments><article><h1>Re</h1><p>{OTHER}</article></div></article></div>""",
        f"Title\n{STORY}",
    ),
    "a teaser with a headline of its own": (
        f"""<div><h1>Title</h1><p>{STORY}
        <div class=related><article><h1>Next</h1><p>{OTHER}</article></div></div>""",
        f"Title\n{STORY}",
    ),
    "a hidden main element": (
        f"<div hidden><main>{OTHER}</main></div><p>{STORY}",
        STORY,
    ),
    "a heading closed by another level's tag": (
        f"<article><h1>Title</h1><h3 class=share>Share</h4>{STORY}</article>",
        f"Title\n{STORY}",
    ),
    "an inline tag closed inside a later block": (
        f"<font><article><h1>Title</h1></font><p>{STORY}<p>End.</article><div>Imprint</div>",
        f"Title\n{STORY}\nEnd.",
    ),
    "a link left open before a menu": (
        f"<article><p>{STORY}</p><a name=end><nav>{LINKS}</nav></article>",
        STORY,
    ),
    "a bookmark left open above the text": (
        f"<div><a name=top><p>{STORY}</div>",
        STORY,
    ),
    "no article": (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
    "no markup": ("just text", "just text"),
    "stray and unfinished tags": (
        "</div></p><p>kept</i></p><p>too<a href='",
        "kept\ntoo",
    ),
    "deep nesting": ("<div>" * 20_000 + "deep" + "<b>" * 20_000, "deep"),
    "a huge reference": ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
    "a very long article": (
        f"<article>{f'<p>{STORY}' * 5000}",
        "\n".join([STORY] * 5000),
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text_from_single_page(case):
    html, expected = CASES[case]
    assert main_text(html)[0] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*'<>=" &;x', *"</ <!-- p li td div a form script".split()])
    )
)
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = main_text("".join(fragments))[0]
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_long_class_names_produce_short_distinct_paths():
    def get_dom_path(class_name):
        text, path, _ = main_text(
            f"<div class={class_name}><article><p>{STORY}</article></div>"
        )
        assert text == STORY and len(path) < 100
        return path

    prefix = "x" * 100_000
    assert (
        get_dom_path(f"{prefix}y")
        == get_dom_path(f"{prefix}y1234")
        != get_dom_path(f"{prefix}z")
    )


def test_host_consensus_selects_article_over_longer_comments(spark, as_on_a_cluster):
    def build_page(number, article, comments):
        return f'<div class="k{number:04} odd"><p>{article}</div><div class=z><p>{comments}</div>'

    misleading_html = build_page(9, "Brief.", OTHER)
    rows = [
        (n, f"https://News.example.org:80/{n}", build_page(n, STORY, "ok"))
        for n in range(6)
    ]
    rows += [
        (n, "http://news.example.org", f"<section><p>{OTHER}</section>") for n in (6, 7)
    ]
    rows += [
        (10, "https://user@news.example.org?q", misleading_html),
        (11, "https://other.example.org/", misleading_html),
        (12, None, misleading_html),
        (13, "https://news.example.org/rare", f"<article>{STORY}</article>"),
        (14, "not a url", None),
    ]
    df = create_df(spark, [*rows, *rows[-5:], (None, None, "no id")], PAGES_SCHEMA)
    actual = index_by_id(
        extract_main_text(df.withColumns(dict.fromkeys(["host", "text"], F.lit("x"))))
    )
    assert {
        page_id: (row.text, row.by_consensus) for page_id, row in actual.items()
    } == {
        **dict.fromkeys(range(6), (STORY, True)),
        **dict.fromkeys([6, 7], (OTHER, True)),
        10: ("Brief.", True),
        11: (OTHER, False),
        12: (OTHER, False),
        13: (STORY, False),
        14: ("", False),
    }
    assert actual[10].path == "/div.k"


def test_empty_table(spark):
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).count() == 0


def test_page_texts_query_extracts_article_from_each_sample_page(spark, medium_source):
    actual = index_by_id(page_texts(spark, medium_source))
    for page in read_sample_table(medium_source, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<b>|<br>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        assert actual.pop(page["page_id"])[1:4] == (page["url"], text, len(text))
    assert not actual
