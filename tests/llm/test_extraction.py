"""Main-text extraction tests. The inline pages are synthetic, and their layouts are not in the training data."""

from __future__ import annotations

import html
import re

import pytest

from tests.comparing import assert_rows
from tests.llm.made_up import generate_text
from topicloom.llm.extraction import extract_main_text, main_text, train_extractor
from topicloom.llm.kernels.page_blocks import extract_leaf_blocks
from topicloom.llm.page_labels import label_pages
from topicloom.llm.tables import read_pages

FIRST, SECOND, OTHER = (f"{generate_text(seed, 45)}." for seed in range(3))
LINKS = "".join(f"<li><a href='/{number}'>Section {number}</a>" for number in range(6))
LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1></header><nav><ul>{LINKS}</ul></nav><div id=cookieBar>{OTHER}</div>
        <main><article><h1>Title</h1><p>{FIRST}<div class="ad-slot">{OTHER}</div><p>Yes.<p>{SECOND}</article>
        <section id=comments><h3>2 comments</h3><article><p>{OTHER} {OTHER}</article></section></main>
        <aside><p>{OTHER}</aside><form><p>Sign up for our letters.<button>Go</button></form><footer>{OTHER}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="top-menu"><ul>{LINKS}</ul></div><div class="wrap">
        <div class="story"><h1>Title</h1><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div>
        <div class="user-comments"><div class="text">{OTHER}</div></div></div>
        <div class="right-rail"><p>{OTHER}</p></div></div><div id="siteFooter">About us</div>""",
    "bare": f"""<div><ul>{LINKS}</ul></div><div><div><h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p></div>
        <div><h4>More</h4><ul>{LINKS}</ul></div></div><div>&copy; The Site</div>""",
    "wrapped": f"""<form><nav>{LINKS}</nav><article><h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</article></form>""",
    "table": f"""<table><tr><td><a href=/>Home</a><br><a href=/x>News</a><td><h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}
        <tr><td>&copy; 1999 The Site</table>""",
}


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return train_extractor(
        label_pages(read_pages(spark, sample_tables).where("page_id % 2 = 0"))
    )


def test_blocks_decode_entities_collapse_whitespace_and_drop_hidden_text():
    page = """<title>no</title><style>p{}</style><script>a="</p>"</script><!-- no --><![odd]><p> A&amp;B &#x5C71;
        <b>bo</b>ld<br>next</i></div><p hidden>no<p>last &lt;p&gt;<noscript><p>no</p></noscript>"""
    assert [block.text for block in extract_leaf_blocks(page)] == [
        "A&B 山 bold next",
        "last <p>",
    ]


def test_extracts_exact_article_text_from_held_out_pages(spark, sample_tables, model):
    pages = extract_main_text(
        read_pages(spark, sample_tables).where("page_id % 2 = 1"), model
    ).collect()
    assert pages
    for page in pages:
        parts = re.search("(?s)<article>(.*)</article>", page.html)[1].split("<p>")
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        assert page.text == "\n\n".join(filter(None, blocks))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    assert main_text(LAYOUTS[layout], model).split("\n\n") == [
        "Title",
        FIRST,
        "Yes.",
        SECOND,
    ]


def test_learns_main_text_from_manual_labels(spark):
    def make_page(seed):
        return (
            f"<p>{generate_text(seed, 30)}</p><aside>{generate_text(-seed - 100, 9)}</aside>",
            generate_text(-seed - 100, 9),
        )

    custom_model = train_extractor(
        spark.createDataFrame(
            map(make_page, range(1, 30)), "html string, main_text string"
        )
    )
    assert main_text(make_page(40)[0], custom_model) == make_page(40)[1]


def test_handles_edge_case_pages(spark, model):
    long_html = "<article>" + f"<p><b>{FIRST}" * 5000
    pages = [
        (1, None),
        (2, ""),
        (None, "<<<"),
        (3, f"<nav>{LINKS}</nav>"),
        (4, long_html),
        (4, long_html),
        (5, "<div>" * 20_000),
    ]
    pages_df = spark.createDataFrame(pages, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    extracted_df = (
        extract_main_text(pages_df, model)
        .where("page_id IS NOT NULL")
        .select("page_id", "text")
    )
    assert_rows(
        extracted_df,
        [(1, ""), (2, ""), (3, ""), (5, ""), *[(4, "\n\n".join([FIRST] * 5000))] * 2],
    )
