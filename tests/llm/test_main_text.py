"""Tests for main text extraction. The HTML pages in this file are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerchef.llm.arrays import Ragged
from offerchef.llm.html_blocks import extract_leaf_blocks
from offerchef.llm.main_text import MainTextExtractor, vectorize_blocks
from offerchef.llm.page_examples import generate_synthetic_pages
from offerchef.llm.queries import page_main_text
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import ProseGenerator, make_df

PAGE_SCHEMA = "page_id long, html string, text string"
ONE, TWO, ASIDE = (ProseGenerator(seed).text(45) for seed in range(3))
ARTICLE_HTML = (
    f"<h1>Soup of the day</h1><p>{ONE}</p><h2>Method</h2><p>Stir.</p><p>{TWO}</p>"
)
ARTICLE_TEXT = f"Soup of the day\n\n{ONE}\n\nMethod\n\nStir.\n\n{TWO}"
NAV_LINKS_HTML = "<ul><li><a href=/>Start</a><li><a href=/a>All soups</a><li><a href=/b>Shop</a></ul>"


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.fit(make_df(spark, [], PAGE_SCHEMA))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a <b>b</b>c<br>d\n\t e<p>f</p>g", ["a bc d e", "f", "g"]),
        ("<P>&lt;b&gt; &amp;amp; &#x1F372;&#233;&nbsp;&copy</P>", ["<b> &amp; 🍲é ©"]),
        ('a<script>x="</p><p>"</SCRIPT >b<style>p{}</style><!-- <p>c -->d', ["abd"]),
        ("<div title=\"1 > 0\" data-x='<p>'>a < b</div></div></span>c", ["a < b", "c"]),
        (
            "<!DOCTYPE html><title>t</title><ul><li>a<li>b</ul><svg/>c<p",
            ["a", "b", "c"],
        ),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_extracts_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@pytest.mark.parametrize(
    "part", ["<div>", "</div>", "<a ", '<a b="', "<!--", "<svg>", "<", "&"]
)
def test_parses_pathological_markup_in_linear_time(part):
    assert extract_leaf_blocks(f"<p>first</p>{part * 200_000}")[0].text == "first"


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/pax=\"'&; ", "li", "td", "<p>", "</p>", "<li>", "<tr>"])
    )
)
def test_blocks_are_always_non_empty_with_normalized_whitespace(parts):
    for block in extract_leaf_blocks("".join(parts)):
        assert block.text == " ".join(block.text.split()) != ""


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>The Ladle</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
        f"<section id=comments><article><p>{ASIDE}</p></article></section></main>"
        f"<aside><p>{ASIDE}</p></aside><form><label>Mail</label></form><footer>{ASIDE}</footer>",
        f"<div id=cookieBar>{ASIDE}</div><div class=top-menu>{NAV_LINKS_HTML}</div>"
        f"<div class=postBody>{ARTICLE_HTML}<div class=ad-slot>{ASIDE}</div></div>"
        f"<div class=reader-comment><p>{ASIDE}</p></div>",
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© The Ladle</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr></table><div>© The Ladle</div>",
    ],
    ids=["elements", "class names", "no hints", "table"],
)
def test_extracts_article_without_boilerplate(extractor, page):
    assert extractor.main_texts(pa.array([f"<html><body>{page}"])) == [ARTICLE_TEXT]


def test_accuracy_on_unseen_layouts(extractor):
    pages = generate_synthetic_pages(300, seed=99)
    logits = extractor.labeller.logits(
        Ragged.from_rows([vectorize_blocks(blocks) for blocks, _ in pages])
    )
    assert (
        (logits > 0) == [label for _, labels in pages for label in labels]
    ).mean() > 0.99


def test_handles_null_empty_and_long_pages(spark, extractor):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML * 1000}</article>"
    rows = [
        (1, None, "old"),
        (2, "", None),
        (2, "", None),
        (None, long_page, None),
        (3, "<p> ", None),
    ]
    extracted_df = extractor.extract(make_df(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "text", "n_chars"
    )
    text = "\n\n".join([ARTICLE_TEXT] * 1000)
    assert_same_rows(
        extracted_df,
        [(page_id, "", 0) for page_id in (1, 2, 2, 3)] + [(None, text, len(text))],
    )


def test_extracts_articles_from_sample_pages(spark, large_dir):
    expected = []
    for page_id, url, page in read_rows(large_dir, "pages"):
        parts = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_main_text(spark, large_dir), expected)
