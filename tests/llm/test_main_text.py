import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthline.llm.main_text import composite_density, extract_main_text, main_text
from hearthline.llm.queries import page_main_texts
from tests.llm.support import generate_text
from tests.support import collect_rows

A, B, C = (generate_text(seed, 60) for seed in "abc")
NOISE = generate_text("noise", 25, "bb")
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{number}">Section {number}</a>' for number in range(8)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p>"
ARTICLE_TEXT = f"Title {A} Yes. {B}"
COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader</a><p>{generate_text(seed, 50, "bb")}</p></div>'
    for seed in range(6)
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <a href> <li> <td> <h1> <nav> <![x <!-- <script> x &# < >".split()


def test_links_lower_composite_density():
    assert composite_density(100, 4, 0, 0, 0.1) == pytest.approx(
        25 * math.log(400) / math.log(math.log(10 + math.e))
    )
    assert (
        composite_density(100, 4, 0, 0, 0.1) > composite_density(100, 4, 30, 1, 0.1) > 0
    )
    assert (
        composite_density(100, 4, 100, 4, 0.1)
        == composite_density(0, 4, 0, 0, 0.1)
        == 0
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{NOISE}</header><nav><ul>{NAV_LINKS_HTML}</ul></nav><article>{ARTICLE_HTML}</article><footer>{NOISE}",
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{NOISE}</div><div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></div><p>{NOISE}",
        f'<div class="post">{ARTICLE_HTML}</div><section id="userComments">{COMMENTS_HTML * 20}</section>',
        f'<div class="text has-sidebar">{ARTICLE_HTML.replace("h1", "h2")}</div><div id="cookie_bar">{NOISE}</div>',
        f"<main><h1>Title</h1><div><p>{A[:6]}</p></div><div><p>{A[6:]}<p>Yes.</div><div><p>{B}</p></div></main>",
        f"<div>{ARTICLE_HTML}<div>Share: <a href=m>mail</a>, <a href=c>chat</a></div><div><a href=b>Buy now</a></div><a hre",
        f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<td>{NOISE}</table>",
        f'<form><div class="sidebar-left"><div>{ARTICLE_HTML}</div><div class="sidebar"><p>{NOISE}</div></div></form>',
        f'<main><article>{ARTICLE_HTML}<div class="ad-slot">{NOISE}</div><form>Join <input></form><article>{NOISE}</article>',
        f"<article>{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul><script>'</p>'</script><p hidden>{NOISE}</p><!-- {NOISE} --></article>",
        f"<article><header><h1>Title</h1></header><section><p>{A}</section><div><p>Yes.<p>{B}</div></article>",
        f"<div><h1>Title</h1><p>{A}</p><div><p>Yes.</p><p>{B}</p></div></div><div>{NOISE}</div>",
        f"<title>Site</title><h1>Title</h1><div><p>{A}</p><p>Yes.</p><p>{B}</p></div><div><ul>{NAV_LINKS_HTML}</ul></div>",
        f"<ul>{NAV_LINKS_HTML}</ul><div>Title<br>{A}<br><br>Yes.<br>{B}</div><div>Imprint</div>",
        f"<div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div><h3>6 replies</h3>{COMMENTS_HTML}</div>",
        f"<div><h1>Title</h1><div><p>{A}<p>Yes.<p>{B}</div><div><ol>{COMMENTS_HTML.replace('div>', 'li>')}</ol></div></div>",
        f"<title>Title | S</title><div><h2>Title</h2><div><p>{A}</div><div><p>Yes.<p>{B}</div></div><p>{NOISE}",
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


def test_site_name_above_navigation_is_not_treated_as_headline():
    assert (
        main_text(
            f"<div><h1>Site</h1><p>{NOISE[:60]}</p><ul>{NAV_LINKS_HTML}</ul></div><div><p>{A}</p></div>"
        )
        == A
    )


def test_dated_article_and_sibling_are_not_treated_as_comment_thread():
    columns_html = f"<div><time>May</time><p>{A}<p>{B}<p>{C}</div><div><b>More</b><ul>{NAV_LINKS_HTML}</ul></div>"
    assert (
        main_text(f"<div>{NOISE}</div><div>{columns_html}</div>") == f"May {A} {B} {C}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{COMMENTS_HTML}</div>",
        f"<article>{ARTICLE_HTML}<div>{COMMENTS_HTML}</div></article>",
        f"<div>{ARTICLE_HTML}<div><p><b>Q:</b> {C}<p><b>A:</b> {NOISE}</div></div>",
        f"<div>{ARTICLE_HTML}<div><ul><li><b>One</b> {C}<li><b>Two</b> {NOISE}</ul></div></div>",
        f"<div>{ARTICLE_HTML}<div><section><h4>One</h4><p>{C}</section><section><h4>Two</h4><p>{NOISE}</section></div></div>",
    ],
)
def test_forums_interviews_lists_and_sections_are_not_treated_as_comments(page):
    assert main_text(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


def test_blocks_meeting_threshold_are_concatenated_in_document_order():
    page = f"<div><p>{A}</p></div><div><ul>{NAV_LINKS_HTML}</ul>Buy now</div><div><p>{B}</p><p>{C[:200]}</p></div><p>Imprint</p>"
    assert main_text(page) == f"{A} {B} {C[:200]}".strip()


def test_entities_are_decoded_once_and_only_block_elements_split_words():
    page = "<article><h1> A&amp;lt;B </h1><p>un<b>bro</b>ken\n\t&#x1F600;&eacute;<ul><li>x<li><a href=y>y</a></ul>z"
    assert main_text(page) == "A&lt;B unbroken \U0001f600é x y z"


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    cases = [
        (0, None, ""),
        (1, "", ""),
        (2, f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><footer>{NOISE}</footer>", ""),
        (3, "<div>" * 20_000 + "deep", "deep"),
        (4, "<p>" + long_text.replace(" ka", "<p>ka"), long_text),
        (5, "<p>&#" + "9" * 5_000 + ";", "�"),
        *[(None, "no markup \U0001f600", "no markup \U0001f600")] * 2,
    ]
    pages = spark.createDataFrame(
        [case[:2] for case in cases], "page_id long, html string"
    )
    pages = pages.withColumns({"text": F.lit(1), "n_chars": F.lit("mine")})
    actual = extract_main_text(pages).orderBy(F.asc_nulls_last("page_id")).collect()
    assert actual == [(page_id, text, len(text)) for page_id, _, text in cases]
    assert collect_rows(extract_main_text(pages.where("page_id < 0"))) == []


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article_text(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    actual = {
        row["page_id"]: row["text"]
        for row in collect_rows(page_main_texts(spark, sample_dir))
    }
    assert actual == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }
