"""Test main text extraction. The pages are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalbox.llm.jobs import page_texts, read_corpus
from signalbox.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from signalbox.llm.min_cut import solve_min_cut
from tests.compare import assert_rows_equal, sample_folder
from tests.llm.corpus import random_text, table
from tests.llm.sites import Site

ONE, TWO, NOISE = (f"{random_text(seed, 40)}." for seed in range(3))
ARTICLE_HTML = f"<h1>Head</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
BODY_HTML = ARTICLE_HTML.removeprefix("<h1>Head</h1>")
EXPECTED_TEXT = f"Head {ONE} Yes. {TWO}"
LINKS_HTML = "<ul>" + '<li><a href="/a">Some page</a>' * 5 + "</ul>"
REPLY_HTML = f"<div><span>Ana</span><p>{NOISE}</p></div>"
PRIOR = np.array(list(PRIOR_WEIGHTS.values()))

LAYOUTS = {
    "tags": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
    "classes": f'<div id="cookieNotice">{NOISE}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="comments"><article><p>{NOISE * 9}</p></article></div>',
    "unmarked": f"<div>{LINKS_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>&copy; Site</div>",
    "unmarked replies": f"<div>{ARTICLE_HTML}</div><div><div><p>{NOISE}</div><div><p>{NOISE}</div></div>",
    "tagged": f'<article class="tag-social">{ARTICLE_HTML}</article><div id=comments>{NOISE * 9}</div>',
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Weather today<tr><td>&copy; Site</table>",
    "bare": f"<title>Title</title>{ARTICLE_HTML}",
    "wrapped": f'<body class="nav-open"><form><div class="has-sidebar"><main>{ARTICLE_HTML}</main>'
    f'<div class="sidebar">{NOISE}</div></div></form>',
    "interrupted": f"<article><header><h1>Head</h1></header><p>{ONE}<div class=ad>{NOISE}</div>"
    f"<p>Yes.<form><label>Mail</label><button>Go</button></form><p hidden>{NOISE}<p>{TWO}",
    "scripted": f'<script>a="<p>{NOISE}</p>"</script><!-- <p>{NOISE} --><style>p{{}}</style>'
    f'<article title="a>b"><svg><text>x</text></svg>{ARTICLE_HTML}</b></div><noscript>On</noscript>',
    "sections": f"<div>{LINKS_HTML}</div><div><h1>Head</h1><section><p>{ONE}<p>Yes.</section>"
    f"<section><p>{TWO}</section></div><div>Buy now</div>",
    "headline apart": f"<div>{LINKS_HTML}</div><div><div><h1>Head</h1></div><div>{BODY_HTML}</div></div>"
    "<div>Buy now</div>",
    "wrapped paragraphs": f"<div>{LINKS_HTML}</div><div><h1>Head</h1><div><p>{ONE}</div>"
    f"<div><p>Yes.</div><div><p>{TWO}</div></div><div>Buy now</div>",
    "line breaks": f"<div>Buy this thing now.</div><div><h1>Head</h1>{ONE}<br>Yes.<br>{TWO}</div>",
    "list": f"<div>{LINKS_HTML}</div><div><h1>Head</h1><ol><li>{ONE}<li>Yes.<li>{TWO}</ol></div>",
    "sidebar in main": f"<main><article>{ARTICLE_HTML}</article><div><h3>More</h3><p>{NOISE}</div></main>",
    "inline advert": f"<article>{ARTICLE_HTML}<span class=ad>{NOISE}</span></article>",
    "in two parts": f"<div>{LINKS_HTML}</div><div class=text><h1>Head</h1><p>{ONE}</div>"
    f"<div class=ad>{NOISE}</div><div class=text><p>Yes.<p>{TWO}</div>",
    "own header": f"<div class=post-header><h1>Head</h1></div><div class=post-body>{BODY_HTML}</div>",
    "site name": f"<div><h1>Site</h1>{LINKS_HTML}</div><div><h2>Head</h2>{BODY_HTML}</div>",
    "grid": f"<div class=col-8>{ARTICLE_HTML}</div><div class=col-4><h3>Us</h3><p>{NOISE}</div>",
    "generated names": f"<div>{LINKS_HTML}</div><div><h1>Head</h1><div class=css-1ad4x>{BODY_HTML}",
    "long thread": f"<div>{ARTICLE_HTML}</div><ol>{f'<li><div>Ana</div><p>{NOISE}' * 30}</ol>",
    "thread in article": f"<article>{ARTICLE_HTML}<div><h3>Replies</h3>{REPLY_HTML * 2}</div></article>",
    "links in article": f"<article>{ARTICLE_HTML}<div><h3>Read on</h3>{LINKS_HTML}</div></article>",
}


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_block_classifier(read_corpus(spark, sample_folder("sf0.01"), "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, fitted):
    assert not np.allclose(fitted, PRIOR)
    assert (
        extract_page_text(LAYOUTS[layout], fitted, 2)
        == extract_page_text(LAYOUTS[layout], PRIOR, 2)
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("style", "share"), [("tags", 1), ("classes", 1), ("opaque", 0.9), ("bare", 0.9)]
)
def test_generalizes_to_unseen_sites(style, share, fitted):
    sites = [Site(seed, style) for seed in range(5000, 5200)]
    assert sum(
        extract_page_text(site.html, fitted, 2) == site.text for site in sites
    ) >= share * len(sites)


@pytest.mark.parametrize(
    "body",
    [
        f"<p>{ONE}</p>{REPLY_HTML * 3}<p>{TWO}</p>",
        f"<p>{ONE * 2}</p><div><div>By Ana</div><p>{TWO}</p><p>{ONE}</p></div>",
        f"<p>{ONE}</p>" + f"<section><h2>Part</h2><p>{TWO}</p></section>" * 3,
        f"<p>{ONE}</p><table>{f'<tr><td>Term<td>{TWO}' * 3}</table>",
        f"<p>{ONE}</p><ol>{f'<li><b>Step</b><p>{TWO}' * 3}</ol>",
        f"<p>{ONE}</p>" + f"<div><p>Consider this:</p><p>{TWO}</p></div>" * 2,
    ],
    ids=["interview", "byline", "sections", "table", "steps", "lead-ins"],
)
def test_keeps_article_content_that_resembles_comment_thread(body, fitted):
    page = f"<nav>{LINKS_HTML}</nav><article><h1>Head</h1>{body}</article>"
    assert extract_page_text(page, fitted, 2).split() == [
        "Head",
        *re.sub("<[^>]*>", " ", body).split(),
    ]


def test_smoothing_keeps_low_scoring_block_between_content_blocks():
    link_text = "The full report says the same."
    page = f'<div><p>{ONE}</p><p><a href="/more">{link_text}</a></p><p>{TWO}</p></div>'
    assert extract_page_text(page, PRIOR, 0) == f"{ONE} {TWO}"
    assert extract_page_text(page, PRIOR, 2) == f"{ONE} {link_text} {TWO}"


def test_min_cut_matches_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        gains = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randrange(7))
            for _ in range(rng.randrange(14))
        ]
        objective = {
            labels: (
                sum(gain for gain, selected in zip(gains, labels) if selected)
                - sum(weight for u, v, weight in edges if labels[u] != labels[v]),
                -sum(labels),
            )
            for labels in product([False, True], repeat=7)
        }
        assert tuple(solve_min_cut(gains, edges)) == max(objective, key=objective.get)


HTML_FRAGMENTS = (
    "< > </ <!-- <p> </p> <li> <td> <a href=x> <svg/> <select> <script> <nav> <h1>"
)
HTML_FRAGMENTS += ' " = &# a &#x110000;'


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), " "]), max_size=25).map("".join)
)
def test_normalizes_whitespace_for_arbitrary_markup(page):
    text = extract_page_text(page, PRIOR, 2)
    assert text == " ".join(text.split())


def test_edge_case_pages(spark):
    cases = {
        "<article><p> a&amp;amp;\n\t<b>b</b>c&nbsp;&#x1F689;<br>1 < 2</p>": "a&amp; bc 🚉 1 < 2",
        "<article>" + f"<div><p>{ONE}" * 20_000: " ".join([ONE] * 20_000),
        "<article><p>x &#" + "9" * 5000 + ";" + "<a " * 50_000: "x �",
        f"<nav>{LINKS_HTML}</nav>": "",
        "": "",
        None: "",
    }
    schema = "page_id long, url string, html string"
    pages_df = table(spark, [(None, None, page) for page in cases] * 2, schema)
    assert_rows_equal(
        extract_main_text(pages_df),
        [(None, None, text, len(text)) for text in cases.values()] * 2,
    )
    assert extract_main_text(table(spark, [], schema)).collect() == []


def test_job_extracts_article_element_from_sample_pages(spark):
    data_dir, expected = sample_folder("sf0.1"), []
    for page_id, url, page in read_corpus(spark, data_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, data_dir), expected)
