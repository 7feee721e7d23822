"""Tests for main text extraction. All inline HTML pages are synthetic."""

from __future__ import annotations

import html
import re
import time

import numpy as np
import pytest

from blotter.llm.boosting import fit_boosted_trees
from blotter.llm.dom import Page
from blotter.llm.extraction import extract_main_text, fit_extractor, predict_main_texts
from blotter.llm.frames import read_corpus
from blotter.llm.page_features import DomForest
from blotter.llm.page_layouts import DROP, KEEP, PageComposer
from blotter.llm.queries import page_texts
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import to_multiset, frame, sample_dir

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after three weeks of repairs, and the first ferry left shortly before dawn. "
    * 2
)
SECOND_PARAGRAPH = "Engineers said that the new wall should last for fifty years, provided that it is inspected every spring."
ARTICLE_HTML = (
    f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}<p>Read <a href=/r>the report</a>."
)
ARTICLE_HTML += f"<h2>Cost</h2><ul><li>Stone<li>Steel</ul><p>{SECOND_PARAGRAPH}"
EXPECTED_TEXT = f"Harbour reopens {FIRST_PARAGRAPH}Read the report. Cost Stone Steel {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 5 + "</ul>"
COMMENT_HTML = f"<p>{'I have lived here for years and I never thought that they would finish it. ' * 4}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h3>Comments</h3>{f'<article>{COMMENT_HTML}</article>' * 4}</section></main>"
    f"<aside>{COMMENT_HTML}</aside><footer><p>© The Gazette</footer>",
    "class names": f"<div class='page has-sidebar'><div class=cookieBanner>We use cookies. <button>OK</button></div>"
    f"<div id=top-menu>{NAV_LINKS_HTML}</div><div class=post-body>{ARTICLE_HTML}</div><div class=sidebar>{COMMENT_HTML}</div>"
    f"<div class=comment-list><div class=comment-body>{COMMENT_HTML}</div></div><div class=site-footer>Imprint</div></div>",
    "insets": f"<article>{ARTICLE_HTML}<div class=ad-slot>Buy boats now, and pay nothing until May.</div>"
    f"<aside>{NAV_LINKS_HTML}</aside><form><label>Your address</label><input><button>Join</button></form>"
    f"<p style='display: none'>Unseen</p><div class=comments>{COMMENT_HTML * 3}</div></article>",
    "anonymous": f"<div class=c1>{NAV_LINKS_HTML}</div><div class=c2><div class=c3>{ARTICLE_HTML}</div>"
    f"<div class=c4><h3>More</h3>{NAV_LINKS_HTML}</div>"
    "</div><div class=c5>© The Gazette <a href=/i>Imprint</a> <a href=/p>Privacy</a></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table><div><a href=/>Home</a> | <a href=/c>Contact</a></div>",
    "inside a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div id=content>{ARTICLE_HTML}</div><footer>Imprint</footer></form>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model():
    return fit_extractor()


def extract_all_text(markup):
    forest = DomForest([Page(markup)])
    return forest.joined(forest.chars > 0)[0]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>un<b>bro</b>ken<br>line<p>a &amp;lt; &#x1F600;&nbsp;&copy 1 < 2",
            "unbroken line a &lt; 😀 © 1 < 2",
        ),
        (
            "<title>t</title><SCRIPT>x = '</p>'</SCRIPT><style>p{}</style><!-- <p>no -->yes<!-->!",
            "yes!",
        ),
        (
            "<a title='a > b' href=x>link</a> <i>next</i><svg/>on<div\nid=x>\n\tblock</div>end<script>open",
            "link nexton block end",
        ),
        (
            "</div></p>stray<![CDATA[x]]><?pi?> &#" + "9" * 5000 + ";<a href='cut",
            "stray �",
        ),
    ],
)
def test_strips_markup(markup, text):
    assert extract_all_text(markup) == text


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<a ", "<!--", "<script ", "</b>", "<li><ul>", "<a b='", "<span>x</p>"],
)
def test_pathological_markup_does_not_take_quadratic_time(model, piece):
    start_time = time.process_time()
    predict_main_texts([piece * 20_000], model)
    assert time.process_time() - start_time < 20


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.5) != (features[:, 1] > -0.5)
    model = fit_boosted_trees(features[:3000], labels[:3000], n_trees=20)
    assert ((model.log_odds(features[3000:]) > 0) == labels[3000:]).mean() > 0.96


def test_decode_finds_optimal_tree_consistent_labels():
    forest = DomForest([Page("<div><p>a</p><p>b<a>c</a></div><ul><li>d</ul>")])
    masks = (
        np.arange(2 ** len(forest.parents))[:, None] >> np.arange(len(forest.parents))
        & 1
    )[1::2]
    valid_masks = masks[(masks <= masks[:, forest.parents]).all(axis=1)]
    for log_odds in np.random.default_rng(1).normal(size=(50, len(forest.parents))):
        assert (
            forest.decode(log_odds) == valid_masks[(valid_masks @ log_odds).argmax()]
        ).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model) == [EXPECTED_TEXT]


@pytest.mark.parametrize(
    "frame_of", ["<article>{}</article>", "<div class=post-content>{}</div>"]
)
def test_preserves_article_content_without_boilerplate_markers(model, frame_of):
    fragments = [
        "<div>" * 12 + f"<p>{SECOND_PARAGRAPH}</p>" + "</div>" * 12,
        "<ol>" + "<li>Berth and timetable <a href=/t>here</a></li>" * 12 + "</ol>",
        "<section><h2>Fares</h2><p>They stay as they were.</p></section>",
        "<figure><img src=wall.jpg><figcaption>The new wall at low tide</figcaption></figure>",
    ]
    article = frame_of.format(ARTICLE_HTML + "</p>" + "".join(fragments))
    assert predict_main_texts(
        [f"<nav>{NAV_LINKS_HTML}</nav>{article}<footer>Imprint</footer>"], model
    ) == [extract_all_text(article)]


def test_precision_and_recall_on_held_out_layouts(model):
    forest = DomForest([Page(PageComposer(10**6 + i).page()) for i in range(400)])
    in_content, in_boilerplate = forest.above(
        *(
            np.array([marker in attrs for attrs in forest.attributes])
            for marker in (KEEP, DROP)
        )
    )
    expected_chars = forest.chars * in_content * (1 - in_boilerplate)
    predicted_chars = forest.chars * forest.decode(model.log_odds(forest.features()))
    assert np.minimum(expected_chars, predicted_chars).sum() > 0.96 * max(
        expected_chars.sum(), predicted_chars.sum()
    )


def test_extracts_articles_from_sample_pages(spark):
    actual_by_page = {
        row.page_id: (row.text, row.n_chars)
        for row in page_texts(spark, sample_dir("sf0.1")).collect()
    }
    for page in read_corpus(spark, sample_dir("sf0.1"), "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual_by_page[page.page_id] == (text, len(text))


def test_edge_cases(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>Imprint</footer>", ""),
        (f"<p>{LONG_TEXT}", LONG_TEXT),
    ]
    cases += [
        (ARTICLE_HTML, EXPECTED_TEXT),
        (ARTICLE_HTML, EXPECTED_TEXT),
        ("<article>Short.</article>", "Short."),
        (SECOND_PARAGRAPH, SECOND_PARAGRAPH),
    ]
    pages_df = with_conflicting_columns(
        frame(
            spark,
            "page_id bigint, html string, text string",
            [(None, case[0], "old") for case in cases],
        )
    )
    assert to_multiset(
        extract_main_text(pages_df, model).select("html", "text")
    ) == to_multiset(cases)
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
