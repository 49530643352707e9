"""Tests for HTML main text extraction. All inline pages in these tests are synthetic."""

import re
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pytest

from makeready.llm.html.boosting import fit_trees, predict_log_odds
from makeready.llm.html.extraction import (
    generate_synthetic_examples,
    decode,
    extract_main_text,
    page_texts,
    train_extractor,
)
from makeready.llm.html.layouts import composed_page
from makeready.llm.tables import read_corpus
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

FIRST_PARAGRAPH = "The council met on Monday and agreed, after a long debate, to repair the old bridge."
SECOND_PARAGRAPH = "Work is to start in spring, and drivers should expect delays until the end of the year."
ARTICLE_HTML = (
    f"<h1>Bridge to be repaired</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Bridge to be repaired\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
COMMENT_HTML = "<p>I have said for years that this should be done, and nobody ever listened to me.</p>"

CASES = [
    (
        f"<header><h1><a href=/>Gazette</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}"
        f"</article><section id=comments><h2>Comments</h2>{COMMENT_HTML * 9}</section></main>"
        f"<aside>{COMMENT_HTML}</aside><footer>&copy; The Gazette</footer>",
        ARTICLE_TEXT,
    ),
    (
        f"<div class=cookieBar>We use cookies to give you the best service that we possibly can."
        f"</div><div class='page with-sidebar'><div id=story>{ARTICLE_HTML}</div><div class=side-col>"
        f"{COMMENT_HTML}{NAV_LINKS_HTML}</div></div>",
        ARTICLE_TEXT,
    ),
    (
        f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>Imprint</div>",
        ARTICLE_TEXT,
    ),
    (
        f"<form><table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint and contact</table></form>",
        ARTICLE_TEXT,
    ),
    (
        f"<article><header><h1>Bridge to be repaired</h1></header><p>{FIRST_PARAGRAPH}<div class=ad-slot>"
        f"{COMMENT_HTML}</div><p>{SECOND_PARAGRAPH}<button>Share</button><form><p>Join our list<input></form>"
        f"<aside>{COMMENT_HTML}</aside><div class=comment>{COMMENT_HTML}</div></article>",
        ARTICLE_TEXT,
    ),
    (
        f"<title>T</title><ARTICLE data-x='a>b'>{ARTICLE_HTML}<script>x='</article>'</script><!-- <p>c -->"
        "<p hidden>No</p><p style='display: none'>No<p> Fish\n&amp;\t<i>ch</i>ips &lt;b&gt; 1 < 2"
        "<br>&#x1F600;<svg><text>No</text></svg><ul><li>One<li>Two</ul>",
        f"{ARTICLE_TEXT}\nFish & chips <b> 1 < 2\n😀\nOne\nTwo",
    ),
    (
        f"<article>{ARTICLE_HTML}{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>",
        ARTICLE_TEXT + f"\n{FIRST_PARAGRAPH}" * 20_000,
    ),
    ("<div>" * 5000 + ARTICLE_HTML, ARTICLE_TEXT),
    (f"<article>{ARTICLE_HTML}</article><a href='" + "<a " * 50_000, ARTICLE_TEXT),
    (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    (f"<nav>{NAV_LINKS_HTML}</nav><footer>Imprint &#{'9' * 5000};</footer>", ""),
    ("", ""),
    (None, ""),
]


@pytest.fixture(scope="module")
def trees(spark):
    return train_extractor(generate_synthetic_examples(spark))


def extract_texts(spark, trees, pages):
    pages_df = make_df(spark, "page_id bigint, html string", list(enumerate(pages)))
    return [
        row.text
        for row in extract_main_text(pages_df, trees).orderBy("page_id").collect()
    ]


@pytest.fixture(scope="module")
def results(spark, trees):
    return extract_texts(spark, trees, [html for html, _ in CASES])


@pytest.mark.parametrize("number", range(len(CASES)))
def test_extracts_main_text_from_handwritten_pages(results, number):
    assert results[number] == CASES[number][1]


def test_accuracy_on_held_out_layouts(spark, trees):
    pages, expected_texts = zip(*map(composed_page, range(10_000, 10_500)))
    actual_texts = extract_texts(spark, trees, pages)
    assert (
        sum(
            actual.split() == expected.split()
            for actual, expected in zip(actual_texts, expected_texts)
        )
        >= 450
    )


def test_decoding_finds_the_best_consistent_labelling():
    rng = Random(6)
    for _ in range(50):
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        log_odds = [rng.uniform(-3, 3) for _ in parents]
        labellings = product([False, True], repeat=len(parents))
        consistent = (
            labels
            for labels in labellings
            if (np.take(labels, parents) >= labels).all()
        )
        assert decode(parents, log_odds) == list(
            max(consistent, key=lambda labels: np.dot(labels, log_odds))
        )


def test_boosting_learns_a_feature_interaction():
    features = np.random.default_rng(1).random((3, 4000))
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = fit_trees(features[:, :3000], labels[:3000], count=20, depth=3)
    assert (
        (predict_log_odds(trees, features[:, 3000:]) > 0) == labels[3000:]
    ).mean() > 0.95


def test_handles_null_ids_conflicting_columns_and_empty_input(spark, trees):
    pages = make_df(
        spark, "page_id bigint, html string", [(None, f"{ARTICLE_HTML}<p>😀")] * 2
    )
    result = extract_main_text(
        with_conflicting_columns(pages, "text", "n_chars"), trees
    )
    assert_rows_equal(
        result.select("text", "n_chars"),
        [(f"{ARTICLE_TEXT}\n😀", len(ARTICLE_TEXT) + 2)] * 2,
    )
    assert extract_main_text(pages.limit(0), trees).collect() == []


def test_full_dataset_matches_article_tag_text(spark, small_data):
    def extract_article_text(html):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        blocks = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, blocks))

    pages = read_corpus(spark, small_data, "pages").collect()
    expected = [(page.page_id, extract_article_text(page.html)) for page in pages]
    assert_rows_equal(page_texts(spark, small_data).select("page_id", "text"), expected)
