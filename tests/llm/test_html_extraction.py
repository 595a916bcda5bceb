"""Tests for block parsing, the LSTM and main-text extraction. All inline pages are synthetic."""

import html
import re

import numpy as np
import pytest

from gapmart.llm import lstm
from gapmart.llm.html_blocks import extract_text_blocks
from gapmart.llm.html_extraction import extract_main_text, train_block_classifier
from gapmart.llm.settings import read_table
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import SCHEMAS, read_rows, with_colliding_columns

ARTICLE_LINES = [
    "Ferry returns to the river",
    "After two winters in dry dock, the old ferry carried its first passengers across on Monday.",
    "Yes.",
    "The council expects it to run every half hour until the new bridge opens in the autumn.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*ARTICLE_LINES)
NAV_LINKS_HTML = (
    "<ul><li><a href='/'>Home</a><li><a href='/'>News</a><li><a href='/'>Sport</a></ul>"
)
COMMENT_HTML = "<p>I took that ferry as a child, and I am very glad to see it back on the water.</p>"

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Town Crier</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article>{ARTICLE_HTML}<aside>Read our guide to the river.</aside>
        <section id="comments"><article>{COMMENT_HTML}</article></section></article></main>
        <form><label>Your address</label></form><footer>Imprint</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieBanner">{COMMENT_HTML}</div>
        <div id="menu">{NAV_LINKS_HTML}</div><div class="post-body">{ARTICLE_HTML}</div>
        <div class="ad-slot">Buy a boat</div><div class="comment-list">{COMMENT_HTML * 4}</div>
        <div class="sidebar">{COMMENT_HTML}</div>""",
    "bare": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div>&copy; Town Crier <a href="/">Contact</a></div>""",
}


@pytest.fixture(scope="module")
def labeller(spark, sample):
    return train_block_classifier(
        read_table(spark, sample, "pages").filter("page_id % 2 = 0")
    )


def run_extraction(spark, classifier, rows: list[tuple]) -> list[tuple]:
    pages_df = with_colliding_columns(make_df(spark, SCHEMAS["pages"], rows))
    return collect_sorted_rows(
        extract_main_text(pages_df, classifier), "page_id", "url", "text"
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a <b>b</b>c\n &amp;&nbsp;&#x1F600;<br>d<P>e", ["a bc & 😀", "d", "e"]),
        (
            '<script>x="</p>"</script><!-- <p>no --><style>p{}</style><title>no</title>a',
            ["a"],
        ),
        ('<p title="a>b">1 < 2 &lt;i&gt;</p></div></p>c', ["1 < 2 <i>", "c"]),
        ("<div hidden><p>no</div><svg/>a<span style='display: none'>no</span>", ["a"]),
        ("a<script>never closed", ["a"]),
        ("<div>" * 50_000 + "a" + "</i>" * 50_000 + "<a " * 50_000, ["a"]),
    ],
    ids=["inline", "unreadable", "broken", "hidden", "unclosed", "deep"],
)
def test_extracts_leaf_text_blocks(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_gradients_match_finite_differences_and_context_is_bidirectional():
    rng = np.random.default_rng(0)
    network = lstm.BiLSTM(
        *[5 * param.astype(float) for param in lstm.init_network(3, 4, rng)]
    )
    features = rng.normal(size=(7, 3))
    offsets = np.array([0, 2, 2, 7])
    labels = np.array([1, 0, 0, lstm.UNLABELLED, 1, 1, 0])

    def compute_loss() -> float:
        log_odds = lstm.predict_log_odds(network, features, offsets)
        return np.logaddexp(0, log_odds * (1 - 2 * labels))[labels >= 0].sum() / len(
            labels
        )

    for weights, gradient in zip(
        network, lstm.compute_gradients(network, features, offsets, labels)
    ):
        step = rng.normal(size=weights.shape) * 1e-7
        baseline = compute_loss()
        weights += step
        assert compute_loss() - baseline == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )

    baseline = lstm.predict_log_odds(network, features, offsets)
    features[4] += 1
    assert (
        list(lstm.predict_log_odds(network, features, offsets) != baseline)
        == [False] * 2 + [True] * 5
    )


def test_extracts_article_from_held_out_sample_pages(spark, sample, labeller):
    def extract_expected_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br|b)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(None, [" ".join(html.unescape(block).split()) for block in blocks])
        )

    rows = sorted(
        row
        for row in read_rows(sample, "pages", "page_id", "url", "html")
        if row[0] % 2
    )
    assert run_extraction(spark, labeller, rows) == [
        (page_id, url, extract_expected_article(page)) for page_id, url, page in rows
    ]


def test_extracts_article_from_unseen_layouts(spark, labeller):
    rows = [
        (page_id, name, page)
        for page_id, (name, page) in enumerate(PAGE_LAYOUTS.items())
    ]
    assert run_extraction(spark, labeller, rows) == [
        (page_id, name, "\n".join(ARTICLE_LINES)) for page_id, name, _ in rows
    ]


def test_handles_empty_duplicate_and_very_long_pages(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{ARTICLE_LINES[1]}' * 25_000}</article><footer>Imprint"
    rows = [
        (1, None, None),
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}"),
        (None, "u", long_page),
    ]
    texts = [text for _, _, text in run_extraction(spark, labeller, rows)]
    assert texts == ["", "", "", "", "\n".join([ARTICLE_LINES[1]] * 25_000)]
