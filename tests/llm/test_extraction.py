"""Test main text extraction: node selection against brute force, and the model on unseen page layouts."""

import re
from html import unescape
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import jobs
from forecourt.llm.boosting import fit_boosted_trees
from forecourt.llm.dom import DomTrees, node_features
from forecourt.llm.extraction import (
    select_content_nodes,
    extract_main_text,
    fit_extractor,
)
from forecourt.llm.layouts import generate_synthetic_pages
from tests.llm.hand_pages import MISLEADING_PAGES, VARIED_PAGES
from tests.llm.support import collect_by_id, table, with_conflicting_columns
from tests.support.tables import read_rows

# A synthetic article and its surrounding boilerplate.
TITLE = "River levels fall after a dry spring"
STORY = [
    "The river fell to its lowest level in a decade on Monday, after three months with hardly any rain in the hills.",
    "Barges now carry half their usual load, and the ferry at the old mill has stopped. Farmers, who draw on the "
    "river all summer, have been asked to water their fields only at night.",
    "It may get worse.",
    "Forecasters expect no steady rain before autumn, and the council will meet next week to discuss further limits.",
]
PARAGRAPHS = "".join(f"<p>{paragraph}</p>\n" for paragraph in STORY)
NAV_LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "World", "Sport", "Help")
    )
    + "</ul>"
)
COOKIE_NOTICE = (
    "We use cookies to improve your visit. By going on, you agree to our use of them."
)
READER_COMMENT = "I have lived by this river for forty years, and I have never seen anything like it. Something must be done."
COPYRIGHT_NOTICE = "&copy; 2025 The Example Courier. All rights reserved."

PAGES = {
    "semantic": f"""<html><head><title>Courier</title><style>p {{}}</style></head><body>
        <header><h1><a href="/">Courier</a></h1><nav>{NAV_LINKS}</nav></header><div class="cookie-bar">{COOKIE_NOTICE}</div>
        <main><article><h1>{TITLE}</h1>{PARAGRAPHS}<div class="ad">Buy our boats, the best on any river.</div>
        <footer>Filed under weather</footer></article>
        <section id="comments"><h2>2 comments</h2><article><p>{READER_COMMENT}</p></article><p>{READER_COMMENT}</p></section></main>
        <aside><h3>About us</h3><p>{READER_COMMENT}</p></aside><footer>{COPYRIGHT_NOTICE}</footer><script>a("<p>b")</script>""",
    "named": f"""<body class="single has-comments"><div id="topBar">{NAV_LINKS}</div><div class="wrap with-sidebar">
        <div class="entry-content"><h1>{TITLE}</h1>{PARAGRAPHS}<div class="share-tools">Share this story</div></div>
        <div class="comment-list"><div class="comment"><p>{READER_COMMENT}</p></div></div>
        <div id="sidebar"><p>{COOKIE_NOTICE}</p>{NAV_LINKS}</div></div><div class="site-footer"><p>{COPYRIGHT_NOTICE}</p></div>""",
    "bare": f"""<body><div class="x1">{NAV_LINKS}</div><div class="x2"><div><h1>{TITLE}</h1>{PARAGRAPHS}</div>
        <div><h3>More</h3>{NAV_LINKS}</div></div><form><p>Get our letter every week.</p><input><button>Go</button></form>
        <div class="x3">{COPYRIGHT_NOTICE}</div></body>""",
    "table": f"""<table><tr><td>{NAV_LINKS}<td><h2>{TITLE}</h2>{"<br><br>".join(STORY)}<tr><td>{COPYRIGHT_NOTICE}</table>""",
    "flat": f"""<body><nav>{NAV_LINKS}</nav><h1>{TITLE}</h1>{PARAGRAPHS}<footer>{COPYRIGHT_NOTICE}</footer></body>""",
    "in a form": f"""<body><form><div id="menu">{NAV_LINKS}</div><div id="content"><h1>{TITLE}</h1>{PARAGRAPHS}</div>
        <div id="footer">{COPYRIGHT_NOTICE}</div></form>""",
}


def make_pages(spark, html_pages):
    return table(spark, enumerate(html_pages), "page_id long, html string")


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_extractor(
        generate_synthetic_pages(jobs.read_corpus_table(spark, sample_dir, "pages"))
    )


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(-5, 5)), min_size=1, max_size=9))
def test_node_selection_is_valid_and_optimal(nodes):
    parents = [round(fraction * node) for node, (fraction, _) in enumerate(nodes)]
    log_odds = [score for _, score in nodes]
    masks = product([False, True], repeat=len(nodes))
    valid_masks = [
        list(mask)
        for mask in masks
        if all(
            mask[parent] for parent, is_selected in zip(parents, mask) if is_selected
        )
    ]
    selected = select_content_nodes(parents, log_odds)
    assert selected in valid_masks and np.dot(selected, log_odds) == max(
        np.dot(mask, log_odds) for mask in valid_masks
    )


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    features = np.random.default_rng(1).normal(size=(4000, 4)).astype(np.float32) * [
        1,
        1e-6,
        1e9,
        0,
    ]
    labels = (features[:, 0] * features[:, 1] > 0) | (features[:, 2] > 1e9)
    model = fit_boosted_trees(
        features[:3000], labels[:3000], n_trees=40, depth=4, seed=0
    )
    assert ((model.log_odds(features[3000:]) > 0) == labels[3000:]).mean() > 0.95

    def traverse_tree(row, tree, node=1):
        while node < 16:
            node = 2 * node + (
                row[model.features[tree, node]] > model.thresholds[tree, node]
            )
        return model.leaves[tree, node - 16]

    assert model.log_odds(features[:50]) == pytest.approx(
        [sum(traverse_tree(row, tree) for tree in range(40)) for row in features[:50]]
    )


def test_unclosed_paragraphs_and_list_items_are_closed_implicitly():
    trees = DomTrees(["<ul><li>a<li><p><b>b<p>c</ul>d", ""])
    assert trees.parents == [0, 0, 1, 2, 1, 4, 5, 4, 7, 0, 10]
    assert trees.ends == [10, 9, 4, 4, 9, 7, 7, 9, 9, 10, 11]


def test_extracts_article_from_all_layouts(spark, model):
    texts = [
        row.text
        for row in extract_main_text(make_pages(spark, PAGES.values()), model).collect()
    ]
    assert dict(zip(PAGES, texts)) == dict.fromkeys(PAGES, " ".join([TITLE, *STORY]))


@pytest.mark.parametrize("pages, n_allowed", [(MISLEADING_PAGES, 0), (VARIED_PAGES, 2)])
def test_extraction_does_not_rely_on_class_or_id_alone(spark, model, pages, n_allowed):
    rows = extract_main_text(
        make_pages(spark, [html for html, _ in pages.values()]), model
    ).collect()
    mismatches = [
        name for name, row in zip(pages, rows) if row.text != " ".join(pages[name][1])
    ]
    assert len(mismatches) <= n_allowed, mismatches


def test_extracted_text_matches_brute_force_selection(spark, model):
    page = f"<nav><a href=/>Home</a></nav><div><h1>{TITLE}</h1><p>{STORY[0]}<p class=ad>{COOKIE_NOTICE}<p>{STORY[1]}</div>"
    trees = DomTrees([page])
    log_odds = model.log_odds(node_features(trees))
    valid_masks = (
        mask
        for mask in product([0, 1], repeat=len(log_odds))
        if (np.take(mask, trees.parents) >= mask).all()
    )
    best_mask = max(valid_masks, key=log_odds.dot)
    expected = " ".join(
        text.strip() for node, text, *_ in trees.pieces if best_mask[node]
    )
    assert (
        extract_main_text(make_pages(spark, [page]), model).first().text
        == expected
        != ""
    )


def test_handles_entities_whitespace_inline_tags_and_hidden_elements(spark, model):
    inner_html = "<p> A&amp;B\n\t caf&eacute; <b>un</b>broken<br>&lt;p&gt;<!-- c --> "
    inner_html += "<i hidden>no</i><a href=/x/>end</a>.</p>"
    page = f"<nav>{NAV_LINKS}</nav><article><h1>{TITLE}</h1>{inner_html}{PARAGRAPHS}</article>"
    expected = " ".join([TITLE, "A&B café unbroken <p> end.", *STORY])
    assert extract_main_text(make_pages(spark, [page]), model).first().text == expected


def test_handles_edge_case_rows(spark, model):
    # Synthetic markup that is deliberately malformed or oversized.
    empty = [
        None,
        "",
        " ",
        "<!-- open",
        "<script>open",
        f"<nav>{NAV_LINKS}</nav><footer>{COPYRIGHT_NOTICE}</footer>",
    ]
    malformed = [
        "<<<>>></p></><!",
        "<div>" * 20_000 + "deep" + "</i>" * 20_000,
        "&#" + "9" * 5000 + ";<b class='cut",
    ]
    oversized = (
        f"<nav>{NAV_LINKS}</nav><article><h1>{TITLE}</h1>{PARAGRAPHS * 2000}</article>"
    )
    pages_df = with_conflicting_columns(
        make_pages(spark, [*empty, *malformed, oversized, oversized]), "text"
    )
    rows = extract_main_text(pages_df, model).collect()
    assert [row.text for row in rows[: len(empty)]] == [""] * len(empty)
    assert (
        rows[-1].text == rows[-2].text == " ".join([TITLE, *STORY * 2000])
        and rows[-1]["a.b"] == "extra"
    )
    assert extract_main_text(pages_df.where("page_id < 0"), model).collect() == []
    assert [
        generate_synthetic_pages(df, n_pages=20).count()
        for df in (pages_df, pages_df.limit(0))
    ] == [20, 20]


def test_extraction_accuracy_on_sample_corpus(spark, sample_dir):
    def extract_article_text(html):
        return " ".join(
            unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", html)[1]
                )
            ).split()
        )

    rows_by_id = collect_by_id(jobs.main_texts(spark, sample_dir), "page_id")
    pages = read_rows(sample_dir, "pages")
    assert (
        fmean(
            rows_by_id[page["page_id"]].text == extract_article_text(page["html"])
            for page in pages
        )
        >= 0.99
    )
    assert len(rows_by_id) == len(pages) and all(
        row.n_chars == len(row.text) for row in rows_by_id.values()
    )
