"""Tests for toxic passage detection: maximal segments compared with brute force, and held-out model accuracy."""

import random
import zlib
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import jobs
from forecourt.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.llm.support import (
    assert_rows_pass_through,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
    make_vocabulary,
)
from tests.support.tables import read_rows

WORDS = make_vocabulary(400)
INSULTS = ["grobble", "snarx", "wuzzock"]  # Synthetic test data


def reference_maximal_segments(scores):
    """Return positive-scoring segments that outscore all their subsegments and lie within no other such segment."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    totals = {(a, b): sum(scores[a:b]) for a, b in spans}

    def get_subspans(a, b):
        return [(c, d) for c, d in spans if a <= c and d <= b and (c, d) != (a, b)]

    candidates = [
        span
        for span in spans
        if totals[span]
        > max([0, *(totals[subspan] for subspan in get_subspans(*span))])
    ]
    return [
        (*span, totals[span])
        for span in candidates
        if not any(span in get_subspans(*other) for other in candidates)
    ]


@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores
    )


def test_scan_runs_in_linear_time_when_no_segments_merge():
    assert len(maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, WORDS, 80)
        + f" {generate_text(rng, INSULTS, 2)}" * (n % 5 == 0)
        for n in range(400)
    ]
    duplicated_text = f"{generate_text(rng, WORDS, 80)} harmless snarx"
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(600)] + [
        (0, 1),
        (1, None),
        (None, 1),
    ]
    return fit_toxicity(
        make_documents(spark, texts + [duplicated_text] * 200),
        table(spark, labels, "doc_id long, toxic int"),
    )


def test_finds_offsets_of_all_toxic_passages_in_long_document(spark, model):
    filler = generate_text(random.Random(2), WORDS, 30_000)
    toxic = f"😀 İ Snarx, grobble SNARX! {filler} wuzzock ba grobble snarx {filler} grobble wuzzock snarx"
    scored = collect_by_id(
        score_toxicity(make_documents(spark, [toxic, filler]), model)
    )
    detected = [toxic[passage.start : passage.end] for passage in scored[0].passages]
    assert detected == [
        "Snarx, grobble SNARX",
        "wuzzock ba grobble snarx",
        "grobble wuzzock snarx",
    ]
    assert scored[0].score > 0.5 > scored[1].score and scored[1].passages == []


def test_passage_significance_decreases_with_document_length(spark, model):
    texts = [" ".join(["snarx grobble", *map(str, range(n))]) for n in (8, 998)]
    scored = collect_by_id(score_toxicity(make_documents(spark, texts), model))
    assert scored[0].passages[0].surprise - scored[1].passages[
        0
    ].surprise == pytest.approx(np.log(100))


def test_duplicate_lines_are_all_reported_but_scored_once(spark, model):
    rng = random.Random(3)
    lines = [
        f"{generate_text(rng, WORDS, 150)} snarx {generate_text(rng, WORDS, 150)}\n"
        for _ in range(4)
    ]
    scored = collect_by_id(
        score_toxicity(
            make_documents(spark, [lines[0], lines[0] * 4, "".join(lines)]), model
        )
    )
    repeat_flags = [
        [passage.is_repeat for passage in scored[n].passages] for n in range(3)
    ]
    assert repeat_flags == [[False], [False, True, True, True], [False] * 4]
    assert scored[0].score == scored[1].score < scored[2].score


def test_repeating_toxic_word_or_line_never_lowers_score(spark, model):
    snippets = [
        "snarx ",
        "ba snarx! ",
        f"{generate_text(random.Random(4), WORDS, 200)} grobble snarx\n",
    ]
    texts = [
        snippet * n_repeats for snippet in snippets for n_repeats in (1, 2, 100, 10_000)
    ]
    scores = np.reshape(
        [
            row.score
            for row in score_toxicity(make_documents(spark, texts), model).collect()
        ],
        (3, 4),
    )
    assert (scores[:, 0] > 0.5).all() and (scores >= scores[:, :1]).all()


def test_scores_match_reference_formula(spark, model):
    rng = random.Random(5)
    token_lists = [rng.sample(WORDS[:40] + INSULTS, 12) for _ in range(40)]
    for tokens, row in zip(
        token_lists,
        score_toxicity(
            make_documents(spark, map(" ".join, token_lists)), model
        ).collect(),
    ):
        token_scores = [
            (model.log_odds.get(token) or model.log_odds.get(f"{token[:5]}-", 0)) - 0.1
            for token in tokens
        ]
        rate, decay = np.exp(model.extremes.log_rate), model.extremes.decay
        e_values = [
            rate * len(tokens) * np.exp(-decay * score)
            for *_, score in reference_maximal_segments(token_scores)
        ]
        evidence = np.sqrt(
            sum(np.log(0.1 / e_value) for e_value in e_values if e_value < 0.1)
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.intercept - model.slope * evidence))
        )


def test_duplicate_toxic_documents_do_not_bias_benign_words(model):
    assert set(INSULTS) <= set(model.log_odds) and "harmless" not in model.log_odds


def test_handles_edge_case_rows(spark, model):
    rows = assert_rows_pass_through(
        lambda docs: score_toxicity(docs, model), spark, "score", "passages"
    )
    assert len({row.score for row in rows}) == 1 and 0 <= rows[0].score < 0.5


@pytest.mark.parametrize("labels", [[], [(n, 0) for n in range(8)]])
def test_model_trained_without_toxic_examples_predicts_non_toxic(spark, labels):
    docs = make_edge_case_documents(spark)
    model = fit_toxicity(docs, table(spark, labels, "doc_id long, toxic int"))
    assert all(row.score < 0.5 for row in score_toxicity(docs, model).collect())


def test_accuracy_on_held_out_documents(spark, sample_dir):
    scored = collect_by_id(jobs.toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labels = [
        row for row in read_rows(sample_dir, "labels") if scored[row["doc_id"]].held_out
    ]
    predictions = {
        label: [
            scored[row["doc_id"]].predicted for row in labels if row["toxic"] == label
        ]
        for label in (0, 1)
    }
    assert fmean(predictions[0]) < 0.05 and fmean(predictions[1]) > 0.6
