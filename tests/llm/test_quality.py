"""Tests for the attention-based quality classifier: gradient checks, attention weights and held-out accuracy."""

import random
import zlib
from statistics import fmean

import numpy as np
import pytest

from forecourt.llm import jobs
from forecourt.llm.passages import PASSAGE_LENGTH, WINDOW_LENGTH, PassageFeaturizer
from forecourt.llm.quality import (
    fit_quality,
    forward,
    compute_gradients,
    initialize_weights,
    score_quality,
)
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

WORDS = make_vocabulary(500)
SPAM = " BUY $$$ NOW!!!" * 50  # Synthetic test data


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in initialize_weights(rng, 5).items()
    }
    passages = rng.normal(size=(8, 5))
    sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        probabilities = forward(
            weights | {name: weights[name] + delta}, passages, sizes
        ).probability
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in compute_gradients(weights, passages, sizes, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, WORDS, rng.randint(50, 600))
        + SPAM * (n % 2)
        + generate_text(rng, WORDS, rng.randint(50, 600))
        for n in range(300)
    ]
    labels = table(
        spark, [(n, 1 - n % 2) for n in range(300)], "doc_id long, quality int"
    )
    return fit_quality(make_documents(spark, texts), labels)


def test_attention_localizes_spam_using_only_document_labels(spark, model):
    clean_text = generate_text(random.Random(2), WORDS, 1500)
    scored = collect_by_id(
        score_quality(make_documents(spark, [clean_text, clean_text + SPAM]), model)
    )
    assert scored[0].score > 0.9 and scored[1].score < 0.1
    assert (
        sum(scored[1].attention) == pytest.approx(1)
        and sum(scored[1].attention[-2:]) > 0.5
    )


def test_scores_all_passages_of_long_document(spark, model):
    text = generate_text(random.Random(3), WORDS, WINDOW_LENGTH // 4) + SPAM * 200
    scored = score_quality(make_documents(spark, [text]), model).first()
    assert scored.score < 0.5 and len(scored.attention) >= len(text) / PASSAGE_LENGTH


def test_detects_repetition_across_window_boundary():
    window = "".join(f"w{n:08} " for n in range(WINDOW_LENGTH // 10))
    first, second = np.split(PassageFeaturizer()(window * 2), 2)
    assert (first[:, -1] == 0).all() and (second[1:, -1] == 1).all()


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        generate_text(random.Random(n), WORDS, 300) + SPAM * n for n in range(3)
    ] + ["ba " * 400]
    w = model.weights
    for text, row in zip(
        texts, score_quality(make_documents(spark, texts), model).collect()
    ):
        hidden = [
            np.tanh(passage @ w["encoder"] + w["encoder_bias"])
            for passage in PassageFeaturizer()(text)
        ]
        exp_logits = [
            np.exp(
                np.tanh(h @ w["signal"]) / (1 + np.exp(-h @ w["gate"])) @ w["attention"]
            )
            for h in hidden
        ]
        pooled = sum(exp_logit * h for exp_logit, h in zip(exp_logits, hidden)) / sum(
            exp_logits
        )
        assert row.attention == pytest.approx(
            np.divide(exp_logits, sum(exp_logits)), abs=1e-5
        )
        assert [row.score] == pytest.approx(
            1 / (1 + np.exp(-pooled @ w["output"] - w["output_bias"])), abs=1e-5
        )


def test_identical_passages_get_equal_attention(spark, model):
    attention = (
        score_quality(make_documents(spark, ["some " * PASSAGE_LENGTH]), model)
        .first()
        .attention
    )
    assert attention[1:] == pytest.approx([attention[1]] * 4)


def test_handles_edge_case_rows(spark, model):
    rows = assert_rows_pass_through(
        lambda docs: score_quality(docs, model), spark, "score", "attention"
    )
    assert [(row.score, row.attention) for row in rows[:3]] == [(0, [])] * 3
    assert all(0 <= row.score <= 1 for row in rows)


def test_training_handles_edge_case_rows_and_empty_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = table(
        spark, [(n, 1) for n in (*range(8), 3, None)], "doc_id long, quality int"
    )
    scores = [
        collect_by_id(score_quality(docs, fit_quality(docs, train_labels)))[3].score
        for train_labels in (labels, labels.limit(0))
    ]
    assert scores[0] > 0.9 and scores[1] == 0.5


def test_accuracy_on_held_out_documents(spark, sample_dir):
    scored = collect_by_id(jobs.quality_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    labels = [
        row for row in read_rows(sample_dir, "labels") if scored[row["doc_id"]].held_out
    ]
    predictions = {
        label: [
            scored[row["doc_id"]].predicted for row in labels if row["quality"] == label
        ]
        for label in (0, 1)
    }
    assert fmean(predictions[1]) > 0.97 and fmean(predictions[0]) < 0.15
