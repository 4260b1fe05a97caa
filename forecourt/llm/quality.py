"""Score document quality using multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The network encodes each passage, computes
attention weights, and scores the weighted mean of the encodings. The weights show which passages drove a score.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.frames import (
    sample_labelled_docs,
    sanitize_text,
    make_text_udf,
    with_struct_fields,
)
from forecourt.llm.passages import N_FEATURES, PASSAGE_LENGTH, PassageFeaturizer

N_HIDDEN = 16
N_ATTENTION = 8
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4
BLANK_SCORE = 0.0

Weights = dict[str, np.ndarray]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class Activations(NamedTuple):
    """Outputs of a forward pass. `pooled` and `probability` are per bag; the other fields are per passage."""

    hidden: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def initialize_weights(
    rng: np.random.Generator, n_features: int = N_FEATURES
) -> Weights:
    """Initialize hidden layers randomly and the output layer to zero, so an untrained network always predicts 0.5."""
    layer_shapes = {
        "encoder": (n_features, N_HIDDEN),
        "signal": (N_HIDDEN, N_ATTENTION),
        "gate": (N_HIDDEN, N_ATTENTION),
        "attention": (N_ATTENTION,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape)
        for name, shape in layer_shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(N_HIDDEN),
        "output": np.zeros(N_HIDDEN),
        "output_bias": np.zeros(1),
    }


def _encode(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.tanh(features @ weights["encoder"] + weights["encoder_bias"])


def _attend(weights: Weights, hidden: np.ndarray, bag_sizes: np.ndarray) -> Activations:
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    signal = np.tanh(hidden @ weights["signal"])
    gate = _sigmoid(hidden @ weights["gate"])
    attention_logits = (signal * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits
        - np.maximum.reduceat(attention_logits, bag_offsets).repeat(bag_sizes)
    )
    attention /= np.add.reduceat(attention, bag_offsets).repeat(bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * hidden, bag_offsets)
    probability = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(hidden, signal, gate, attention, pooled, probability)


def forward(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run a forward pass. `features` has one row per passage, in consecutive bags of `bag_sizes` rows."""
    return _attend(weights, _encode(weights, features), bag_sizes)


def compute_gradients(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    hidden, signal, gate, attention, pooled, probability = forward(
        weights, features, bag_sizes
    )
    errors = (probability - labels) / len(labels)
    weighted_errors = errors.repeat(bag_sizes) * attention
    grad_attention_logits = weighted_errors * (
        (hidden - pooled.repeat(bag_sizes, axis=0)) @ weights["output"]
    )
    grad_gated = np.outer(grad_attention_logits, weights["attention"])
    grad_signal = grad_gated * gate * (1 - signal**2)
    grad_gate = grad_gated * signal * gate * (1 - gate)
    grad_hidden = (
        np.outer(weighted_errors, weights["output"])
        + grad_signal @ weights["signal"].T
        + grad_gate @ weights["gate"].T
    )
    grad_preactivation = grad_hidden * (1 - hidden**2)
    return {
        "encoder": features.T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(axis=0),
        "signal": hidden.T @ grad_signal,
        "gate": hidden.T @ grad_gate,
        "attention": (signal * gate).T @ grad_attention_logits,
        "output": pooled.T @ errors,
        "output_bias": errors.sum(keepdims=True),
    }


def _train(
    bags: list[np.ndarray], labels: np.ndarray, n_steps: int, seed: int
) -> Weights:
    """Train with mini-batch Adam on mean-centred features, then fold the mean into the encoder bias."""
    rng = np.random.default_rng(seed)
    weights = initialize_weights(rng)
    if not bags:
        return weights
    feature_mean = np.mean([bag.mean(axis=0, dtype=float) for bag in bags], axis=0)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(bags), size=min(BAGS_PER_STEP, len(bags)))
        batch = [bags[i] for i in batch_indices]
        grads = compute_gradients(
            weights,
            np.concatenate(batch) - feature_mean,
            np.array(list(map(len, batch))),
            labels[batch_indices],
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            grad += WEIGHT_DECAY * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights | {
        "encoder_bias": weights["encoder_bias"] - feature_mean @ weights["encoder"]
    }


@dataclass(frozen=True)
class QualityModel:
    """Weights of the quality network (a few thousand parameters)."""

    weights: Weights


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_training_rows: int = 4_000,
    max_training_passages: int = 50_000,
    n_steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the `text` of sampled documents, using 0/1 `labels` joined on `doc_id`.

    Passage features are extracted on the executors, and the network is trained on the driver. The sample is capped
    at `max_training_rows` whole documents and `max_training_passages` passages in total (35 MB by default).
    Documents that exceed a tenth of the passage limit are excluded, as are blank texts. With no training examples,
    the model scores every non-blank text 0.5.
    """

    def make_featurizer():
        featurizer = PassageFeaturizer()
        return lambda text: (
            featurizer(text).astype(np.float16).tobytes() if text.strip() else b""
        )

    n_passages = F.ceil(F.length("text") / PASSAGE_LENGTH)
    sample = sample_labelled_docs(docs, labels, label, max_training_rows).where(
        n_passages <= max_training_passages // 10
    )
    featurized = sample.select(
        "doc_id",
        "label",
        n_passages.alias("n"),
        make_text_udf(make_featurizer, "binary")("text"),
    )
    hash_order_window = Window.orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )  # unpartitioned, but the sample is bounded
    with_running_total = featurized.toDF("doc_id", "label", "n", "bag").withColumn(
        "n", F.sum("n").over(hash_order_window)
    )
    examples = sorted(
        row
        for row in with_running_total.where(
            F.col("n") <= max_training_passages
        ).collect()
        if row.bag
    )
    bags = [
        np.frombuffer(row.bag, np.float16).reshape(-1, N_FEATURES) for row in examples
    ]
    return QualityModel(
        _train(bags, np.array([row.label for row in examples]), n_steps, seed)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the full text is high quality, and per-passage `attention` weights.

    Passages are evenly sized and listed in order. Their weights sum to 1, and identical features get equal weights.
    A null, empty or blank text has no passages and scores 0. Duplicate rows are preserved, empty input produces
    empty output, and existing `score` and `attention` columns are overwritten.
    """

    def make_scorer():
        featurizer = PassageFeaturizer()

        def score_text(value: str) -> tuple[float, list[float]]:
            if not value.strip():
                return BLANK_SCORE, []
            hidden = np.concatenate(
                [
                    _encode(model.weights, features)
                    for features in featurizer.by_window(value)
                ]
            )
            activations = _attend(model.weights, hidden, np.array([len(hidden)]))
            return activations.probability[0], activations.attention.tolist()

        return score_text

    return with_struct_fields(
        docs,
        make_text_udf(make_scorer, "score double, attention array<double>")(
            sanitize_text(text)
        ),
    )
