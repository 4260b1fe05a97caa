"""Gradient-boosted trees that are trained on a small local sample and can be scored inside executor tasks.

Spark ML would run one cluster job per level of every tree, and its models can only score whole DataFrame rows.
"""

from dataclasses import dataclass

import numpy as np

N_BINS = 32
ROWS_PER_TREE = 20_000  # sampled in proportion to absolute residual, then reweighted to correct the bias
ROW_BATCH_SIZE = 1024  # rows scored against all trees at once
LEARNING_RATE = 0.35
RIDGE = 5.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one tree per array row.

    The root is node 1. Node n routes values above its threshold to 2n + 1 and all others to 2n.
    Nodes after the last internal node are the `leaves`.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row by summing its leaf values across all trees."""
        batches = np.split(
            feature_matrix, range(ROW_BATCH_SIZE, len(feature_matrix), ROW_BATCH_SIZE)
        )
        return np.concatenate(
            [self._walk(np.ascontiguousarray(batch)) for batch in batches]
        )

    def _walk(self, batch: np.ndarray) -> np.ndarray:
        n_trees, n_leaves = self.leaves.shape
        tree_offsets = np.arange(n_trees) * n_leaves
        row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
        nodes = np.ones((len(batch), n_trees), int)
        for _ in range(n_leaves.bit_length() - 1):
            indices = tree_offsets + nodes
            nodes = 2 * nodes + (
                batch.take(row_offsets + self.features.take(indices))
                > self.thresholds.take(indices)
            )
        return self.leaves.take(tree_offsets + nodes - n_leaves).sum(axis=1)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit one tree to bin indices of shape (n_features, n_rows).

    Return each internal node's split feature and split bin (the last bin routed left), and the leaf values.
    """
    row_nodes, splits = np.zeros(len(residuals), int), [[0]]
    for level in range(depth):
        bin_keys = [row_nodes * N_BINS + column for column in bins]
        grad, hess = (
            np.stack(
                [
                    np.bincount(keys, values, N_BINS << level).reshape(-1, N_BINS)
                    for keys in bin_keys
                ],
                1,
            ).cumsum(2)
            for values in (residuals, hessians)
        )
        gains = grad**2 / (hess + RIDGE) + (grad[..., -1:] - grad) ** 2 / (
            hess[..., -1:] - hess + RIDGE
        )
        splits.append(gains.reshape(1 << level, -1).argmax(axis=1))
        features, split_bins = np.divmod(splits[-1][row_nodes], N_BINS)
        row_nodes = 2 * row_nodes + (
            bins[features, np.arange(len(row_nodes))] > split_bins
        )
    leaves = np.bincount(row_nodes, residuals, 1 << depth) / (
        np.bincount(row_nodes, hessians, 1 << depth) + RIDGE
    )
    return *np.divmod(np.concatenate(splits), N_BINS), leaves


def fit_boosted_trees(
    feature_matrix: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, seed: int
) -> BoostedTrees:
    """Fit trees to binned features by Newton boosting with logistic loss. Each uses a random half of the features."""
    rng = np.random.default_rng(seed)
    n_features = feature_matrix.shape[1]
    edges = np.quantile(
        feature_matrix, np.linspace(0, 1, N_BINS), axis=0, method="lower"
    ).T
    edges[:, -1] = np.inf
    bins = np.array(
        [
            np.searchsorted(col_edges, col)
            for col_edges, col in zip(edges, feature_matrix.T)
        ],
        np.uint8,
    )
    log_odds = np.zeros(len(feature_matrix))
    trees = []
    for _ in range(n_trees):
        probs = 0.5 + 0.5 * np.tanh(log_odds / 2)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sample_probs = np.minimum(
            np.abs(residuals) * ROWS_PER_TREE / np.abs(residuals).sum(), 1
        )
        row_idx, col_idx = (
            np.flatnonzero(rng.random(len(feature_matrix)) < sample_probs),
            rng.permutation(n_features)[::2],
        )
        weighted = (
            values[row_idx] / sample_probs[row_idx] for values in (residuals, hessians)
        )
        features, split_bins, leaves = _grow_tree(
            bins[np.ix_(col_idx, row_idx)], *weighted, depth
        )
        trees.append(
            (
                col_idx[features],
                edges[col_idx[features], split_bins],
                LEARNING_RATE * leaves,
            )
        )
        log_odds += BoostedTrees(*(array[None] for array in trees[-1])).log_odds(
            feature_matrix
        )
    return BoostedTrees(*map(np.array, zip(*trees)))
