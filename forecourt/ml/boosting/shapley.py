"""Exact Shapley values for boosted trees (Lundberg et al., 2020), computed per row without a shuffle.

Given a subset of known features, a row follows its own branch at their splits, and both branches, weighted by cover,
at all others. A leaf's weight is then a product of one term per feature on its path: a 0/1 indicator of whether the
row follows the path if the feature is known, and the path's cover fraction otherwise. The Shapley values of this
product are polynomial integrals that depend only on which features' split conditions the row satisfies. They can
therefore be precomputed per leaf and pattern, then looked up for each row (Yang, 2021).
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.ml.boosting.trees import Ensemble, Tree, as_arrays, feature_struct


def base_value(ensemble: Ensemble) -> float | None:
    """Return the expected score when no features are known."""
    leaves = (
        (node, tree[0]) for tree in ensemble.trees for node in tree if not node.left
    )
    return sum(
        (leaf.value * leaf.cover / root.cover for leaf, root in leaves), ensemble.start
    )


def _unit_leaf_shapley_values(on_path: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Compute Shapley values by pattern and feature for a leaf of value 1. Gauss-Legendre quadrature is exact here."""
    points, weights = np.polynomial.legendre.leggauss((len(ratios) + 1) // 2)
    terms = ratios + (points[:, None, None] + 1) / 2 * (on_path - ratios)
    return (on_path - ratios) * (
        weights[:, None, None] / 2 * terms.prod(axis=2, keepdims=True) / terms
    ).sum(axis=0)


def _add_leaf_contributions(
    values: np.ndarray, leaf_value: float, path: dict[int, tuple[float, np.ndarray]]
) -> None:
    cover_ratios, on_path = map(np.array, zip(*path.values()))
    if 2 ** len(path) < on_path.shape[1]:
        lookup = _unit_leaf_shapley_values(
            np.arange(2 ** len(path))[:, None] >> np.arange(len(path)) & 1, cover_ratios
        )
        patterns = sum(mask * (1 << bit) for bit, mask in enumerate(on_path))
    else:
        lookup = _unit_leaf_shapley_values(on_path.T, cover_ratios)
        patterns = np.arange(on_path.shape[1])
    for feature, contributions in zip(path, leaf_value * lookup.T):
        values[feature] += contributions.take(patterns)


def shapley_matrix(trees: Iterable[Tree], features: Sequence[np.ndarray]) -> np.ndarray:
    """Return a (rows, features) matrix of contributions to the score, relative to the base value."""
    values = np.zeros((len(features), len(features[0])))
    for tree in trees:
        stack = [(tree[0], {})]
        while stack:
            node, path = stack.pop()
            if node.left:
                (ratio, on_path), is_left = path.get(
                    node.feature, (1, True)
                ), node.sends_left(features[node.feature])
                for child, child_mask in (
                    (tree[node.left], is_left),
                    (tree[node.left + 1], ~is_left),
                ):
                    path_entry = ratio * child.cover / node.cover, on_path & child_mask
                    stack.append((child, path | {node.feature: path_entry}))
            elif path:
                _add_leaf_contributions(values, node.value, path)
    return values.T


def shapley_values(ensemble: Ensemble, features: Sequence[Column]) -> Column:
    """Return an array column of per-feature Shapley values. Their sum plus `base_value` equals the row's score."""

    @F.arrow_udf("array<double>")
    def explain(batch: pa.Array) -> pa.Array:
        values = shapley_matrix(ensemble.trees, as_arrays(batch.flatten()))
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, values.shape[1], np.int32), values.ravel()
        )

    return explain(feature_struct(features))
