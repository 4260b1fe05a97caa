"""Fitted tree structures and scoring. Features are doubles, with nulls represented as NaN."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Node(NamedTuple):
    """A tree node. A leaf adds `value` to the score; an internal node has children at indices `left` and `left` + 1.

    `cover` is the total weight of the training examples that reached the node.
    """

    value: float
    cover: float
    left: int | None = None
    feature: int | None = None
    threshold: float | None = None
    nulls_left: bool | None = None

    def sends_left(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values routed left: those at or below the threshold, plus nulls if `nulls_left`."""
        return (
            ~(values > self.threshold) if self.nulls_left else values <= self.threshold
        )


Tree = Sequence[Node]  # The root comes first, and every parent precedes its children


def rows_by_leaf(
    tree: Tree, features: Sequence[np.ndarray], rows: np.ndarray
) -> dict[int, np.ndarray]:
    """Route `rows` through the tree and return the row indices for each leaf."""
    by_node = {0: rows}
    for node_id, node in enumerate(tree):
        if node.left:
            rows = by_node.pop(node_id)
            is_left = node.sends_left(features[node.feature].take(rows))
            by_node[node.left], by_node[node.left + 1] = rows.compress(
                is_left
            ), rows.compress(~is_left)
    return by_node


def additions(trees: Iterable[Tree], features: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sum of the tree outputs for each row."""
    totals = np.zeros(len(features[0]))
    for tree in trees:
        for leaf, rows in rows_by_leaf(tree, features, np.arange(len(totals))).items():
            totals[rows] += tree[leaf].value
    return totals


def as_arrays(columns: Iterable[pa.Array | pa.ChunkedArray]) -> list[np.ndarray]:
    """Convert Arrow double columns to NumPy arrays, with nulls as NaN."""
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def feature_struct(features: Sequence[Column]) -> Column:
    """Pack the features into a struct of doubles, so a UDF can accept any number of them."""
    return F.struct(
        *(
            column.cast("double").alias(f"feature_{n}")
            for n, column in enumerate(features)
        )
    )


@dataclass(frozen=True)
class Ensemble:
    """A model that scores a row as `start` plus one leaf value per tree. `start` is None without training data."""

    start: float | None
    trees: tuple[Tree, ...] = ()

    def score(self, features: Sequence[Column]) -> Column:
        """Return each row's score. `features` must be in the same order as in training."""

        @F.arrow_udf("double")
        def sum_leaf_values(batch: pa.Array) -> pa.Array:
            return pa.array(additions(self.trees, as_arrays(batch.flatten())))

        return F.lit(self.start).cast("double") + sum_leaf_values(
            feature_struct(features)
        )

    def to_json(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        return {
            "start": self.start,
            "trees": [[node._asdict() for node in tree] for tree in self.trees],
        }

    @classmethod
    def from_json(cls, data: dict) -> "Ensemble":
        """Deserialize a model from the output of `to_json`."""
        return cls(
            data["start"],
            tuple(tuple(Node(**node) for node in tree) for tree in data["trees"]),
        )
