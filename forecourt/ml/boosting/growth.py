"""Histogram-based tree growth using second-order gain (Chen and Guestrin, 2016).

A node with gradient sum G and Hessian sum H has the structure score G^2 / (H + penalty) and the leaf weight
G / (H + penalty). Every distinct value in a node is evaluated as a threshold, with nulls sent both left and right.
"""

import math
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from forecourt.ml.boosting.tallies import Cells, StatsQuery
from forecourt.ml.boosting.trees import Node, Tree

MIN_GAIN = 1e-6
TIE_TOLERANCE = (
    1e-6  # Relative tolerance for tied gains, so summation order never decides a split
)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Trees grow best-first if `max_leaves` is set, and level-wise otherwise.

    A `top_share` below 1 enables one-side sampling: each tree trains on that fraction of rows with the largest
    absolute residuals, plus a sample of the remaining rows sized at `other_share` of all rows.
    """

    n_trees: int = 20
    learning_rate: float = 0.3
    leaf_penalty: float = 1.0
    max_depth: int | None = 4
    max_leaves: int | None = None
    min_leaf_size: int = 1
    top_share: float = 1.0
    other_share: float = 0.1

    def __post_init__(self):
        limits = [
            limit for limit in (self.max_depth, self.max_leaves) if limit is not None
        ]
        if not limits or min(*limits, self.min_leaf_size) < 1:
            raise ValueError(
                "depth or leaves must be limited, and every limit and the leaf size be at least 1"
            )
        if self.n_trees < 0 or self.leaf_penalty < 0 or self.learning_rate <= 0:
            raise ValueError(
                "the learning rate must be positive, and neither trees nor penalty negative"
            )
        if not (0 < self.top_share <= 1 and 0 < self.other_share <= 1):
            raise ValueError("sampling shares must be above 0 and at most 1")

    @property
    def one_in(self) -> int:
        """The integer N for which sampling 1 in N small-residual rows approximates `other_share` of all rows."""
        return max(round((1 - self.top_share) / self.other_share), 1)


class Split(NamedTuple):
    """A node's best split. `sides` holds the sums for the left and right children."""

    gain: float
    feature: int
    threshold: float
    nulls_left: bool
    sides: Sequence[np.ndarray]


def _argmax_with_tolerance(gains: np.ndarray) -> int:
    return int(np.argmax(gains >= gains.max() * (1 - TIE_TOLERANCE)))


def _node_totals(histogram: Cells) -> np.ndarray:
    return histogram.sums[histogram.features == 0].sum(axis=0)


def find_best_split(histogram: Cells, params: BoostingParams) -> Split | None:
    """Find a node's best split, if any. Ties prefer the earlier feature, then the lower threshold, then nulls left."""

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] ** 2 / (sums[..., 1] + params.leaf_penalty)

    total = _node_totals(histogram)
    is_null = np.isnan(histogram.values)
    null_sums = np.zeros((histogram.features[-1] + 1, 3))
    null_sums[histogram.features[is_null]] = histogram.sums[is_null]
    _, features, values, sums = histogram.part(~is_null)
    cum_sums = np.concatenate(
        [
            part.cumsum(axis=0)
            for part in np.split(sums, np.flatnonzero(np.diff(features)) + 1)
        ]
    )

    left_sums = np.stack([cum_sums + null_sums[features], cum_sums], axis=1).reshape(
        -1, 3
    )
    valid_idx = np.flatnonzero(
        np.minimum(left_sums[:, 2], total[2] - left_sums[:, 2]) >= params.min_leaf_size
    )
    gains = (
        score(left_sums[valid_idx]) + score(total - left_sums[valid_idx]) - score(total)
    )
    if gains.max(initial=0) <= MIN_GAIN:
        return None
    best = _argmax_with_tolerance(gains)
    (bin_idx, nulls_right), left = (
        divmod(valid_idx[best], 2),
        left_sums[valid_idx[best]],
    )
    return Split(
        gains[best],
        int(features[bin_idx]),
        float(values[bin_idx]),
        not nulls_right,
        (left, total - left),
    )


@dataclass(eq=False)
class _Branch:
    """A node in a growing tree. `is_open` means it still needs to be evaluated for a split."""

    sums: np.ndarray
    depth: int = 0
    is_open: bool = True
    split: Split | None = None
    children: list["_Branch"] = field(default_factory=list)
    cells: Cells | None = (
        None  # Retained for histogram subtraction until the children are evaluated
    )

    def examine(self, histogram: Cells, params: BoostingParams) -> None:
        self.sums, self.split, self.is_open = (
            _node_totals(histogram),
            find_best_split(histogram, params),
            False,
        )
        for sums in self.split.sides if self.split else ():
            can_split = (
                self.depth + 1 != params.max_depth
                and sums[2] >= 2 * params.min_leaf_size
            )
            self.children.append(_Branch(sums, self.depth + 1, can_split))
        self.cells = (
            histogram if any(child.is_open for child in self.children) else None
        )

    def smaller_child(self) -> "_Branch":
        return min(self.children, key=lambda child: child.sums[2])


def _select_branches_best_first(
    root: _Branch, max_leaves: float
) -> tuple[set[_Branch], set[_Branch]]:
    """Return the branches to split based on known gains, and the unevaluated ones that could change the selection."""
    leaves, selected, pending = [root], set(), set()
    while len(leaves) < max_leaves:
        pending.update(leaf for leaf in leaves if leaf.is_open)
        best = _argmax_with_tolerance(
            np.array([leaf.split.gain if leaf.split else 0 for leaf in leaves])
        )
        if not leaves[best].split:
            break
        selected.add(leaves[best])
        leaves[best : best + 1] = leaves[best].children
    return selected, pending


def _build_tree(
    root: _Branch, selected: set[_Branch], params: BoostingParams
) -> tuple[Tree, list[_Branch]]:
    nodes, branches = [], [root]
    for branch in branches:
        grad_sum, hess_sum, _ = branch.sums.tolist()
        split = (len(branches), *branch.split[1:4]) if branch in selected else ()
        nodes.append(
            Node(
                params.learning_rate * grad_sum / (hess_sum + params.leaf_penalty),
                hess_sum,
                *split
            )
        )
        branches += branch.children if split else []
    return tuple(nodes), branches


def grow_tree(
    params: BoostingParams, make_query: Callable[[Tree, list[int]], StatsQuery]
) -> Generator[StatsQuery, Cells, Tree]:
    """Yield leaf histogram queries until the tree is fully grown, then return the tree.

    The leaf with the highest gain is split next, with ties going to the leftmost. All candidate leaves are
    evaluated in the same pass, so a tree needs roughly one pass per level rather than one per leaf. Only the
    sibling with fewer rows is aggregated; the other's histograms are derived by subtraction from the parent's.
    """
    root = _Branch(np.ones(3))
    root.examine((yield make_query(_build_tree(root, set(), params)[0], [0])), params)
    selected, pending = _select_branches_best_first(root, params.max_leaves or math.inf)
    while pending:
        tree, branches = _build_tree(root, selected, params)
        parents = {
            branch.smaller_child(): branch
            for branch in selected
            if pending.intersection(branch.children)
        }
        leaf_ids = [
            node_id for node_id, branch in enumerate(branches) if branch in parents
        ]
        histograms = yield make_query(tree, leaf_ids)
        for node_id in leaf_ids:
            histogram = histograms.part(
                slice(*histograms.nodes.searchsorted([node_id, node_id + 1]))
            )
            parent = parents[branches[node_id]]
            for child in parent.children:
                if child.is_open:
                    child.examine(
                        (
                            histogram
                            if child is branches[node_id]
                            else parent.cells.without(histogram)
                        ),
                        params,
                    )
            parent.cells = None
        selected, pending = _select_branches_best_first(
            root, params.max_leaves or math.inf
        )
    return _build_tree(root, selected, params)[0]
