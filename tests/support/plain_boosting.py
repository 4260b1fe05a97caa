"""Single-machine gradient boosting and Shapley values, by brute force over all splits and feature subsets."""

import hashlib
import math
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

from tests.support.tables import read_rows


def md5_to_int(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


@dataclass
class CarDataset:
    ids: np.ndarray
    features: np.ndarray
    log_prices: np.ndarray  # NaN if the price is missing or out of range
    buckets: np.ndarray

    @classmethod
    def read(cls, data_dir):
        """Load the cars with a valid model year and mileage."""
        cars, categorical_cols = read_rows(data_dir, "cars"), (
            "maker",
            "color",
            "prefecture",
        )
        categories = {
            name: sorted({car[name] for car in cars} - {None})
            for name in categorical_cols
        }
        cars = [
            car for car in cars if None not in (car["model_year"], car["mileage_km"])
        ]
        cars = [
            car
            for car in cars
            if 1950 <= car["model_year"] <= 2026 and car["mileage_km"] >= 0
        ]
        features = [
            [
                car["model_year"],
                car["mileage_km"] // 1000,
                car["displacement_cc"],
                car["accident_history"],
            ]
            + [
                None if car[name] is None else categories[name].index(car[name])
                for name in categorical_cols
            ]
            for car in cars
        ]
        prices = [
            (
                car["total_price_yen"]
                if 0 < (car["total_price_yen"] or 0) < 10**8
                else math.nan
            )
            for car in cars
        ]
        ids = [car["car_id"] for car in cars]
        buckets = [md5_to_int(str(car_id)) % 100 for car_id in ids]
        return cls(
            np.array(ids), np.array(features, float), np.log(prices), np.array(buckets)
        )

    def where(self, mask):
        return CarDataset(
            self.ids[mask],
            self.features[mask],
            self.log_prices[mask],
            self.buckets[mask],
        )

    def usable(self):
        return self.where(~np.isnan(self.log_prices))

    def train(self):
        return self.where(~np.isnan(self.log_prices) & (self.buckets < 70))


@dataclass
class TreeNode:
    rows: np.ndarray
    depth: int
    value: float
    gain: float = 0.0
    split: tuple | None = None
    children: list = field(default_factory=list)

    def expected(self, car, known_features):
        if not self.children:
            return self.value
        if self.split[0] in known_features:
            return self.children[not goes_left(car[None], *self.split)[0]].expected(
                car, known_features
            )
        return sum(
            len(child.rows) * child.expected(car, known_features)
            for child in self.children
        ) / len(self.rows)

    def additions(self, features):
        if not self.children:
            return np.full(len(features), self.value)
        return np.where(
            goes_left(features, *self.split),
            *(child.additions(features) for child in self.children),
        )


def goes_left(features, feature, threshold, nulls_left):
    return np.where(
        np.isnan(features[:, feature]), nulls_left, features[:, feature] <= threshold
    )


def select_best_by_gain(candidates, gain_fn):
    max_gain = max(map(gain_fn, candidates))
    return next(
        candidate
        for candidate in candidates
        if gain_fn(candidate) >= max_gain * (1 - 1e-6)
    )


def grow_tree(features, residuals, weights, settings):
    def score(mask, rows):
        return (mask @ (residuals * weights)[rows]) ** 2 / (
            mask @ weights[rows] + settings.leaf_penalty
        )

    def build_node(rows, depth):
        leaf_value = (residuals * weights)[rows].sum() / (
            weights[rows].sum() + settings.leaf_penalty
        )
        node = TreeNode(rows, depth, settings.learning_rate * leaf_value)
        candidates = []
        for feature, values in enumerate(
            features[rows].T if depth != settings.max_depth else ()
        ):
            splits = [
                (feature, value, side)
                for value in np.unique(values[~np.isnan(values)])
                for side in (True, False)
            ]
            _, thresholds, nulls_left = np.array(splits).reshape(-1, 3).T[:, :, None]
            left = goes_left(features[rows], feature, thresholds, nulls_left > 0)
            valid = np.flatnonzero(
                np.minimum(left.sum(axis=1), (~left).sum(axis=1))
                >= settings.min_leaf_size
            )
            gains = (
                score(left[valid], rows)
                + score(~left[valid], rows)
                - score(np.ones(len(rows)), rows)
            )
            candidates += [
                (gain, splits[n]) for gain, n in zip(gains, valid) if gain > 1e-6
            ]
        if candidates:
            node.gain, node.split = select_best_by_gain(
                candidates, lambda candidate: candidate[0]
            )
        return node

    leaves = [root := build_node(np.flatnonzero(weights), 0)]
    while len(leaves) != settings.max_leaves and any(leaf.split for leaf in leaves):
        best_index = select_best_by_gain(range(len(leaves)), lambda n: leaves[n].gain)
        node, is_left = leaves[best_index], goes_left(
            features[leaves[best_index].rows], *leaves[best_index].split
        )
        node.children = [
            build_node(node.rows[mask], node.depth + 1) for mask in (is_left, ~is_left)
        ]
        leaves[best_index : best_index + 1] = node.children
    return root


def sample_weights(ids, residuals, tree_no, settings):
    ranked_indices = sorted(
        range(len(ids)), key=lambda n: (-round(abs(residuals[n]), 6), ids[n])
    )
    weights = (
        np.array(
            [md5_to_int(f"{car_id}:{tree_no}") % settings.one_in == 0 for car_id in ids]
        )
        * settings.one_in
    )
    weights[
        ranked_indices[: math.ceil(len(ids) * round(100 * settings.top_share) / 100)]
    ] = 1
    return weights.astype(float)


@dataclass
class BoostedTreesModel:
    start: float
    trees: list

    @classmethod
    def fit(cls, cars, settings):
        model = cls(cars.log_prices.mean(), [])
        for tree_no in range(1, settings.n_trees + 1):
            residuals = cars.log_prices - model.scores(cars)
            weights = sample_weights(cars.ids, residuals, tree_no, settings)
            model.trees.append(grow_tree(cars.features, residuals, weights, settings))
        return model

    def scores(self, cars, n_trees=None):
        return sum(
            (tree.additions(cars.features) for tree in self.trees[:n_trees]),
            np.full(len(cars.ids), self.start),
        )

    def rmse(self, cars, n_trees=None):
        return math.sqrt(np.mean((cars.log_prices - self.scores(cars, n_trees)) ** 2))

    def explain(self, car):
        """Return the base value and each feature's Shapley value, from its marginal contribution to every coalition."""
        n = len(car)
        coalitions = [
            frozenset(subset)
            for size in range(n + 1)
            for subset in combinations(range(n), size)
        ]
        values = {
            s: self.start + sum(tree.expected(car, s) for tree in self.trees)
            for s in coalitions
        }
        return values[coalitions[0]], [
            sum(
                (values[s | {feature}] - values[s]) / n / math.comb(n - 1, len(s))
                for s in coalitions
                if feature not in s
            )
            for feature in range(n)
        ]
