"""Single-pass least squares and correlations. Only a few aggregates are collected to the driver."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# Features count as linearly dependent if their correlation matrix has an eigenvalue below this.
SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. `weights` holds the intercept and feature coefficients, or None if they are not unique."""

    n_rows: int = 0
    weights: dict[str, float] | None = None

    def predict(self) -> Column:
        """Return the prediction from the row's feature columns, or null if there is no unique fit."""
        if self.weights is None:
            return F.lit(None).cast("double")
        terms = (
            F.col(name) * weight
            for name, weight in self.weights.items()
            if name != INTERCEPT
        )
        return sum(terms, F.lit(self.weights[INTERCEPT]))


def _solve(moments: Row, features: Sequence[str]) -> LinearFit:
    if not moments.all_vary:
        return LinearFit(moments.n_rows)
    size = len(features) + 1
    covariance = np.zeros((size, size))
    covariance[np.triu_indices(size)] = moments.covariances
    covariance += np.triu(covariance, 1).T

    scale = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < SINGULARITY_TOLERANCE:
        return LinearFit(moments.n_rows)
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return LinearFit(
        moments.n_rows,
        {INTERCEPT: float(intercept), **dict(zip(features, slopes.tolist()))},
    )


def least_squares(
    df: DataFrame, features: Sequence[str], target: str, by: str
) -> dict[Any, LinearFit]:
    """Fit one model per value of the low-cardinality column `by`, e.g. per fold. The columns must not contain nulls."""
    columns = [*features, target]
    covariances = (
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    moments = df.groupBy(by).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(" AND ".join(f"min({name}) < max({name})" for name in features)).alias(
            "all_vary"
        ),
        F.expr(f"array({', '.join(f'avg({name})' for name in columns)}) AS means"),
        F.expr(f"array({', '.join(covariances)}) AS covariances"),
    )
    return {row[by]: _solve(row, features) for row in moments.collect()}


def fit_planes(
    df: DataFrame, keys: Sequence[str], feature_a: str, feature_b: str, target: str
) -> DataFrame:
    """Regress `target` on two features for any number of groups, solving in closed form on the executors.

    Returns the keys, `n_rows`, `intercept`, `a_weight`, `b_weight` and `r2`. The coefficients and `r2` are
    null if there is no unique fit; `r2` is also null if the target is constant.
    """
    moments = {
        "n_rows": "count(*)",
        "inputs_vary": f"min({feature_a}) < max({feature_a}) AND min({feature_b}) < max({feature_b})",
        "target_varies": f"min({target}) < max({target})",
    }
    columns = {"a": feature_a, "b": feature_b, "y": target}
    moments |= {f"mean_{alias}": f"avg({name})" for alias, name in columns.items()}
    for first, second in combinations_with_replacement(columns, 2):
        moments[f"cov_{first}{second}"] = (
            f"covar_pop({columns[first]}, {columns[second]})"
        )

    has_unique_fit = f"inputs_vary AND abs(cov_ab) <= (1 - {SINGULARITY_TOLERANCE}) * sqrt(cov_aa * cov_bb)"
    return (
        df.groupBy(*keys)
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in moments.items()))
        .selectExpr(
            "*",
            f"if({has_unique_fit}, cov_aa * cov_bb - cov_ab * cov_ab, NULL) AS determinant",
        )
        .selectExpr(
            "*",
            "(cov_ay * cov_bb - cov_by * cov_ab) / determinant AS a_weight",
            "(cov_by * cov_aa - cov_ay * cov_ab) / determinant AS b_weight",
        )
        .selectExpr(
            *keys,
            "n_rows",
            f"mean_y - a_weight * mean_a - b_weight * mean_b AS {INTERCEPT}",
            "a_weight",
            "b_weight",
            "if(target_varies, (a_weight * cov_ay + b_weight * cov_by) / cov_yy, NULL) AS r2",
        )
    )


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.column_stack(
            [np.ones(len(batch)), *(column.to_numpy() for column in batch.columns)]
        )
        products = (values.T @ values).ravel()
        yield pa.record_batch({"cell": np.arange(len(products)), "total": products})


def correlation_matrix(deviations: DataFrame) -> np.ndarray:
    """Return the Pearson correlation matrix of all columns. Constant columns give NaN, even on the diagonal.

    The columns must be non-null doubles, each centred on one of its typical values, such as the median.
    Centring keeps the sums numerically stable and makes a constant column exactly zero.
    """
    size = len(deviations.columns) + 1
    sums = np.zeros((size, size))
    cells = (
        deviations.mapInArrow(_sum_products, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    for cell, total in cells.collect():
        sums.flat[cell] = total
    with np.errstate(invalid="ignore"):
        scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / sums[0, 0]
        scale = np.sqrt(np.diag(scatter))
        return scatter / np.outer(scale, scale)
