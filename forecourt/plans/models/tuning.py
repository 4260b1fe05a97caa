"""Cross-validate on the train split to compare estimators, tune hyperparameters, and refit and save the best model."""

import math
import random
from collections.abc import Callable, Sequence
from itertools import product
from statistics import fmean, stdev

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.ml.estimators import (
    DEFAULT_SEED,
    ESTIMATORS,
    EstimatorKind,
    fit_model,
    make_estimator,
    save_model,
)
from forecourt.ml.preparation import CAR_ATTRIBUTES, Preparation
from forecourt.ml.validation import cross_validate
from forecourt.plans.models.training import cached_train_split
from forecourt.session import create_small_df
from forecourt.sources import files
from forecourt.sources.parquet import write_table
from forecourt.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    DOUBLES,
    INT,
    STRING,
    schema,
)
from forecourt.sources.tables import read_usable_cars
from forecourt.sources.workspace import resolve_output_dir

PENALTY_RANGE = (1e-4, 1e-1)
_CV_RESULT_FIELDS = {"fold_rmse": DOUBLES, "mean_rmse": DOUBLE, "is_best": BOOLEAN}


def _evaluate_candidates(
    cars: DataFrame,
    out_dir: str,
    kind: str,
    candidates: list[dict],
    seed: int,
    scale_fn: Callable[[str], Column],
) -> tuple[int, list[tuple]]:
    """Cross-validate the candidates, then refit and save the best. Ties go to the first candidate.

    Return the training row count and each candidate's values for `_CV_RESULT_FIELDS`.
    """
    estimators = [make_estimator(kind, seed, **settings) for settings in candidates]
    with cached_train_split(cars) as train_df:
        errors = cross_validate(train_df, CAR_ATTRIBUTES, estimators, scale_fn)
        mean_errors = [fmean(fold_rmse) for fold_rmse in errors]
        best_index = mean_errors.index(min(mean_errors))
        model = fit_model(
            train_df, Preparation(train_df, CAR_ATTRIBUTES), estimators[best_index]
        )
        n_cars = train_df.count()
    save_model(model, f"{out_dir}/models/{kind}_tuned")
    report = {
        "settings": candidates[best_index],
        "mean_rmse": mean_errors[best_index],
        "n_cars": n_cars,
        "seed": seed,
    }
    files.write_json(
        cars.sparkSession, f"{out_dir}/reports/{kind}_best_settings.json", report
    )
    return n_cars, [
        (errors[index], mean_errors[index], index == best_index)
        for index in range(len(candidates))
    ]


def tune_by_grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_depths: Sequence[int] = (3, 8),
    min_leaf_sizes: Sequence[int] = (1, 20),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a random forest by grid search over maximum depth and minimum leaf size. RMSE is in yen."""
    grid = sorted(set(product(max_depths, min_leaf_sizes)))
    candidates = [
        {"maxDepth": depth, "minInstancesPerNode": size} for depth, size in grid
    ]
    cars = read_usable_cars(spark, data_dir)
    n_cars, cv_results = _evaluate_candidates(
        cars, resolve_output_dir(spark, out_dir), "forest", candidates, seed, F.exp
    )
    rows = [(*point, n_cars, *cv_result) for point, cv_result in zip(grid, cv_results)]
    return create_small_df(
        spark,
        rows,
        schema(max_depth=INT, min_leaf_size=INT, n_cars=BIGINT, **_CV_RESULT_FIELDS),
    )


def tune_by_random_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_trials: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune an elastic-net regression by random search over the penalty and L1 ratio. RMSE is on the log scale."""
    rng = random.Random(seed)
    trials = [
        (math.exp(rng.uniform(*map(math.log, PENALTY_RANGE))), rng.random())
        for _ in range(n_trials)
    ]
    candidates = [
        {"regParam": penalty, "elasticNetParam": l1_ratio}
        for penalty, l1_ratio in trials
    ]
    cars = read_usable_cars(spark, data_dir)
    n_cars, cv_results = _evaluate_candidates(
        cars, resolve_output_dir(spark, out_dir), "linear", candidates, seed, F.col
    )
    rows = [
        (index + 1, n_cars, *trials[index], *cv_results[index])
        for index in range(n_trials)
    ]
    return create_small_df(
        spark,
        rows,
        schema(
            trial_no=INT,
            n_cars=BIGINT,
            penalty=DOUBLE,
            l1_share=DOUBLE,
            **_CV_RESULT_FIELDS,
        ),
    )


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    estimators: Sequence[EstimatorKind] = tuple(ESTIMATORS),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report each estimator's RMSE in yen on five folds, with its mean and standard deviation.

    The standard deviation shows whether a difference between models on a single split could be due to chance.
    """
    with cached_train_split(read_usable_cars(spark, data_dir)) as train_df:
        errors = cross_validate(
            train_df,
            CAR_ATTRIBUTES,
            [make_estimator(kind, seed) for kind in estimators],
            F.exp,
        )
    rows = [
        (kind, fold_rmse, fmean(fold_rmse), stdev(fold_rmse))
        for kind, fold_rmse in zip(estimators, errors)
    ]
    report_df = create_small_df(
        spark,
        rows,
        schema(estimator=STRING, fold_rmse=DOUBLES, mean_rmse=DOUBLE, std_rmse=DOUBLE),
    )
    return write_table(
        report_df, f"{resolve_output_dir(spark, out_dir)}/reports/cross_validation"
    )
