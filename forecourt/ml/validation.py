"""Five-fold cross-validation that returns per-fold errors, unlike Spark's `CrossValidator`, which averages them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.metrics import rmse
from forecourt.functions.splits import N_FOLDS
from forecourt.ml.estimators import PREDICTION, TARGET, fit_prepared
from forecourt.ml.preparation import FEATURES, Preparation
from forecourt.session import run_concurrently


def cross_validate(
    train: DataFrame,
    attributes: Sequence[str],
    candidates: Sequence[Estimator],
    scale: Callable[[str], Column] = F.col,
) -> list[list[float]]:
    """Return each candidate's RMSE per fold, fitting both the preprocessing and the model on the other folds.

    `scale` maps a log price to the scale on which errors are measured: `F.exp` gives yen.
    """
    spark, folds = train.sparkSession, range(N_FOLDS)
    if train.select("fold").distinct().count() < N_FOLDS:
        raise ValueError(f"cross-validation needs cars in each of {N_FOLDS} folds")
    algorithms = {type(candidate) for candidate in candidates}

    def prepare_fold(fold: int) -> dict[type, DataFrame]:
        preparation = Preparation(train.where(f"fold <> {fold}"), attributes)
        return {
            algorithm: preparation.for_algorithm(algorithm).transform(train)
            for algorithm in algorithms
        }

    prepared = run_concurrently(spark, [partial(prepare_fold, fold) for fold in folds])

    def evaluate(candidate: Estimator, fold: int) -> float:
        df = prepared[fold][type(candidate)]
        model = fit_prepared(candidate, df.where(f"fold <> {fold}"))
        predictions_df = model.transform(
            df.where(f"fold = {fold}").select(FEATURES, TARGET)
        )
        return predictions_df.agg(rmse(scale(TARGET), scale(PREDICTION))).first()[0]

    errors = run_concurrently(
        spark,
        [
            partial(evaluate, candidate, fold)
            for candidate in candidates
            for fold in folds
        ],
    )
    return [errors[start : start + N_FOLDS] for start in range(0, len(errors), N_FOLDS)]
