"""Hyperparameter search by successive halving (Jamieson and Talwalkar, 2016).

The best candidates advance to the next stage and resume from their existing trees. All candidates and folds in a stage
share the same data passes. So does each candidate's full-data model, so the winner needs no final refit.
"""

from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean
from typing import NamedTuple

from forecourt.ml.boosting.growth import BoostingParams
from forecourt.ml.boosting.training import Examples, Learner, boost

RANKING_DECIMALS = 9


class Stage(NamedTuple):
    """The number of candidates in a stage and the total number of trees each has by its end."""

    n_candidates: int
    n_trees: int


class Trial(NamedTuple):
    """One candidate's result in one stage. `candidate` is its index; `stage_no` and `rank` are 1-based."""

    stage_no: int
    candidate: int
    n_trees: int
    fold_rmse: list[float]
    mean_rmse: float
    rank: int


def successive_halving(
    examples: Examples, candidates: Sequence[BoostingParams], stages: Sequence[Stage]
) -> tuple[list[Trial], Learner]:
    """Return all trials and the best learner, fitted on all folds. Ties go to the earlier candidate."""
    folds = sorted(examples.folds)
    models = {
        i: [examples.learner(params, fold) for fold in (*folds, None)]
        for i, params in enumerate(candidates)
    }
    trials, ranking = [], list(models)
    for stage_no, (n_candidates, n_trees) in enumerate(stages, start=1):
        selected = ranking[:n_candidates]
        params = {i: replace(candidates[i], n_trees=n_trees) for i in selected}
        trained = iter(
            boost(
                examples,
                [
                    replace(model, settings=params[i])
                    for i in selected
                    for model in models[i]
                ],
            )
        )
        models = {i: [next(trained) for _ in models[i]] for i in selected}

        rmse_values = iter(
            examples.held_out_rmse(
                [model for group in models.values() for model in group[:-1]]
            )
        )
        errors = {i: [next(rmse_values) for _ in folds] for i in models}
        ranking = sorted(
            models, key=lambda i: (round(fmean(errors[i]), RANKING_DECIMALS), i)
        )
        trials += [
            Trial(stage_no, i, n_trees, errors[i], fmean(errors[i]), rank)
            for rank, i in enumerate(ranking, 1)
        ]
    return trials, models[ranking[0]][-1]
