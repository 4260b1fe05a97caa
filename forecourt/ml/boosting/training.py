"""Joint training of boosted models, so that all folds and hyperparameter candidates share each data pass."""

import logging
import math
from collections.abc import Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.ml.boosting.growth import BoostingParams, grow_tree
from forecourt.ml.boosting.losses import Loss, SquaredError
from forecourt.ml.boosting.tallies import (
    Cells,
    HistogramQuery,
    OneSideSample,
    StatsQuery,
    ResidualState,
    run_stats_queries,
    iter_chunks,
    find_rank_cutoff,
    serialize_blocks,
)
from forecourt.ml.boosting.trees import Ensemble, Tree, feature_struct
from forecourt.operators.balance import is_skewed
from forecourt.sources.workspace import materialize

log = logging.getLogger(__name__)

TREES_PER_TABLE = 5  # Residual materialization interval; bounds recomputation per pass and after executor loss
MAX_DISTINCT_VALUES = 1_000_000  # Total across all features; exceeding it raises an error rather than merging bins
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 2_000_000

TreeGrower = Generator[StatsQuery, Cells, Tree]


@dataclass(frozen=True)
class Learner:
    """A model's training state, including its current ensemble and optional held-out fold."""

    settings: BoostingParams
    ensemble: Ensemble
    held_out: int | None = None
    loss: Loss = SquaredError()


@dataclass(frozen=True)
class Examples:
    """A training dataset of `id`, `fold`, `target` and `features`, with the row count and target sum per fold."""

    rows: DataFrame
    folds: Mapping[int, tuple[int, float]]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        target: Column,
        features: Sequence[Column],
        fold: str | None = None,
    ) -> "Examples":
        """Build the dataset. Expects a unique integer `key` and few folds. Round continuous features beforehand."""
        columns = [
            F.col(key).cast("long"),
            F.col(fold) if fold else F.lit(0),
            target,
            feature_struct(features),
        ]
        df = materialize(df.select(columns).toDF("id", "fold", "target", "features"))
        if (
            df.select(F.posexplode(F.array("features.*"))).distinct().count()
            > MAX_DISTINCT_VALUES
        ):
            raise ValueError(
                f"the features have more than {MAX_DISTINCT_VALUES} values, too many for histograms"
            )
        fold_stats = df.groupBy("fold").agg(F.count("*"), F.sum("target")).collect()
        return cls(
            df, {fold_id: (n_rows, total) for fold_id, n_rows, total in fold_stats}
        )

    def count(self, without: int | None = None) -> int:
        """Return the number of examples, optionally excluding one fold."""
        return sum(
            n_rows for fold, (n_rows, _) in self.folds.items() if fold != without
        )

    def learner(self, params: BoostingParams, held_out: int | None = None) -> Learner:
        """Create a learner with no trees, initialized to the mean target of its training folds."""
        total = math.fsum(
            fold_total
            for fold, (_, fold_total) in self.folds.items()
            if fold != held_out
        )
        n_rows = self.count(without=held_out)
        return Learner(params, Ensemble(total / n_rows if n_rows else None), held_out)

    def errors(self, learners: Sequence[Learner]) -> DataFrame:
        """Return the examples with one residual column (target minus score) per learner: `error_0`, `error_1`, etc."""
        base_residuals = (
            F.col("target") - F.lit(learner.ensemble.start) for learner in learners
        )
        df = self.rows.withColumns(
            {f"error_{n}": residual for n, residual in enumerate(base_residuals)}
        ).drop("target")
        return _update_residuals(df, _get_residual_states(learners, 0))

    def held_out_rmse(self, learners: Sequence[Learner]) -> list[float | None]:
        """Return each learner's RMSE on its held-out fold."""
        squares = (
            f"if(fold = {learner.held_out}, pow(error_{n}, 2), NULL)"
            for n, learner in enumerate(learners)
        )
        return list(
            self.errors(learners)
            .selectExpr(*(f"sqrt(avg({square}))" for square in squares))
            .first()
        )


def _get_residual_states(
    learners: Sequence[Learner], n_applied: int
) -> list[ResidualState]:
    return [
        ResidualState(
            f"error_{n}", learner.ensemble.trees[n_applied:], learner.held_out
        )
        for n, learner in enumerate(learners)
    ]


def _update_residuals(df: DataFrame, states: Sequence[ResidualState]) -> DataFrame:
    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            residuals = {state.column: state.errors(chunk) for state in states}
            yield from pa.table(
                dict(zip(chunk.rows.column_names, chunk.rows.columns)) | residuals
            ).to_batches()

    return (
        df.mapInArrow(update_partition, df.schema)
        if any(state.new_trees for state in states)
        else df
    )


def sampling_lot(tree_no: int) -> Column:
    """Return a 32-bit hash of the row id and 1-based tree number, deterministic across clusters and retries."""
    return F.expr(f"bigint(conv(substr(md5(id || ':{tree_no}'), 1, 8), 16, 10))")


def _grow_next_tree(learner: Learner, state: ResidualState, lot: str) -> TreeGrower:
    params, sample = learner.settings, None
    if params.top_share < 1:
        sample = OneSideSample(
            (yield from find_rank_cutoff(state, params.top_share)), params.one_in
        )
    return (
        yield from grow_tree(
            params, partial(HistogramQuery, state, learner.loss, sample, lot=lot)
        )
    )


def _grow_trees_jointly(
    df: DataFrame, growers: Mapping[int, TreeGrower]
) -> dict[int, Tree]:
    """Run all tree growers to completion, batching their queries into shared passes."""
    queries = {learner_id: next(grower) for learner_id, grower in growers.items()}
    trees = {}
    while queries:
        for learner_id, bins in run_stats_queries(df, queries).items():
            try:
                queries[learner_id] = growers[learner_id].send(bins)
            except StopIteration as stop:
                trees[learner_id] = stop.value
                del queries[learner_id]
    return trees


def _tasks_per_pass(workload: int, n_cores: int) -> int:
    """Choose a task count that needs the fewest full waves, since every task adds its own bins to the shuffle."""
    n_waves = math.ceil(workload / MAX_ROWS_PER_TASK / n_cores)
    target_tasks = math.ceil(
        max(math.sqrt(workload / MIN_ROWS_PER_TASK), workload / MAX_ROWS_PER_TASK, 1)
    )
    return n_waves * n_cores if n_waves > 1 else min(target_tasks, n_cores)


def boost(examples: Examples, learners: Sequence[Learner]) -> list[Learner]:
    """Train each learner up to its configured number of trees, resuming from its existing ensemble.

    All learners must start with the same number of trees. Learners with no training rows are returned unchanged.
    """
    learners = list(learners)
    (n_existing,) = {len(learner.ensemble.trees) for learner in learners}
    tree_limits = [
        learner.settings.n_trees if examples.count(learner.held_out) else 0
        for learner in learners
    ]
    n_cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = _tasks_per_pass(examples.count() * len(learners), n_cores)
    is_sampled = any(learner.settings.top_share < 1 for learner in learners)

    df = examples.errors(learners)
    for n_applied in range(n_existing, max(tree_limits), TREES_PER_TABLE):
        tree_nos = range(
            n_applied + 1, min(n_applied + TREES_PER_TABLE, max(tree_limits)) + 1
        )
        df = materialize(df)
        hash_cols = {
            f"lot_{tree_no}": sampling_lot(tree_no)
            for tree_no in tree_nos
            if is_sampled
        }
        needs_repartition = n_tasks > 1 and is_skewed(
            df.coalesce(n_tasks), min(n_tasks, n_cores)
        )
        partitioned_df = (
            df.repartition(n_tasks, "id") if needs_repartition else df.coalesce(n_tasks)
        )
        cached_df = serialize_blocks(partitioned_df.withColumns(hash_cols)).cache()
        try:
            for tree_no in tree_nos:
                states, active = _get_residual_states(learners, n_applied), [
                    n for n, limit in enumerate(tree_limits) if tree_no <= limit
                ]
                growers = {
                    n: _grow_next_tree(learners[n], states[n], f"lot_{tree_no}")
                    for n in active
                }
                for n, tree in _grow_trees_jointly(cached_df, growers).items():
                    ensemble = learners[n].ensemble
                    learners[n] = replace(
                        learners[n],
                        ensemble=Ensemble(ensemble.start, (*ensemble.trees, tree)),
                    )
        finally:
            cached_df.unpersist()
        df = _update_residuals(df, _get_residual_states(learners, n_applied))
        log.info(
            "grew %d of %d trees for %d models",
            tree_nos[-1],
            max(tree_limits),
            len(learners),
        )
    return learners
