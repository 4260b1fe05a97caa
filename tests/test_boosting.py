"""Test the custom gradient-boosted trees, tuning and Shapley values against a single-node brute-force reference."""

import json
import math
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import product
from pathlib import Path
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.ml.boosting.growth import BoostingParams, grow_tree
from forecourt.ml.boosting.losses import SquaredError
from forecourt.ml.boosting.shapley import shapley_matrix
from forecourt.ml.boosting.tallies import (
    Cells,
    Chunk,
    HistogramQuery,
    OneSideSample,
    ResidualState,
    run_stats_queries,
    find_rank_cutoff,
)
from forecourt.ml.boosting.training import Examples, boost, sampling_lot
from forecourt.ml.boosting.trees import Ensemble, Node, additions
from forecourt.plans import models
from forecourt.plans.features.encode import CODE_LISTS_SCHEMA
from forecourt.plans.models.boosted import (
    TREE_FEATURES,
    DEFAULT_SETTINGS,
    BoostedPriceModel,
)
from forecourt.session import create_small_df
from forecourt.sources.schemas import BIGINT, DOUBLE, DOUBLES, schema
from forecourt.sources.tables import read_table
from tests.support.jobs import parametrize_job_runs
from tests.support.plain_boosting import CarDataset, BoostedTreesModel, sample_weights
from tests.support.tables import assert_same_rows, to_rows, write_tables


def make_examples(spark, ids, targets, features):
    values = [
        [None if math.isnan(x) else x for x in row]
        for row in np.array(features, float).tolist()
    ]
    df = create_small_df(
        spark,
        zip(map(int, ids), map(float, targets), values),
        schema(id=BIGINT, y=DOUBLE, x=DOUBLES),
    )
    return Examples.of(
        df, "id", F.col("y"), [F.col("x")[n] for n in range(len(values[0]))]
    )


def compute_valuations_brute_force(data_dir, params):
    cars = CarDataset.read(data_dir).usable()
    prices = np.exp(BoostedTreesModel.fit(cars.train(), params).scores(cars))
    splits = [
        "train" if bucket < 70 else "validation" if bucket < 85 else "test"
        for bucket in cars.buckets
    ]
    rows = zip(cars.ids.tolist(), splits, prices.tolist())
    return [dict(zip(("car_id", "split_name", "predicted_yen"), row)) for row in rows]


@parametrize_job_runs("leafwise_boosting", "second_order_boosting")
def test_valuations_match_brute_force_and_pass_quality_gate(spark, run, tmp_path):
    kind = run.job.removesuffix("_boosting")
    assert_same_rows(
        run.table, compute_valuations_brute_force(run.data_dir, DEFAULT_SETTINGS[kind])
    )
    log = json.loads(Path(f"{run.out_dir}/logs/{kind}_training.json").read_text())
    assert log["passes_gate"] and log["results"]["test"]["r2"] >= 0.7
    assert sum(split["n_cars"] for split in log["results"].values()) == len(run.table)
    assert (
        len(log["n_leaves"]) == 20
        and max(log["n_leaves"]) == {"second_order": 16, "leafwise": 15}[kind]
    )

    car = {"model_year": 2020, "mileage_km": 40_000}
    input_dir = write_tables(
        tmp_path,
        cars=[
            car | {"car_id": 1},
            car | {"car_id": 2, "maker": "unseen", "color": "unseen"},
        ],
    )
    model = BoostedPriceModel.load(spark, f"{run.out_dir}/models/{kind}")
    null_category_price, unseen_category_price = (
        row.predicted_yen
        for row in model.predict(read_table(spark, input_dir, "cars")).collect()
    )
    assert 100_000 < null_category_price == unseen_category_price < 10_000_000


@parametrize_job_runs("explain_valuations")
def test_factors_match_shapley_values_and_multiply_to_predicted_price(spark, run):
    cars = CarDataset.read(run.data_dir)
    rows_by_car_id = {row["car_id"]: row for row in to_rows(run.table)}
    model = BoostedTreesModel.fit(cars.train(), DEFAULT_SETTINGS["second_order"])
    rows = [rows_by_car_id.pop(car_id) for car_id in cars.ids]
    assert not rows_by_car_id and [
        row["predicted_yen"] for row in rows
    ] == pytest.approx(np.exp(model.scores(cars)), rel=1e-9)
    assert all(
        math.isclose(row["base_yen"] * math.prod(row["factors"]), row["predicted_yen"])
        for row in rows
    )

    first_nan_indices = [np.isnan(column).argmax() for column in cars.features.T]
    for n in {1, 2, *first_nan_indices}:
        base, shapley_values = model.explain(cars.features[n])
        assert [rows[n]["base_yen"], *rows[n]["factors"]] == pytest.approx(
            np.exp([base, *shapley_values]), rel=1e-9
        )

    importances = dict(
        zip(
            TREE_FEATURES, np.abs(np.log([row["factors"] for row in rows])).mean(axis=0)
        )
    )
    ranking = (
        spark.read.parquet(f"{run.out_dir}/reports/shapley_importance")
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.feature_name for row in ranking] == sorted(
        importances, key=importances.get, reverse=True
    )


@parametrize_job_runs("tune_boosted_model")
def test_successive_halving_matches_refitting_and_grid_search_with_under_half_the_trees(
    spark, run, out_dir
):
    train = CarDataset.read(run.data_dir).train()
    grid = list(product((2, 4, 6), (1, 20)))
    folds = [
        (train.where(train.buckets % 5 != n), train.where(train.buckets % 5 == n))
        for n in range(5)
    ]
    params = {
        point: BoostingParams(max_depth=point[0], min_leaf_size=point[1])
        for point in grid
    }
    fold_models = {
        point: [
            (BoostedTreesModel.fit(fold_train, params[point]), held_out)
            for fold_train, held_out in folds
        ]
        for point in grid
    }

    def compute_fold_rmse(point, n_trees):
        return [model.rmse(held_out, n_trees) for model, held_out in fold_models[point]]

    expected, ranking = [], grid
    for stage_no, (n_candidates, n_trees) in enumerate(
        [(6, 5), (3, 10), (1, 20)], start=1
    ):
        ranking = sorted(
            ranking[:n_candidates],
            key=lambda point: (
                round(fmean(compute_fold_rmse(point, n_trees)), 9),
                point,
            ),
        )
        for rank, point in enumerate(ranking, start=1):
            trial = (
                stage_no,
                *point,
                n_trees,
                len(train.ids),
                compute_fold_rmse(point, n_trees),
                fmean(compute_fold_rmse(point, n_trees)),
            )
            expected.append(dict(zip(run.table.column_names, (*trial, rank))))
    assert_same_rows(run.table, expected)
    assert expected[-1]["mean_rmse"] <= 1.02 * min(
        fmean(compute_fold_rmse(point, 20)) for point in grid
    )

    best_ensemble = BoostedPriceModel.load(
        spark, f"{run.out_dir}/models/second_order_tuned"
    ).ensemble
    refit_scores = BoostedTreesModel.fit(train, params[ranking[0]]).scores(train)
    assert best_ensemble.start + additions(
        best_ensemble.trees, list(train.features.T)
    ) == pytest.approx(refit_scores, rel=1e-9)
    tuned_df = models.second_order_boosting(
        spark, run.data_dir, out_dir, tuned_dir=run.out_dir, n_trees=1
    )
    assert_same_rows(
        tuned_df,
        compute_valuations_brute_force(
            run.data_dir, replace(params[ranking[0]], n_trees=1)
        ),
    )


def test_jointly_trained_models_match_brute_force_across_partitions_with_ties(spark):
    rng, n_rows = np.random.default_rng(1), 30_000
    features = np.where(
        rng.random((n_rows, 3)) < 0.2, math.nan, rng.integers(-2, 4, (n_rows, 3))
    )
    targets = np.nan_to_num(features, nan=1.5) @ [1, -1, 0] + rng.integers(
        2, size=n_rows
    )
    features[::3], targets[::3] = features[0], 9
    features = np.column_stack([np.full(n_rows, math.nan), features, features[:, 0]])
    cars = CarDataset(rng.permutation(n_rows) * 70_001 - 10**9, features, targets, None)
    candidates = [
        BoostingParams(n_trees=2, max_depth=3, leaf_penalty=0, min_leaf_size=900),
        BoostingParams(n_trees=1, max_depth=1, learning_rate=1, leaf_penalty=500),
        BoostingParams(
            n_trees=2, max_depth=None, max_leaves=6, top_share=0.25, other_share=0.25
        ),
    ]
    examples = make_examples(spark, cars.ids, targets, features)
    for learner in boost(examples, list(map(examples.learner, candidates))):
        scores = learner.ensemble.start + additions(
            learner.ensemble.trees, list(features.T)
        )
        assert scores == pytest.approx(
            BoostedTreesModel.fit(cars, learner.settings).scores(cars), abs=1e-9
        )
        assert {node.feature for tree in learner.ensemble.trees for node in tree} <= {
            None,
            1,
            2,
            3,
        }


def test_histograms_below_root_aggregate_at_most_half_the_rows():
    rng = np.random.default_rng(2)
    n_rows = 2_000
    params = BoostingParams(n_trees=1, max_depth=5, min_leaf_size=20)
    features = np.where(
        rng.random((n_rows, 3)) < 0.1, math.nan, rng.integers(12, size=(n_rows, 3))
    )
    targets = np.nan_to_num(features) @ [1, -2, 0.5] + rng.normal(size=n_rows)
    cars = CarDataset(np.arange(n_rows), features, targets, None)
    feature_struct = pa.StructArray.from_arrays(list(features.T), names=list("abc"))
    chunk = Chunk(
        pa.table({"features": feature_struct, "error": targets - targets.mean()})
    )

    tree_builder = grow_tree(
        params,
        partial(HistogramQuery, ResidualState("error", (), None), SquaredError(), None),
    )
    query, row_counts = next(tree_builder), []
    with pytest.raises(StopIteration) as exc_info:
        while True:
            bins = Cells(*map(np.concatenate, zip(*query.cells(chunk))))
            row_counts.append(bins.sums[bins.features == 0, 2].sum())
            query = tree_builder.send(
                bins.part(np.lexsort((bins.values, bins.features, bins.nodes)))
            )
    assert (
        len(row_counts) == 5
        and row_counts[0] == n_rows
        and max(row_counts[1:]) <= n_rows / 2
    )
    scores = targets.mean() + additions([exc_info.value.value], list(features.T))
    assert scores == pytest.approx(
        BoostedTreesModel.fit(cars, params).scores(cars), abs=1e-9
    )


def test_split_routes_nulls_to_expected_child(spark):
    examples = make_examples(spark, range(4), [0, 0, 6, 6], [[1], [2], [3], [math.nan]])
    (learner,) = boost(
        examples, [examples.learner(BoostingParams(n_trees=1, learning_rate=0.5))]
    )
    assert learner.ensemble.start == 3
    assert learner.ensemble.trees == (
        (Node(0, 4, 1, 0, 2, False), Node(-1, 2), Node(1, 2)),
    )


def test_one_side_sampling_keeps_largest_residuals_and_gives_unbiased_sums(spark):
    params = DEFAULT_SETTINGS["leafwise"]
    ids = np.arange(-1000, 1001)
    residuals = np.random.default_rng(1).normal(1, 1, len(ids)).round(1)
    examples_df = make_examples(spark, ids, residuals, [[0]] * len(ids)).rows
    cutoff_search = find_rank_cutoff(
        ResidualState("target", (), None), params.top_share
    )
    with pytest.raises(StopIteration) as exc_info:
        query = next(cutoff_search)
        while True:
            query = cutoff_search.send(run_stats_queries(examples_df, {0: query})[0])

    sampling_draws = np.array(
        examples_df.orderBy("id").select(*map(sampling_lot, range(1, 61))).collect()
    ).T
    weights = [
        OneSideSample(exc_info.value.value, params.one_in).weights(
            residuals, ids, draws
        )
        for draws in sampling_draws
    ]
    assert (weights[2] == sample_weights(ids, residuals, 3, params)).all() and (
        weights[2] == 1
    ).sum() == 401
    for values in (residuals, np.ones(len(ids))):
        sums = weights @ values
        assert (
            abs(sums.mean() - values.sum())
            < 3 * sums.std() / math.sqrt(len(sums))
            < 0.03 * values.sum()
        )


def test_shapley_values_split_interaction_and_are_zero_for_unused_feature():
    interaction_tree = [
        Node(0, 4, 1, 0, 0, True),
        Node(0, 2),
        Node(0, 2, 3, 1, 0, False),
        Node(0, 1),
        Node(8, 1),
    ]
    features = np.array([[1, 1, 5], [1, math.nan, 5], [math.nan, 1, 5], [0, 0, 5]])
    expected = np.array([[3, 3, 0], [3, 3, 0], [-3, 1, 0], [-1, -1, 0]])
    for n_repeats in (1, 5):
        assert shapley_matrix(
            [interaction_tree], list(features.repeat(n_repeats, 0).T)
        ) == pytest.approx(expected.repeat(n_repeats, 0))


def test_leafwise_tuning_supports_custom_grid(spark, tiny_dir):
    grid = {"max_leaves": [3, 2], "learning_rate": [0.5], "min_leaf_size": [2]}
    trials_df = models.tune_boosted_model(
        spark, tiny_dir, kind="leafwise", grid=grid, stage_trees=(1, 2), survivors=(1,)
    )
    final_trial = trials_df.where("stage_no = 2").first()
    train = CarDataset.read(tiny_dir).train()
    params = replace(
        DEFAULT_SETTINGS["leafwise"],
        n_trees=2,
        **{name: final_trial[name] for name in grid},
    )
    folds = [
        (train.where(train.buckets % 5 != n), train.where(train.buckets % 5 == n))
        for n in range(5)
    ]
    assert final_trial.fold_rmse == pytest.approx(
        [
            BoostedTreesModel.fit(fold_train, params).rmse(held_out)
            for fold_train, held_out in folds
        ]
    )


def test_stores_one_prediction_per_car_and_model_version(spark, tmp_path, out_dir):
    cars = [
        {"car_id": n, "model_year": year, "mileage_km": 0}
        for n, year in enumerate([2010, 2020, 9999])
    ]
    cars = [car | {"updated_at": datetime(2030, 1, 1)} for car in cars]
    existing_prediction = {
        "prediction_id": 50,
        "car_id": 0,
        "estimator": "by_year",
        "model_version": 4,
    }
    input_dir = write_tables(tmp_path, cars=cars, predictions=[existing_prediction])
    empty_codes_df = create_small_df(spark, [], CODE_LISTS_SCHEMA)

    def store_predictions():
        rows = models.store_model_valuations(
            spark, input_dir, out_dir, model_dir=f"{tmp_path}/by_year"
        ).collect()
        return sorted(
            (row.car_id, row.model_version, row.predicted_yen, row.predicted_at.year)
            for row in rows
        )

    for version, base_price in ((5, 100), (6, 300)):
        model_year_tree = [
            Node(0, 2, 1, 0, 2015, True),
            Node(0, 1),
            Node(math.log(2), 1),
        ]
        BoostedPriceModel(
            Ensemble(math.log(base_price), (model_year_tree,)), empty_codes_df
        ).save(f"{tmp_path}/by_year")
        assert (
            store_predictions()
            == [(0, version, base_price, 2030), (1, version, 2 * base_price, 2030)]
            and store_predictions() == []
        )
    assert (
        read_table(spark, f"{out_dir}/store", "predictions")
        .select("prediction_id")
        .distinct()
        .count()
        == 5
    )


def test_empty_training_set_yields_null_predictions_and_no_trials(
    spark, tmp_path, out_dir
):
    input_dir = write_tables(
        tmp_path,
        cars=[{"car_id": 7, "model_year": 2020, "mileage_km": 1, "total_price_yen": 5}],
    )
    assert not len(CarDataset.read(input_dir).train().ids)
    assert [
        row.predicted_yen
        for row in models.leafwise_boosting(spark, input_dir, out_dir).collect()
    ] == [None]
    explanations_df = models.explain_valuations(
        spark, input_dir, model_dir=f"{out_dir}/models/leafwise"
    )
    assert explanations_df.collect() == [(7, None, None, None)]
    assert models.tune_boosted_model(spark, input_dir).collect() == []


@pytest.mark.parametrize(
    "wrong",
    [{"max_depth": None}, {"min_leaf_size": 0}, {"top_share": 0}, {"learning_rate": 0}],
)
def test_rejects_invalid_params(wrong):
    with pytest.raises(ValueError):
        BoostingParams(**wrong)
