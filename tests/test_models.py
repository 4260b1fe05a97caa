"""Tests for the price models: accuracy on held-out cars and reproducibility of saved models."""

import json
import math
import subprocess
import sys
from pathlib import Path
from statistics import fmean, pstdev, stdev

import pytest
from pyspark.ml import PipelineModel

from forecourt.ml.estimators import ESTIMATORS, predict_log_price, predict_price
from forecourt.plans import models
from forecourt.plans.features.matrix import read_feature_matrix
from forecourt.plans.models.matrix_model import predict_car_prices
from forecourt.sources.tables import read_table, read_usable_cars
from tests.support import plain
from tests.support.jobs import parametrize_job_runs
from tests.support.tables import (
    assert_same_rows,
    select_fields,
    read_rows,
    to_rows,
    write_tables,
)


@parametrize_job_runs("train_price_models")
def test_saved_models_reproduce_comparison_metrics(spark, run):
    comparison = to_rows(run.result)
    expected = []
    for estimator in ESTIMATORS:
        model = PipelineModel.load(f"{run.out_dir}/models/{estimator}")
        predictions = (
            predict_price(model, read_usable_cars(spark, run.data_dir))
            .toArrow()
            .to_pandas()
        )
        for split, cars in predictions.groupby("split_name"):
            metrics = plain.errors(cars.total_price_yen, cars.predicted_yen.to_numpy())
            expected.append(
                {
                    "estimator": estimator,
                    "split_name": split,
                    "n_cars": len(cars),
                    "passes_gate": True,
                }
                | metrics
            )
    assert_same_rows(comparison, expected)
    assert_same_rows(
        json.loads(Path(run.out_dir, "logs/training.json").read_text())["results"],
        expected,
    )


@parametrize_job_runs("forest_price_model", "boosted_price_model")
def test_tree_models_are_accurate_without_test_label_leakage(spark, run, tmp_path):
    test_prices = {
        car["car_id"]: car["total_price_yen"]
        for car in plain.usable_cars(run.data_dir, "test")
    }
    predictions = to_rows(run.table)
    assert sorted((row["car_id"], row["actual_yen"]) for row in predictions) == sorted(
        test_prices.items()
    )
    assert (
        plain.errors(
            [row["actual_yen"] for row in predictions],
            [row["predicted_yen"] for row in predictions],
        )["r2"]
        >= 0.7
    )

    cars = read_rows(run.data_dir, "cars")
    cars = [
        car | {"total_price_yen": 5} if car["car_id"] in test_prices else car
        for car in cars
    ]
    rerun_df = getattr(models, run.job)(
        spark, write_tables(tmp_path, cars=reversed(cars))
    )
    assert_same_rows(
        rerun_df.drop("actual_yen"),
        [select_fields(row, "car_id", "predicted_yen") for row in predictions],
    )


@parametrize_job_runs("boosting_training_log")
def test_boosting_logs_each_round_and_saves_best_model(spark, run):
    rounds = run.result.orderBy("round_no").collect()
    targets = [
        car["log_price"] for car in plain.usable_cars(run.data_dir, "validation")
    ]
    best = min(rounds, key=lambda row: row.validation_rmse)
    assert [row.round_no for row in rounds] == list(range(1, 21))
    assert [row for row in rounds if row.is_best] == [best]
    assert rounds[-1].train_rmse < rounds[0].train_rmse
    assert best.n_validation == len(targets) and best.validation_rmse < 0.6 * pstdev(
        targets
    )

    model = PipelineModel.load(f"{run.out_dir}/models/boosted_deep_best")
    validation_df = predict_log_price(
        model,
        read_usable_cars(spark, run.data_dir).where("split_name = 'validation'"),
        "p",
    )
    rmse = validation_df.selectExpr(
        "sqrt(avg(pow(ln(total_price_yen) - p, 2)))"
    ).first()[0]
    assert rmse == pytest.approx(best.validation_rmse)


def test_boosting_on_noise_selects_early_round(spark, awkward_dir, out_dir):
    best = (
        models.boosting_training_log(spark, awkward_dir, out_dir, n_trees=4)
        .where("is_best")
        .first()
    )
    assert (
        PipelineModel.load(f"{out_dir}/models/boosted_deep_best").stages[-1].getNumTrees
        == best.round_no
        < 4
    )


@parametrize_job_runs("feature_importance")
def test_model_year_and_displacement_are_more_important_than_color(run):
    ranking = run.result.orderBy("importance_rank").collect()
    importances = {row.feature_name: row.importance for row in ranking}
    assert set(importances) == set(plain.REQUEST_TYPES) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert (
        min(importances["model_year"], importances["displacement_cc"])
        > importances["color"]
        >= 0
    )


def check_search(trials, train_cars, out_dir, estimator):
    best = min(trials, key=lambda trial: trial.mean_rmse)
    assert [trial for trial in trials if trial.is_best] == [best]
    for trial in trials:
        assert trial.n_cars == len(train_cars) and len(set(trial.fold_rmse)) == 5
        assert trial.mean_rmse == pytest.approx(fmean(trial.fold_rmse))
    assert (
        json.loads(
            Path(out_dir, f"reports/{estimator}_best_settings.json").read_text()
        )["mean_rmse"]
        == best.mean_rmse
    )
    return best, PipelineModel.load(f"{out_dir}/models/{estimator}_tuned").stages[-1]


@parametrize_job_runs("tune_by_grid_search")
def test_grid_search(spark, run, tiny_dir, out_dir):
    train_cars = plain.usable_cars(run.data_dir, "train")
    trials = run.result.collect()
    best, forest = check_search(trials, train_cars, run.out_dir, "forest")
    assert sorted(trial[:2] for trial in trials) == [(3, 1), (3, 20), (8, 1), (8, 20)]
    assert best.mean_rmse < pstdev(car["total_price_yen"] for car in train_cars)
    assert (forest.getMaxDepth(), forest.getMinInstancesPerNode()) == best[:2]

    fast_settings = {
        "forest": {"numTrees": 3},
        "boosted": {"maxIter": 1},
        "boosted_deep": {"maxIter": 1},
    }
    models.train_price_models(
        spark, tiny_dir, out_dir, settings=fast_settings, tuned_dir=run.out_dir
    )
    forest = PipelineModel.load(f"{out_dir}/models/forest").stages[-1]
    assert (
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
        forest.getNumTrees,
    ) == (*best[:2], 3)


@parametrize_job_runs("tune_by_random_search")
def test_random_search(run):
    train_cars = plain.usable_cars(run.data_dir, "train")
    trials = run.result.collect()
    best, linear = check_search(trials, train_cars, run.out_dir, "linear")
    assert len({trial.penalty for trial in trials}) == 6
    assert all(
        1e-4 <= trial.penalty <= 0.1 and 0 <= trial.l1_share <= 1 for trial in trials
    )
    assert best.mean_rmse < 0.7 * pstdev(car["log_price"] for car in train_cars)
    assert (linear.getRegParam(), linear.getElasticNetParam()) == (
        best.penalty,
        best.l1_share,
    )


def test_cross_validation_excludes_held_out_fold_from_training(
    spark, tiny_dir, tmp_path
):
    cars = [
        car | {"total_price_yen": 3000 if car["fold"] == 2 else 1000}
        for car in plain.usable_cars(tiny_dir)
    ]
    report = models.cross_validate_models(
        spark, write_tables(tmp_path, cars=cars), estimators=["linear", "forest"]
    )
    for row in report.collect():
        assert row.fold_rmse[2] == pytest.approx(2000)
        assert (row.mean_rmse, row.std_rmse) == pytest.approx(
            (fmean(row.fold_rmse), stdev(row.fold_rmse))
        )


def test_validates_requests_and_quarantines_invalid_ones(spark, data_dir, out_dir):
    requests = {
        row["request_id"]: row | plain.validate_request(row["payload"])
        for row in read_rows(data_dir, "quote_requests")
    }
    result = models.validate_quote_requests(spark, data_dir, out_dir)
    assert_same_rows(
        result,
        [
            select_fields(row, "request_id", "verdict", *plain.REQUEST_TYPES)
            for row in requests.values()
        ],
    )
    quarantine_columns = ["request_id", "requested_at", "payload", "verdict"]
    invalid = [
        select_fields(row, *quarantine_columns)
        for row in requests.values()
        if row["verdict"] != "ok"
    ]
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/quarantine/quote_requests"), invalid
    )


def test_quotes_unseen_cars_and_edge_case_requests(
    spark, sample_dir, awkward_dir, tmp_path, out_dir
):
    cars = sorted(plain.usable_cars(sample_dir), key=lambda car: car["car_id"])
    known, unseen = cars[:-500], cars[-500:]
    requests = [
        {
            "request_id": car["car_id"],
            "payload": json.dumps(select_fields(car, *plain.REQUEST_TYPES)),
        }
        for car in unseen
    ]
    input_dir = write_tables(tmp_path, cars=known, quote_requests=requests)
    quotes = sorted(models.quote_prices(spark, input_dir, out_dir).collect())
    prices = [car["total_price_yen"] for car in unseen]
    assert plain.errors(prices, [quote.predicted_yen for quote in quotes])["r2"] >= 0.7
    coverage = fmean(
        quote.lower_yen <= price <= quote.upper_yen
        for quote, price in zip(quotes, prices)
    )
    assert 0.84 <= coverage <= 0.96

    quotes = models.quote_prices(
        spark, awkward_dir, model_dir=f"{out_dir}/models/quotes"
    ).collect()
    requests = read_rows(awkward_dir, "quote_requests")
    valid_ids = {
        row["request_id"]
        for row in requests
        if plain.validate_request(row["payload"])["verdict"] == "ok"
    }
    assert sorted(quote.request_id for quote in quotes) == sorted(valid_ids)
    assert all(
        0 < quote.lower_yen <= quote.predicted_yen <= quote.upper_yen < math.inf
        for quote in quotes
    )


def test_training_tolerates_all_null_columns(spark, tiny_dir, tmp_path):
    cars = [
        select_fields(car, "car_id", "model_year", "mileage_km", "total_price_yen")
        for car in read_rows(tiny_dir, "cars")
    ]
    input_dir = write_tables(tmp_path, cars=cars)
    comparison = models.train_price_models(
        spark, input_dir, also_learn_from=["color"]
    ).where("split_name = 'train'")
    assert [row.r2 > 0 for row in comparison.collect()] == [True] * 4


def test_training_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(ValueError, match="no rows to learn from"):
        models.forest_price_model(spark, write_tables(tmp_path, cars=[]))


def make_cars(n_cars, price_fn, **field_fns):
    def make_car(n):
        car = {"car_id": n, "model_year": 2020, "mileage_km": 0} | {
            name: fn(n) for name, fn in field_fns.items()
        }
        return car | {"total_price_yen": round(price_fn(car))}

    return list(map(make_car, range(n_cars)))


def test_high_cardinality_categories_remain_distinct(spark, tmp_path):
    cars = make_cars(
        10_000, lambda car: 1000 * (1 + int(car["grade"])), grade=lambda n: str(n % 500)
    )
    one_deep_tree = {"maxIter": 1, "maxDepth": 20}
    predictions = models.boosted_price_model(
        spark, write_tables(tmp_path, cars=cars), settings=one_deep_tree
    ).collect()
    assert [row.predicted_yen for row in predictions] == pytest.approx(
        [row.actual_yen for row in predictions]
    )


def test_quotes_extrapolate_mileage_beyond_training_range(spark, tmp_path):
    cars = make_cars(
        300,
        lambda car: 1e7 * math.exp(-car["mileage_km"] / 1e5),
        mileage_km=lambda n: 100 * n,
    )
    mileages = [10_000, 300_000, 2**31 - 1]
    requests = [
        {
            "request_id": km,
            "payload": json.dumps({"model_year": 2020, "mileage_km": km}),
        }
        for km in mileages
    ]
    input_dir = write_tables(tmp_path, cars=cars, quote_requests=requests)
    in_range, out_of_range, extreme = sorted(
        models.quote_prices(spark, input_dir).collect()
    )
    assert out_of_range.predicted_yen / in_range.predicted_yen == pytest.approx(
        math.exp(-2.9), rel=0.01
    )
    assert 0 < extreme.lower_yen <= extreme.upper_yen < 1


def test_validates_only_last_value_of_duplicate_json_key(spark, tmp_path):
    makers = ['{"a":1,"a":2},"maker":"x"', '"x","maker":{"a":1,"a":2}']
    makers += ['7,"m\\u0061ker":"s\\"\\\\"', '"x","maker":null']
    payloads = [
        f'{{"maker":{maker},"model_year":2020,"mileage_km":1}}' for maker in makers
    ]
    input_dir = write_tables(
        tmp_path,
        quote_requests=[
            {"request_id": n, "payload": x} for n, x in enumerate(payloads)
        ],
    )
    actual = [
        row[1:3]
        for row in sorted(models.validate_quote_requests(spark, input_dir).collect())
    ]
    assert actual == [("ok", "x"), ("wrong_type", None), ("ok", 's"\\'), ("ok", None)]


@parametrize_job_runs("train_on_feature_matrix")
def test_feature_matrix_model_scores_known_unpriced_and_new_cars(spark, run, tmp_path):
    predictions = to_rows(run.table)
    expected_matrix = [
        select_fields(row, "car_id", "split_name", "features")
        for row in predictions
        if row["actual_yen"]
    ]
    assert_same_rows(
        read_feature_matrix(spark, run.out_dir).drop("log_price"), expected_matrix
    )
    assert {row["split_name"] for row in predictions if not row["actual_yen"]} == {
        "unpriced"
    }
    test_rows = [row for row in predictions if row["split_name"] == "test"]
    r2 = plain.errors(
        [row["actual_yen"] for row in test_rows],
        [row["predicted_yen"] for row in test_rows],
    )["r2"]
    logged_metrics = json.loads(
        Path(run.out_dir, "logs/matrix_training.json").read_text()
    )["results"]
    assert r2 >= 0.7 and [
        row["r2"] for row in logged_metrics if row["split_name"] == "test"
    ] == [pytest.approx(r2)]

    input_dir = write_tables(
        tmp_path,
        cars=[
            {"car_id": 1, "model_year": 2021, "mileage_km": 9000, "maker": "unheard of"}
        ],
    )
    new_car = predict_car_prices(
        read_table(spark, input_dir, "cars"), f"{run.out_dir}/models/feature_matrix"
    ).first()
    assert 100_000 < new_car.predicted_yen < 10_000_000


def test_seeded_forest_is_deterministic_across_core_counts(spark, sample_dir, out_dir):
    input_dir = str(Path(sample_dir).with_name("sf0.1"))
    settings = {"numTrees": 3, "maxDepth": 4}
    options = [
        "--data",
        input_dir,
        "--out",
        out_dir,
        "--master",
        "local[1]",
        "--settings",
        json.dumps(settings),
    ]
    command = [sys.executable, "-m", "forecourt", "forest_price_model", *options]
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1], stdout=subprocess.DEVNULL
    ):
        multicore_rows = to_rows(
            models.forest_price_model(spark, input_dir, settings=settings)
        )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/results/forest_price_model"), multicore_rows
    )
