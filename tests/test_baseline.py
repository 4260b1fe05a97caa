"""Test the linear baseline and its downstream jobs against a NumPy reference implementation."""

import math

import numpy as np

from forecourt.ml.baseline import Baseline
from forecourt.plans import models
from forecourt.sources.tables import read_table
from tests.support import plain
from tests.support.tables import (
    assert_same_rows,
    select_fields,
    query,
    read_rows,
    to_rows,
    write_tables,
)

TERMS = ["intercept", "car_age", "mileage_10k", "litres", "accident"]


def test_coefficients(spark, data_dir):
    train = plain.read_baseline_cars(data_dir, "train")
    weights = zip(TERMS, plain.fit_baseline_weights(train).tolist())
    expected = [
        {"term": term, "coefficient": weight, "n_cars": len(train)}
        for term, weight in weights
    ]
    assert_same_rows(models.linear_baseline(spark, data_dir), expected)


def test_cross_validation(spark, data_dir):
    train = plain.read_baseline_cars(data_dir, "train")
    expected = []
    for fold in range(5):
        held_out = [car for car in train if car["fold"] == fold]
        weights = plain.fit_baseline_weights(
            [car for car in train if car["fold"] != fold]
        )
        predicted = [weights @ plain.baseline_inputs(car) for car in held_out]
        metrics = select_fields(
            plain.errors([car["log_price"] for car in held_out], predicted),
            "rmse",
            "mae",
            "r2",
        )
        expected.append(
            {
                "fold": fold,
                "n_fitted": len(train) - len(held_out),
                "n_held_out": len(held_out),
            }
            | metrics
        )
    assert_same_rows(models.cross_validate_baseline(spark, data_dir), expected)


def test_prediction_intervals(spark, data_dir, out_dir):
    weights = plain.fit_baseline_weights(plain.read_baseline_cars(data_dir, "train"))
    validation = plain.read_baseline_cars(data_dir, "validation")
    abs_residuals = [
        abs(car["log_price"] - weights @ plain.baseline_inputs(car))
        for car in validation
    ]
    factor = math.exp(np.quantile(abs_residuals, 0.9))
    expected = []
    for car in plain.read_baseline_cars(data_dir, "test"):
        price = plain.predict_baseline_price(weights, car)
        bounds = {
            "predicted_yen": price,
            "lower_yen": price / factor,
            "upper_yen": price * factor,
        }
        expected.append(
            {"car_id": car["car_id"], "actual_yen": car["total_price_yen"]} | bounds
        )
    assert_same_rows(models.prediction_intervals(spark, data_dir, out_dir), expected)
    for other_job in (models.linear_baseline, models.rescore_stale_cars):
        other_job(spark, data_dir, out_dir)
    assert math.isclose(
        Baseline.load(spark, f"{out_dir}/models/baseline_with_margin.json").margin,
        math.log(factor),
    )


def test_rank_deficient_fit_returns_nulls(spark, tiny_dir, tmp_path):
    input_dir = write_tables(
        tmp_path,
        cars=[car | {"accident_history": False} for car in read_rows(tiny_dir, "cars")],
    )
    assert {
        row.coefficient for row in models.linear_baseline(spark, input_dir).collect()
    } == {None}
    assert {
        row[3:] for row in models.cross_validate_baseline(spark, input_dir).collect()
    } == {(None, None, None)}
    assert {
        row[2:] for row in models.prediction_intervals(spark, input_dir).collect()
    } == {(None, None, None)}


def test_rescoring_appends_each_prediction_once(spark, data_dir, out_dir):
    weights = plain.fit_baseline_weights(plain.read_baseline_cars(data_dir, "train"))
    stale_cars_sql = """SELECT * FROM cars
               LEFT JOIN (SELECT car_id, max(predicted_at) AS last_predicted_at FROM predictions GROUP BY 1)
                   USING (car_id)
               WHERE (last_predicted_at >= updated_at) IS NOT TRUE"""
    expected = [
        select_fields(car, "car_id", "last_predicted_at")
        | {"reason": "outdated" if car["last_predicted_at"] else "never_scored"}
        | {"predicted_yen": plain.predict_baseline_price(weights, car)}
        for car in query(data_dir, stale_cars_sql).to_pylist()
    ]
    assert_same_rows(models.rescore_stale_cars(spark, data_dir, out_dir), expected)
    unscorable = [row for row in expected if not row["predicted_yen"]]
    assert_same_rows(models.rescore_stale_cars(spark, data_dir, out_dir), unscorable)

    stored = to_rows(read_table(spark, f"{out_dir}/store", "predictions"))
    assert len({row["prediction_id"] for row in stored}) == len(stored)
    assert_same_rows(
        [row for row in stored if row["estimator"] != "baseline"],
        read_rows(data_dir, "predictions"),
    )
    appended = sorted(
        (row["car_id"], row["predicted_yen"])
        for row in stored
        if row["estimator"] == "baseline"
    )
    assert appended == sorted(
        (row["car_id"], round(row["predicted_yen"]))
        for row in expected
        if row["predicted_yen"]
    )
