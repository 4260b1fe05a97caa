"""Tests for adaptive prediction intervals, whose width scales with per-car uncertainty, on held-out data."""

import math
import os

import numpy as np
import pytest

from forecourt.plans import models
from forecourt.plans.models.adaptive import OUTPUT_COLUMNS, IntervalModel
from forecourt.sources.tables import read_table, read_usable_cars
from tests.support import plain
from tests.support.tables import assert_same_rows, read_rows, to_rows, write_tables


def coverage(rows, actual_col="actual_yen"):
    return np.mean(
        [
            row["lower_yen"] * (1 - 1e-12)
            <= row[actual_col]
            <= row["upper_yen"] * (1 + 1e-12)
            for row in rows
        ]
    )


def are_valid_intervals(rows):
    return all(
        0 < row["lower_yen"] <= row["predicted_yen"] <= row["upper_yen"] < math.inf
        for row in rows
    )


def test_intervals_meet_coverage_per_age_group_and_widen_with_error(spark, out_dir):
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = to_rows(models.adaptive_price_intervals(spark, input_dir, out_dir))
    year_by_car = {
        car["car_id"]: car["model_year"] for car in plain.usable_cars(input_dir, "test")
    }
    assert sorted(row["car_id"] for row in rows) == sorted(
        year_by_car
    ) and are_valid_intervals(rows)
    for min_year, max_year in ((1950, 2026), (1950, 2015), (2016, 2021), (2022, 2026)):
        assert (
            0.84
            <= coverage(
                [
                    row
                    for row in rows
                    if min_year <= year_by_car[row["car_id"]] <= max_year
                ]
            )
            <= 0.96
        )

    ratios = sorted(
        (row["upper_yen"] / row["lower_yen"], row["actual_yen"] / row["predicted_yen"])
        for row in rows
    )
    narrowest, *_, widest = (
        quintile.mean(axis=0) for quintile in np.array_split(np.abs(np.log(ratios)), 5)
    )
    assert ratios[len(ratios) // 2][0] < 2 and (widest >= 1.15 * narrowest).all()

    model = IntervalModel.load(spark, f"{out_dir}/models/adaptive_intervals")
    held_out = to_rows(
        model.predict(
            read_usable_cars(spark, input_dir).where("split_name = 'validation'")
        )
    )
    assert round(coverage(held_out, "total_price_yen") * len(held_out)) == math.ceil(
        0.9 * (len(held_out) + 1)
    )


def test_no_target_leakage_and_saved_model_serves_quotes_and_valuations(
    spark, sample_dir, tmp_path, out_dir
):
    intervals = models.adaptive_price_intervals(spark, sample_dir, out_dir).toArrow()
    assert 0.84 <= coverage(to_rows(intervals)) <= 0.96
    test_ids = set(intervals["car_id"].to_pylist())
    cars = [
        car | {"total_price_yen": 7} if car["car_id"] in test_ids else car
        for car in read_rows(sample_dir, "cars")
    ]
    repriced_df = models.adaptive_price_intervals(
        spark, write_tables(tmp_path, cars=cars)
    )
    assert_same_rows(
        repriced_df.drop("actual_yen"), intervals.drop_columns("actual_yen")
    )

    model_dir = f"{out_dir}/models/adaptive_intervals"
    quotes = to_rows(
        models.quote_adaptive_intervals(spark, sample_dir, model_dir=model_dir)
    )
    requests = {
        row["request_id"]: plain.validate_request(row["payload"])
        for row in read_rows(sample_dir, "quote_requests")
    }
    assert sorted(row["request_id"] for row in quotes) == sorted(
        n for n in requests if requests[n]["verdict"] == "ok"
    )
    assert are_valid_intervals(quotes)
    assert all(
        row["needs_review"] == (row["upper_yen"] > 2 * row["lower_yen"])
        for row in quotes
    )

    models.store_model_valuations(spark, sample_dir, out_dir)
    stored_df = read_table(spark, f"{out_dir}/store", "predictions").where(
        "estimator = 'adaptive_intervals'"
    )
    rounded_rows = [
        {name: round(row[name]) for name in ("car_id", *OUTPUT_COLUMNS)}
        for row in to_rows(intervals)
    ]
    assert_same_rows(
        [
            row
            for row in to_rows(stored_df.select("car_id", *OUTPUT_COLUMNS))
            if row["car_id"] in test_ids
        ],
        rounded_rows,
    )


@pytest.mark.parametrize(
    "splits",
    [("train", "test"), ("validation", "test"), ("train", "validation", "test")],
)
def test_fits_with_one_minimal_car_per_split_and_returns_nulls_if_split_missing(
    spark, tiny_dir, tmp_path, splits
):
    minimal_car = {"model_year": 2020, "mileage_km": 0, "total_price_yen": 900_000}
    cars = [
        minimal_car | {"car_id": plain.usable_cars(tiny_dir, split)[0]["car_id"]}
        for split in splits
    ]
    (row,) = (
        models.adaptive_price_intervals(spark, write_tables(tmp_path, cars=cars))
        .select(*OUTPUT_COLUMNS)
        .collect()
    )
    assert list(row) == [pytest.approx(900_000) if len(splits) == 3 else None] * 3
