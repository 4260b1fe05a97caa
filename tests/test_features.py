"""Tests for the feature matrix, checked against a pandas reference, and for the saved encodings."""

import json
from datetime import date
from pathlib import Path

from forecourt.plans import features
from forecourt.plans.features.matrix import CANDIDATE_FEATURES, with_saved_features
from forecourt.sources.tables import read_usable_cars
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    read_rows,
    write_tables,
)


def test_feature_matrix_matches_pandas_and_rebuilds_from_saved_config(
    spark, data_dir, out_dir
):
    cars_pdf = run_sql_definition(data_dir, "usable_cars").to_pandas()
    for name in (
        "numeric_features",
        "derived_features",
        "label_codes",
        "one_hot_features",
    ):
        cars_pdf = cars_pdf.merge(
            run_sql_definition(data_dir, name).to_pandas(),
            on="car_id",
            suffixes=("", "_again"),
        )
    features_pdf = cars_pdf[CANDIDATE_FEATURES].astype(float)
    is_train = cars_pdf.split_name == "train"
    features_pdf = features_pdf.fillna(features_pdf[is_train].median().fillna(0))
    selected_cols = []
    correlations = features_pdf[is_train].corr().abs()
    for name in CANDIDATE_FEATURES:
        if (
            features_pdf[is_train][name].nunique() > 1
            and not (correlations[name][selected_cols] > 0.95).any()
        ):
            selected_cols.append(name)
    expected_pdf = cars_pdf[["car_id", "split_name", "log_price"]].assign(
        features=features_pdf[selected_cols].values.tolist()
    )

    matrix_df = features.build_feature_matrix(spark, data_dir, out_dir)
    assert_same_rows(matrix_df, expected_pdf.to_dict("records"))
    assert (
        json.loads(Path(out_dir, "features/matrix_recipe.json").read_text())["features"]
        == selected_cols
    )
    rebuilt_df = with_saved_features(read_usable_cars(spark, data_dir), out_dir)
    assert_same_rows(rebuilt_df, matrix_df.select("car_id", "features"))


def test_empty_train_split_imputes_nothing_and_selects_no_features(
    spark, tmp_path, tiny_dir
):
    car_id = next(
        row["car_id"]
        for row in run_sql_definition(tiny_dir, "split_and_folds").to_pylist()
        if row["fold"] is None
    )
    car = {"car_id": car_id, "total_price_yen": 5, "model_year": 2020, "mileage_km": 0}
    input_dir = write_tables(tmp_path, cars=[car])
    assert features.build_feature_matrix(spark, input_dir).first().features == []
    assert features.fill_missing_values(spark, input_dir).collect() == [
        (car_id, 2020, 0, None, None, None, None, 0)
    ]


def test_car_age_and_inspection_months_are_relative_to_as_of_date(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        cars=[{"car_id": 1, "model_year": 2020, "inspection_date": date(2030, 9, 1)}],
    )
    assert (
        features.numeric_features(spark, input_dir, as_of=date(2030, 6, 30))
        .first()
        .car_age
        == 10
    )
    assert (
        features.derived_features(spark, input_dir, as_of=date(2030, 6, 30))
        .first()
        .inspection_months_left
        == 3
    )


def test_one_hot_category_order_is_saved(spark, tiny_dir, out_dir):
    features.one_hot_features(spark, tiny_dir, out_dir)
    categories = json.loads(Path(out_dir, "features/indicators.json").read_text())
    assert categories["prefecture_flags"] == sorted(
        row["prefecture"] for row in read_rows(tiny_dir, "prefectures")
    )
