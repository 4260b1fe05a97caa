"""Train a price model on the saved feature matrix, and score cars using the same feature recipe."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.rules import is_plausible_price, is_plausible_vehicle
from forecourt.functions.splits import in_split, split_columns
from forecourt.ml.estimators import (
    DEFAULT_SEED,
    TARGET,
    EstimatorKind,
    fit_prepared,
    make_estimator,
    predict_price,
    save_model,
    training_rows,
)
from forecourt.ml.preparation import FEATURES
from forecourt.plans.features.matrix import (
    build_feature_matrix,
    copy_recipe,
    read_feature_matrix,
    with_saved_features,
)
from forecourt.plans.models.training import resolve_settings, compute_errors_by_split
from forecourt.sources import files
from forecourt.sources.parquet import write_table
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import resolve_output_dir


def _as_vectors(df: DataFrame) -> DataFrame:
    """Convert feature arrays to ML vectors.

    A constant is prepended so the vector is non-empty even if every candidate feature had zero variance.
    """
    return df.withColumn(FEATURES, array_to_vector(F.array_prepend(FEATURES, 0.0)))


def predict_car_prices(cars: DataFrame, model_dir: str, *extra_cols: str) -> DataFrame:
    """Score cars with a saved model and its recipe. Return `car_id`, `extra_cols`, `features` and `predicted_yen`."""
    features_df = with_saved_features(cars, model_dir, *extra_cols).withColumn(
        "listed", F.col(FEATURES)
    )
    scored_df = predict_price(
        PipelineModel.load(f"{model_dir}/model"), _as_vectors(features_df)
    )
    return scored_df.withColumn(FEATURES, F.col("listed")).drop("listed")


def train_on_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    matrix_dir: str | None = None,
    estimator: EstimatorKind = "boosted_deep",
    settings: Mapping[str, object] | None = None,
    tuned_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the saved matrix, and score every car with a plausible year and mileage, including unpriced cars.

    `matrix_dir` is the output directory of `build_feature_matrix`; if omitted, the matrix is built first.
    `settings` are Spark ML parameters that override the tuned settings in `tuned_dir`. The model is saved to
    `models/feature_matrix` with its feature recipe and settings, so `predict_car_prices` can apply it to new cars.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    settings = resolve_settings(spark, estimator, settings, tuned_dir)
    model_dir = f"{out_dir}/models/feature_matrix"
    if matrix_dir is None:
        build_feature_matrix(spark, data_dir, matrix_dir := out_dir)
    train_df = read_feature_matrix(spark, matrix_dir).where(in_split("train"))
    with training_rows(train_df, F.col(TARGET), "car_id", FEATURES) as cached_df:
        model = fit_prepared(
            make_estimator(estimator, seed, **settings), _as_vectors(cached_df)
        )
    save_model(PipelineModel([model]), f"{model_dir}/model")
    copy_recipe(spark, matrix_dir, model_dir)

    cars = read_table(spark, data_dir, "cars").where(is_plausible_vehicle())
    price = F.col("total_price_yen")
    split = split_columns(F.col("car_id"))["split_name"]
    eval_cols = {
        "split_name": F.when(is_plausible_price(price), split).otherwise("unpriced"),
        "actual_yen": F.when(is_plausible_price(price), price),
    }
    scored_df = predict_car_prices(cars.withColumns(eval_cols), model_dir, *eval_cols)
    scored_df = scored_df.select(
        "car_id", "split_name", FEATURES, "actual_yen", "predicted_yen"
    )
    scored_df = write_table(scored_df, f"{out_dir}/matrix_valuations")

    results = compute_errors_by_split(
        scored_df.dropna(subset="actual_yen"), "actual_yen"
    ).collect()  # One row per split
    training_log = {"estimator": estimator, "seed": seed, "settings": settings}
    training_log["results"] = [row.asDict() for row in results]
    files.write_json(spark, f"{out_dir}/logs/matrix_training.json", training_log)
    return scored_df
