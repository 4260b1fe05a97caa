"""Fit price models on the train split, save them, and evaluate them on the held-out splits."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import metrics
from forecourt.functions.rules import meets_r2_threshold
from forecourt.functions.splits import in_split
from forecourt.ml.estimators import (
    DEFAULT_SEED,
    ESTIMATORS,
    TARGET,
    fit_model,
    make_estimator,
    predict_price,
    save_model,
    training_rows,
)
from forecourt.ml.preparation import (
    CAR_ATTRIBUTES,
    REQUEST_ATTRIBUTES,
    OptionalAttribute,
    Preparation,
)
from forecourt.session import run_concurrently, create_small_df
from forecourt.sources import files
from forecourt.sources.parquet import write_table
from forecourt.sources.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, schema
from forecourt.sources.tables import read_usable_cars
from forecourt.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

BOOSTING_LOG_SCHEMA = schema(
    round_no=INT,
    n_train=BIGINT,
    n_validation=BIGINT,
    train_rmse=DOUBLE,
    validation_rmse=DOUBLE,
    is_best=BOOLEAN,
)
IMPORTANCES_SCHEMA = schema(feature_name=STRING, importance=DOUBLE, importance_rank=INT)


def cached_train_split(
    cars: DataFrame, attributes: tuple[str, ...] = CAR_ATTRIBUTES
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches the train split of the usable cars for the duration of the block."""
    return training_rows(
        cars.where(in_split("train")),
        F.ln("total_price_yen"),
        "car_id",
        "fold",
        *attributes,
    )


def train_model(
    cars: DataFrame, kind: str, seed: int, attributes: tuple[str, ...], **settings
) -> PipelineModel:
    """Fit a model of the given kind on the train split of the usable cars."""
    with cached_train_split(cars, attributes) as train_df:
        return fit_model(
            train_df,
            Preparation(train_df, attributes),
            make_estimator(kind, seed, **settings),
        )


def load_tuned_settings(spark: SparkSession, kind: str, tuned_dir: str | None) -> dict:
    """Load the best settings for a model kind from `tuned_dir`, or return an empty dict if it was not tuned."""
    report_path = f"{tuned_dir}/reports/{kind}_best_settings.json"
    if tuned_dir and not files.exists(spark, f"{tuned_dir}/reports"):
        raise ValueError(f"{tuned_dir} is not the output folder of a tuning job")
    return (
        files.read_json(spark, report_path)["settings"]
        if tuned_dir and files.exists(spark, report_path)
        else {}
    )


def resolve_settings(
    spark: SparkSession, kind: str, overrides: Mapping | None, tuned_dir: str | None
) -> dict:
    """Merge a model kind's defaults, the tuned settings in `tuned_dir` and `overrides`, in increasing precedence."""
    return {
        **ESTIMATORS[kind][1],
        **load_tuned_settings(spark, kind, tuned_dir),
        **(overrides or {}),
    }


def compute_errors_by_split(
    scored_df: DataFrame, actual_col: str, *keys: str
) -> DataFrame:
    """Compute error metrics for `predicted_yen` against `actual_col`, grouped by `keys` and split."""
    metric_fns = (metrics.rmse, metrics.mae, metrics.r2, metrics.mape)
    metric_cols = (
        metric_fn(F.col(actual_col), F.col("predicted_yen")) for metric_fn in metric_fns
    )
    metrics_df = scored_df.groupBy(*keys, "split_name").agg(
        F.count("*").alias("n_cars"), *metric_cols
    )
    return metrics_df.withColumn("passes_gate", meets_r2_threshold())


def train_price_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    also_learn_from: Sequence[OptionalAttribute] = (),
    settings: Mapping[str, Mapping] | None = None,
    tuned_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a linear model, a random forest and two boosted models, and compare them on every split, in yen.

    The features are year, mileage, displacement, accident history, maker and grade, plus any in `also_learn_from`.
    `settings` maps model kinds to Spark ML parameters, such as {"forest": {"numTrees": 200}}. `tuned_dir` is the
    tuning output directory to load the best settings from.
    """
    out_dir, cars = resolve_output_dir(spark, out_dir), read_usable_cars(
        spark, data_dir
    )
    attributes = (*CAR_ATTRIBUTES, *dict.fromkeys(also_learn_from))
    if unknown_kinds := set(settings or {}) - set(ESTIMATORS):
        raise ValueError(
            f"there is no model of kind {', '.join(sorted(unknown_kinds))}"
        )
    settings_by_kind = {
        kind: resolve_settings(spark, kind, (settings or {}).get(kind), tuned_dir)
        for kind in ESTIMATORS
    }
    with cached_train_split(cars, attributes) as train_df:
        preparation = Preparation(train_df, attributes)

        def fit_and_save(kind: str) -> PipelineModel:
            model = fit_model(
                train_df,
                preparation,
                make_estimator(kind, seed, **settings_by_kind[kind]),
            )
            save_model(model, f"{out_dir}/models/{kind}")
            log.info("trained and saved the %s model", kind)
            return model

        models = run_concurrently(
            spark, [partial(fit_and_save, kind) for kind in ESTIMATORS]
        )

    for kind, model in zip(ESTIMATORS, models):
        cars = predict_price(model, cars, kind)
    scored_df = cars.unpivot(
        ["split_name", "total_price_yen"],
        list(ESTIMATORS),
        "estimator",
        "predicted_yen",
    )
    comparison_df = compute_errors_by_split(scored_df, "total_price_yen", "estimator")
    comparison_df = write_table(comparison_df, f"{out_dir}/reports/model_comparison")

    training_log = {
        "seed": seed,
        "attributes": attributes,
        "settings": {
            kind: {"algorithm": cls.__name__, **settings_by_kind[kind]}
            for kind, (cls, _) in ESTIMATORS.items()
        },
        "results": [
            row.asDict() for row in comparison_df.collect()
        ],  # One row per model and split
    }
    files.write_json(spark, f"{out_dir}/logs/training.json", training_log)
    return comparison_df


def _predict_test_cars(
    cars: DataFrame, out_dir: str | None, kind: str, seed: int, settings: dict
) -> DataFrame:
    model_path = f"{resolve_output_dir(cars.sparkSession, out_dir)}/models/{kind}"
    save_model(train_model(cars, kind, seed, CAR_ATTRIBUTES, **settings), model_path)
    scored_df = predict_price(
        PipelineModel.load(model_path), cars.where(in_split("test"))
    )
    return scored_df.selectExpr(
        "car_id", "total_price_yen AS actual_yen", "predicted_yen"
    )


def forest_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Mapping[str, object] | None = None,
    tuned_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a random forest with optional Spark ML `settings`, then reload it to score the test split."""
    settings = resolve_settings(spark, "forest", settings, tuned_dir)
    return _predict_test_cars(
        read_usable_cars(spark, data_dir), out_dir, "forest", seed, settings
    )


def boosted_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Mapping[str, object] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a boosted model with optional Spark ML `settings`, then reload it to score the test split."""
    return _predict_test_cars(
        read_usable_cars(spark, data_dir),
        out_dir,
        "boosted",
        seed,
        dict(settings or {}),
    )


def _error_curve(
    model: PipelineModel, rows: DataFrame, n_trees: int
) -> tuple[int, list[float | None]]:
    """Return the row count and the log-scale RMSE after each boosting iteration."""
    *feature_stages, gbt_model = model.stages
    if not (n_rows := rows.count()):
        return 0, [None] * n_trees
    losses = gbt_model.evaluateEachIteration(
        PipelineModel(feature_stages).transform(rows), "squared"
    )
    return n_rows, [loss**0.5 for loss in losses]


def boosting_training_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_trees: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Log the `boosted_deep` model's RMSE per round, and save the model at the round with the best validation RMSE."""
    out_dir = resolve_output_dir(spark, out_dir)
    cars = read_usable_cars(spark, data_dir)
    validation_df = cars.where(in_split("validation")).withColumn(
        TARGET, F.ln("total_price_yen")
    )
    with cached_train_split(cars) as train_df:
        fit = partial(fit_model, train_df, Preparation(train_df, CAR_ATTRIBUTES))
        model = fit(make_estimator("boosted_deep", seed, maxIter=n_trees))
        (n_train, train_errors), (n_validation, validation_errors) = run_concurrently(
            spark,
            [
                partial(_error_curve, model, df, n_trees)
                for df in (train_df, validation_df)
            ],
        )
        best_round = (
            validation_errors.index(min(validation_errors)) + 1
            if n_validation
            else n_trees
        )
        if (
            best_round < n_trees
        ):  # A fitted ensemble cannot be truncated, but the same seed reproduces its trees
            model = fit(make_estimator("boosted_deep", seed, maxIter=best_round))
    save_model(model, f"{out_dir}/models/boosted_deep_best")

    rounds = enumerate(zip(train_errors, validation_errors), start=1)
    log_rows = [
        (round_no, n_train, n_validation, *errors, round_no == best_round)
        for round_no, errors in rounds
    ]
    return write_table(
        create_small_df(spark, log_rows, BOOSTING_LOG_SCHEMA),
        f"{out_dir}/logs/boosting",
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank vehicle attributes by random forest feature importance (share of total variance reduction)."""
    forest = train_model(
        read_usable_cars(spark, data_dir), "forest", seed, REQUEST_ATTRIBUTES
    ).stages[-1]
    importances = forest.featureImportances.toArray().tolist()
    if not any(
        importances
    ):  # The trees have no splits, so fall back to uniform importances
        importances = [1 / len(importances)] * len(importances)
    ranked = sorted(
        zip(REQUEST_ATTRIBUTES, importances), key=lambda pair: (-pair[1], pair[0])
    )
    ranking_df = create_small_df(
        spark,
        [(*pair, rank) for rank, pair in enumerate(ranked, start=1)],
        IMPORTANCES_SCHEMA,
    )
    return write_table(
        ranking_df, f"{resolve_output_dir(spark, out_dir)}/reports/feature_importance"
    )
