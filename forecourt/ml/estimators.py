"""The four price estimators, with helpers for fitting, saving and prediction."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.ml.preparation import FEATURES, Preparation
from forecourt.sources.workspace import enable_checkpoints

TARGET = "log_price"
PREDICTION = "predicted_log_price"
DEFAULT_SEED = 17
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_LOG_PRICE = (
    300.0  # Keeps prices, interval bounds and squared errors finite and positive
)

EstimatorKind = Literal["linear", "forest", "boosted", "boosted_deep"]

_TREE_PARAMS = {"maxBins": 64}
ESTIMATORS: dict[EstimatorKind, tuple[type[Estimator], dict]] = {
    "linear": (LinearRegression, {"regParam": 1e-4}),
    "forest": (
        RandomForestRegressor,
        _TREE_PARAMS
        | {
            "numTrees": 16,
            "maxDepth": 8,
            "minInstancesPerNode": 3,
            "featureSubsetStrategy": "0.6",
        },
    ),
    "boosted": (
        GBTRegressor,
        _TREE_PARAMS | {"maxIter": 16, "maxDepth": 3, "stepSize": 0.3},
    ),
    "boosted_deep": (
        GBTRegressor,
        _TREE_PARAMS
        | {
            "maxIter": 10,
            "maxDepth": 5,
            "stepSize": 0.2,
            "minInstancesPerNode": 10,
            "subsamplingRate": 0.8,
        },
    ),
}


def make_estimator(
    kind: EstimatorKind, seed: int = DEFAULT_SEED, **settings: object
) -> Estimator:
    """Create an unfitted estimator from `ESTIMATORS`, with `settings` overriding its defaults."""
    algorithm, defaults = ESTIMATORS[kind]
    estimator = algorithm(
        featuresCol=FEATURES,
        labelCol=TARGET,
        predictionCol=PREDICTION,
        **defaults | settings,
    )
    return estimator.setSeed(seed) if estimator.hasParam("seed") else estimator


@contextmanager
def training_rows(
    rows: DataFrame, log_price: Column, *columns: str
) -> Iterator[DataFrame]:
    """Yield a DataFrame of `columns` and the target, cached for the duration of the context.

    Fitting scans the data repeatedly and samples rows by position. Rows are therefore evenly partitioned and
    sorted by content alone, which makes a seeded fit reproducible on any cluster, even when a lost partition
    is recomputed. Both the number and the size of partitions grow with the data.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    if not n_rows:
        raise ValueError("there are no rows to learn from")
    enable_checkpoints(spark)
    n_tasks = math.ceil(
        max(math.sqrt(n_rows / MIN_ROWS_PER_TASK), n_rows / MAX_ROWS_PER_TASK)
    )
    rows = rows.select(*columns, log_price.alias(TARGET))
    cached_df = (
        rows.repartition(n_tasks, *rows.columns)
        .sortWithinPartitions(*rows.columns)
        .cache()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def fit_prepared(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit on preprocessed rows. For trees, raise `maxBins` if needed to cover the highest categorical cardinality."""
    if estimator.hasParam("maxBins"):
        nominal = (
            rows.schema[FEATURES]
            .metadata.get("ml_attr", {})
            .get("attrs", {})
            .get("nominal", [])
        )
        estimator = estimator.copy().setMaxBins(
            max([estimator.getMaxBins(), *(len(attr["vals"]) for attr in nominal)])
        )
    return estimator.copy().fit(rows.select(FEATURES, TARGET))


def fit_model(
    train: DataFrame, preparation: Preparation, estimator: Estimator
) -> PipelineModel:
    """Fit an estimator and return a pipeline of the preprocessing stages followed by the fitted model."""
    preprocessor = preparation.for_algorithm(type(estimator))
    return PipelineModel(
        [*preprocessor.stages, fit_prepared(estimator, preprocessor.transform(train))]
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model with its preprocessing stages, overwriting any existing model at `path`."""
    model.write().overwrite().save(path)


def predict_log_price(
    model: PipelineModel, rows: DataFrame, name: str = PREDICTION
) -> DataFrame:
    """Add the predicted log price as column `name`, dropping the pipeline's intermediate columns."""
    clamped_expr = f"least(greatest({PREDICTION}, {-MAX_LOG_PRICE}D), {MAX_LOG_PRICE}D)"
    return model.transform(rows).selectExpr(*rows.columns, f"{clamped_expr} AS {name}")


def predict_price(
    model: PipelineModel, rows: DataFrame, name: str = "predicted_yen"
) -> DataFrame:
    """Add the predicted price in yen as column `name`."""
    return predict_log_price(model, rows, name).withColumn(name, F.exp(name))
