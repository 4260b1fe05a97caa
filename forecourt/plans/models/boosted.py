"""Train, tune and explain price models built on the library's own gradient boosting implementation."""

import logging
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.rules import MIN_R2, is_plausible_vehicle
from forecourt.functions.splits import N_FOLDS, in_split
from forecourt.ml.boosting.growth import BoostingParams
from forecourt.ml.boosting.halving import Stage, successive_halving
from forecourt.ml.boosting.shapley import base_value, shapley_values
from forecourt.ml.boosting.training import Examples, Learner, boost
from forecourt.ml.boosting.trees import Ensemble
from forecourt.plans.features.encode import (
    CODE_LISTS_SCHEMA,
    save_code_lists,
    with_codes,
)
from forecourt.plans.models.training import compute_errors_by_split, load_tuned_settings
from forecourt.session import create_small_df
from forecourt.sources import files
from forecourt.sources.parquet import read_parquet, write_table
from forecourt.sources.schemas import BIGINT, DOUBLE, DOUBLES, INT, STRING, schema
from forecourt.sources.tables import read_table, usable_cars
from forecourt.sources.workspace import resolve_output_dir, new_scratch_path

log = logging.getLogger(__name__)

BoostingKind = Literal["second_order", "leafwise"]
DEFAULT_SETTINGS: dict[BoostingKind, BoostingParams] = {
    "second_order": BoostingParams(),
    "leafwise": BoostingParams(
        max_depth=None, max_leaves=15, min_leaf_size=20, top_share=0.2, other_share=0.1
    ),
}
DEFAULT_GRID = {"max_depth": (2, 4, 6), "min_leaf_size": (1, 20)}

# No imputation is needed: the trees learn a default split direction for missing values.
TREE_FEATURES = {
    "model_year": "model_year",
    "mileage_km": "mileage_km DIV 1000",
    "displacement_cc": "displacement_cc",
    "accident_history": "int(accident_history)",
    "maker": "maker_code",
    "color": "color_code",
    "prefecture": "prefecture_code",
}
FEATURE_RANKING_SCHEMA = schema(
    feature_name=STRING, mean_abs_shapley=DOUBLE, importance_rank=INT
)


def tree_features() -> list[Column]:
    """Return the `TREE_FEATURES` column expressions. The input must already have its category code columns."""
    return list(map(F.expr, TREE_FEATURES.values()))


@dataclass(frozen=True)
class BoostedPriceModel:
    """A tree ensemble that predicts log price, with the maker, colour and prefecture encodings used in training.

    It can score any rows with the feature attributes, including quote requests. Unseen categories are treated as
    missing.
    """

    DOCUMENT = "trees.json"

    ensemble: Ensemble
    code_lists: DataFrame

    def predict(self, cars: DataFrame) -> DataFrame:
        """Add the `predicted_yen` column."""
        price = F.exp(self.ensemble.score(tree_features()))
        return with_codes(cars, self.code_lists).select(
            *cars.columns, price.alias("predicted_yen")
        )

    def explain(self, cars: DataFrame) -> DataFrame:
        """Add `base_yen`, `factors` (one multiplier per feature) and their product, `predicted_yen`."""
        return with_codes(cars, self.code_lists).select(
            *cars.columns,
            F.exp(F.lit(base_value(self.ensemble)).cast("double")).alias("base_yen"),
            F.transform(
                shapley_values(self.ensemble, tree_features()),
                lambda value: F.exp(value),
            ).alias("factors"),
            F.exp(self.ensemble.score(tree_features())).alias("predicted_yen"),
        )

    def save(self, model_dir: str) -> None:
        """Save the model to `model_dir`.

        The trees are written last and reference their own code lists, so an interrupted save leaves the previous
        model intact.
        """
        codes_subdir = f"codes-{uuid.uuid4().hex}"
        self.code_lists.write.parquet(f"{model_dir}/{codes_subdir}")
        model_json = {
            "features": list(TREE_FEATURES),
            "codes": codes_subdir,
            **self.ensemble.to_json(),
        }
        files.write_json(
            self.code_lists.sparkSession, f"{model_dir}/{self.DOCUMENT}", model_json
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "BoostedPriceModel":
        """Load the model saved in `model_dir`."""
        model_json = files.read_json(spark, f"{model_dir}/{cls.DOCUMENT}")
        return cls(
            Ensemble.from_json(model_json),
            read_parquet(
                spark, CODE_LISTS_SCHEMA, f"{model_dir}/{model_json['codes']}"
            ),
        )


def _build_train_examples(cars: DataFrame) -> tuple[Examples, DataFrame]:
    """Return training examples from the usable cars in the train split, and code lists built from all cars."""
    code_lists = save_code_lists(cars, new_scratch_path(cars.sparkSession))
    train_df = with_codes(usable_cars(cars).where(in_split("train")), code_lists)
    return (
        Examples.of(
            train_df, "car_id", F.ln("total_price_yen"), tree_features(), "fold"
        ),
        code_lists,
    )


def _train(cars: DataFrame, settings: BoostingParams, model_dir: str) -> Learner:
    examples, code_lists = _build_train_examples(cars)
    (learner,) = boost(examples, [examples.learner(settings)])
    BoostedPriceModel(learner.ensemble, code_lists).save(model_dir)
    return learner


def _train_and_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    kind: BoostingKind,
    tuned_dir: str | None,
    **kwargs,
) -> DataFrame:
    """Train and save a model, then reload it to score the usable cars.

    Explicit settings override tuned settings, which override the defaults.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    cars = read_table(spark, data_dir, "cars")
    overrides = {name: value for name, value in kwargs.items() if value is not None}
    settings = replace(
        DEFAULT_SETTINGS[kind],
        **load_tuned_settings(spark, kind, tuned_dir) | overrides,
    )
    learner = _train(cars, settings, f"{out_dir}/models/{kind}")

    scored_df = BoostedPriceModel.load(spark, f"{out_dir}/models/{kind}").predict(
        usable_cars(cars)
    )
    scored_df = scored_df.selectExpr(
        "car_id", "split_name", "total_price_yen AS actual_yen", "predicted_yen"
    )
    scored_df = write_table(scored_df, f"{out_dir}/valuations/{kind}")
    results = {
        row.split_name: row.asDict()
        for row in compute_errors_by_split(scored_df, "actual_yen").collect()
    }  # One row per split
    passes_gate = results.get("test", {}).get("passes_gate", False)
    n_leaves = [sum(not node.left for node in tree) for tree in learner.ensemble.trees]
    training_log = {
        "settings": asdict(settings),
        "n_leaves": n_leaves,
        "results": results,
        "passes_gate": passes_gate,
    }
    files.write_json(spark, f"{out_dir}/logs/{kind}_training.json", training_log)
    if not passes_gate:
        log.warning(
            "the %s model does not reach an R² of %s on the test cars", kind, MIN_R2
        )
    return scored_df.drop("actual_yen")


def second_order_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_trees: int | None = None,
    max_depth: int | None = None,
    learning_rate: float | None = None,
    leaf_penalty: float | None = None,
    min_leaf_size: int | None = None,
    tuned_dir: str | None = None,
) -> DataFrame:
    """Train boosted trees with regularised leaves and learned missing-value directions, and score every usable car.

    The defaults are 20 trees of depth 4, a learning rate of 0.3 and a leaf penalty of 1, unless overridden by arguments
    or by tuned settings in `tuned_dir`. The model is saved to `models/second_order`, and its settings and metrics to
    `logs/second_order_training.json`. Predictions are null if the train split is empty.
    """
    tree_params = {
        "n_trees": n_trees,
        "max_depth": max_depth,
        "min_leaf_size": min_leaf_size,
    }
    learning_params = {"learning_rate": learning_rate, "leaf_penalty": leaf_penalty}
    return _train_and_predict(
        spark,
        data_dir,
        out_dir,
        "second_order",
        tuned_dir,
        **tree_params,
        **learning_params,
    )


def leafwise_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_trees: int | None = None,
    max_leaves: int | None = None,
    learning_rate: float | None = None,
    min_leaf_size: int | None = None,
    top_share: float | None = None,
    other_share: float | None = None,
    tuned_dir: str | None = None,
) -> DataFrame:
    """Train leaf-wise boosted trees with gradient-based one-side sampling (GOSS), and score every usable car.

    Each tree is fitted on the `top_share` of training rows with the largest residuals, plus a weighted `other_share`
    sampled from the rest. Unless overridden by arguments or by tuned settings in `tuned_dir`, these are 0.2 and 0.1,
    with 20 trees of 15 leaves and at least 20 sampled rows per leaf. The model is saved to `models/leafwise`, and its
    settings and metrics to `logs/leafwise_training.json`. Predictions are null if the train split is empty.
    """
    tree_params = {
        "n_trees": n_trees,
        "max_leaves": max_leaves,
        "min_leaf_size": min_leaf_size,
    }
    learning_params = {
        "learning_rate": learning_rate,
        "top_share": top_share,
        "other_share": other_share,
    }
    return _train_and_predict(
        spark,
        data_dir,
        out_dir,
        "leafwise",
        tuned_dir,
        **tree_params,
        **learning_params,
    )


def explain_valuations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Decompose the prediction for every car with a plausible year and mileage into a base price times seven factors.

    The factors correspond to year, mileage, displacement, accident history, maker, colour and prefecture. Each is the
    exponentiated exact Shapley value of the log price: a mileage factor of 0.8 means mileage lowers the price by 20%.
    `model_dir` points to a saved model of either kind; if omitted, the default `second_order_boosting` model is trained
    first. Features ranked by mean absolute Shapley value are written to `reports/shapley_importance`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    cars = read_table(spark, data_dir, "cars")
    if model_dir is None:
        _train(
            cars,
            DEFAULT_SETTINGS["second_order"],
            model_dir := f"{out_dir}/models/explained",
        )
    explained_df = BoostedPriceModel.load(spark, model_dir).explain(
        cars.where(is_plausible_vehicle())
    )
    explained_df = explained_df.select("car_id", "base_yen", "factors", "predicted_yen")
    explained_df = explained_df.withColumn(
        "factors", F.expr("if(base_yen IS NULL, NULL, factors)")
    )
    explained_df = write_table(explained_df, f"{out_dir}/valuations/explained")

    importances = explained_df.selectExpr(
        *(f"avg(abs(ln(factors[{i}])))" for i in range(len(TREE_FEATURES)))
    ).first()
    ranked = sorted(zip(TREE_FEATURES, importances), key=lambda pair: -(pair[1] or 0))
    ranking_df = create_small_df(
        spark,
        [(*pair, rank) for rank, pair in enumerate(ranked, start=1)],
        FEATURE_RANKING_SCHEMA,
    )
    write_table(ranking_df, f"{out_dir}/reports/shapley_importance")
    return explained_df


def tune_boosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kind: BoostingKind = "second_order",
    grid: Mapping[str, Sequence] | None = None,
    stage_trees: Sequence[int] = (5, 10, 20),
    survivors: Sequence[int] = (3, 1),
) -> DataFrame:
    """Tune a boosted model's hyperparameters by successive halving with five-fold cross-validation.

    `grid` maps each setting to its candidate values, by default {"max_depth": [2, 4, 6], "min_leaf_size": [1, 20]}.
    `stage_trees` sets the number of trees at each stage. The first stage evaluates every combination, and `survivors`
    sets how many of the best advance to each later stage. Errors are on the log scale, and ties go to lower parameter
    values. The best candidate is fitted on the full train split and saved to `models/<kind>_tuned`; training jobs load
    its settings via `tuned_dir`. No trials run if any fold is empty.
    """
    if (
        len(stage_trees) != len(survivors) + 1
        or sorted(stage_trees) != list(stage_trees)
        or 0 in survivors
    ):
        raise ValueError(
            "trees must not fall from stage to stage, and every stage but the first needs survivors"
        )
    out_dir, grid = resolve_output_dir(spark, out_dir), grid or DEFAULT_GRID
    sorted_values = (
        sorted(set(values), key=lambda value: math.inf if value is None else value)
        for values in grid.values()
    )
    grid_points = [dict(zip(grid, point)) for point in product(*sorted_values)]
    candidates = [replace(DEFAULT_SETTINGS[kind], **point) for point in grid_points]
    examples, code_lists = _build_train_examples(read_table(spark, data_dir, "cars"))

    trials, n_cars = [], examples.count()
    if len(examples.folds) == N_FOLDS:
        stages = list(map(Stage, [len(grid_points), *survivors], stage_trees))
        trials, best_learner = successive_halving(examples, candidates, stages)
        BoostedPriceModel(best_learner.ensemble, code_lists).save(
            f"{out_dir}/models/{kind}_tuned"
        )
        mean_rmse = [trial.mean_rmse for trial in trials if trial.rank == 1][-1]
        report = {
            "settings": asdict(best_learner.settings),
            "mean_rmse": mean_rmse,
            "n_cars": n_cars,
        }
        files.write_json(spark, f"{out_dir}/reports/{kind}_best_settings.json", report)

    param_fields = {
        name: DOUBLE if isinstance(getattr(BoostingParams, name), float) else INT
        for name in grid
    }
    result_fields = {
        "n_trees": INT,
        "n_cars": BIGINT,
        "fold_rmse": DOUBLES,
        "mean_rmse": DOUBLE,
        "stage_rank": INT,
    }
    rows = [
        (stage_no, *grid_points[i].values(), n_trees, n_cars, *rest)
        for stage_no, i, n_trees, *rest in trials
    ]
    trials_df = create_small_df(
        spark, rows, schema(stage_no=INT, **param_fields, **result_fields)
    )
    return write_table(trials_df, f"{out_dir}/reports/{kind}_trials")
