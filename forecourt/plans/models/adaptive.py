"""Adaptive prediction intervals whose width reflects the uncertainty of each car's price.

Implements conformalised quantile regression (Romano et al., 2019). A price model provides the point prediction, and
two boosted models fit the lower and upper quantiles of its residuals on the train split. Both bounds are then adjusted
by a single margin, calibrated to reach the target coverage on the validation split.
"""

import math
import uuid
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.splits import in_split
from forecourt.ml.boosting.growth import BoostingParams
from forecourt.ml.boosting.losses import Pinball
from forecourt.ml.boosting.training import Examples, Learner, boost
from forecourt.ml.boosting.trees import Ensemble
from forecourt.ml.estimators import (
    DEFAULT_SEED,
    PREDICTION,
    EstimatorKind,
    predict_log_price,
    save_model,
)
from forecourt.ml.intervals import DEFAULT_COVERAGE
from forecourt.ml.preparation import REQUEST_ATTRIBUTES
from forecourt.operators.quantiles import column_quantiles
from forecourt.plans.features.encode import (
    CODE_LISTS_SCHEMA,
    save_code_lists,
    with_codes,
)
from forecourt.plans.models.boosted import tree_features
from forecourt.plans.models.quotes import validate_quote_requests
from forecourt.plans.models.training import train_model
from forecourt.session import run_concurrently
from forecourt.sources import files
from forecourt.sources.parquet import read_parquet, write_table
from forecourt.sources.tables import read_usable_cars
from forecourt.sources.workspace import (
    materialize,
    resolve_output_dir,
    new_scratch_path,
)

MODEL_FOLDER = "models/adaptive_intervals"
OUTPUT_COLUMNS = ("predicted_yen", "lower_yen", "upper_yen")
BOUND_SETTINGS = BoostingParams(n_trees=10, max_depth=3, learning_rate=0.3)
MIN_TAIL_CARS = 5  # Minimum expected number of cars beyond the bound per leaf; constrains the leaf size
_MIN_SPREAD = 1e-6  # Keeps the density estimate finite when many residuals are equal


def _log_residual() -> Column:
    return F.ln("total_price_yen") - F.col(PREDICTION)


def _bound_features() -> list[Column]:
    return [*tree_features(), F.round(PREDICTION, 2)]


def _make_bound_learner(
    examples: Examples, level: float, settings: BoostingParams
) -> Learner:
    """Initialise a learner at the residuals' `level` quantile, estimating the density from quantiles on either side."""
    tail_prob = min(level, 1 - level)
    tasks = [
        partial(
            column_quantiles, examples.rows, ["target"], level + sign * tail_prob / 2
        )
        for sign in (-1, 0, 1)
    ]
    lower, base_score, upper = (
        result["target"]
        for result in run_concurrently(examples.rows.sparkSession, tasks)
    )
    settings = replace(
        settings,
        min_leaf_size=max(settings.min_leaf_size, round(MIN_TAIL_CARS / tail_prob)),
    )
    return Learner(
        settings,
        Ensemble(base_score),
        loss=Pinball(level, tail_prob / max(upper - lower, _MIN_SPREAD)),
    )


@dataclass(frozen=True)
class IntervalModel:
    """A log price model (`centre`), two residual quantile models (`bounds`) and their shared conformal `margin`."""

    DOCUMENT = "intervals.json"

    centre: PipelineModel
    code_lists: DataFrame
    bounds: tuple[Ensemble, Ensemble]
    coverage: float
    margin: float = 0.0

    @classmethod
    def train(
        cls,
        cars: DataFrame,
        estimator: EstimatorKind,
        coverage: float,
        seed: int,
        settings: BoostingParams = BOUND_SETTINGS,
    ) -> "IntervalModel":
        """Fit on the train split of the usable cars, using only attributes available in a quote request."""
        if not 0 < coverage < 1:
            raise ValueError("the coverage must lie between 0 and 1")
        spark = cars.sparkSession
        train = cars.where(in_split("train"))
        tasks = [partial(train_model, cars, estimator, seed, REQUEST_ATTRIBUTES)]
        centre, code_lists = run_concurrently(
            spark, [*tasks, partial(save_code_lists, train, new_scratch_path(spark))]
        )
        predictions = with_codes(predict_log_price(centre, train), code_lists)
        examples = Examples.of(
            predictions, "car_id", _log_residual(), _bound_features()
        )
        init_tasks = [
            partial(_make_bound_learner, examples, (1 + sign * coverage) / 2, settings)
            for sign in (-1, 1)
        ]
        lower, upper = boost(examples, run_concurrently(spark, init_tasks))
        return cls(centre, code_lists, (lower.ensemble, upper.ensemble), coverage)

    def _with_bounds(self, vehicles: DataFrame) -> DataFrame:
        lower, upper = (bound.score(_bound_features()) for bound in self.bounds)
        predictions = with_codes(
            predict_log_price(self.centre, vehicles), self.code_lists
        )
        return predictions.withColumns(
            {"_below": lower - self.margin, "_above": upper + self.margin}
        )

    def calibrated(self, held_out: DataFrame) -> "IntervalModel":
        """Return a copy with the smallest margin that covers coverage * (n + 1) of n held-out cars, capped at n.

        A new car from the same distribution then falls within its bounds with probability at least `coverage`,
        regardless of how well the quantile models fit.
        """
        nonconformity = F.greatest(
            F.col("_below") - _log_residual(), _log_residual() - F.col("_above")
        )
        scores = materialize(
            self._with_bounds(held_out).select(nonconformity.alias("miss"))
        )
        n_cars = scores.count()
        n_covered = min(math.ceil(round(self.coverage * (n_cars + 1), 6)), n_cars)
        adjustment = column_quantiles(
            scores, ["miss"], (n_covered - 1) / max(n_cars - 1, 1)
        )["miss"]
        return replace(self, margin=self.margin + adjustment)

    def predict(self, vehicles: DataFrame) -> DataFrame:
        """Add the predicted price and bounds to cars or quote requests. The interval always contains the prediction."""
        offsets = (
            F.lit(0.0),
            F.least("_below", F.lit(0.0)),
            F.greatest("_above", F.lit(0.0)),
        )
        prices = (
            F.exp(F.col(PREDICTION) + offset).alias(name)
            for name, offset in zip(OUTPUT_COLUMNS, offsets)
        )
        return self._with_bounds(vehicles).select(*vehicles.columns, *prices)

    def save(self, model_dir: str) -> None:
        """Save the model to `model_dir`.

        The calibration metadata is written last and points to a unique artifact directory, so an interrupted save
        leaves the previous model intact.
        """
        parts_dir = f"parts-{uuid.uuid4().hex}"
        save_model(self.centre, f"{model_dir}/{parts_dir}/centre")
        self.code_lists.write.parquet(f"{model_dir}/{parts_dir}/codes")
        metadata = {
            "parts": parts_dir,
            "coverage": self.coverage,
            "margin": self.margin,
        }
        metadata["bounds"] = [bound.to_json() for bound in self.bounds]
        files.write_json(
            self.code_lists.sparkSession, f"{model_dir}/{self.DOCUMENT}", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "IntervalModel":
        """Load the model saved in `model_dir`."""
        metadata = files.read_json(spark, f"{model_dir}/{cls.DOCUMENT}")
        parts_dir = f"{model_dir}/{metadata['parts']}"
        bounds = tuple(map(Ensemble.from_json, metadata["bounds"]))
        code_lists = read_parquet(spark, CODE_LISTS_SCHEMA, f"{parts_dir}/codes")
        return cls(
            PipelineModel.load(f"{parts_dir}/centre"),
            code_lists,
            bounds,
            metadata["coverage"],
            metadata["margin"],
        )


def _save_interval_model(
    cars: DataFrame,
    model_dir: str,
    estimator: EstimatorKind,
    coverage: float,
    seed: int,
) -> bool:
    """Train, calibrate and save a model. Return False without saving if the train or validation split is empty."""
    if any(cars.where(in_split(name)).isEmpty() for name in ("train", "validation")):
        return False
    IntervalModel.train(cars, estimator, coverage, seed).calibrated(
        cars.where(in_split("validation"))
    ).save(model_dir)
    return True


def ensure_interval_model(cars: DataFrame, out_dir: str) -> str:
    """Return the interval model directory under `out_dir`, first training on the usable cars if no model exists."""
    model_dir = f"{out_dir}/{MODEL_FOLDER}"
    is_saved = files.exists(cars.sparkSession, f"{model_dir}/{IntervalModel.DOCUMENT}")
    if not is_saved and not _save_interval_model(
        cars, model_dir, "linear", DEFAULT_COVERAGE, DEFAULT_SEED
    ):
        raise ValueError(
            "intervals need train cars to learn from and validation cars to be calibrated on"
        )
    return model_dir


def adaptive_price_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    estimator: EstimatorKind = "linear",
    coverage: float = DEFAULT_COVERAGE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict a price for each test car, with a calibrated interval whose width reflects its uncertainty.

    `estimator` selects the point prediction model. The interval model is saved to `models/adaptive_intervals` and
    reloaded for scoring. Prices and bounds are null if the train or validation split is empty.
    """
    cars = read_usable_cars(spark, data_dir)
    model_dir = f"{resolve_output_dir(spark, out_dir)}/{MODEL_FOLDER}"
    test = cars.where(in_split("test"))
    if _save_interval_model(cars, model_dir, estimator, coverage, seed):
        predictions = IntervalModel.load(spark, model_dir).predict(test)
    else:
        predictions = test.withColumns(
            dict.fromkeys(OUTPUT_COLUMNS, F.lit(None).cast("double"))
        )
    return predictions.selectExpr(
        "car_id", "total_price_yen AS actual_yen", *OUTPUT_COLUMNS
    )


def quote_adaptive_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    max_width: float = 2.0,
) -> DataFrame:
    """Predict an adaptive interval for each valid quote request and flag overly wide intervals for review.

    `needs_review` is true if the upper bound exceeds `max_width` times the lower bound, for example when a request
    omits important attributes. `model_dir` points to a model saved by `adaptive_price_intervals`. It defaults to the
    model in the output directory, which is trained first if it does not exist.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    model_dir = model_dir or ensure_interval_model(
        read_usable_cars(spark, data_dir), out_dir
    )
    requests = validate_quote_requests(spark, data_dir, out_dir).where("verdict = 'ok'")
    needs_review = (F.col("upper_yen") > max_width * F.col("lower_yen")).alias(
        "needs_review"
    )
    quotes = (
        IntervalModel.load(spark, model_dir)
        .predict(requests)
        .select("request_id", *OUTPUT_COLUMNS, needs_review)
    )
    return write_table(quotes, f"{out_dir}/adaptive_quotes")
