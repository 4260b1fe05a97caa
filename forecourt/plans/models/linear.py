"""Train, evaluate and apply the linear baseline, and fit a separate price regression for each car model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import metrics
from forecourt.functions.features import DEFAULT_AS_OF
from forecourt.functions.splits import N_FOLDS, in_split
from forecourt.ml.baseline import (
    INPUTS,
    Baseline,
    baseline_inputs,
    prepare_baseline_rows,
)
from forecourt.ml.intervals import DEFAULT_COVERAGE
from forecourt.operators.ranking import with_unused_ids
from forecourt.operators.regression import (
    INTERCEPT,
    LinearFit,
    fit_planes,
    least_squares,
)
from forecourt.session import create_small_df
from forecourt.sources.schemas import BIGINT, DOUBLE, STRING, schema
from forecourt.sources.store import Store
from forecourt.sources.tables import read_usable_cars, usable_cars
from forecourt.sources.workspace import materialize, resolve_output_dir


def linear_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit and save the baseline, and return its coefficients, which are null if the fit is underdetermined."""
    model = Baseline.train(read_usable_cars(spark, data_dir), as_of)
    model.save(spark, f"{resolve_output_dir(spark, out_dir)}/models/baseline.json")
    terms = [
        (term, (model.fit.weights or {}).get(term), model.fit.n_rows)
        for term in (INTERCEPT, *INPUTS)
    ]
    return create_small_df(
        spark, terms, schema(term=STRING, coefficient=DOUBLE, n_cars=BIGINT)
    )


def cross_validate_baseline(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cross-validate the baseline and return log-scale metrics per fold. All five models are fitted in one pass."""
    train_df = prepare_baseline_rows(read_usable_cars(spark, data_dir), as_of).where(
        in_split("train")
    )
    other_folds = F.explode(F.expr(f"array_remove(sequence(0, {N_FOLDS - 1}), fold)"))
    fits_by_fold = least_squares(
        train_df.withColumn("held_out", other_folds), INPUTS, "log_price", by="held_out"
    )
    fits = [fits_by_fold.get(fold, LinearFit()) for fold in range(N_FOLDS)]

    actual = F.col("log_price")
    predicted = F.get(F.array(*(fit.predict() for fit in fits)), "fold")
    return train_df.groupBy("fold").agg(
        F.get(F.lit([fit.n_rows for fit in fits]), "fold")
        .cast("bigint")
        .alias("n_fitted"),
        F.count("*").alias("n_held_out"),
        *(
            metric_fn(actual, predicted)
            for metric_fn in (metrics.rmse, metrics.mae, metrics.r2)
        ),
    )


def linear_fit_per_car_model(
    spark: SparkSession,
    data_dir: str,
    *,
    min_cars: int = 10,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Regress log price on age and mileage for each car model with at least `min_cars` cars."""
    group_keys = ["maker", "model_name"]
    cars = read_usable_cars(spark, data_dir).dropna(subset=group_keys)
    cars = cars.withColumns(
        baseline_inputs(as_of) | {"log_price": F.ln("total_price_yen")}
    )
    fits_df = fit_planes(cars, group_keys, "car_age", "mileage_10k", "log_price").where(
        F.col("n_rows") >= min_cars
    )
    return fits_df.toDF(
        *group_keys,
        "n_cars",
        "intercept",
        "age_coefficient",
        "mileage_coefficient",
        "r2",
    )


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    coverage: float = DEFAULT_COVERAGE,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Score the test split with the baseline, adding prediction intervals calibrated on the validation split."""
    cars = read_usable_cars(spark, data_dir).dropna(subset=["displacement_cc"])
    model = Baseline.train(cars, as_of).calibrated(cars, coverage)
    model.save(
        spark, f"{resolve_output_dir(spark, out_dir)}/models/baseline_with_margin.json"
    )
    scored_df = model.predict(cars.where(in_split("test")))
    return scored_df.selectExpr(
        "car_id",
        "total_price_yen AS actual_yen",
        "predicted_yen",
        "lower_yen",
        "upper_yen",
    )


def rescore_stale_cars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_version: int = 1,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Score cars that have no prediction or were updated after their last one, and append the results to the store.

    `predicted_at` is the later of `as_of` and the car's `updated_at`, so a rerun does not score the car again.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    store = Store.open(spark, f"{out_dir}/store", start_from=data_dir)
    cars = store.read("cars")
    predictions = store.read_or_empty("predictions")
    model_path = f"{out_dir}/models/rescoring.json"
    Baseline.train(usable_cars(cars), as_of).save(spark, model_path)
    model = Baseline.load(spark, model_path)

    latest_df = predictions.groupBy("car_id").agg(
        F.max("predicted_at").alias("last_predicted_at")
    )
    stale_df = cars.join(latest_df, "car_id", "left").where(
        "last_predicted_at IS NULL OR last_predicted_at < updated_at"
    )
    scored_df = materialize(
        model.predict(stale_df).selectExpr(
            "car_id",
            "if(last_predicted_at IS NULL, 'never_scored', 'outdated') AS reason",
            "last_predicted_at",
            "predicted_yen",
            f"greatest(updated_at, TIMESTAMP_NTZ '{as_of}') AS predicted_at",
        )
    )
    valid_df = scored_df.withColumn(
        "predicted_yen", F.round("predicted_yen").try_cast("bigint")
    )
    valid_df = valid_df.dropna(subset=["predicted_yen"])
    if not valid_df.isEmpty():
        metadata_cols = {
            "estimator": F.lit("baseline"),
            "model_version": F.lit(model_version),
        }
        new_predictions = with_unused_ids(
            valid_df, "prediction_id", ["car_id"], [predictions]
        ).withColumns(metadata_cols)
        store.publish(append={"predictions": new_predictions.to(predictions.schema)})
    return scored_df.drop("predicted_at")
