"""Validate quote requests and predict a price for each vehicle."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.requests import (
    ATTRIBUTES,
    parse_request,
    typed_attributes,
    get_validation_status,
)
from forecourt.functions.splits import in_split
from forecourt.ml.estimators import (
    DEFAULT_SEED,
    PREDICTION,
    EstimatorKind,
    predict_log_price,
    save_model,
)
from forecourt.ml.intervals import DEFAULT_COVERAGE, calibrate, price_with_interval
from forecourt.ml.preparation import REQUEST_ATTRIBUTES
from forecourt.plans.models.training import train_model
from forecourt.session import run_concurrently
from forecourt.sources import files
from forecourt.sources.parquet import write_table
from forecourt.sources.tables import read_table, read_usable_cars
from forecourt.sources.workspace import materialize, resolve_output_dir


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the validation status (`verdict`) and, for valid requests, the vehicle attributes typed as in `cars`."""
    attribute_exprs = (
        f"if(verdict = 'ok', {name}, NULL) AS {name}" for name in ATTRIBUTES
    )
    return (
        requests.withColumn("parsed", parse_request(F.col("payload")))
        .withColumns(typed_attributes("parsed"))
        .withColumn("verdict", get_validation_status(F.col("payload"), "parsed"))
        .selectExpr(*requests.columns, "verdict", *attribute_exprs)
        .withColumn("mileage_km", F.col("mileage_km").cast("bigint"))
    )


def validate_quote_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each request's JSON into typed attributes with a validation status, and quarantine invalid requests."""
    validated_df = materialize(
        validate_requests(read_table(spark, data_dir, "quote_requests").distinct())
    )
    invalid_df = validated_df.where("verdict <> 'ok'").drop(*ATTRIBUTES)
    write_table(
        invalid_df, f"{resolve_output_dir(spark, out_dir)}/quarantine/quote_requests"
    )
    return validated_df.select("request_id", "verdict", *ATTRIBUTES)


def save_quote_model(
    cars: DataFrame, model_dir: str, kind: str, coverage: float, seed: int
) -> None:
    """Fit a model on the request attributes, calibrate its interval margin on the validation split, and save both."""
    model = train_model(cars, kind, seed, REQUEST_ATTRIBUTES)
    validation_df = predict_log_price(model, cars.where(in_split("validation")))
    margin = calibrate(
        validation_df, F.ln("total_price_yen"), F.col(PREDICTION), coverage
    )
    if margin is None:
        raise ValueError("there are no validation cars to calibrate the intervals on")
    save_model(model, f"{model_dir}/model")
    files.write_json(
        cars.sparkSession,
        f"{model_dir}/interval.json",
        {"coverage": coverage, "margin": margin},
    )


def quote_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    estimator: EstimatorKind = "linear",
    coverage: float = DEFAULT_COVERAGE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a price and a prediction interval from a saved model for every valid quote request.

    If `model_dir` is omitted, a model of kind `estimator` is first trained on the cars in `data_dir` and saved to
    `models/quotes`. Later calls can pass that directory and do not need the cars table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    tasks = [partial(validate_quote_requests, spark, data_dir, out_dir)]
    if model_dir is None:
        model_dir = f"{out_dir}/models/quotes"
        tasks.append(
            partial(
                save_quote_model,
                read_usable_cars(spark, data_dir),
                model_dir,
                estimator,
                coverage,
                seed,
            )
        )
    valid_requests = run_concurrently(spark, tasks)[0].where("verdict = 'ok'")

    model = PipelineModel.load(f"{model_dir}/model")
    quote_cols = price_with_interval(
        F.col(PREDICTION),
        files.read_json(spark, f"{model_dir}/interval.json")["margin"],
    )
    quotes = (
        predict_log_price(model, valid_requests)
        .withColumns(quote_cols)
        .select("request_id", *quote_cols)
    )
    return write_table(quotes, f"{out_dir}/quotes")
