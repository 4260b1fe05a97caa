"""Publish a saved model's predictions to the store so evaluation jobs can compare it with other models."""

import hashlib
import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.features import DEFAULT_AS_OF
from forecourt.functions.rules import is_plausible_vehicle
from forecourt.operators.ranking import with_unused_ids
from forecourt.plans.models.adaptive import (
    OUTPUT_COLUMNS,
    IntervalModel,
    ensure_interval_model,
)
from forecourt.plans.models.boosted import BoostedPriceModel
from forecourt.sources import files
from forecourt.sources.store import Store
from forecourt.sources.tables import usable_cars
from forecourt.sources.workspace import materialize, resolve_output_dir


def _load_model_and_digest(
    spark: SparkSession, model_dir: str
) -> tuple[BoostedPriceModel | IntervalModel, str]:
    """Return the model in `model_dir` and a digest that changes whenever a model is saved there."""
    for model_cls in (BoostedPriceModel, IntervalModel):
        if files.exists(spark, json_path := f"{model_dir}/{model_cls.DOCUMENT}"):
            digest = hashlib.sha256(
                json.dumps(files.read_json(spark, json_path)).encode()
            )
            return model_cls.load(spark, model_dir), digest.hexdigest()[:16]
    raise ValueError(f"{model_dir} holds neither boosted trees nor an interval model")


def store_model_valuations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    estimator: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Score cars with a saved boosted or interval model, append the new predictions to the store, and return them.

    Every car with a plausible year and mileage is scored, unless this model version has scored it since its last
    update. Rows are tagged with `estimator`, which defaults to the model directory's name, and each newly saved model
    gets that estimator's next version. `predicted_at` is the later of `as_of` and the car's `updated_at`. If
    `model_dir` is omitted, the first call trains an interval model and later calls reuse it.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    store = Store.open(spark, f"{out_dir}/store", start_from=data_dir)
    cars = store.read("cars")
    predictions = store.read_or_empty("predictions")
    model_dir = model_dir or ensure_interval_model(usable_cars(cars), out_dir)
    (model, digest), estimator = (
        _load_model_and_digest(spark, model_dir),
        estimator or model_dir.rstrip("/").rpartition("/")[2],
    )

    history_df = predictions.where(F.col("estimator") == estimator)
    version_key = f"version of {estimator} {digest}"
    version = (
        store.notes.get(version_key)
        or (history_df.agg(F.max("model_version")).first()[0] or 0) + 1
    )
    latest_df = (
        history_df.where(F.col("model_version") == version)
        .groupBy("car_id")
        .agg(F.max("predicted_at").alias("last"))
    )
    stale_df = (
        cars.where(is_plausible_vehicle())
        .join(latest_df, "car_id", "left")
        .where("last IS NULL OR last < updated_at")
    )

    scored_df = model.predict(stale_df)
    rounded_cols = {
        name: F.round(name).try_cast("bigint")
        for name in OUTPUT_COLUMNS
        if name in scored_df.columns
    }
    metadata_cols = {"estimator": F.lit(estimator), "model_version": F.lit(version)}
    metadata_cols["predicted_at"] = F.expr(
        f"greatest(updated_at, TIMESTAMP_NTZ '{as_of}')"
    )
    scored_df = scored_df.withColumns(rounded_cols | metadata_cols).dropna(
        subset="predicted_yen"
    )
    new_predictions = materialize(
        with_unused_ids(scored_df, "prediction_id", ["car_id"], [predictions]).to(
            predictions.schema
        )
    )
    if not new_predictions.isEmpty():
        store.publish(
            append={"predictions": new_predictions}, notes={version_key: version}
        )
    return new_predictions.drop("prediction_id")
