"""End-to-end pipeline: ingest landed pages, clean listings, train a model and store a valuation per listing."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import metrics
from forecourt.functions.rules import KEY_FIELDS, MAX_MISSING_RATE, MIN_LISTINGS, MIN_R2
from forecourt.functions.splits import in_split, split_columns
from forecourt.ml.estimators import (
    DEFAULT_SEED,
    EstimatorKind,
    fit_model,
    make_estimator,
    predict_price,
    save_model,
    training_rows,
)
from forecourt.ml.preparation import LISTING_ATTRIBUTES, Preparation
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import with_unused_ids
from forecourt.plans.cleaning.listings import clean_records
from forecourt.plans.cleaning.model_names import known_models, with_model_names
from forecourt.plans.cleaning.normalize import with_key_fields
from forecourt.plans.crawl.ingest import RAW_PARTITIONS, accepted_records
from forecourt.plans.crawl.monitoring import run_log
from forecourt.plans.crawl.runs import parse_runs
from forecourt.plans.store.load import VEHICLE_KEY, load_listings
from forecourt.session import run_concurrently
from forecourt.sources import files
from forecourt.sources.parquet import read_parquet, write_table
from forecourt.sources.schemas import PAGE_RECORD_SCHEMA, TABLE_SCHEMAS
from forecourt.sources.store import Store
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import materialize, resolve_output_dir

__all__ = ["pages_to_valuations"]

log = logging.getLogger(__name__)

LISTING_KEY = ["run_id", "page_no", "pos"]
INPUT_TABLES = ("crawl_runs", "landed_pages", "makers", "prefectures")


@dataclass(frozen=True)
class _PipelineStages:
    """Idempotent pipeline stages. Each reads its upstream results from the output directory."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    estimator: EstimatorKind
    seed: int

    def written(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/{name}")

    def raw_records(self) -> DataFrame:
        records = read_parquet(self.spark, PAGE_RECORD_SCHEMA, f"{self.out_dir}/raw")
        return records.withColumnRenamed("fetched_at", "scraped_at").drop("fetch_date")

    def listings(self) -> DataFrame:
        """Return cleaned listings split by vehicle, so a repriced car cannot leak from train to test."""
        return self.written("cleaned/named_listings").withColumns(
            split_columns(F.concat_ws("|", *VEHICLE_KEY))
        )

    def makers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "makers")

    def ingest(self) -> None:
        runs, pages = (
            read_table(self.spark, self.data_dir, name)
            for name in ("crawl_runs", "landed_pages")
        )
        run_extents, planned_pages = parse_runs(runs, pages)
        planned_pages = materialize(planned_pages)
        writes = [
            partial(
                write_table,
                accepted_records(planned_pages),
                f"{self.out_dir}/raw",
                RAW_PARTITIONS,
            ),
            partial(
                write_table,
                run_log(run_extents, planned_pages),
                f"{self.out_dir}/logs/runs",
            ),
        ]
        run_concurrently(self.spark, writes)

    def clean(self) -> None:
        """Clean the raw records and match retail listings against auction titles, which are bare model names."""
        listings = clean_records(
            self.raw_records(), self.data_dir, self.out_dir, LISTING_KEY
        )
        auction_models = known_models(
            listings.where("site = 'auction'").withColumnRenamed("title", "model_name")
        )
        named_listings = with_model_names(
            listings, auction_models, self.makers(), fill_maker=False
        )
        write_table(
            named_listings.drop("is_known"), f"{self.out_dir}/cleaned/named_listings"
        )

    def train(self) -> None:
        listings = self.listings().where(in_split("train"))
        with training_rows(
            listings, F.ln("price_yen"), *LISTING_KEY, *LISTING_ATTRIBUTES
        ) as train_df:
            preparation = Preparation(train_df, LISTING_ATTRIBUTES)
            model = fit_model(
                train_df, preparation, make_estimator(self.estimator, self.seed)
            )
        save_model(model, f"{self.out_dir}/models/listings")

    def value(self) -> None:
        predictions = predict_price(
            PipelineModel.load(f"{self.out_dir}/models/listings"), self.listings()
        )
        output_cols = [
            "site",
            "title",
            "maker",
            "model_year",
            "mileage_km",
            "price_yen",
            "split_name",
            "predicted_yen",
        ]
        write_table(
            predictions.select(*LISTING_KEY, *output_cols, "scraped_at"),
            f"{self.out_dir}/valuations",
        )

    def report(self) -> None:
        """Write the quality gate report. Null rates use raw records, since cleaning leaves no null key fields."""
        valuations = self.written("valuations")
        records = with_key_fields(self.raw_records())
        test_cols = [
            F.when(in_split("test"), F.col(name))
            for name in ("price_yen", "predicted_yen")
        ]
        n_listings, r2 = valuations.agg(F.count("*"), metrics.r2(*test_cols)).first()
        null_rates = records.selectExpr(
            *(f"avg(int({name} IS NULL))" for name in KEY_FIELDS)
        ).first()
        gates = {
            "listings": (n_listings, MIN_LISTINGS, n_listings >= MIN_LISTINGS),
            "test_r2": (r2, MIN_R2, r2 is not None and r2 >= MIN_R2),
        }
        for name, rate in zip(KEY_FIELDS, null_rates):
            gates[f"missing_{name}"] = (rate, MAX_MISSING_RATE, rate < MAX_MISSING_RATE)
        gate_results = {
            name: dict(zip(("value", "limit", "passed"), gate))
            for name, gate in gates.items()
        }
        files.write_json(self.spark, f"{self.out_dir}/reports/gates.json", gate_results)
        if failed := [
            name for name, result in gate_results.items() if not result["passed"]
        ]:
            log.warning("gates not passed: %s", ", ".join(failed))

    def store(self) -> None:
        store = Store.open(self.spark, f"{self.out_dir}/store")
        store, vehicles = load_listings(
            store, self.written("cleaned/named_listings"), self.makers(), LISTING_KEY
        )
        stored_models = store.notes.get("valued_by", [])
        model_key = [self.estimator, self.seed]
        if model_key in stored_models:
            return
        existing_predictions = store.read_or_empty("predictions")
        valuations = with_unused_ids(
            self.written("valuations"),
            "prediction_id",
            LISTING_KEY,
            [existing_predictions],
        )
        predictions = lookup_join(
            valuations, vehicles.select(*VEHICLE_KEY, "car_id"), VEHICLE_KEY
        ).withColumns(
            {
                "estimator": F.lit(self.estimator),
                "model_version": F.lit(
                    1 + sum(kind == self.estimator for kind, _ in stored_models)
                ),
                "predicted_at": F.col("scraped_at"),
                "predicted_yen": F.round("predicted_yen").try_cast("bigint"),
            }
        )
        store.publish(
            replace={"scrape_logs": self.written("logs/runs")},
            append={"predictions": predictions.to(TABLE_SCHEMAS["predictions"])},
            notes={"valued_by": [*stored_models, model_key]},
        )


def _input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of the job's input files."""
    store = Store.open(spark, data_dir)
    return files.compute_fingerprint(
        spark,
        [
            path
            for name in INPUT_TABLES
            if store.has(name)
            for path in store.paths(name)
        ],
    )


def pages_to_valuations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    estimator: EstimatorKind = "forest",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the ingest, clean, train, value, report and store stages, and return each listing with its valuation.

    An output directory is tied to one set of input files; different inputs raise `ValueError`. A rerun resumes
    after the last completed stage. Changing the estimator or seed retrains the model, and the store keeps the
    valuations of both models.
    """
    stages = _PipelineStages(
        spark, data_dir, resolve_output_dir(spark, out_dir), estimator, seed
    )
    input_config = {"input": _input_fingerprint(spark, data_dir)}
    model_config = input_config | {"estimator": estimator, "seed": seed}
    etl_stages = (stages.ingest, stages.clean)
    model_stages = (stages.train, stages.value, stages.report, stages.store)
    for stage, config in (
        dict.fromkeys(etl_stages, input_config)
        | dict.fromkeys(model_stages, model_config)
    ).items():
        progress = Store.open(spark, f"{stages.out_dir}/_progress")
        if progress.notes.get("input", input_config["input"]) != input_config["input"]:
            raise ValueError(
                f"{stages.out_dir} holds the results of another data folder, or of other files in it"
            )
        if progress.notes.get(stage.__name__) != config:
            log.info("stage %s", stage.__name__)
            progress = progress.publish(notes=input_config | {stage.__name__: None})
            stage()
            progress.publish(notes={stage.__name__: config})
    return stages.written("valuations").drop("scraped_at")
