"""Deduplication and integrity checks for the cars, prices and predictions tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.metrics import has_multiple_values
from forecourt.functions.rules import count_nulls
from forecourt.functions.text import tidy
from forecourt.operators.joins import lookup_join
from forecourt.sources.schemas import CAR_FIELDS
from forecourt.sources.store import Store
from forecourt.sources.workspace import materialize, resolve_output_dir

HISTORY_TABLES = ("prices", "predictions")


def _with_history_counts(cars: DataFrame, store: Store, join_type: str) -> DataFrame:
    for name in HISTORY_TABLES:
        row_counts = (
            store.read(name).groupBy("car_id").agg(F.count("*").alias(f"n_{name}"))
        )
        cars = cars.join(row_counts, "car_id", join_type)
    return cars.fillna(0, [f"n_{name}" for name in HISTORY_TABLES])


def find_duplicate_cars(cars: DataFrame) -> DataFrame:
    """Map each duplicate car to `kept_car_id`, the most complete car with the same title, price and mileage."""
    dedup_key = ["tidy_title", "total_price_yen", "mileage_km"]
    candidate_cars = cars.withColumn("tidy_title", tidy(F.col("title"))).dropna(
        subset=dedup_key
    )
    canonical_id = F.min_by(
        "car_id", F.struct(count_nulls(*CAR_FIELDS), "car_id")
    ).alias("kept_car_id")
    duplicate_groups = (
        candidate_cars.groupBy(*dedup_key)
        .agg(canonical_id, F.count("*").alias("size"))
        .where("size > 1")
    )
    return (
        lookup_join(candidate_cars, duplicate_groups, dedup_key, "inner")
        .where("car_id <> kept_car_id")
        .select("car_id", "kept_car_id")
    )


def merge_duplicate_cars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate cars, remap their history to the canonical car, and return remapped row counts per duplicate."""
    store = Store.open(
        spark, f"{resolve_output_dir(spark, out_dir)}/store", start_from=data_dir
    )
    cars = store.read("cars")
    duplicates = materialize(find_duplicate_cars(cars))

    def remap_car_ids(history: DataFrame) -> DataFrame:
        canonical_id = F.coalesce("kept_car_id", "car_id")
        return (
            lookup_join(history, duplicates, ["car_id"])
            .withColumn("car_id", canonical_id)
            .drop("kept_car_id")
        )

    remapped_tables = {name: remap_car_ids(store.read(name)) for name in HISTORY_TABLES}
    store.publish(
        replace={
            "cars": cars.join(duplicates, "car_id", "left_anti"),
            **remapped_tables,
        }
    )
    return _with_history_counts(duplicates, store, "left")


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cars without prices or predictions, orphaned history rows, and conflicting price observations."""
    store = Store.open(spark, data_dir)
    cars = _with_history_counts(
        store.read("cars").selectExpr("car_id", "true AS is_stored"), store, "full"
    )
    referential_checks = cars.selectExpr(
        "car_id",
        """stack(4,
            'no_price', 0L, is_stored AND n_prices = 0,
            'no_prediction', 0L, is_stored AND n_predictions = 0,
            'orphan_prices', n_prices, is_stored IS NULL AND n_prices > 0,
            'orphan_predictions', n_predictions, is_stored IS NULL AND n_predictions > 0
        ) AS (finding, n_rows, applies)""",
    )
    conflicts = (
        store.read("prices")
        .groupBy("car_id", "site", "observed_at")
        .agg(has_multiple_values(F.col("total_price_yen")).alias("is_conflict"))
        .where("is_conflict")
        .groupBy("car_id")
        .agg(F.lit("conflicting_prices").alias("finding"), F.count("*").alias("n_rows"))
    )
    return referential_checks.where("applies").drop("applies").unionByName(conflicts)
