"""Numeric feature engineering and pairwise feature correlations."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.features import DEFAULT_AS_OF, derived_columns, numeric_columns
from forecourt.functions.metrics import has_multiple_values
from forecourt.functions.splits import in_split, split_columns
from forecourt.operators.joins import lookup_join
from forecourt.sources.tables import read_table, read_usable_cars
from forecourt.sources.workspace import materialize

MODEL_KEY = ["maker", "model_name"]
MAX_CORRELATION = 0.95

# Numeric features that are not derived from a price, so price models can use them without target leakage.
PRICE_FREE_FEATURES = [
    "car_age",
    "mileage_km",
    "mileage_band",
    "displacement_cc",
    "displacement_band",
    "km_per_year",
    "has_inspection",
    "inspection_months_left",
    "accident_history",
]


def with_features(cars: DataFrame, as_of: date) -> DataFrame:
    """Add all numeric and derived features."""
    return cars.withColumns(numeric_columns(as_of) | derived_columns(as_of))


def numeric_features(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute age, mileage band, displacement band and log price for each car."""
    columns = numeric_columns(as_of)
    return (
        read_table(spark, data_dir, "cars")
        .withColumns(columns)
        .select("car_id", *columns)
    )


def derived_features(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute price per kilometre, annual mileage and remaining inspection time for each car."""
    columns = derived_columns(as_of)
    return (
        read_table(spark, data_dir, "cars")
        .withColumns(columns)
        .select("car_id", *columns)
    )


def split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each car to the train, validation or test split (70/15/15), and each training car to one of five folds."""
    return (
        read_table(spark, data_dir, "cars")
        .select("car_id")
        .withColumns(split_columns(F.col("car_id")))
    )


def depreciation_rates(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the annual depreciation rate of each car's model.

    The rate comes from a linear regression of log price on age per car model. It is fitted on the train
    split only, so using it as a feature does not leak held-out prices.
    """
    train = with_features(read_usable_cars(spark, data_dir), as_of).where(
        in_split("train")
    )
    rate = F.when(
        has_multiple_values(F.col("car_age")),
        1 - F.exp(F.regr_slope("log_price", "car_age")),
    )
    rates = (
        train.dropna(subset=MODEL_KEY)
        .groupBy(*MODEL_KEY)
        .agg(F.count("*").alias("n"), rate.alias("rate"))
    )
    cars = lookup_join(
        read_table(spark, data_dir, "cars"), materialize(rates), MODEL_KEY
    )
    return cars.selectExpr(
        "car_id", "coalesce(n, 0) AS n_basis", "rate AS depreciation_rate"
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the Pearson correlation of each numeric feature pair over usable cars where both are non-null."""
    features = ["model_year", *PRICE_FREE_FEATURES]
    pairs = list(combinations(features, 2))
    cars = with_features(read_usable_cars(spark, data_dir), as_of)
    cars = cars.selectExpr(*(f"double({name}) AS {name}" for name in features))
    moments = (
        f"struct(regr_count({a}, {b}) AS n, regr_sxy({a}, {b}) AS ab, regr_sxx({a}, {b}) * regr_syy({a}, {b}) AS aabb)"
        for a, b in pairs
    )
    features_a, features_b = zip(*pairs)
    by_pair = cars.selectExpr(f"array({', '.join(moments)}) AS moments").selectExpr(
        "posexplode(moments) AS (id, pair)"
    )
    correlations = by_pair.selectExpr(
        f"array{features_a}[id] AS feature_a",
        f"array{features_b}[id] AS feature_b",
        "pair.n AS n_cars",
        "try_divide(pair.ab, sqrt(pair.aabb)) AS correlation",
    )
    return correlations.selectExpr(
        "*", f"coalesce(abs(correlation) > {MAX_CORRELATION}, false) AS is_redundant"
    )
