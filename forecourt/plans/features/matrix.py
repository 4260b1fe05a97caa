"""Build the training matrix: assemble features, impute nulls and drop redundant features."""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.features import DEFAULT_AS_OF, transmission_flags
from forecourt.functions.splits import in_split
from forecourt.operators.quantiles import column_quantiles
from forecourt.operators.regression import correlation_matrix
from forecourt.plans.features.derive import (
    MAX_CORRELATION,
    PRICE_FREE_FEATURES,
    with_features,
)
from forecourt.plans.features.encode import (
    CODE_COLUMNS,
    CODE_LISTS_SCHEMA,
    save_code_lists,
    with_codes,
)
from forecourt.sources import files
from forecourt.sources.parquet import read_parquet, write_table
from forecourt.sources.schemas import BIGINT, DOUBLE, DOUBLES, STRING, schema
from forecourt.sources.tables import read_table, read_usable_cars
from forecourt.sources.workspace import materialize, resolve_output_dir

CANDIDATE_FEATURES = [*PRICE_FREE_FEATURES, *CODE_COLUMNS, "is_at", "is_mt", "is_cvt"]
MATRIX_SCHEMA = schema(
    car_id=BIGINT, split_name=STRING, features=DOUBLES, log_price=DOUBLE
)


def _with_candidate_features(
    cars: DataFrame, code_lists: DataFrame, as_of: date
) -> DataFrame:
    cars = with_codes(with_features(cars, as_of), code_lists).withColumns(
        transmission_flags()
    )
    return cars.withColumns(
        {name: F.col(name).cast("double") for name in CANDIDATE_FEATURES}
    )


def _imputed_feature_array(
    names: Sequence[str], fill_values: Mapping[str, float]
) -> Column:
    return F.array(
        *(F.coalesce(name, F.lit(fill_values[name])) for name in names)
    ).cast("array<double>")


def select_features(train: DataFrame, fill_values: Mapping[str, float]) -> list[str]:
    """Select candidate features that are neither constant nor highly correlated with an already selected feature."""
    # Nulls are imputed with the median, so their deviation from it is zero.
    deviations = train.selectExpr(
        *(
            f"coalesce({name} - {fill_values[name]!r}D, 0) AS {name}"
            for name in CANDIDATE_FEATURES
        )
    )
    correlations = abs(correlation_matrix(deviations))
    selected_indices: list[int] = []
    for index, row in enumerate(correlations):
        if (
            not np.isnan(row[index])
            and (row[selected_indices] <= MAX_CORRELATION).all()
        ):
            selected_indices.append(index)
    return [CANDIDATE_FEATURES[index] for index in selected_indices]


def build_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the feature matrix and target for usable cars, partitioned by split, and save the preprocessing recipe.

    Imputation and feature selection are fitted on the train split only.
    """
    features_dir = f"{resolve_output_dir(spark, out_dir)}/features"
    code_lists = save_code_lists(
        read_table(spark, data_dir, "cars"), f"{features_dir}/matrix_codes"
    )
    cars = _with_candidate_features(
        read_usable_cars(spark, data_dir), code_lists, as_of
    )
    cars = materialize(
        cars.select("car_id", "split_name", *CANDIDATE_FEATURES, "log_price")
    )

    train = cars.where(in_split("train"))
    fill_values = dict.fromkeys(CANDIDATE_FEATURES, 0.0) | column_quantiles(
        train, CANDIDATE_FEATURES, 0.5
    )
    selected = select_features(train, fill_values)
    recipe = {
        "as_of": as_of.isoformat(),
        "features": selected,
        "fill_values": fill_values,
    }
    files.write_json(spark, f"{features_dir}/matrix_recipe.json", recipe)

    matrix = cars.select(
        "car_id",
        "split_name",
        _imputed_feature_array(selected, fill_values).alias("features"),
        "log_price",
    )
    return write_table(matrix, f"{features_dir}/matrix", ["split_name"])


def read_feature_matrix(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the matrix that `build_feature_matrix` saved in `out_dir`."""
    return read_parquet(spark, MATRIX_SCHEMA, f"{out_dir}/features/matrix")


def with_saved_features(cars: DataFrame, out_dir: str, *columns: str) -> DataFrame:
    """Apply the preprocessing recipe saved in `out_dir` and return `car_id`, the given `columns` and `features`."""
    spark = cars.sparkSession
    features_dir = f"{out_dir}/features"
    recipe = files.read_json(spark, f"{features_dir}/matrix_recipe.json")
    code_lists = read_parquet(spark, CODE_LISTS_SCHEMA, f"{features_dir}/matrix_codes")
    cars = _with_candidate_features(
        cars, code_lists, date.fromisoformat(recipe["as_of"])
    )
    return cars.select(
        "car_id",
        *columns,
        _imputed_feature_array(recipe["features"], recipe["fill_values"]).alias(
            "features"
        ),
    )


def copy_recipe(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Copy the preprocessing recipe and label codes so that rebuilding the matrix does not affect a saved model."""
    codes_path = "features/matrix_codes"
    recipe_path = "features/matrix_recipe.json"
    write_table(
        read_parquet(spark, CODE_LISTS_SCHEMA, f"{source_dir}/{codes_path}"),
        f"{target_dir}/{codes_path}",
    )
    files.write_json(
        spark,
        f"{target_dir}/{recipe_path}",
        files.read_json(spark, f"{source_dir}/{recipe_path}"),
    )
