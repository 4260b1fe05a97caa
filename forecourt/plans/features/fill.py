"""Missing value handling: drop cars with a null target and impute other nulls from the train split only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.rules import count_nulls
from forecourt.functions.splits import in_split, split_columns
from forecourt.operators.quantiles import column_quantiles
from forecourt.operators.ranking import keep_first
from forecourt.session import run_concurrently
from forecourt.sources import files
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import resolve_output_dir

MEDIAN_IMPUTED_COLUMNS = ["model_year", "mileage_km", "displacement_cc"]
MODE_IMPUTED_COLUMNS = ["maker", "transmission", "color"]


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, breaking ties by lowest value. All-null columns are omitted."""
    counts = (
        df.unpivot([], list(columns), "name", "value")
        .dropna()
        .groupBy("name", "value")
        .count()
    )
    return {
        row.name: row.value
        for row in keep_first(counts, ["name"], [-F.col("count"), "value"]).collect()
    }


def fill_missing_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return cars that have a price, imputing numeric columns with the median and categorical ones with the mode."""
    cars = read_table(spark, data_dir, "cars").dropna(subset=["total_price_yen"])
    train = cars.withColumns(split_columns(F.col("car_id"))).where(in_split("train"))
    medians, modes = run_concurrently(
        spark,
        [
            lambda: column_quantiles(train, MEDIAN_IMPUTED_COLUMNS, 0.5),
            lambda: column_modes(train, MODE_IMPUTED_COLUMNS),
        ],
    )
    fill_values = medians | modes
    files.write_json(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/features/fill_values.json",
        fill_values,
    )

    features = cars.selectExpr(
        "car_id",
        *(f"double({name}) AS {name}" for name in MEDIAN_IMPUTED_COLUMNS),
        *MODE_IMPUTED_COLUMNS,
    )
    imputed_columns = {
        name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()
    }
    return features.withColumn("n_filled", count_nulls(*fill_values)).withColumns(
        imputed_columns
    )
