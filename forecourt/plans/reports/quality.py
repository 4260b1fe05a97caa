"""Data quality gates and column profiling for the cars table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from forecourt.functions.rules import (
    MAX_MISSING_RATE,
    MIN_LISTINGS,
    is_plausible_price,
    is_plausible_year,
)
from forecourt.functions.text import tidy
from forecourt.operators.quantiles import exact_quantiles
from forecourt.sources.parquet import write_table
from forecourt.sources.schemas import CAR_FIELDS
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

NUMERIC_FIELDS = [
    name for name, data_type in CAR_FIELDS.items() if isinstance(data_type, NumericType)
]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def run_quality_checks(cars: DataFrame) -> DataFrame:
    """Run all quality checks in a single pass and return one pass/fail row per check."""
    title, price, year, mileage = map(
        F.col, ("title", "total_price_yen", "model_year", "mileage_km")
    )
    dedup_key = F.when(
        title.isNotNull() & price.isNotNull() & mileage.isNotNull(),
        F.struct(title, price, mileage),
    )
    failure_counts = {
        "enough_rows": F.greatest(MIN_LISTINGS - F.count("*"), F.lit(0)),
        "missing_title": F.count_if(title.isNull()),
        "missing_price": F.count_if(price.isNull()),
        "missing_year": F.count_if(year.isNull()),
        "missing_mileage": F.count_if(mileage.isNull()),
        "price_range": F.count_if(~is_plausible_price(price)),
        "year_range": F.count_if(~is_plausible_year(year)),
        "mileage_range": F.count_if(mileage < 0),
        "duplicates": F.count(dedup_key) - F.count_distinct(dedup_key),
    }
    within_tolerance = f"startswith(check_name, 'missing_') AND try_divide(n_failing, n_cars) < {MAX_MISSING_RATE}"
    return (
        cars.withColumn("title", tidy(title))
        .agg(
            F.count("*").alias("n_cars"),
            *(count.alias(name) for name, count in failure_counts.items()),
        )
        .unpivot("n_cars", list(failure_counts), "check_name", "n_failing")
        .selectExpr(
            "check_name",
            "n_cars",
            "n_failing",
            f"n_failing = 0 OR {within_tolerance} AS passed",
        )
    )


def quality_gates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the cars table for row count, completeness, value ranges and duplicates, and write the results."""
    results = run_quality_checks(read_table(spark, data_dir, "cars"))
    results = write_table(
        results, f"{resolve_output_dir(spark, out_dir)}/reports/quality_gates"
    )
    if failed_checks := [row.check_name for row in results.collect() if not row.passed]:
        log.warning("gates not passed: %s", ", ".join(failed_checks))
    return results


def _field_summary_sql(name: str) -> str:
    numeric_expr = f"double({name if name in NUMERIC_FIELDS else 'NULL'})"
    return f"""struct('{name}' AS field_name, count({name}) AS n_values, count(*) - count({name}) AS n_nulls,
        avg({numeric_expr}) AS mean_value, stddev({numeric_expr}) AS std_value,
        min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value)"""


def profile_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and exact distinct counts for every vehicle column, plus exact statistics for numeric columns."""
    cars = read_table(spark, data_dir, "cars")
    summaries = cars.selectExpr(
        f"array({', '.join(map(_field_summary_sql, CAR_FIELDS))}) AS each"
    ).selectExpr("inline(each)")

    string_values = cars.selectExpr(
        *(f"string({name}) AS {name}" for name in CAR_FIELDS)
    )
    value_counts = (
        string_values.unpivot([], list(CAR_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    distinct_counts = value_counts.groupBy("field_name").agg(
        F.count("value").alias("n_distinct")
    )
    numeric_values = cars.unpivot([], NUMERIC_FIELDS, "field_name", "value")
    quartiles = exact_quantiles(
        numeric_values, ["field_name"], "value", QUARTILES
    ).drop("n_values")

    profile = summaries.join(distinct_counts, "field_name", "left").join(
        quartiles, "field_name", "left"
    )
    return profile.fillna(0, ["n_distinct"]).select(
        *("field_name", "n_values", "n_nulls", "n_distinct"),
        *("mean_value", "std_value", "min_value", *QUARTILES, "max_value"),
    )
