"""Asking price history per car. Observations may be heavily skewed by `car_id`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.ordered import collapse_to_periods
from forecourt.sources.parquet import write_table
from forecourt.sources.tables import read_plausible_prices
from forecourt.sources.workspace import resolve_output_dir


def _price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = read_plausible_prices(spark, data_dir)
    return collapse_to_periods(
        prices, "car_id", "observed_at", "price_id", "total_price_yen"
    )


def price_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collapse price observations into one row per car and period of unchanged price (SCD Type 2)."""
    history = _price_periods(spark, data_dir).selectExpr(
        "price_id",
        "car_id",
        "total_price_yen",
        "previous_value AS previous_price_yen",
        "first_at AS valid_from",
        "next_at AS valid_to",
        "n_rows AS n_observations",
    )
    return write_table(history, f"{resolve_output_dir(spark, out_dir)}/price_periods")


def price_summary_per_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's first, last, min and max price, number of price changes and cuts, and days listed."""
    agg_exprs = {
        "n_observations": "sum(n_rows)",
        "first_price_yen": "max(total_price_yen) FILTER (WHERE previous_value IS NULL)",
        "last_price_yen": "max(total_price_yen) FILTER (WHERE next_at IS NULL)",
        "min_price_yen": "min(total_price_yen)",
        "max_price_yen": "max(total_price_yen)",
        "n_changes": "count(previous_value)",
        "n_cuts": "count_if(total_price_yen < previous_value)",
        "days_listed": "datediff(date(max(last_at)), date(min(first_at)))",
    }
    periods = _price_periods(spark, data_dir)
    return periods.groupBy("car_id").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
