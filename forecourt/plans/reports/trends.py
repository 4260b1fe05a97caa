"""Price and inventory trends computed from the full price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.operators.quantiles import exact_median
from forecourt.sources.tables import read_plausible_prices, read_table
from forecourt.sources.workspace import materialize

QUANTILE_ACCURACY = 2_000  # Rank error of at most 0.05%
SKETCH_LOG_BUCKETS = 15  # Standard error of about 0.6%
TRAILING_DAYS = 30


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each maker's monthly median price and the mean month-over-month price ratio for the same cars.

    Each car is counted once per month, using its last observed price in that month.
    """
    last_price = F.max_by("total_price_yen", F.struct("observed_at", "price_id")).alias(
        "price"
    )
    month = month_start(F.col("observed_at")).alias("month_start")
    monthly_prices = (
        read_plausible_prices(spark, data_dir).groupBy("car_id", month).agg(last_price)
    )
    makers = read_table(spark, data_dir, "cars").select("car_id", "maker").dropna()

    month_window = Window.partitionBy("car_id").orderBy(
        "month_start"
    )  # Each partition has only one row per month
    is_consecutive_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    ratio = F.when(
        is_consecutive_month, F.col("price") / F.lag("price").over(month_window)
    )
    group_cols = ["maker", "month_start"]
    maker_prices = materialize(
        monthly_prices.join(makers, "car_id").select(
            *group_cols, "price", ratio.alias("ratio")
        )
    )

    price_changes = maker_prices.groupBy(*group_cols).agg(
        F.count("ratio").alias("n_continuing"), F.avg("ratio").alias("same_car_ratio")
    )
    return exact_median(
        maker_prices, group_cols, "price", "median_price_yen", "n_cars"
    ).join(price_changes, group_cols)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per site and week using mergeable sketches."""
    week = F.trunc(F.col("observed_at").cast("date"), "week").alias("week_start")
    quantiles = F.percentile_approx(
        "total_price_yen", [0.1, 0.5, 0.9], QUANTILE_ACCURACY
    )
    return (
        read_plausible_prices(spark, data_dir)
        .groupBy("site", week)
        .agg(F.count("*").alias("n_observations"), quantiles.alias("yen"))
        .selectExpr(
            "* EXCEPT (yen)",
            "yen[0] AS p10_yen",
            "yen[1] AS p50_yen",
            "yen[2] AS p90_yen",
        )
    )


def approx_cars_on_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cars listed on each site per day and over the trailing 30 days.

    The history is scanned once to build daily HyperLogLog sketches, which are merged for the trailing count.
    """
    daily_sketches = (
        read_table(spark, data_dir, "prices")
        .groupBy("site", F.col("observed_at").cast("date").alias("observed_date"))
        .agg(
            F.count("*").alias("n_observations"),
            F.hll_sketch_agg("car_id", SKETCH_LOG_BUCKETS).alias("cars"),
        )
    )
    trailing_window = (
        Window.partitionBy("site")
        .orderBy(F.unix_date("observed_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    estimates = {
        "cars_that_day": F.hll_sketch_estimate("cars"),
        "cars_30_days": F.hll_sketch_estimate(
            F.hll_union_agg("cars").over(trailing_window)
        ),
    }
    return daily_sketches.withColumns(estimates).drop("cars")
