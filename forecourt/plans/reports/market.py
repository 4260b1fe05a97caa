"""Inventory and price reports for listed cars by prefecture, maker, age and mileage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.arrays import string_array
from forecourt.functions.features import DEFAULT_AS_OF, car_age, mileage_band
from forecourt.functions.rules import is_plausible_price
from forecourt.functions.specs import TRANSMISSIONS
from forecourt.operators.quantiles import exact_median, exact_quantiles
from forecourt.plans.cleaning.listings import read_lots
from forecourt.sources.tables import read_table, read_usable_cars
from forecourt.sources.workspace import materialize

MILEAGE_LABELS = ("0-30k", "30-60k", "60-100k", "100k+")


def price_by_prefecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prefecture's car count, mean and median price, and ratio of its median to the national median."""
    price_counts = materialize(
        read_usable_cars(spark, data_dir)
        .groupBy("prefecture", "total_price_yen")
        .count()
    )

    def compute_medians(*group_cols: str) -> DataFrame:
        with_country = price_counts.withColumn("country", F.lit(0))
        return exact_quantiles(
            with_country,
            group_cols,
            "total_price_yen",
            {"median_price_yen": 0.5},
            F.col("count"),
        )

    weighted_mean = F.expr(
        "sum(double(total_price_yen) * count) / sum(count) AS mean_price_yen"
    )
    means = price_counts.groupBy("prefecture").agg(weighted_mean)
    medians = compute_medians("prefecture").withColumnRenamed("n_values", "n_cars")
    national_median = (
        compute_medians("country").agg(F.max("median_price_yen")).first()[0]
    )
    report = read_table(spark, data_dir, "prefectures").join(
        medians.join(means, "prefecture"), "prefecture", "left"
    )
    return report.fillna(0, ["n_cars"]).select(
        "prefecture",
        "area_name",
        "n_cars",
        "mean_price_yen",
        "median_price_yen",
        (F.col("median_price_yen") / F.lit(national_median)).alias("price_index"),
    )


def price_rollup_by_maker_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by maker and model year (level 0), with subtotals per maker (1) and a grand total (2)."""
    rollup = (
        read_usable_cars(spark, data_dir)
        .rollup("maker", "model_year")
        .agg(
            (F.grouping("maker") + F.grouping("model_year"))
            .cast("int")
            .alias("rollup_level"),
            F.count("*").alias("n_cars"),
            F.avg("total_price_yen").alias("mean_price_yen"),
            F.min("total_price_yen").alias("min_price_yen"),
            F.max("total_price_yen").alias("max_price_yen"),
            F.avg("mileage_km").alias("mean_mileage_km"),
        )
    )
    return rollup.select("rollup_level", "maker", "model_year", *rollup.columns[3:])


def depreciation_curve(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the median price by maker and age, its change from one year younger, and the share of value retained."""
    cars = (
        read_usable_cars(spark, data_dir)
        .dropna(subset=["maker"])
        .withColumn("car_age", car_age(as_of))
    )
    medians = exact_median(
        cars, ["maker", "car_age"], "total_price_yen", "median_price_yen", "n_cars"
    )
    median = F.col("median_price_yen")
    age_window = Window.partitionBy("maker").orderBy("car_age")
    return medians.withColumns(
        {
            "yearly_change": median
            / F.first(median).over(age_window.rangeBetween(-1, -1))
            - 1,
            "retained_share": median / F.first(median).over(age_window),
        }
    )


def mileage_transmission_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car count, share and mean price by mileage band and transmission, with subtotals and a grand total."""
    transmission = F.col("transmission")
    price = F.col("total_price_yen")
    transmission_label = F.when(transmission.isin(*TRANSMISSIONS), transmission).when(
        transmission.isNotNull(), "other"
    )
    dimensions = {
        "mileage_label": F.get(string_array(MILEAGE_LABELS), mileage_band()),
        "transmission_label": transmission_label,
    }
    cars = read_table(spark, data_dir, "cars")
    return (
        cars.withColumns(dimensions)
        .fillna("unknown", list(dimensions))
        .cube(*dimensions)
        .agg(
            F.count("*").alias("n_cars"),
            (F.count("*") / cars.count()).alias("car_share"),
            F.avg(F.when(is_plausible_price(price), price)).alias("mean_price_yen"),
        )
        .fillna("all", list(dimensions))
    )


def auction_retail_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median auction price with the median retail price excluding fees, per model and year."""
    model_key = ["maker", "model_name", "model_year"]

    def compute_medians(
        df: DataFrame, price_col: str, median_alias: str, count_alias: str
    ) -> DataFrame:
        valid_prices = (
            df.selectExpr(*model_key, f"{price_col} AS price")
            .dropna()
            .where(is_plausible_price(F.col("price")))
        )
        return exact_median(valid_prices, model_key, "price", median_alias, count_alias)

    lots = materialize(
        read_lots(spark, data_dir).selectExpr(
            "maker",
            "title AS model_name",
            "model_year",
            "(double(price_low_yen) + price_high_yen) / 2 AS midpoint",
        )
    )
    auction_medians = compute_medians(lots, "midpoint", "auction_median_yen", "n_lots")
    retail_medians = compute_medians(
        read_table(spark, data_dir, "cars"),
        "base_price_yen",
        "retail_median_yen",
        "n_cars",
    )
    return auction_medians.join(retail_medians, model_key).selectExpr(
        *model_key,
        "n_lots",
        "n_cars",
        "auction_median_yen",
        "retail_median_yen",
        "retail_median_yen / auction_median_yen AS retail_ratio",
    )
