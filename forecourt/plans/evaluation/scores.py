"""Score stored predictions. A prediction's *actual* is its car's latest plausible price as of prediction time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions import metrics
from forecourt.functions.dates import month_start
from forecourt.functions.features import mileage_band
from forecourt.functions.rules import meets_r2_threshold
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordered import as_of_join
from forecourt.operators.ranking import top_k
from forecourt.sources.parquet import write_table
from forecourt.sources.tables import read_plausible_prices, read_table, read_usable_cars
from forecourt.sources.workspace import resolve_output_dir


def _with_actuals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "predictions")
    predictions = predictions.select(
        "car_id",
        "prediction_id",
        "predicted_at",
        "estimator",
        "predicted_yen",
        *columns,
    )
    prices = read_plausible_prices(spark, data_dir)
    prices = prices.selectExpr(
        "car_id", "observed_at", "price_id", "total_price_yen AS actual_yen"
    )
    joined = as_of_join(
        predictions, prices, "car_id", "predicted_at", ["observed_at", "price_id"]
    )
    return joined.withColumn(
        "residual_yen", F.try_subtract("actual_yen", "predicted_yen")
    )


def read_scored_predictions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the predictions that have an actual, with `actual_yen`, `residual_yen` and any additional `columns`."""
    return _with_actuals(spark, data_dir, *columns).where("actual_yen IS NOT NULL")


def predictions_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored prediction with its car's maker, model and price as of prediction time."""
    cars = read_table(spark, data_dir, "cars").select("car_id", "maker", "model_name")
    return lookup_join(_with_actuals(spark, data_dir), cars, ["car_id"]).select(
        "prediction_id",
        "car_id",
        "estimator",
        "predicted_yen",
        "actual_yen",
        "observed_at",
        "residual_yen",
        "maker",
        "model_name",
    )


def evaluate_stored_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a report comparing all estimators and versions by RMSE, MAE, MAPE and R-squared."""
    actual = F.col("actual_yen")
    predicted = F.col("predicted_yen")
    metric_columns = (
        metric(actual, predicted)
        for metric in (metrics.rmse, metrics.mae, metrics.mape, metrics.r2)
    )
    comparison = (
        read_scored_predictions(spark, data_dir, "model_version")
        .groupBy("estimator", "model_version")
        .agg(F.count("*").alias("n_predictions"), *metric_columns)
        .withColumn("passes_gate", meets_r2_threshold())
        .withColumn(
            "rmse_rank", F.rank().over(Window.orderBy("rmse"))
        )  # unpartitioned, but only one row per model
    )
    return write_table(
        comparison,
        f"{resolve_output_dir(spark, out_dir)}/reports/stored_model_comparison",
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each estimator's error by maker and mileage band, and flag the best estimator in each segment."""
    segment_keys = ["maker", "mileage_band"]
    cars = read_table(spark, data_dir, "cars").withColumn(
        "mileage_band", mileage_band()
    )
    scored = lookup_join(
        read_scored_predictions(spark, data_dir),
        cars.select("car_id", *segment_keys).dropna(),
        ["car_id"],
        "inner",
    )
    actual = F.col("actual_yen")
    predicted = F.col("predicted_yen")
    errors = scored.groupBy(*segment_keys, "estimator").agg(
        F.count("*").alias("n_predictions"),
        metrics.mae(actual, predicted),
        metrics.mape(actual, predicted),
    )
    rank_window = Window.partitionBy(*segment_keys).orderBy("mae", "estimator")
    return errors.withColumn("is_best", F.row_number().over(rank_window) == 1)


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage and mean width of the stored prediction intervals per estimator and month."""
    return (
        read_scored_predictions(spark, data_dir, "lower_yen", "upper_yen")
        .dropna(subset=["lower_yen", "upper_yen"])
        .groupBy("estimator", month_start(F.col("predicted_at")).alias("month_start"))
        .agg(
            F.expr("count(*) AS n_predictions"),
            F.expr("count_if(actual_yen < lower_yen) AS n_below"),
            F.expr(
                "count_if(actual_yen >= lower_yen AND actual_yen > upper_yen) AS n_above"
            ),
            F.expr(
                "count_if(actual_yen >= lower_yen AND actual_yen <= upper_yen) / count(*) AS coverage"
            ),
            F.expr("avg(double(upper_yen) - lower_yen) AS mean_width_yen"),
        )
    )


def best_value_cars(
    spark: SparkSession, data_dir: str, *, cars_per_model: int = 5
) -> DataFrame:
    """Return the cars priced furthest below their latest valuation, for each car model."""
    model_keys = ["maker", "model_name"]
    latest_prediction = F.max_by(
        "predicted_yen", F.struct("predicted_at", "prediction_id")
    ).alias("predicted_yen")
    valuations = (
        read_table(spark, data_dir, "predictions")
        .groupBy("car_id")
        .agg(latest_prediction)
    )
    underpriced = (
        read_usable_cars(spark, data_dir)
        .dropna(subset=model_keys)
        .join(valuations, "car_id")
        .withColumn("saving_yen", F.col("predicted_yen") - F.col("total_price_yen"))
        .where("predicted_yen > total_price_yen")
    )
    top_cars = top_k(
        underpriced, model_keys, [-F.col("saving_yen"), "car_id"], cars_per_model
    )
    return top_cars.selectExpr(
        "car_id",
        *model_keys,
        "rank AS value_rank",
        "total_price_yen",
        "predicted_yen",
        "saving_yen",
    )
