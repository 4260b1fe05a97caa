"""Build the tables for the residual, calibration and scatter plots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.metrics import mae
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordered import with_ntile
from forecourt.operators.ranking import top_k
from forecourt.plans.evaluation.scores import read_scored_predictions
from forecourt.sources.workspace import materialize


def residual_histogram(
    spark: SparkSession, data_dir: str, *, bin_width_yen: int = 100_000
) -> DataFrame:
    """Compute each estimator's residual histogram without clipping the tails. The bin is null on 64-bit overflow."""
    bin_start = F.expr(
        f"try_subtract(residual_yen, pmod(residual_yen, {bin_width_yen})) AS bin_start_yen"
    )
    n_predictions = F.count("*").alias("n_predictions")
    bins = materialize(
        read_scored_predictions(spark, data_dir)
        .groupBy("estimator", bin_start)
        .agg(n_predictions)
    )
    totals = bins.groupBy("estimator").agg(F.sum("n_predictions").alias("total"))
    return lookup_join(bins, totals, ["estimator"]).selectExpr(
        *bins.columns, "n_predictions / total AS bin_share"
    )


def residuals_by_price_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each estimator's error by actual price decile, to reveal bias on cheap or expensive cars."""
    scored = read_scored_predictions(spark, data_dir).select(
        "estimator", "actual_yen", "prediction_id", "predicted_yen"
    )
    actual = F.col("actual_yen")
    predicted = F.col("predicted_yen")
    with_decile = with_ntile(
        materialize(scored),
        ["estimator"],
        ["actual_yen", "prediction_id"],
        10,
        "decile",
    )
    return with_decile.groupBy("estimator", "decile").agg(
        F.count("*").alias("n_predictions"),
        F.min("actual_yen").alias("min_actual_yen"),
        F.max("actual_yen").alias("max_actual_yen"),
        F.avg(actual.cast("double") - predicted).alias("mean_residual_yen"),
        mae(actual, predicted),
    )


def predicted_vs_actual_sample(
    spark: SparkSession, data_dir: str, *, sample_size: int = 500
) -> DataFrame:
    """Return a deterministic, fixed-size sample per estimator for the scatter plot, independent of row order."""
    scored = read_scored_predictions(spark, data_dir).select(
        "prediction_id", "estimator", "predicted_yen", "actual_yen"
    )
    sampling_hash = F.md5(F.col("prediction_id").cast("string"))
    return top_k(
        scored, ["estimator"], [sampling_hash, "prediction_id"], sample_size
    ).drop("rank")
