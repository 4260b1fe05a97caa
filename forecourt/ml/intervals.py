"""Model-agnostic, distribution-free prediction intervals using split conformal calibration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.quantiles import column_quantiles
from forecourt.sources.workspace import materialize

DEFAULT_COVERAGE = 0.9


def calibrate(
    held_out_df: DataFrame, log_price: Column, predicted: Column, coverage: float
) -> float | None:
    """Return the log-scale margin that achieves `coverage` on the held-out prices, or None if there are none."""
    errors_df = materialize(
        held_out_df.select(F.abs(log_price - predicted).alias("error"))
    )
    return column_quantiles(errors_df, ["error"], coverage).get("error")


def price_with_interval(predicted: Column, margin: float | None) -> dict[str, Column]:
    """Build the `predicted_yen`, `lower_yen` and `upper_yen` columns from a predicted log price."""
    margin = F.lit(margin).cast("double")
    return {
        "predicted_yen": F.exp(predicted),
        "lower_yen": F.exp(predicted - margin),
        "upper_yen": F.exp(predicted + margin),
    }
