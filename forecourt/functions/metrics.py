"""Regression metrics as aggregate expressions, so any grouping of predictions can be scored in one pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has more than one distinct value, avoiding the rounding error of a variance test."""
    return F.min(value) < F.max(value)


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    return F.avg(F.pow(actual.cast("double") - predicted, 2))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(_mean_squared_error(actual, predicted)).alias("rmse")


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(actual.cast("double") - predicted)).alias("mae")


def mape(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute percentage error as a fraction, excluding rows where `actual` is 0."""
    return F.avg(F.abs(F.try_divide(actual.cast("double") - predicted, actual))).alias(
        "mape"
    )


def r2(actual: Column, predicted: Column) -> Column:
    """Compute the coefficient of determination (R-squared); null if `actual` is constant."""
    unexplained_ratio = F.try_divide(
        _mean_squared_error(actual, predicted), F.var_pop(actual)
    )
    return F.when(has_multiple_values(actual), 1 - unexplained_ratio).alias("r2")
