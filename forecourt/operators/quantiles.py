"""Exact quantiles per group, without collecting a group's values in one task as `percentile` does."""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join

BUCKETS_PER_DOUBLING = 256
COARSE_BUCKETS_PER_DOUBLING = 16
BUCKETS_PER_REFINEMENT = 4096


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: Column | None = None,
) -> DataFrame:
    """Return `n_values` and the named, linearly interpolated quantiles for each group with a non-null value.

    Value counts are summed into a fine log-scale histogram. Cumulative counts identify the one or two buckets
    that contain each quantile, and only their distinct values are sorted. This suits integer amounts, as a
    bucket spans 0.3 percent of a price. For continuous values, use `column_quantiles`.
    `weight` is each row's frequency weight and defaults to one.
    """
    counts = (
        rows.where(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).cast("double").alias("_value"))
        .agg((F.count("*") if weight is None else F.sum(weight)).alias("_count"))
        .selectExpr(
            "*",
            f"floor(sign(_value) * log2(1 + abs(_value)) * {BUCKETS_PER_DOUBLING}) AS _bucket",
        )
    )
    ranks = {
        name: f"((n_values - 1) * {quantile}D)" for name, quantile in quantiles.items()
    }

    running_window = Window.partitionBy(*keys).orderBy("_bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contains_rank = (
        f"ceil({rank}) >= _before AND floor({rank}) < _before + _count"
        for rank in ranks.values()
    )
    buckets = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("n_values", F.sum("_count").over(group_window))
        .withColumn("_before", F.sum("_count").over(running_window) - F.col("_count"))
        .where(" OR ".join(contains_rank))
        .drop("_count")
    )

    def interpolation_sql(rank: str) -> str:
        low, high = (
            f"min(if(_through > {round_fn}({rank}), _value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + ({high} - {low}) * ({rank} - floor({rank}))"

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("_value")
    return (
        lookup_join(counts, buckets, [*keys, "_bucket"], "inner")
        .repartition(
            *keys
        )  # at most two buckets per quantile remain, so the window and groupBy can share a shuffle
        .withColumn("_through", F.col("_before") + F.sum("_count").over(bucket_window))
        .groupBy(*keys, "n_values")
        .agg(
            *(
                F.expr(interpolation_sql(rank)).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    median_col: str,
    count_col: str,
) -> DataFrame:
    """Return each group's interpolated median as `median_col` and its number of values as `count_col`."""
    return exact_quantiles(rows, keys, value_col, {median_col: 0.5}).withColumnRenamed(
        "n_values", count_col
    )


@dataclass(frozen=True)
class _QuantileRange:
    """A value range from `low` to `high` that contains the quantile; `place` is its fractional rank in the range."""

    low: float
    high: float
    place: float

    def bucket(self, value: Column) -> Column:
        scale = 0.5 if math.isinf(self.high - self.low) else 1.0
        fraction = (value * scale - self.low * scale) / (
            self.high * scale - self.low * scale
        )
        return F.when(
            value.between(self.low, self.high),
            F.floor(fraction * BUCKETS_PER_REFINEMENT),
        )


def _narrow_quantile_range(
    buckets: Sequence[Row], rank: float
) -> _QuantileRange | float:
    """Return the quantile if the bucket counts and bounds determine it, otherwise the range of its bucket."""
    offsets = list(accumulate((bucket.n for bucket in buckets), initial=0))
    lower, upper = (
        bisect_right(offsets, index) - 1
        for index in (math.floor(rank), math.ceil(rank))
    )
    if lower != upper:
        return buckets[lower].high + (buckets[upper].low - buckets[lower].high) * (
            rank - math.floor(rank)
        )
    low = buckets[lower].low
    high = buckets[lower].high
    return low if low == high else _QuantileRange(low, high, rank - offsets[lower])


def column_quantiles(
    rows: DataFrame, columns: Sequence[str], quantile: float
) -> dict[str, float]:
    """Return the exact quantile of the finite values in each of a few columns, omitting columns that have none.

    The data is never sorted. Each pass builds a fixed-size histogram, first on a log scale and then within the
    bucket that contains the quantile. Thousands of rows take two passes, and a trillion take four.
    """

    def bucketize(name: str, bounds: _QuantileRange | None) -> Column:
        value = F.col(name).cast("double")
        magnitude = F.coalesce(
            F.floor((F.log2(F.abs(value)) + 1100) * COARSE_BUCKETS_PER_DOUBLING),
            F.lit(0),
        )
        coarse_bucket = F.when(
            F.abs(value) < math.inf, F.signum(value).cast("long") * magnitude
        )
        bucket_id = bounds.bucket(value) if bounds else coarse_bucket
        return F.struct(
            F.lit(name).alias("name"), bucket_id.alias("number"), value.alias("value")
        )

    pending, results = dict.fromkeys(columns), {}
    while pending:
        bucketed = rows.select(
            F.inline(F.array(*(bucketize(*item) for item in pending.items())))
        ).dropna(subset="number")
        min_max = F.min("value").alias("low"), F.max("value").alias("high")
        histogram = sorted(
            bucketed.groupBy("name", "number")
            .agg(F.count("*").alias("n"), *min_max)
            .collect()
        )
        for name, bounds in pending.items():
            if buckets := [bucket for bucket in histogram if bucket.name == name]:
                rank = (
                    bounds.place
                    if bounds
                    else (sum(bucket.n for bucket in buckets) - 1) * quantile
                )
                results[name] = _narrow_quantile_range(buckets, rank)
        pending = {
            name: result
            for name, result in results.items()
            if isinstance(result, _QuantileRange)
        }
    return results
