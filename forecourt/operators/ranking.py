"""First-row selection, top-k ranking and id generation, without sending a whole group to one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.session import get_shuffle_partitions

TOP_K_SALTS = 256
ID_BUCKETS_PER_PARTITION = 8


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row of each group by `order_by`, with any `aggregates` computed over the whole group.

    Uses an aggregation instead of a window, so each task shuffles one row per group regardless of group size.
    """
    payload = F.expr(
        f"struct({', '.join(f'`{name}`' for name in df.columns if name not in keys)})"
    )
    first_row = F.min_by(payload, F.struct(*order_by)).alias("_first")
    # Spark uses sort-based aggregation for structs; a leading hash avoids most string comparisons.
    grouped = df.groupBy(F.xxhash64(*keys), *keys).agg(first_row, *aggregates)
    return grouped.selectExpr(*keys, "_first.*", *grouped.columns[len(keys) + 2 :])


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, with a 1-based `rank` column.

    `order_by` must be unique within a group. Each task shuffles only its local top `k` per group. These are
    ranked per salt first, so that the final ranking sees at most `k` rows from each salt.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % TOP_K_SALTS)
    for partition_cols in ([*keys, "_salt"], keys):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        salted = salted.withColumn("rank", rank).where(F.col("rank") <= k)
    return salted.drop("_salt")


def with_unused_ids(
    df: DataFrame,
    id_col: str,
    natural_key: Sequence[str],
    existing: Sequence[DataFrame],
) -> DataFrame:
    """Add a unique id as `id_col`, greater than that column's maximum in the `existing` tables."""
    max_id = (
        reduce(DataFrame.union, (table.select(id_col) for table in existing))
        .agg(F.max(id_col))
        .first()[0]
        or 0
    )
    return with_ids_above(df, id_col, natural_key, max_id)


def with_ids_above(
    df: DataFrame, id_col: str, natural_key: Sequence[str], max_existing_id: int
) -> DataFrame:
    """Add a unique id as `id_col`, greater than `max_existing_id`.

    Rows are hashed into n buckets by `natural_key`, which uniquely identifies them, and each bucket assigns
    every n-th id. This leaves a few gaps, but needs no global sort and is deterministic across task retries.
    """
    n_buckets = ID_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(n_buckets))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return df.withColumn(id_col, max_existing_id + 1 + row_index * n_buckets + bucket)
