"""Detection of partition skew that would leave cores idle during a scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SKEW_RATIO = 1.4  # Ratio of the largest partition to mean rows per core above which a shuffle is worthwhile


def is_skewed(df: DataFrame, n_cores: int) -> bool:
    """Return whether any partition far exceeds the mean rows per core, e.g. when a filter matches only some files.

    This only counts rows, so a Parquet scan reads just the columns used in its filters.
    """
    partition_counts = (
        df.select().select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    return bool(total_rows) and max_rows * n_cores > MAX_SKEW_RATIO * total_rows
