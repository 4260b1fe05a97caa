"""Skew-tolerant deduplication for batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import broadcast_if_small, lookup_join
from forecourt.sources.workspace import materialize


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "_row", pa.array(np.arange(len(batch)))
        )
        first_indices = indexed.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_indices["_row_min"].combine_chunks())


def deduplicate(
    df: DataFrame, keys: Sequence[str], watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Return one row per value of `keys`. For a stream, keep the first row to arrive.

    In batch mode Spark drops duplicates before the shuffle, but in streaming mode it sends them all to the task
    that holds the key's state. Streams are therefore deduplicated within each Arrow batch first. State is kept
    indefinitely unless `watermark` gives an event time column and a delay after which keys expire.
    """
    if df.isStreaming:
        df = df.mapInArrow(partial(_deduplicate_batches, keys=list(keys)), df.schema)
        if watermark:
            return df.withWatermark(*watermark).dropDuplicatesWithinWatermark(
                list(keys)
            )
    return df.dropDuplicates(list(keys))


def deduplicate_scan(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a Parquet scan by `keys` when its rows are too large to shuffle.

    Only the keys and file metadata are needed to find duplicate keys and the position of their first row. Unless
    there are too many duplicate keys, they are broadcast and the full rows are never shuffled.
    """
    position = F.struct(F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index"))
    indexed = scan.withColumn("_place", position)
    key_counts = indexed.groupBy(*keys).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_n_rows")
    )
    duplicate_keys = materialize(key_counts.where("_n_rows > 1").drop("_n_rows"))
    joined = lookup_join(indexed, broadcast_if_small(duplicate_keys), keys)
    return joined.where("_first IS NULL OR _first = _place").select(*scan.columns)
