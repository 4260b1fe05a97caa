"""Helpers for validating embedding columns and partitioning them into blocks that fit in task memory."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_CELLS = 1 << 22  # vector components per block: 32 MB as doubles


def is_finite(vector: Column) -> Column:
    """Check that the vector is not null and has no null, NaN or infinite components."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def get_matrix_shape(vectors_df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum `vector` length (at least 1)."""
    n_rows, width = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, width or 1


def assign_block(n_blocks: int) -> Column:
    """Assign a block by hashing `id`. Blocks are balanced regardless of vector values, provided ids are distinct."""
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")


def explode_block_ids(n_blocks: int) -> Column:
    """Generate one row per block id."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of `n_rows` rows, preserving order. The last table may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch[: n_rows - n_buffered])
            batch = batch[len(buffer[-1]) :]
            n_buffered = n_buffered + len(buffer[-1])
            if n_buffered == n_rows:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str, max_rows: int
) -> Iterator[pa.Table]:
    """Yield tables of up to `max_rows` consecutive rows with the same value in `key_column`."""

    def split_on_key_change() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch[key_column].to_numpy(zero_copy_only=False)
            boundaries = [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(batch)]
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    for _, group in groupby(
        split_on_key_change(), lambda chunk: chunk[key_column][0].as_py()
    ):
        yield from rebatch(group, max_rows)


def as_matrix(vectors: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
