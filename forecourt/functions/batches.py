"""Apply a per-page function to an Arrow batch without materialising the whole batch as Python objects."""

from collections.abc import Callable
from functools import cache

import pyarrow as pa

PAGE_BATCH_SIZE = 64


def map_pages(func: Callable, return_type: pa.DataType, *columns: pa.Array) -> pa.Array:
    """Apply `func` to each row, working in small chunks to limit the number of Python objects in memory."""

    def map_chunk(start: int) -> pa.Array:
        cached_func = cache(
            func
        )  # Polling a listing page often yields many identical responses in a row
        values = (
            column[start : start + PAGE_BATCH_SIZE].to_pylist() for column in columns
        )
        return pa.array(list(map(cached_func, *values)), return_type)

    return pa.concat_arrays(
        [map_chunk(start) for start in range(0, len(columns[0]) or 1, PAGE_BATCH_SIZE)]
    )
