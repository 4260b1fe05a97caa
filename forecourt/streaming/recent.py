"""Track the latest rows for each key in Spark's keyed state.

A micro-batch loads state only for the keys it contains, regardless of key distribution or total key count.
Consecutive keys share one state entry to amortize the Python call overhead.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from forecourt.session import get_shuffle_partitions
from forecourt.sources.schemas import BIGINT, LOCAL_TIME, schema

NEW = "new"
RECALLED = "recalled"
TOO_LATE = "too_late"
KEYS_PER_ENTRY = 64
BUCKETS_PER_PARTITION = (
    8  # Stateless groups that take most of a hot key's rows to limit skew
)


def _sort_rows(rows: np.ndarray) -> np.ndarray:
    return rows[np.lexsort(rows.T[::-1])]


def _get_key_bounds(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sorted row's index and the start and exclusive end indices of its key."""
    keys = rows[:, 0]
    return (
        np.arange(len(keys)),
        keys.searchsorted(keys),
        keys.searchsorted(keys, "right"),
    )


def _affects_state(rows: np.ndarray, depth: int) -> np.ndarray:
    """Flag each key's last `depth` sorted rows (state candidates) and its first row (which sets the lookback)."""
    indices, starts, ends = _get_key_bounds(rows)
    return (indices == starts) | (indices >= ends - depth)


def _merge_state(
    state_rows: np.ndarray, new_rows: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the updated state, the stored rows to re-emit, and the first new row of each too-late key."""
    flags = np.repeat([0, 1], [len(state_rows), len(new_rows)])
    merged = _sort_rows(
        np.column_stack([np.concatenate([state_rows, new_rows]), flags])
    )
    rows, is_new = merged[:, :-1], merged[:, -1] == 1
    indices, starts, ends = _get_key_bounds(rows)
    n_new_before = np.concatenate([[0], is_new.cumsum()])
    n_stored = ends - starts - (n_new_before[ends] - n_new_before[starts])
    is_too_late = is_new[starts] & (n_stored >= depth)
    is_in_lookback = n_new_before[np.minimum(indices + 2, ends)] > n_new_before[starts]
    is_recalled = ~is_new & is_in_lookback & ~is_too_late
    return (
        rows[indices >= ends - depth],
        rows[is_recalled],
        rows[is_too_late & (indices == starts)],
    )


def with_recent_rows(df: DataFrame, depth: int) -> DataFrame:
    """Add to each micro-batch the previously seen rows that sort just before, or after, its new rows.

    All columns must be non-null BIGINT or TIMESTAMP_NTZ. The first is the key; the rest define its sort order.
    State holds the last `depth` rows per key; a checkpoint must always be resumed with the same depth.
    The added `role` column identifies each row as one of:

    - `NEW`: a row from the current batch, emitted once.
    - `RECALLED`: a previously seen row that sorts after, or immediately before, its key's first new row.
    - `TOO_LATE`: a copy of a key's first new row, if it sorts before all `depth` stored rows. No stored rows are
      emitted for that key, so the caller must read its history.

    A task routes at most `depth` + 1 rows per key and Arrow batch to state; the rest go to stateless hash buckets.
    """
    if not {field.dataType for field in df.schema} <= {BIGINT, LOCAL_TIME} or depth < 1:
        raise ValueError(
            "at least one row must be remembered, and only of big integers and local times"
        )
    columns = df.columns
    n_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bigint_fields = dict.fromkeys(columns, BIGINT)

    def assign_state_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_rows = _sort_rows(
                np.column_stack(
                    [column.cast(pa.int64()).to_numpy() for column in batch.columns]
                )
            )
            entry_ids = pa.array(
                sorted_rows[:, 0] // KEYS_PER_ENTRY,
                mask=~_affects_state(sorted_rows, depth),
            )
            yield pa.record_batch(
                [*map(pa.array, sorted_rows.T), entry_ids], [*columns, "_entry"]
            )

    def tag_rows(rows: np.ndarray, role: str) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(columns, rows.T), role=role))

    def process_group(
        group_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        has_state = group_key[0]
        candidates = np.empty((0, len(columns)), np.int64)
        for pdf in pdfs:
            new_rows = np.column_stack([pdf[name] for name in columns])
            yield tag_rows(new_rows, NEW)
            if has_state:
                candidates = _sort_rows(np.concatenate([candidates, new_rows]))
                candidates = candidates[_affects_state(candidates, depth)]
        if has_state:
            state_rows = np.frombuffer(
                state.get[0] if state.exists else b"", "<i8"
            ).reshape(-1, len(columns))
            updated_state, *outputs = _merge_state(state_rows, candidates, depth)
            state.update((updated_state.astype("<i8").tobytes(),))
            yield from (
                tag_rows(rows, role)
                for rows, role in zip(outputs, (RECALLED, TOO_LATE))
                if len(rows)
            )

    bucket = F.pmod(F.xxhash64(*columns), F.lit(n_buckets))
    routed_df = df.mapInArrow(
        assign_state_entries, schema(**bigint_fields, _entry=BIGINT)
    ).select(
        *columns,
        F.col("_entry").isNotNull().alias("_has_state"),
        F.coalesce("_entry", bucket).alias("_group")
    )
    result_df = routed_df.groupBy("_has_state", "_group").applyInPandasWithState(
        process_group,
        schema(**bigint_fields).add("role", "string"),
        "rows binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    # Timestamps are passed as epoch microseconds because pandas timestamps span only about six centuries.
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == LOCAL_TIME
    ]
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return result_df.withColumns(
        {name: epoch + microsecond * F.col(name) for name in timestamp_columns}
    )
