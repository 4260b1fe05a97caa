"""Window operations over ordered groups that may be far too large for one task.

A plain window sends a whole group to one task. Here large groups are range partitioned into *slices*. Each
slice is sorted independently, and only a row or two per slice are combined to carry results across boundaries.

The operators sample their input to choose the boundaries, so pass a table or a materialised DataFrame.
Ordering is ascending, and the order columns must not contain nulls.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.operators.joins import lookup_join
from forecourt.session import get_shuffle_partitions
from forecourt.sources.workspace import materialize

BOUNDARIES_PER_PARTITION = 16
MAX_BOUNDARIES = 32_000

Aggregate = Callable[[str], Column]


def _sample_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample about `n_rows` rows in a single pass, without counting the input first.

    Keeps the rows with the lowest random values. The i-th row of a partition is a candidate only if its
    value is below quota / i, so each task emits few rows regardless of how many it reads.
    """
    quota = 4 * n_rows / max(df.rdd.getNumPartitions(), 1) + 8
    row_number = F.monotonically_increasing_id() % 2**33 + 1
    candidates = df.withColumn("_lot", F.rand(0)).where(
        F.col("_lot") * row_number < quota
    )
    return candidates.orderBy("_lot").limit(n_rows).drop("_lot")


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `_is_large` and `_slice`, which is non-decreasing along `order_by` in large groups and null elsewhere.

    As in range partitioning, the boundaries are sampled rows, so a slice is a fraction of a shuffle
    partition regardless of skew. A group sampled more than once counts as large. The boundaries only
    determine which task gets a row: every row is processed, and results do not depend on the sample.
    """
    n_boundaries = min(
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_BOUNDARIES,
    )
    group_hash = f"xxhash64({', '.join(['0', *keys])})"
    positions = df.selectExpr(f"{group_hash} AS _group", *order_by)
    sample = (
        _sample_rows(positions, n_boundaries)
        .orderBy(*positions.columns)
        .take(n_boundaries)
    )

    large_groups = {
        group for group, count in Counter(row[0] for row in sample).items() if count > 1
    }
    boundaries = [row.asDict() for row in sample if row[0] in large_groups]
    is_large = f"{group_hash} IN ({', '.join(map(str, sorted(large_groups) or [0]))})"
    sliced = df.selectExpr(
        "*",
        f"{is_large} AS _is_large",
        f"if({is_large}, 0, NULL) AS _slice",
        f"struct({group_hash} AS _group, {', '.join(order_by)}) AS _position",
    )
    # Binary search the boundaries, with one projection per level to stay within whole-stage codegen.
    search_step = F.expr("2 * _slice + if(get(_cuts, _slice) <= _position, 1, 0)")
    for level in reversed(range(len(boundaries).bit_length())):
        level_boundaries = json.dumps(
            boundaries[2**level - 1 :: 2 ** (level + 1)], default=str
        )
        sliced = sliced.withColumn(
            "_cuts", F.from_json(F.lit(level_boundaries), ArrayType(positions.schema))
        )
        sliced = sliced.withColumn("_slice", search_step)
    return sliced.drop("_position", "_cuts")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    include_row: bool = True,
) -> DataFrame:
    """Replace each column in `aggregates` with its running aggregate within the group.

    Each aggregate must give the same result when applied to its own partial results, e.g. `F.sum`, `F.min`, `F.max`.
    """
    sliced = with_range_slices(df, keys, order_by)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        sliced.where("_is_large")
        .groupBy(*keys, "_slice")
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                name: aggregate(name).over(preceding_slices)
                for name, aggregate in aggregates.items()
            }
        )
    )
    # A carry-over row has nulls in the order columns, so it sorts first in its slice.
    running_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_row else -1
    )
    return (
        sliced.drop("_is_large")
        .unionByName(carry_over, allowMissingColumns=True)
        .withColumns(
            {
                name: aggregate(name).over(running_window)
                for name, aggregate in aggregates.items()
            }
        )
        .where(F.col(order_by[0]).isNotNull())
        .drop("_slice")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if `keys` is empty."""
    return with_running_aggregates(
        df.withColumn(output_col, F.lit(1)), keys, order_by, {output_col: F.sum}
    )


def with_ntile(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Split each group into `n` consecutive buckets of near-equal size, larger ones first, like SQL's `ntile`."""
    sizes = (
        df.groupBy(*keys)
        .count()
        .selectExpr(*keys, f"count div {n} AS _size", f"count % {n} AS _larger")
    )
    tile = F.expr("""int(1 + if(_row <= _larger * (_size + 1),
                      (_row - 1) div (_size + 1),
                      (_row - 1 - _larger) div _size))""")
    numbered = lookup_join(
        with_row_number(df, keys, order_by, "_row"), materialize(sizes), keys
    )
    return numbered.select(*df.columns, tile.alias(output_col))


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    key: str,
    probe_time_col: str,
    history_order_by: Sequence[str],
) -> DataFrame:
    """Left join each probe row to the latest history row for its key at or before `probe_time_col`.

    `history_order_by` is the history's time column followed by its tie-breakers. Both sides are unioned
    into one timeline, which avoids the intermediate fan-out of a range join.
    """
    history_cols = [
        *history_order_by,
        *(name for name in history.columns if name not in (key, *history_order_by)),
    ]
    probe_cols = [name for name in probes.columns if name != key]

    def to_events(
        df: DataFrame, time_col: str, columns: list[str], struct_col: str
    ) -> DataFrame:
        return df.select(
            key,
            F.col(time_col).alias("_time"),
            F.lit(df is probes).alias("_is_probe"),
            F.hash(*columns[:2]).alias(
                "_scatter"
            ),  # salt, so rows with the same timestamp can span slices
            F.struct(*columns).alias(struct_col),
        )

    events = to_events(
        history, history_order_by[0], history_cols, "_found"
    ).unionByName(
        to_events(probes, probe_time_col, probe_cols, "_probe"),
        allowMissingColumns=True,
    )
    latest = with_running_aggregates(
        events, [key], ["_time", "_is_probe", "_scatter"], {"_found": F.max}
    )
    return latest.where("_is_probe").selectExpr(key, "_probe.*", "_found.*")


def collapse_to_periods(
    df: DataFrame, key: str, time_col: str, id_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null `value_col` into one period (gaps and islands).

    Returns `key`, `value_col`, the `id_col` of the period's first row, `previous_value`, `n_rows`, the period's
    `first_at` and `last_at` times, and `next_at`, the time of the following row.
    """
    sliced = with_range_slices(
        df.select(key, time_col, id_col, value_col), [key], [time_col, id_col]
    )
    slice_window = f"OVER (PARTITION BY {key}, _slice ORDER BY {time_col}, {id_col})"
    partial_periods = (
        sliced.selectExpr(
            "*",
            f"row_number() {slice_window} AS _row",
            f"lag({value_col}) {slice_window} AS previous_value",
            f"lead({value_col}) {slice_window} IS DISTINCT FROM {value_col} AS _closes",
            f"lead({time_col}) {slice_window} AS next_at",
        )
        .where(f"_closes OR previous_value IS DISTINCT FROM {value_col}")
        .selectExpr(
            *(key, "_slice", time_col, id_col, value_col, "previous_value"),
            f"if(_closes, _row, lead(_row) {slice_window}) - _row + 1 AS n_rows",
            f"if(_closes, {time_col}, lead({time_col}) {slice_window}) AS last_at",
            f"if(_closes, next_at, lead(next_at) {slice_window}) AS next_at",
        )
        .where(f"previous_value IS DISTINCT FROM {value_col}")
    )

    # Only the first and last period of a slice can cross a boundary, so they are merged in their key's
    # null `_lane` partition. Interior periods are already complete and stay partitioned by slice.
    merge_window = f"OVER (PARTITION BY {key}, _lane ORDER BY {time_col}, {id_col})"
    return (
        partial_periods.withColumn(
            "_lane",
            F.expr("if(previous_value IS NULL OR next_at IS NULL, NULL, _slice)"),
        )
        .withColumns(
            {
                "previous_value": F.expr(
                    f"coalesce(previous_value, lag({value_col}) {merge_window})"
                ),
                "next_at": F.expr(
                    f"coalesce(next_at, lead({time_col}) {merge_window})"
                ),
            }
        )
        .withColumn("_opens", F.expr(f"previous_value IS DISTINCT FROM {value_col}"))
        .withColumn("_period", F.expr(f"sum(int(_opens)) {merge_window}"))
        .groupBy(key, "_lane", "_period", value_col)
        .agg(
            F.expr(f"max({id_col}) FILTER (WHERE _opens) AS {id_col}"),
            F.expr("max(previous_value) FILTER (WHERE _opens) AS previous_value"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr(f"min({time_col}) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr("if(every(next_at IS NOT NULL), max(next_at), NULL) AS next_at"),
        )
        .drop("_lane", "_period")
    )
