"""Many-to-one joins by key and by longest prefix match."""

import re
from collections.abc import Callable, Sequence
from itertools import pairwise
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import ascii_lower
from forecourt.operators.ranking import keep_first
from forecourt.session import create_small_df

MAX_NAMES_IN_PATTERN = 1_000
MAX_BROADCAST_KEYS = 1_000_000
N_KEY_BUCKETS = 4096
MAX_KEY_RANGES = 64


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to `keys` if its row count is small enough. `keys` must be cheap to count."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows whose integer key is in `keys`, a single column that is cheap to read.

    The keys are covered by a few range predicates that exclude the widest gaps. These are pushed down to the Parquet
    scan to skip files and pages. A semi join then matches the exact keys, which are broadcast if there are few.
    """
    (key,) = keys.columns
    n_keys, min_key, max_key = keys.agg(F.count(key), F.min(key), F.max(key)).first()
    if not n_keys:
        return lambda rows: rows.limit(0)
    bucket = F.shiftright(key, ((max_key - min_key) // N_KEY_BUCKETS).bit_length())
    bounds = sorted(
        row[1:]
        for row in keys.dropna().groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    splits = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )[: MAX_KEY_RANGES - 1]
    ranges = pairwise(
        [
            0,
            *sorted(i for i in splits if bounds[i][0] > bounds[i - 1][1] + 1),
            len(bounds),
        ]
    )
    in_ranges = " OR ".join(
        f"`{key}` >= {bounds[a][0]} AND `{key}` <= {bounds[b - 1][1]}"
        for a, b in ranges
    )
    exact_keys = F.broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys
    return (
        lambda rows: rows.where(in_ranges)
        .join(exact_keys, key, "left_semi")
        .select(*rows.columns)
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` with one row per key, using null-safe equality.

    Adaptive query execution broadcasts the table if it is small, and otherwise splits skewed partitions.
    Splitting requires both sides to be shuffled for the join itself, which does not happen in a plain join
    to an aggregate grouped by the same keys. The null-safe comparison forces that shuffle.

    Materialise `table` if it is usually small, so that Spark knows its size before shuffling `rows`.
    """
    table = table.withColumnsRenamed({key: f"_sought_{key}" for key in keys})
    condition = F.expr(" AND ".join(f"`{key}` <=> `_sought_{key}`" for key in keys))
    return rows.join(table, condition, how).drop(*(f"_sought_{key}" for key in keys))


def lookup_by_prefix(
    rows: DataFrame,
    text: str,
    entries: DataFrame,
    ties: Sequence[str],
    ignore_ascii_case: bool = False,
) -> DataFrame:
    """Left join each row to the entry whose `prefix` is the longest prefix of the row's `text` column.

    Duplicate prefixes are resolved by the lowest values in the `ties` columns. A small lookup table is matched
    with a single regex and broadcast to avoid shuffling `rows`; a large one uses a regular join.
    """
    normalize = ascii_lower if ignore_ascii_case else lambda value: value
    entries = entries.withColumn("prefix", normalize(F.col("prefix")))
    collected = entries.take(MAX_NAMES_IN_PATTERN + 1)
    if len(collected) <= MAX_NAMES_IN_PATTERN:
        entry_by_prefix = {
            row.prefix: row
            for row in sorted(collected, key=itemgetter(*ties), reverse=True)
        }
        pattern = "|".join(
            map(re.escape, sorted(entry_by_prefix, key=len, reverse=True))
        )
        matched_prefix = F.regexp_extract(
            text, f"^(?{'i' * ignore_ascii_case}:{pattern})", 0
        )
        table = F.broadcast(
            create_small_df(rows.sparkSession, entry_by_prefix.values(), entries.schema)
        )
        return rows.join(table, normalize(matched_prefix) == F.col("prefix"), "left")

    lengths = sorted(
        row[0] for row in entries.select(F.length("prefix")).distinct().collect()
    )
    rows = rows.withColumn(
        "_start", normalize(F.substring(text, 1, lengths[-1]))
    )  # no prefix is longer than this
    prefixes = F.array(*(F.substring("_start", 1, length) for length in lengths))
    candidates = (
        rows.select("_start").distinct().withColumn("prefix", F.explode(prefixes))
    )
    longest_matches = keep_first(
        candidates.join(entries, "prefix"), ["_start"], [-F.length("prefix"), *ties]
    )
    return lookup_join(rows, longest_matches, ["_start"]).drop("_start")
