"""Tests the rows that keyed state returns in each micro-batch against a full-history reference implementation."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from forecourt.session import create_small_df
from forecourt.sources.schemas import BIGINT, LOCAL_TIME, schema
from forecourt.streaming.recent import NEW, RECALLED, TOO_LATE, with_recent_rows
from forecourt.streaming.runner import run_streams

ROW_SCHEMA = schema(key=BIGINT, seen_at=LOCAL_TIME, number=BIGINT)
DEPTH = 3


def run_next_batch(spark, base_dir, df, transform=lambda batch: batch):
    """Append `df` to the source table, resume the stream, and return the transformed micro-batch as tuples."""
    df.write.mode("append").parquet(f"{base_dir}/rows")
    output_rows = []
    stream = with_recent_rows(
        spark.readStream.schema(ROW_SCHEMA).parquet(f"{base_dir}/rows"), DEPTH
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: output_rows.extend(transform(batch).toArrow().to_pylist())
    )
    run_streams(spark, {"recent": writer}, str(base_dir), None)
    return [tuple(row.values()) for row in output_rows]


def reference_batch(history, new_rows):
    yield from ((*row, NEW) for row in new_rows)
    history_by_key = defaultdict(list)
    for row in sorted(history):
        history_by_key[row[0]].append(row)
    for key, first_new_row in {
        row[0]: row for row in sorted(new_rows, reverse=True)
    }.items():
        later_rows = [row for row in history_by_key[key] if row > first_new_row]
        if len(later_rows) >= DEPTH:
            yield *first_new_row, TOO_LATE
        else:
            yield from (
                (*row, RECALLED) for row in history_by_key[key][-len(later_rows) - 1 :]
            )


def test_each_batch_includes_exactly_the_surrounding_history_rows(spark, tmp_path):
    rng, history = random.Random(1), []
    keys = [-(2**63), *range(-70, 70), 2**63 - 1]
    # The first hours of 2025-03-09 include a DST gap in the session time zone.
    times = [
        datetime(1600, 1, 1),
        *(datetime(2025, 3, 9) + timedelta(hours=n) for n in range(5)),
        datetime.max,
    ]
    for _ in range(3):
        new_rows = [
            (rng.choice([5, rng.choice(keys)]), rng.choice(times), rng.randrange(2))
            for _ in range(600)
        ]
        actual = run_next_batch(
            spark, tmp_path, create_small_df(spark, new_rows, ROW_SCHEMA)
        )
        assert Counter(actual) == Counter(reference_batch(history, new_rows))
        history += new_rows
    assert {row[-1] for row in actual} == {NEW, RECALLED, TOO_LATE}


def test_hot_key_rows_are_spread_across_partitions(spark, tmp_path):
    df = spark.range(60_000).selectExpr(
        "1L AS key", "TIMESTAMP_NTZ '2025-03-09' AS seen_at", "id AS number"
    )
    partition_sizes = dict(
        run_next_batch(
            spark,
            tmp_path,
            df,
            lambda batch: batch.groupBy(F.spark_partition_id()).count(),
        )
    )
    assert (
        sum(partition_sizes.values()) == 60_000
        and max(partition_sizes.values()) < 30_000
    )


def test_rejects_unsupported_column_types(spark):
    with pytest.raises(ValueError, match="big integers"):
        with_recent_rows(spark.sql("SELECT 1L AS key, 'a' AS name"), DEPTH)
