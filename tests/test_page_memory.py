"""Tests that Python memory usage stays bounded regardless of the pages per task. All pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt import streaming
from forecourt.functions.batches import map_pages
from forecourt.plans import crawl, valuations
from forecourt.plans.crawl.transcoding import transcode_pages
from forecourt.session import BATCH_BYTES, BATCH_BYTES_SETTING
from forecourt.sites import auction
from forecourt.sites.extract import parse_pages


def make_large_pages(session):
    return session.range(300, numPartitions=1).selectExpr(
        "'auction' AS site",
        "200 AS http_status",
        "'text/html' AS content_type",
        "binary(id || repeat('x', 50000)) AS page_bytes",
        "id || repeat('y', 50000) AS note",
    )


def measure_max_batch_bytes(df, column):
    @F.arrow_udf("long")
    def batch_bytes(values: pa.Array) -> pa.Array:
        return pa.array([values.nbytes] * len(values))

    return df.select(F.max(batch_bytes(column))).first()[0]


def test_pages_are_transcoded_in_small_batches(spark):
    assert (
        measure_max_batch_bytes(
            transcode_pages(make_large_pages(spark.newSession())), "page_bytes"
        )
        < 1.1 * BATCH_BYTES
    )


def test_custom_session_batch_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 500_000)
    assert (
        measure_max_batch_bytes(
            transcode_pages(make_large_pages(session)), "page_bytes"
        )
        < 600_000
    )


def test_map_pages_does_not_materialize_whole_batch_in_python():
    bodies = pa.array([b"%d" % i + b"x" * 10_000 for i in range(2_000)] + [None])
    tracemalloc.start()
    try:
        texts = map_pages(lambda body: body and body.decode(), pa.string(), bodies)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert texts == bodies.cast(pa.string()) and peak < bodies.nbytes / 5
    assert map_pages(bytes.decode, pa.string(), bodies[:0]) == pa.array([], pa.string())


def test_pages_are_parsed_in_small_batches(spark):
    assert (
        measure_max_batch_bytes(
            parse_pages(make_large_pages(spark.newSession()), ["auction"]), "note"
        )
        < 1.1 * BATCH_BYTES
    )


@pytest.mark.parametrize(
    "job",
    [
        valuations.pages_to_valuations,
        crawl.ingest_auction_runs,
        crawl.ingest_new_pages,
        crawl.recover_failed_pages,
        streaming.stream_ingest_pages,
        crawl.ingest_all_runs,
        crawl.ingest_with_counters,
    ],
)
def test_job_sets_batch_limit_before_parsing(spark, tiny_dir, job, monkeypatch):
    def interrupt_parsing(body, charset):
        raise InterruptedError

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    monkeypatch.setattr(auction, "read_page", interrupt_parsing)
    with pytest.raises(InterruptedError):
        job(session, tiny_dir)
    assert (
        measure_max_batch_bytes(make_large_pages(session), "page_bytes")
        < 1.1 * BATCH_BYTES
    )
