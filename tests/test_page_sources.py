"""Tests for ingesting saved HTML files, charset detection and transcoding, and ingestion metrics."""

import hashlib
import json
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Observation

from forecourt.functions.charset import REPLACEMENT
from forecourt.functions.encodings import (
    CHARSET_NAMES,
    CharsetDetector,
    declared_charset,
)
from forecourt.plans import cleaning, crawl
from forecourt.plans.crawl.counters import records_with_metrics
from forecourt.plans.crawl.runs import parse_runs
from forecourt.sources import saved_pages
from forecourt.sources.tables import SITES, read_records, read_table
from tests.support import plain_pages
from tests.support.crawls import page, run, collect_titles, make_valid_card
from tests.support.markup import (
    render_auction_table,
    make_lot_rows,
    render_market_card,
    render_portal_card,
)
from tests.support.tables import assert_same_rows, get_final_plan, to_rows, write_tables
from tests.support.work import measured

DETECTOR = CharsetDetector()


def read_cleanly_decoded_pages(data_dir):
    pages = (
        row
        for row in plain_pages.landed(data_dir).values()
        if row["page_bytes"] is not None
    )
    decoded = (
        row
        | {"text": row["page_bytes"].decode(plain_pages.detect_charset(row), "replace")}
        for row in pages
    )
    return [row for row in decoded if REPLACEMENT not in row["text"]]


def save(base_dir, name, body):
    Path(base_dir, name).parent.mkdir(parents=True, exist_ok=True)
    Path(base_dir, name).write_bytes(body)


def test_file_ingestion_matches_table_ingestion(spark, sample_dir, tmp_path, out_dir):
    pages = [
        row
        for row in read_cleanly_decoded_pages(sample_dir)
        if row["http_status"] == 200
    ]
    standalone_pages = [
        row | {"run_id": run_id, "page_no": 1}
        for run_id, row in enumerate(pages)
        if row["site"] in SITES
    ]
    for row in standalone_pages:
        save(
            tmp_path / "saved",
            f"{row['site']}/{row['run_id']}/1.html",
            row["page_bytes"],
        )
    crawl.ingest_saved_files(
        spark, f"{tmp_path}/saved", out_dir, tables_dir=sample_dir, runs_at_once=200
    )

    runs = [run(row["run_id"], row["site"]) for row in standalone_pages]
    from_table = crawl.ingest_all_runs(
        spark,
        write_tables(
            tmp_path / "table", crawl_runs=runs, landed_pages=standalone_pages
        ),
    )
    from_files = read_records(spark, out_dir)
    assert_same_rows(
        *(
            records.drop("record_id", "scraped_at")
            for records in (from_files, from_table)
        )
    )
    assert cleaning.clean_listings(spark, out_dir).count() > 500


def test_ingestion_tolerates_malformed_files_and_rerun_replaces_records(
    spark, tmp_path, out_dir
):
    input_dir = tmp_path / "saved pages"
    auction_body = render_auction_table(
        make_lot_rows(price="1,050 ～ 1,100") * 120
    ).encode("cp932")
    # Synthetic pages, some deliberately corrupted.
    bodies = {
        "portal/1/1.html": render_portal_card("アオバ", "1,280万円", []).encode()
        + b"\xff",
        "portal/1/3.html": render_portal_card("ミナモ", "90万円", []).encode("cp932"),
        "market/1/1.html": render_market_card("same numbers, other site", []).encode(),
        "auction/-7/1.html": auction_body,
        "portal/1/2.html": b"",
        "portal/2/1.html": bytes(range(256)),
        "portal/1/index.html": make_valid_card("no page number").encode(),
        "other/1/1.html": make_valid_card("no site").encode(),
    }
    for name, body in bodies.items():
        save(input_dir, name, body)
    records = crawl.ingest_saved_files(spark, str(input_dir), out_dir)
    assert Counter(
        (*row[:3], row.title, row.raw_price) for row in records.collect()
    ) == {
        ("portal", 1, 1, "アオバ", 1280): 1,
        ("portal", 1, 3, "ミナモ", 90): 1,
        ("market", 1, 1, "same numbers, other site", None): 1,
        ("auction", -7, 1, "ミナモ", 1050): 120,
    }

    for name, body in {
        "portal/1/1.html": b"<p>sold out",
        "portal/2/1.html": make_valid_card("mended").encode(),
    }.items():
        save(tmp_path / "second", name, body)
    crawl.ingest_saved_files(spark, f"{tmp_path}/second", out_dir)
    assert collect_titles(read_records(spark, out_dir, ("portal", "market"))) == [
        "mended",
        "same numbers, other site",
        "ミナモ",
    ]
    files_without_records = sorted(
        spark.read.parquet(f"{out_dir}/logs/files_without_records").collect()
    )
    assert files_without_records == [
        ("portal", 1, 1, "no_vehicles"),
        ("portal", 1, 2, "empty_or_unreadable"),
    ]
    assert crawl.ingest_saved_files(spark, f"{input_dir}/other").collect() == []


def test_small_files_are_batched_into_few_tasks(spark, tmp_path):
    for run_id in range(1_500):
        save(tmp_path / "saved", f"portal/{run_id}/1.html", b"<p>%d" % run_id)
    with measured(spark, tmp_path / "log") as metrics:
        (pages,) = saved_pages.read_saved_pages(spark, f"{tmp_path}/saved")
        actual = sorted(pages.select("run_id", "page_bytes").collect())
    assert actual == [(run_id, b"<p>%d" % run_id) for run_id in range(1_500)]
    assert metrics["tasks"] <= 5 + 5 * spark.sparkContext.defaultParallelism


def test_spark_filesystem_fallback_matches_arrow_reader(spark, tmp_path, monkeypatch):
    def read_pages():
        batches = saved_pages.read_saved_pages(spark, str(tmp_path), runs_at_once=2)
        pages = [row for batch in batches for row in to_rows(batch)]
        return [
            row if row["page_bytes"] else row | {"fetched_at": None} for row in pages
        ]

    bodies = {
        "portal/1/1.html": b"<p>",
        "portal/1/2.html": b"",
        "market/2/1.html": "ミナモ".encode("cp932"),
    }
    for name, body in (
        bodies | {"auction/3/1.html": b"lots", "auction/3/notes.txt": b"no page"}
    ).items():
        save(tmp_path, name, body)
    arrow_pages = read_pages()
    monkeypatch.setattr(saved_pages, "_opened_by_arrow", lambda *_: None)
    assert len(arrow_pages) == 4
    assert_same_rows(read_pages(), arrow_pages)


@pytest.mark.parametrize("charset", CHARSET_NAMES)
def test_detects_undeclared_charset_of_intact_corrupted_and_partial_pages(
    sample_dir, charset
):
    rng = random.Random(1)
    texts = [
        row["text"]
        for row in read_cleanly_decoded_pages(sample_dir)
        if re.search("[ぁ-ヶ一-龠]{4}", row["text"])
    ]
    intact = [text.encode(charset, "replace") for text in texts]
    # The corruption is synthetic: one random byte is replaced with invalid bytes.
    corrupted = [
        body[:offset] + b"\xff\x81" + body[offset + 1 :]
        for body in intact
        for offset in [rng.randrange(len(body))]
    ]
    fragments = [
        rng.choice(re.findall("[ぁ-ヶ一-龠]{4}", text)).encode(charset, "replace")
        for text in texts
    ]
    for bodies in (intact, corrupted, fragments):
        assert len(bodies) > 200 and sum(
            DETECTOR.detect(body) == charset for body in bodies
        ) >= 0.99 * len(bodies)


@pytest.mark.parametrize(
    "text, charset",
    [("", "utf-8"), ("plain", "utf-8"), ("café © 2025", "utf-8")]
    + [("ｱｵﾊﾞ ﾐﾅﾓ", "cp932"), ("①髙橋自動車", "cp932")]
    + [("該当なし", charset) for charset in CHARSET_NAMES],
)
def test_detects_charset_of_short_texts(text, charset):
    assert DETECTOR.detect(text.encode(charset)) == charset


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=4)
        | st.sampled_from([b"\x1b", b"\x1b$B", b"\x1b(J", b"\x1b$(", b"\x8e", b"\x8f"])
    )
)
def test_detector_returns_supported_charset_for_arbitrary_bytes(parts):
    assert DETECTOR.detect(b"".join(parts)) in CHARSET_NAMES


def test_declared_charset_parses_header_variants():
    headers = [
        'text/html; Charset="Shift_JIS"',
        "a;charset=X-EUC-JP;b=c",
        "charset = UTF8",
        "charset=ISO-2022-JP",
    ]
    assert list(map(declared_charset, headers)) == [
        "cp932",
        "euc-jp",
        "utf-8",
        "iso-2022-jp",
    ]
    assert not any(
        map(
            declared_charset,
            [None, "", "text/html", "charset=", "charset=iso-8859-1", "charset=rot13"],
        )
    )


def test_extraction_handles_all_encodings_after_transcoding(spark, tmp_path, out_dir):
    html = make_valid_card("アオバ 試乗車")
    charset_headers = [
        ("euc-jp", "text/html; charset=EUC-JP"),
        ("iso-2022-jp", "charset=unheard-of"),
        ("cp932", None),
    ]
    responses = [
        (1, n, html.encode(charset), header)
        for n, (charset, header) in enumerate(charset_headers, 1)
    ]
    responses += [responses[0], (2, 1, None, None), (2, 2, b"\xa4", "charset=utf-8")]
    pages = [
        page(*key) | {"page_bytes": body, "content_type": header}
        for *key, body, header in responses
    ]
    input_dir = write_tables(tmp_path, crawl_runs=[run(1)], landed_pages=pages)
    expected = [
        (1, n, charset, html) for n, (charset, _) in enumerate(charset_headers, 1)
    ] + [(2, 2, "utf-8", REPLACEMENT)]
    assert sorted(crawl.detect_page_encodings(spark, input_dir, out_dir).collect()) == [
        (*metadata, len(text), hashlib.sha256(text.encode()).hexdigest())
        for *metadata, text in expected
    ]
    assert (
        collect_titles(crawl.ingest_portal_runs(spark, f"{out_dir}/transcoded"))
        == ["アオバ 試乗車"] * 3
    )
    assert (
        crawl.detect_page_encodings(
            spark, input_dir, table=f"{input_dir}/landed_pages.parquet"
        )
        .select("url")
        .count()
        == 5
    )


def test_metrics_avoid_reparsing_and_handle_empty_input(spark, tiny_dir, tmp_path):
    observation = Observation()
    tables = (
        read_table(spark, tiny_dir, name) for name in ("crawl_runs", "landed_pages")
    )
    plan = get_final_plan(records_with_metrics(parse_runs(*tables)[1], observation))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan.partition("CollectMetrics")[0]
    )
    assert observation.get["market.n_records"] == len(
        plain_pages.expected_ingested_records(tiny_dir, "market")
    )
    for runs in ([], [run(1)]):
        counters = crawl.ingest_with_counters(
            spark, write_tables(tmp_path, crawl_runs=runs, landed_pages=[])
        )
        assert [row[1:] for row in counters.collect()] == [(0,) * 5] * 3
