"""Tests for page fetching. HTTP responses are faked in memory, so no network requests are made."""

import io
import time
from datetime import datetime
from email.message import Message
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError

import pytest

from forecourt.plans import crawl
from forecourt.plans.crawl import fetch
from forecourt.sources import http
from tests.support import plain_pages
from tests.support.markup import render_portal_card
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    select_fields,
    read_rows,
    write_tables,
)


def make_fake_client(pause):
    class FakeClient(http.RateLimitedClient):
        def can_reach(self, scheme, host):
            return host != "gone.example"

        def send(self, url):
            if url.endswith("page=2"):
                raise TimeoutError
            return http.Response(404 if "3" in url else 200, "text/html", url.encode())

    return FakeClient(pause)


def test_fetch_is_rate_limited_per_site_and_skips_fetched_pages(
    spark, tmp_path, out_dir
):
    plans = [
        ("portal", "https://p.example/a.html", 4),
        ("portal", "https://p.example/b.html", 3),
    ]
    plans += [
        ("market", "https://m.example/c", 3),
        ("auction", "https://gone.example/", 1),
    ]
    runs = [
        dict(zip(["site", "base_url", "page_count"], plan), run_id=run_id)
        for run_id, plan in enumerate(plans)
    ]
    options = {"pages_per_batch": 3, "client": make_fake_client(pause=0.2)}
    initial_pages = crawl.fetch_planned_pages(
        spark, write_tables(tmp_path, crawl_runs=runs[:3]), out_dir, **options
    ).collect()
    input_dir = write_tables(tmp_path, crawl_runs=runs)
    pages = sorted(
        crawl.fetch_planned_pages(spark, input_dir, out_dir, **options).collect()
    )

    assert pages[:-2] == sorted(initial_pages)[:-1] and pages[-2].fetched_at > max(
        page.fetched_at for page in initial_pages
    )
    assert [page.http_status for page in pages] == [
        200,
        200,
        404,
        200,
        200,
        200,
        None,
        None,
    ]
    assert all(
        page.page_bytes == page.url.encode() for page in pages if page.http_status
    )
    fetch_times = [page.fetched_at for page in pages if page.site == "portal"]
    assert all(
        (later - earlier).total_seconds() >= 0.2
        for earlier, later in pairwise(fetch_times)
    )


def test_unreachable_host_is_skipped_in_later_batches_without_blocking_others(
    spark, tmp_path, out_dir, monkeypatch
):
    def fetch_pages_spy(batch_df, client):
        batch_sizes.append(batch_df.count())
        return http.fetch_pages(batch_df, client)

    batch_sizes = []
    plans = [
        (1, "portal", "https://gone.example/a.html", 41),
        (2, "portal", "https://p.example/b.html", 4),
    ]
    monkeypatch.setattr(fetch, "fetch_pages", fetch_pages_spy)
    runs = [
        dict(zip(["run_id", "site", "base_url", "page_count"], plan)) for plan in plans
    ]
    input_dir = write_tables(tmp_path, crawl_runs=runs)
    options = {"pages_per_batch": 2, "client": make_fake_client(pause=0)}
    pages = sorted(
        crawl.fetch_planned_pages(spark, input_dir, out_dir, **options).collect()
    )
    assert [page.http_status for page in pages] == [None] * 40 + [200, 200, 404]
    assert all(page.url and page.fetched_at <= page.landed_at for page in pages)
    assert batch_sizes == [2, 2, 1]


def test_http_error_returns_status_and_body(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == ("https://p.example/%E8%BB%8A?a=%20", 30)
        headers = Message()
        headers["Content-Type"] = "text/html; charset=Shift_JIS"
        raise HTTPError(request.full_url, 503, "busy", headers, io.BytesIO(b"later"))

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert http.RateLimitedClient().pause == 3
    assert http.RateLimitedClient().send("https://p.example/車?a=%20") == (
        503,
        "text/html; charset=Shift_JIS",
        b"later",
    )


def test_non_http_and_malformed_urls_are_not_opened():
    get = http.RateLimitedClient().get
    assert [
        get(url)[1] for url in ("file:///etc/hostname", "no address", "http://[")
    ] == [http.Response()] * 3


def make_flaky_client(marker_dir):
    """Build a client that fails the first lookup per host and the first request per URL, tracked with marker files."""
    card = render_portal_card("car", "100万円", []).encode()

    def is_first_attempt(name):
        marker = Path(marker_dir, name)
        return not marker.exists() and not marker.touch()

    class FlakyClient(http.RateLimitedClient):
        def can_reach(self, scheme, host):
            return not is_first_attempt(host)

        def send(self, url):
            if not is_first_attempt(url.rpartition("/")[2]):
                return http.Response(200, "text/html", card)
            if "2" in url:
                return http.Response(503)
            raise ConnectionResetError

    return FlakyClient(pause=0.05)


def write_single_run(base_dir, **tables):
    run = {
        "run_id": 1,
        "site": "portal",
        "base_url": "https://p.example/a.html",
        "page_count": 4,
    }
    return write_tables(
        base_dir / "data",
        crawl_runs=[run | {"started_at": datetime(2025, 12, 1)}],
        **tables,
    )


def test_retrying_transient_failures_yields_one_successful_row_per_page(
    spark, tmp_path, out_dir
):
    pages_df = crawl.fetch_planned_pages(
        spark,
        write_single_run(tmp_path),
        out_dir,
        n_attempts=3,
        client=make_flaky_client(tmp_path),
    )
    for df in (pages_df, spark.read.parquet(f"{out_dir}/landed_pages.parquet")):
        assert sorted(df.select("page_no", "http_status").collect()) == [
            (1, 200),
            (2, 200),
            (3, 200),
        ]
    assert spark.read.parquet(f"{out_dir}/logs/failed_fetches").count() == 4


def test_slow_response_body_times_out(monkeypatch):
    class SlowResponse(io.BytesIO):
        def read1(self, size):
            time.sleep(0.01)
            return b"x"

    monkeypatch.setattr(http, "urlopen", lambda request, timeout: SlowResponse())
    with pytest.raises(TimeoutError):
        http.RateLimitedClient(timeout=0.05).send("https://p.example/")


def test_recovery_from_web_requests_only_pending_pages(spark, tmp_path, out_dir):
    input_dir = write_single_run(tmp_path, landed_pages=[])
    options = {"source": "web", "client": make_flaky_client(tmp_path)}
    reports = [
        crawl.recover_failed_pages(spark, input_dir, out_dir, **options).collect()
        for _ in range(4)
    ]
    assert [[row[2:] for row in report] for report in reports] == [
        [(3, 0, 1, 0, 0)],
        [(3, 2, 1, 0, 0)],
        [(1, 1, None, 3, 3)],
        [],
    ]
    assert [
        spark.read.parquet(f"{out_dir}/{name}").count()
        for name in ("repaired_pages", "raw")
    ] == [3, 3]
    assert spark.read.parquet(f"{out_dir}/scrape_logs").select(
        "n_records"
    ).collect() == [(3,)]


def test_recovery_from_archive(spark, data_dir, tmp_path, out_dir):
    landed_pages = dict(plain_pages.landed(data_dir))
    latest_by_url = {}
    for page in sorted(
        landed_pages.values(),
        key=lambda page: (page["fetched_at"], page["run_id"], page["page_no"]),
    ):
        if page["http_status"] == 200:
            latest_by_url[page["url"]] = page
    pending_pages = run_sql_definition(data_dir, "pages_to_refetch").to_pylist()
    for page in (page for page in pending_pages if page["url"] in latest_by_url):
        landed_pages[page["run_id"], page["page_no"]] = latest_by_url[
            page["url"]
        ] | select_fields(page, "run_id", "page_no", "site")
    repaired_dir = write_tables(
        tmp_path,
        crawl_runs=read_rows(data_dir, "crawl_runs"),
        landed_pages=landed_pages.values(),
    )

    expected = []
    for before, after in zip(
        plain_pages.read_crawl_runs(data_dir), plain_pages.read_crawl_runs(repaired_dir)
    ):
        n_before, n_after = (
            sum(len(page["records"]) for page in run["accepted"])
            for run in (before, after)
        )
        if is_recovered := [
            page["url"] in latest_by_url
            for page in pending_pages
            if page["run_id"] == after["run_id"]
        ]:
            counts = {
                "n_requested": len(is_recovered),
                "n_recovered": sum(is_recovered),
                "n_records": n_after,
            }
            expected.append(
                select_fields(after, "run_id", "site", "stop_page")
                | counts
                | {"n_gained": n_after - n_before}
            )
    assert_same_rows(crawl.recover_failed_pages(spark, data_dir, out_dir), expected)
    assert_same_rows(
        crawl.pages_to_refetch(spark, out_dir),
        run_sql_definition(repaired_dir, "pages_to_refetch"),
    )
