"""Streaming jobs give the same results for out-of-order input, multiple micro-batches and restarts.

Single-batch results are checked against their SQL definitions elsewhere.
"""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from forecourt import streaming
from forecourt.operators.copies import deduplicate
from forecourt.sources.revisions import MergeOnReadTable
from forecourt.sources.tables import read_stream, read_table
from forecourt.streaming.prices import PRICE_HISTORY_DEPTH
from tests.support import plain, plain_pages
from tests.support.tables import (
    assert_matches_sql_definition,
    assert_same_rows,
    select_fields,
    read_rows,
    write_rows,
    write_tables,
)
from tests.support.work import measured


@pytest.fixture
def in_pieces(spark, awkward_dir, tmp_path, out_dir, monkeypatch):
    """Run a job on two files of randomly ordered input rows, then restart it after two more arrive.

    Jobs that write revisions themselves also fail once after the write, forcing a batch replay.
    """

    def revise_and_fail(table, rows, batch_id, original_revise=MergeOnReadTable.revise):
        original_revise(table, rows, batch_id)
        if batch_id == 1 and not table.path.endswith(("observations", "last_prices")):
            raise InterruptedError("stopped for the test")

    def run_job(job, table):
        rows = read_rows(awkward_dir, table)
        random.Random(2).shuffle(rows)
        data_dir = write_tables(tmp_path / "data", cars=read_rows(awkward_dir, "cars"))
        for file_index in range(4):
            write_rows(
                f"{data_dir}/{table}.parquet/{file_index}.parquet",
                table,
                rows[file_index::4],
            )
            if file_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(MergeOnReadTable, "revise", revise_and_fail)
                    try:
                        job(spark, data_dir, out_dir, files_per_batch=1)
                    except Exception as error:
                        assert "stopped for the test" in str(error)
        return job(spark, data_dir, out_dir, files_per_batch=1)

    return run_job


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_drop_repeats", "auction_records"),
        ("stream_hourly_crawl_log", "landed_pages"),
        ("stream_price_changes", "prices"),
    ],
)
def test_results_are_independent_of_batching(in_pieces, awkward_dir, name, table):
    assert_matches_sql_definition(
        in_pieces(getattr(streaming, name), table), awkward_dir, name
    )


def test_car_changes_maintain_replica_and_quarantine_invalid_rows(
    spark, in_pieces, awkward_dir, out_dir
):
    assert_matches_sql_definition(
        in_pieces(streaming.stream_car_changes, "car_changes"),
        awkward_dir,
        "stream_car_changes",
    )
    assert_matches_sql_definition(
        read_table(spark, f"{out_dir}/live_store", "cars"),
        awkward_dir,
        "apply_car_changes",
    )
    changes = read_rows(awkward_dir, "car_changes")
    invalid_changes = {
        row["change_id"]: row
        for row in changes
        if row["change_kind"] in ("UPDATE", "relist")
    }
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/quarantine/streamed_car_changes"),
        invalid_changes.values(),
    )


def expected_page_records(data_dir):
    return [
        select_fields(page, "site", "fetched_at")
        | select_fields(record, "run_id", "page_no", "pos", "title", "mileage_km")
        | {"raw_price": record.get("total_price", record.get("price_low"))}
        for page in plain_pages.landed(data_dir).values()
        for record in plain_pages.explode_with_position([page], "records")
    ]


def test_ingests_pages_in_single_batch(spark, sample_dir):
    assert_same_rows(
        streaming.stream_ingest_pages(spark, sample_dir),
        expected_page_records(sample_dir),
    )


def test_ingests_pages_in_multiple_batches(spark, in_pieces, awkward_dir, out_dir):
    assert_same_rows(
        in_pieces(streaming.stream_ingest_pages, "landed_pages"),
        expected_page_records(awkward_dir),
    )
    failed_df = spark.read.parquet(f"{out_dir}/quarantine/failed_pages").select(
        "run_id", "page_no"
    )
    pages = plain_pages.landed(awkward_dir)
    assert sorted(failed_df.collect()) == sorted(
        key for key, page in pages.items() if page["http_status"] != 200
    )
    assert Path(out_dir, "raw_stream/site=auction/fetch_date=2025-02-01").is_dir()


def test_quotes_match_baseline_predictions(in_pieces, awkward_dir):
    weights = plain.fit_baseline_weights(plain.read_baseline_cars(awkward_dir, "train"))
    requests = {
        row["request_id"]: plain.validate_request(row["payload"])
        for row in read_rows(awkward_dir, "quote_requests")
    }
    expected = [
        select_fields(request, "verdict")
        | {
            "request_id": request_id,
            "predicted_yen": plain.predict_baseline_price(weights, request),
        }
        for request_id, request in requests.items()
    ]
    assert_same_rows(in_pieces(streaming.stream_quotes, "quote_requests"), expected)


def test_skewed_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    rows = [{"request_id": max(i, 49_990)} for i in range(50_000)]
    requests_df = read_stream(
        spark, write_tables(tmp_path, quote_requests=rows), "quote_requests", 1
    )
    writer = (
        deduplicate(requests_df, ["request_id"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    state = query.lastProgress.stateOperators[0]
    assert (
        state.numRowsTotal == 10 and state.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_watermark_drops_only_rows_exceeding_max_delay(
    spark, tiny_dir, tmp_path, out_dir
):
    lot = read_rows(tiny_dir, "auction_records")[0]
    for file_index, days in enumerate([[20, 20], [20, 19, 2]]):
        rows = [
            lot | {"scraped_at": datetime(2025, 11, day, 6 + file_index)}
            for day in days
        ]
        write_rows(
            tmp_path / f"auction_records.parquet/{file_index}.parquet",
            "auction_records",
            rows,
        )
        lots_df = streaming.stream_drop_repeats(
            spark, str(tmp_path), out_dir, max_delay_days=3
        )
    assert sorted(row.scrape_date.day for row in lots_df.collect()) == [19, 20]


def test_each_batch_is_visible_to_readers_while_stream_runs(spark, tmp_path, out_dir):
    timestamp = datetime(2025, 12, 1)
    data_dir = write_tables(
        tmp_path / "data",
        cars=[{"car_id": n, "title": "old", "updated_at": timestamp} for n in (1, 2)],
    )

    def write_change(change_id, car_id, kind):
        row = {
            "change_id": change_id,
            "car_id": car_id,
            "change_kind": kind,
            "changed_at": timestamp,
            "title": "new",
        }
        write_rows(tmp_path / "draft.parquet", "car_changes", [row])
        Path(data_dir, "car_changes.parquet").mkdir(exist_ok=True)
        (tmp_path / "draft.parquet").rename(
            f"{data_dir}/car_changes.parquet/{change_id}.parquet"
        )

    def wait_and_read_titles(version):
        deadline = time.monotonic() + 120
        while not Path(out_dir, f"live_store/_versions/{version:08d}.json").exists():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)
        return dict(
            read_table(spark, f"{out_dir}/live_store", "cars")
            .select("car_id", "title")
            .collect()
        )

    write_change(1, 1, "update")
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            streaming.stream_car_changes,
            spark,
            data_dir,
            out_dir,
            every="100 milliseconds",
        )
        try:
            assert wait_and_read_titles(2) == {1: "new", 2: "old"}
            write_change(2, 2, "delete")
            assert wait_and_read_titles(3) == {1: "new"}
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
            for query in spark.streams.active:
                query.stop()
    assert stream_future.result().count() == 2


def test_merge_on_read_table_scans_few_directories_after_many_batches(spark, out_dir):
    table = MergeOnReadTable(
        spark, out_dir, spark.sql("SELECT 0 AS key, 0 AS value").schema, ["key"]
    )
    for batch_id in range(21):
        table.revise(
            spark.sql(f"SELECT {batch_id % 7} AS key, {batch_id} AS value"), batch_id
        )
    assert sorted(table.current().collect()) == [(key, 14 + key) for key in range(7)]
    assert (
        len(table.folders()) == 3 and len(table.folders(before_batch=4**10 - 1)) == 30
    )


def test_late_price_reprocesses_only_later_prices_of_same_car(spark, tmp_path, out_dir):
    def make_price(car_id, day, price_fields):
        return {
            "price_id": 100 * car_id + day,
            "car_id": car_id,
            "observed_at": datetime(2025, 3, day),
        } | price_fields

    default_price = {"total_price_yen": 500}
    history = [
        make_price(car_id, day, default_price)
        for car_id in range(100)
        for day in range(2, 30, 2)
    ]
    new_rows = [make_price(car_id, 30, default_price) for car_id in range(1, 100)] + [
        make_price(0, 23, {"total_price_yen": 400})
    ]
    for file_index, rows in enumerate([history, new_rows]):
        write_rows(tmp_path / f"prices.parquet/{file_index}.parquet", "prices", rows)
        changes_df = streaming.stream_price_changes(spark, str(tmp_path), out_dir)
    assert sorted(changes_df.select("price_id", "old_price_yen").collect()) == [
        (23, 500),
        (24, 400),
    ]
    assert spark.read.parquet(f"{out_dir}/_batches/price_context").count() == 99 + 3 + 1


def test_rows_read_per_batch_do_not_scale_with_car_count(spark, tmp_path):
    def measure_rows_read(n_cars):
        data_dir = tmp_path / str(n_cars)
        observed_at_expr = "TIMESTAMP_NTZ '2025-03-10' AS observed_at"
        history_df = spark.range(0, n_cars, 1, 2).selectExpr(
            "id price_id", "id car_id", observed_at_expr, "500L total_price_yen"
        )
        history_df.write.parquet(f"{data_dir}/prices.parquet")
        streaming.stream_price_changes(spark, str(data_dir), f"{data_dir}/out")
        new_rows = [
            {
                "price_id": -car_id,
                "car_id": car_id,
                "observed_at": datetime(2025, 3, day),
                "total_price_yen": 400,
            }
            for car_id, day in ((7, 11), (70, 9))
        ]
        write_rows(data_dir / "prices.parquet/arrivals.parquet", "prices", new_rows)
        with measured(spark, data_dir / "events") as metrics:
            changes_df = streaming.stream_price_changes(
                spark, str(data_dir), f"{data_dir}/out"
            )
        assert sorted(changes_df.select("price_id", "is_cut").collect()) == [
            (-7, True),
            (70, False),
        ]
        return metrics["rows_read"]

    assert measure_rows_read(1_500_000) < 1.5 * measure_rows_read(150_000)


def test_rows_read_for_scattered_keys_do_not_scale_with_car_count(spark, tmp_path):
    def measure_rows_read(n_cars):
        data_dir = tmp_path / str(n_cars)
        observed_at_expr = "TIMESTAMP_NTZ '2025-03-10' AS observed_at"
        history_df = spark.range(0, n_cars, 1, 2).selectExpr(
            "id price_id", "id car_id", observed_at_expr, "500L total_price_yen"
        )
        history_df.write.parquet(f"{data_dir}/prices.parquet")
        streaming.stream_price_changes(spark, str(data_dir), f"{data_dir}/out")
        day_by_car = {
            car_id: (9, 11)[i % 2]
            for i, car_id in enumerate(range(1, n_cars, n_cars // 500))
        }
        new_rows = [
            {
                "price_id": -car_id,
                "car_id": car_id,
                "observed_at": datetime(2025, 3, day),
                "total_price_yen": 400,
            }
            for car_id, day in day_by_car.items()
        ]
        write_rows(data_dir / "prices.parquet/arrivals.parquet", "prices", new_rows)
        with measured(spark, data_dir / "events") as metrics:
            changes_df = streaming.stream_price_changes(
                spark, str(data_dir), f"{data_dir}/out"
            )
        assert sorted(changes_df.select("car_id", "is_cut").collect()) == [
            (car_id, day == 11) for car_id, day in day_by_car.items()
        ]
        return metrics["rows_read"]

    assert measure_rows_read(100_000) < 1.2 * measure_rows_read(10_000)


def test_prices_older_than_retained_state_fall_back_to_full_history(
    spark, tmp_path, out_dir
):
    def make_price(car_id, hour):
        observation = {
            "observed_at": datetime(2025, 3, 9) + timedelta(hours=hour),
            "total_price_yen": rng.choice([400, 500]),
        }
        return {"price_id": 1000 * car_id + hour, "car_id": car_id} | observation

    rng = random.Random(3)
    n_cars = PRICE_HISTORY_DEPTH + 4
    data_dir = write_tables(tmp_path / "data")
    history = [
        make_price(car_id, 2 * step + 1)
        for car_id in range(n_cars)
        for step in range(n_cars - 1)
    ]
    for file_index, rows in enumerate(
        [history, [make_price(car_id, 2 * car_id) for car_id in range(n_cars)]]
    ):
        write_rows(f"{data_dir}/prices.parquet/{file_index}.parquet", "prices", rows)
        changes_df = streaming.stream_price_changes(spark, data_dir, out_dir)
    prices = sorted(
        read_table(spark, data_dir, "prices")
        .select("price_id", "car_id", "total_price_yen")
        .collect()
    )
    expected = [
        (curr[0], prev[2], curr[2])
        for prev, curr in zip(prices, prices[1:])
        if prev[1] == curr[1] and prev[2] != curr[2]
    ]
    assert (
        sorted(
            changes_df.select("price_id", "old_price_yen", "new_price_yen").collect()
        )
        == expected
    )
