"""Test that late runs and recovered pages are stored exactly once, and that incremental cost scales with new data."""

from pathlib import Path

import pytest

from forecourt.plans import cleaning, crawl
from forecourt.plans import store as jobs
from forecourt.plans.crawl import incremental
from forecourt.sources.tables import read_records, read_table
from tests.support.crawls import page, run, make_valid_card
from tests.support.tables import write_rows, write_tables
from tests.support.work import measured

EMPTY_LOOKUP_TABLES = {"makers": [], "prefectures": []}


def test_single_call_ingests_new_files_in_multiple_batches(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(incremental, "FILES_PER_INCREMENT", 2)
    input_dir = write_tables(tmp_path, crawl_runs=[run(1)])
    for file_no, landed_page in enumerate(
        [page(1, 2), page(1, 1), page(1, 1), page(1, 2), page(1, 3)]
    ):
        write_rows(
            f"{input_dir}/landed_pages.parquet/{file_no}.parquet",
            "landed_pages",
            [landed_page],
        )
    released_df = crawl.ingest_landed_until(spark, input_dir, out_dir).select(
        "page_no", "call_no"
    )
    assert (
        sorted(released_df.collect()) == [(1, 1), (2, 1), (3, 1)]
        and read_records(spark, out_dir).count() == 3
    )


def test_incremental_load_cost_stays_bounded_when_store_grows_10x(spark, tmp_path):
    def measure_incremental_load(n_cars):
        input_dir = write_tables(
            tmp_path / str(n_cars), crawl_runs=[run(1)], **EMPTY_LOOKUP_TABLES
        )
        car_exprs = [
            "id car_id",
            "'car ' || id title",
            "2020 model_year",
            "id mileage_km",
        ]
        spark.range(n_cars).selectExpr(*car_exprs).write.parquet(
            f"{input_dir}/cars.parquet"
        )
        price_exprs = [
            "id price_id",
            "id DIV 50 car_id",
            "TIMESTAMP_NTZ '2025-03-01' observed_at",
            "1L total_price_yen",
        ]
        spark.range(50 * n_cars).selectExpr(*price_exprs).write.parquet(
            f"{input_dir}/prices.parquet"
        )
        for page_no in (1, 2):
            landed_page = page(1, page_no, html=make_valid_card(f"new {page_no}"))
            write_rows(
                f"{input_dir}/landed_pages.parquet/{page_no}.parquet",
                "landed_pages",
                [landed_page],
            )
            with measured(spark, Path(input_dir, f"events {page_no}")) as metrics:
                jobs.new_pages_to_store(
                    spark, input_dir, f"{input_dir}/out", cutoffs=()
                )
        for table, key, n_rows in (
            ("cars", "car_id", n_cars),
            ("prices", "price_id", 50 * n_cars),
        ):
            assert (
                read_table(spark, f"{input_dir}/out/store", table)
                .where(f"{key} >= {n_rows}")
                .distinct()
                .count()
                == 2
            )
        return metrics

    small_metrics = measure_incremental_load(5_000)
    large_metrics = measure_incremental_load(50_000)
    assert large_metrics["rows_shuffled"] < 1.2 * small_metrics["rows_shuffled"] < 5_000
    assert (
        large_metrics["rows_read"] < 10 * 50_000
    )  # Allows a few scans of cars, but none of the 2.5M price rows


def test_cleaning_output_is_independent_of_run_id_magnitude(spark, tmp_path):
    def ingest_and_clean(first_id):
        run_ids = [first_id + n for n in range(6)]
        duplicate_cards = make_valid_card("car") * 2
        pages = [
            page(run_id, n, day=10 - n + run_id - first_id, html=duplicate_cards)
            for run_id in run_ids
            for n in (1, 2)
        ]
        input_dir = write_tables(
            tmp_path / str(first_id),
            crawl_runs=map(run, run_ids),
            landed_pages=pages,
            **EMPTY_LOOKUP_TABLES,
        )
        crawl.ingest_portal_runs(spark, input_dir, f"{input_dir}/out")
        sorted_records = (
            read_records(spark, f"{input_dir}/out").orderBy("record_id").collect()
        )
        assert len({row.record_id for row in sorted_records}) == 24
        assert [row.scraped_at for row in sorted_records[::2]] == [
            landed_page["fetched_at"] for landed_page in pages
        ]
        return (
            cleaning.clean_listings(spark, f"{input_dir}/out")
            .drop("record_id")
            .collect()
        )

    assert ingest_and_clean(1_764_547_200_000) == ingest_and_clean(1)
