"""Test that parsing uses all cores even though pages that land together share few files. All pages are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from forecourt.operators.balance import is_skewed
from forecourt.plans import store
from forecourt.plans.crawl import incremental
from forecourt.sources.tables import read_table
from tests.support.crawls import page, run
from tests.support.tables import write_tables


@pytest.mark.parametrize(
    "kept, expected", [("id % 3 = 0", False), ("id < 300", True), ("false", False)]
)
def test_detects_partition_skew_after_filter(spark, kept, expected):
    assert (
        is_skewed(spark.range(1_200, numPartitions=12).where(kept), n_cores=8)
        is expected
    )


def test_ingestion_repartitions_pages_from_one_file_across_all_cores(
    spark, tmp_path, out_dir, monkeypatch
):
    def record_sizes_and_parse(pages_df, parse=incremental.with_vehicles):
        partition_sizes.extend(
            row["count"]
            for row in pages_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return parse(pages_df)

    partition_sizes = []
    n_cores = spark.sparkContext.defaultParallelism
    landed_pages = [
        page(run_id, day, day=day) for run_id in range(40 * n_cores) for day in (1, 2)
    ]
    pages_df = read_table(
        spark, write_tables(tmp_path / "all", landed_pages=landed_pages), "landed_pages"
    )
    input_dir = write_tables(
        tmp_path / "data", crawl_runs=[run(run_id) for run_id in range(40 * n_cores)]
    )
    for page_no, n_files in ((1, 1), (2, n_cores)):
        batch_df = pages_df.where(F.col("page_no") == page_no).repartition(n_files)
        batch_df.write.mode("append").parquet(f"{input_dir}/landed_pages.parquet")

    monkeypatch.setattr(incremental, "with_vehicles", record_sizes_and_parse)
    released_df = incremental.ingest_landed_until(
        spark, input_dir, out_dir, until=datetime(2025, 12, 2)
    )
    assert (
        released_df.where("page_no = 1 AND n_records = 1").count()
        == sum(partition_sizes)
        == 40 * n_cores
    )
    assert len(partition_sizes) == n_cores and max(partition_sizes) < 80


def test_backfill_repartitions_large_file_across_all_cores(
    spark, tmp_path, out_dir, monkeypatch
):
    def record_sizes_and_abort(pages_df):
        partition_sizes.extend(
            row["count"]
            for row in pages_df.groupBy(F.spark_partition_id()).count().collect()
        )
        raise InterruptedError

    partition_sizes = []
    n_cores = spark.sparkContext.defaultParallelism
    landed_pages = [page(run_id, 1) for run_id in range(40 * n_cores)]
    pages_df = read_table(
        spark, write_tables(tmp_path / "all", landed_pages=landed_pages), "landed_pages"
    )
    input_dir = write_tables(
        tmp_path / "data",
        crawl_runs=[run(run_id, page_count=2) for run_id in range(40 * n_cores)],
    )
    for batch_df in (
        pages_df.where(f"run_id >= {n_cores}").coalesce(1),
        pages_df.where(f"run_id < {n_cores}").repartition(n_cores),
    ):
        batch_df.write.mode("append").parquet(f"{input_dir}/landed_pages.parquet")

    monkeypatch.setattr(incremental, "with_vehicles", record_sizes_and_abort)
    with pytest.raises(InterruptedError):
        store.backfill_store(spark, input_dir, out_dir)
    assert sum(partition_sizes) == 40 * n_cores and max(partition_sizes) < 80
