"""Streaming jobs over crawl output: landed pages and polled auction lots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import hour_start
from forecourt.operators.copies import deduplicate
from forecourt.plans.crawl.ingest import RAW_PARTITIONS
from forecourt.sites.extract import (
    PAGE_KEY,
    fetch_succeeded,
    is_parsable_page,
    deduplicate_pages,
    extract_page_records,
    extract_page_vehicles,
)
from forecourt.sources.parquet import read_parquet
from forecourt.sources.revisions import MergeOnReadTable
from forecourt.sources.schemas import DOUBLE, PAGE_RECORD_SCHEMA, SITE_FIELDS
from forecourt.sources.tables import (
    link_raw_folder,
    read_stream,
    read_table,
    repartition_if_small,
)
from forecourt.sources.workspace import resolve_output_dir
from forecourt.streaming.runner import FILES_PER_BATCH, build_append_writer, run_streams


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Extract records from the pages of all sites as they land, and quarantine failed fetches.

    Each page is processed independently of its run's crawl plan. State holds only the keys of pages already seen.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    pages = read_stream(spark, data_dir, "landed_pages", files_per_batch)
    parsable_pages = repartition_if_small(
        pages.where(is_parsable_page()),
        sized_like=read_table(spark, data_dir, "landed_pages"),
    )
    writers = {
        "page_records": build_append_writer(
            extract_page_records(extract_page_vehicles(parsable_pages)),
            f"{out_dir}/raw_stream",
            RAW_PARTITIONS,
        ),
        "failed_pages": build_append_writer(
            deduplicate_pages(pages.where(~fetch_succeeded())),
            f"{out_dir}/quarantine/failed_pages",
        ),
    }
    link_raw_folder(spark, data_dir, out_dir, "raw_stream")
    run_streams(spark, writers, out_dir, every)
    records = read_parquet(spark, PAGE_RECORD_SCHEMA, f"{out_dir}/raw_stream")
    raw_price = "if(site = 'auction', price_low, total_price) AS raw_price"
    return records.selectExpr(
        *PAGE_KEY, "pos", "site", "fetched_at", "title", "mileage_km", raw_price
    )


def stream_drop_repeats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_delay_days: int | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate polled auction results, emitting the first arrival of each lot per day.

    By default, records are accepted however late they arrive. `max_delay_days` sets a watermark that bounds
    the state by evicting older days, so records arriving later than that may be dropped.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    fields = SITE_FIELDS["auction"]
    # The state store compares keys byte by byte, so normalize NaNs and signed zeros.
    text_columns = [name for name, dtype in fields.items() if dtype != DOUBLE]
    numeric_keys = {
        f"{name}_key": F.expr(f"nanvl({name} + 0D, double('NaN'))")
        for name in fields
        if name not in text_columns
    }
    time_columns = {
        "scrape_date": F.col("scraped_at").cast("date"),
        "event_time": F.col("scraped_at").cast("timestamp"),
    }
    records = read_stream(
        spark, data_dir, "auction_records", files_per_batch
    ).withColumns(numeric_keys | time_columns)
    watermark = (
        None if max_delay_days is None else ("event_time", f"{max_delay_days + 1} days")
    )
    deduplicated = deduplicate(
        records, ["scrape_date", *text_columns, *numeric_keys], watermark
    )
    lots = deduplicated.select("scrape_date", *fields)
    path = f"{out_dir}/daily_lots"
    run_streams(spark, {"daily_lots": build_append_writer(lots, path)}, out_dir, every)
    return read_parquet(spark, lots.schema, path)


def stream_hourly_crawl_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    late_after_hours: int = 2,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly counts of fetched, failed and late pages per site. Late pages count only toward `n_late`."""
    out_dir = resolve_output_dir(spark, out_dir)
    keys = ["site", "hour_start"]
    pages = read_stream(spark, data_dir, "landed_pages", files_per_batch).select(
        *PAGE_KEY,
        "site",
        hour_start(F.col("fetched_at")).alias("hour_start"),
        (~fetch_succeeded()).alias("has_failed"),
        F.expr("coalesce(length(page_bytes), 0) AS n_bytes"),
        F.expr(
            f"landed_at > fetched_at + INTERVAL {late_after_hours} HOURS AS is_late"
        ),
    )
    hourly_counts = (
        deduplicate_pages(pages)
        .groupBy(*keys)
        .agg(
            F.expr("count_if(NOT is_late) AS n_pages"),
            F.expr("count_if(NOT is_late AND has_failed) AS n_failed"),
            F.expr("sum(if(is_late, 0, n_bytes)) AS n_bytes"),
            F.expr("count_if(is_late) AS n_late"),
        )
    )
    table = MergeOnReadTable(
        spark, f"{out_dir}/hourly_crawl_log", hourly_counts.schema, keys
    )
    writer = hourly_counts.writeStream.outputMode("update").foreachBatch(table.revise)
    run_streams(spark, {"hourly_crawl_log": writer}, out_dir, every)
    return table.current()
