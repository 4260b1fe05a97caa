"""Extract raw records from the landed pages of registered crawls.

The output folder of an ingestion is itself a data folder, so any cleaning job can read the records from it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.ordered import with_row_number
from forecourt.plans.crawl.runs import is_before_stop, parse_runs
from forecourt.session import run_concurrently
from forecourt.sites.extract import PAGE_KEY, DEFAULT_MAX_LOTS, extract_page_records
from forecourt.sources.parquet import replace_rows
from forecourt.sources.schemas import SITE_FIELDS
from forecourt.sources.store import Store
from forecourt.sources.tables import SITES, link_raw_folder, read_records, read_table
from forecourt.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

RAW_PARTITIONS = ("site", "fetch_date")


def accepted_records(
    planned_pages: DataFrame, sites: tuple[str, ...] = SITES, thousands: bool = False
) -> DataFrame:
    """Extract raw records from the pages that precede their run's stop page."""
    return extract_page_records(
        planned_pages.where(is_before_stop() & (F.col("n_records") > 0)),
        sites,
        thousands,
    )


def _site_field_casts(site: str) -> list[str]:
    return [
        f"CAST({name} AS {data_type.simpleString()}) AS {name}"
        for name, data_type in SITE_FIELDS[site].items()
    ]


def _save_run_results(
    site: str,
    runs: DataFrame,
    planned_pages: DataFrame,
    problems: DataFrame,
    data_dir: str,
    out_dir: str | None,
) -> DataFrame:
    """Replace the runs' raw records and problem log entries, and return their records."""
    spark, out_dir = runs.sparkSession, resolve_output_dir(runs.sparkSession, out_dir)
    run_ids = runs.select("run_id")
    log_path = f"{out_dir}/logs/{site}_problems"
    records, n_problems = run_concurrently(
        spark,
        [
            lambda: replace_rows(
                accepted_records(planned_pages, (site,)),
                f"{out_dir}/raw",
                RAW_PARTITIONS,
                run_ids,
            ),
            lambda: replace_rows(problems, log_path, ["problem"], run_ids).count(),
        ],
    )
    link_raw_folder(spark, data_dir, out_dir, "raw")
    if n_problems:
        log.warning(
            "reading stopped early at %d %s pages; they are listed in %s",
            n_problems,
            site,
            log_path,
        )
    return records.selectExpr(*PAGE_KEY, "pos", *_site_field_casts(site))


def _ingest_retail_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None, site: str
) -> DataFrame:
    runs = read_table(spark, data_dir, "crawl_runs").where(F.col("site") == site)
    extents, planned_pages = parse_runs(
        runs, read_table(spark, data_dir, "landed_pages"), [site]
    )
    stop_pages = extents.selectExpr(
        "run_id", "stop_page AS page_no", "stop_reason AS problem"
    ).dropna()
    return _save_run_results(site, runs, planned_pages, stop_pages, data_dir, out_dir)


def ingest_portal_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract and save one record per card of each portal run, up to the run's first failed page."""
    return _ingest_retail_runs(spark, data_dir, out_dir, "portal")


def ingest_market_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract and save one record per card of each marketplace run, up to the run's first failed page."""
    return _ingest_retail_runs(spark, data_dir, out_dir, "market")


def ingest_auction_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_lots_per_page: int | None = DEFAULT_MAX_LOTS,
) -> DataFrame:
    """Extract and save one record per lot and fetch of each auction run.

    The log lists each page that has no data table, is truncated at a malformed row pair, or exceeds `max_lots_per_page`.
    """
    runs = read_table(spark, data_dir, "crawl_runs").where(F.col("site") == "auction")
    _, planned_pages = parse_runs(
        runs,
        read_table(spark, data_dir, "landed_pages"),
        ["auction"],
        max_lots_per_page,
    )
    planned_pages = materialize(planned_pages)
    problem = """CASE WHEN n_pairs IS NULL THEN 'no_data_table'
                      WHEN n_records < n_lots THEN 'too_many_lots'
                      WHEN n_lots < n_pairs THEN 'bad_pair' END AS problem"""
    problems = planned_pages.selectExpr(
        *PAGE_KEY, problem, "n_records", "n_pairs"
    ).dropna(subset=["problem"])
    return _save_run_results(
        "auction", runs, planned_pages, problems, data_dir, out_dir
    )


def ingest_all_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thousands: bool = True,
    max_lots_per_page: int | None = None,
) -> DataFrame:
    """Extract the runs of all three sites in one pass, and publish them as the input tables for cleaning.

    The record tables in `store` are replaced by this crawl's, so `clean_listings` and `store_new_crawl`
    can use that store as their data folder. Each run maps to one `file_id`, and each site's records are numbered
    by run, page and position. By default every lot is read and '1,280' parses as 1280; without `thousands` it is 1.
    """
    runs, pages = (
        read_table(spark, data_dir, name) for name in ("crawl_runs", "landed_pages")
    )
    _, planned_pages = parse_runs(runs, pages, max_lots=max_lots_per_page)
    records = materialize(accepted_records(planned_pages, thousands=thousands))

    def build_record_table(site: str) -> DataFrame:
        numbered = with_row_number(
            records.where(F.col("site") == site),
            ["site"],
            [*PAGE_KEY, "pos"],
            "record_id",
        )
        return numbered.selectExpr(
            "record_id",
            "run_id AS file_id",
            "fetched_at AS scraped_at",
            *_site_field_casts(site),
        )

    store = Store.open(
        spark, f"{resolve_output_dir(spark, out_dir)}/store", start_from=data_dir
    )
    store.publish(
        replace={f"{site}_records": build_record_table(site) for site in SITES}
    )
    return read_records(spark, store.folder)
