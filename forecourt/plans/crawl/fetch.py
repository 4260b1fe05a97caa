"""Fetch the planned pages for registered crawl runs."""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import local_time
from forecourt.operators.ordered import with_row_number
from forecourt.operators.ranking import keep_first
from forecourt.plans.crawl.runs import explode_planned_pages
from forecourt.session import create_small_df
from forecourt.sites.extract import PAGE_KEY
from forecourt.sources import files
from forecourt.sources.http import RateLimitedClient, fetch_pages, is_reachable
from forecourt.sources.parquet import read_parquet
from forecourt.sources.schemas import TABLE_SCHEMAS
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

LOOKUPS_PER_TASK = 5_000

# Transient failures worth retrying: no response, request timeout, rate limiting or a server error.
_IS_RETRYABLE = "http_status IS NULL OR http_status IN (408, 429) OR http_status >= 500"


def _read_or_empty(spark: SparkSession, path: str) -> DataFrame:
    schema = TABLE_SCHEMAS["landed_pages"]
    return (
        read_parquet(spark, schema, path)
        if files.exists(spark, path)
        else create_small_df(spark, [], schema)
    )


def _land_batch(
    batch: DataFrame, client: RateLimitedClient, landed_path: str, failed_path: str
) -> bool:
    """Fetch and write a batch of pages, and return whether any site responded."""
    fetched = materialize(fetch_pages(batch, client)).withColumn(
        "landed_at", local_time(datetime.now())
    )
    fetched.where(_IS_RETRYABLE).write.mode("append").parquet(failed_path)
    fetched.where(f"NOT ({_IS_RETRYABLE})").write.mode("append").parquet(landed_path)
    return not fetched.where("http_status IS NOT NULL").isEmpty()


def _filter_reachable(
    pending: DataFrame, client: RateLimitedClient, failed_path: str
) -> DataFrame:
    """Resolve each page's host in parallel, write the failures and return the reachable pages."""
    repartitioned = pending.select(*PAGE_KEY, "site", "url").repartition(
        math.ceil(pending.count() / LOOKUPS_PER_TASK), *PAGE_KEY
    )
    check_columns = {
        "is_reachable": is_reachable(F.col("url"), client),
        "fetched_at": local_time(datetime.now()),
    }
    checked = materialize(
        repartitioned.sortWithinPartitions(*PAGE_KEY).withColumns(check_columns)
    )
    unreachable = checked.where("NOT is_reachable").drop("is_reachable")
    empty_df = create_small_df(pending.sparkSession, [], TABLE_SCHEMAS["landed_pages"])
    failures = empty_df.unionByName(unreachable, allowMissingColumns=True)
    failures.withColumn("landed_at", local_time(datetime.now())).write.mode(
        "append"
    ).parquet(failed_path)
    return checked.where("is_reachable").select(*PAGE_KEY, "site", "url")


def _assign_batches(pages: DataFrame, pages_per_batch: int) -> tuple[DataFrame, int]:
    """Add a `batch` number to each page, and return the pages and the number of batches.

    Pages are sorted by `batch` within partitions so that a scan for one batch can skip the others.
    """
    pages = with_row_number(pages, ["site"], PAGE_KEY, "turn").withColumn(
        "batch", F.ceil(F.col("turn") / pages_per_batch)
    )
    pages = materialize(pages.sortWithinPartitions("batch"))
    return pages, pages.agg(F.max("batch")).first()[0] or 0


def land_pages(
    pages: DataFrame,
    out_dir: str,
    client: RateLimitedClient,
    pages_per_batch: int = 500,
) -> DataFrame:
    """Make one request for each page not yet landed in `out_dir`, and return the latest response for every page.

    Non-retryable responses are appended to `landed_pages.parquet`, and transient failures to `logs/failed_fetches`.
    The politeness policy allows one request at a time per site, so sites are fetched in parallel, each in sequential
    batches. Each batch is written before the next starts, so executor loss or a restart repeats at most one batch.

    Pages with unresolvable hosts need no request and can bypass the rate limit. After the first batch with no
    responses, all such pages are marked as failed at once, and only the remaining pages are batched again.
    """
    spark = pages.sparkSession
    landed_path = f"{out_dir}/landed_pages.parquet"
    failed_path = f"{out_dir}/logs/failed_fetches"
    pending = materialize(
        pages.join(_read_or_empty(spark, landed_path), PAGE_KEY, "left_anti")
    )
    pending, n_batches = _assign_batches(pending, pages_per_batch)

    batch_no, hosts_checked = 0, False
    while (batch_no := batch_no + 1) <= n_batches:
        has_response = _land_batch(
            pending.where(F.col("batch") == batch_no), client, landed_path, failed_path
        )
        log.info("fetched batch %d of %d", batch_no, n_batches)
        if not (has_response or hosts_checked) and batch_no < n_batches:
            pending, n_batches = _assign_batches(
                _filter_reachable(
                    pending.where(F.col("batch") > batch_no), client, failed_path
                ),
                pages_per_batch,
            )
            batch_no, hosts_checked = 0, True
    failures = _read_or_empty(spark, failed_path).join(
        _read_or_empty(spark, landed_path), PAGE_KEY, "left_anti"
    )
    latest_first = local_time(datetime.now()) - F.col("fetched_at")
    return _read_or_empty(spark, landed_path).unionByName(
        keep_first(failures, PAGE_KEY, [latest_first])
    )


def fetch_planned_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_attempts: int = 1,
    pages_per_batch: int = 500,
    client: RateLimitedClient | None = None,
) -> DataFrame:
    """Fetch every planned page, three seconds apart per site, and land it in `landed_pages.parquet`.

    A page without a whole answer within 30 seconds has a null status. Such a page, and one that the site is
    too busy for, does not land: it is requested up to `n_attempts` times, and again by every later call.
    Pages that have landed are never fetched again. Returns one row per page. Run this job without
    speculative execution.
    """
    planned_pages = explode_planned_pages(read_table(spark, data_dir, "crawl_runs"))
    out_dir = resolve_output_dir(spark, out_dir)
    for _ in range(max(n_attempts, 1)):
        pages = land_pages(
            planned_pages, out_dir, client or RateLimitedClient(), pages_per_batch
        )
    return pages
