"""Backfill gaps in crawls: retry failed and missing pages, and ingest the pages they were blocking."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import local_time
from forecourt.operators.joins import broadcast_if_small, lookup_join
from forecourt.plans.crawl.fetch import land_pages
from forecourt.plans.crawl.ingest import RAW_PARTITIONS, accepted_records
from forecourt.plans.crawl.monitoring import run_log, save_run_log
from forecourt.plans.crawl.runs import parse_runs, unfetched_pages
from forecourt.session import run_concurrently
from forecourt.sites.extract import PAGE_KEY, fetch_succeeded, deduplicate_pages
from forecourt.sources.http import RateLimitedClient
from forecourt.sources.parquet import replace_rows
from forecourt.sources.schemas import TABLE_SCHEMAS
from forecourt.sources.store import Store
from forecourt.sources.tables import (
    RECOVERED_PAGES,
    link_raw_folder,
    upsert_pages,
    read_table,
)
from forecourt.sources.workspace import materialize, resolve_output_dir

AnswerSource = Literal["archive", "web"]


def replay_archive(pending: DataFrame, archive: DataFrame) -> DataFrame:
    """Recover each pending page from the latest successful fetch of its URL in any run."""
    successes = archive.where(fetch_succeeded()).join(pending, "url", "left_semi")
    latest = successes.groupBy("url").agg(
        F.max(F.struct("fetched_at", *PAGE_KEY)).alias("fetch")
    )
    latest_keys = broadcast_if_small(
        materialize(latest.select("fetch.run_id", "fetch.page_no"))
    )
    responses = deduplicate_pages(
        archive.join(latest_keys, PAGE_KEY, "left_semi")
    ).drop(*PAGE_KEY, "site")
    recovered = lookup_join(
        pending, responses.hint("merge"), ["url"], "inner"
    )  # never broadcast page bodies
    return recovered.withColumn("landed_at", local_time(datetime.now())).select(
        *archive.columns
    )


@dataclass(frozen=True)
class Recovery:
    """Recovery state: a data folder's original pages (`given`) and the output store of recovered pages (`folder`)."""

    given: DataFrame
    folder: Store

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, out_dir: str) -> "Recovery":
        """Load the recovery state, resuming from any earlier calls."""
        return cls(
            read_table(spark, data_dir, "landed_pages"),
            Store.open(spark, out_dir, start_from=data_dir),
        )

    def recovered(self) -> DataFrame:
        """Return the pages recovered so far."""
        return self.folder.read_or_empty(RECOVERED_PAGES, TABLE_SCHEMAS["landed_pages"])

    def request(
        self, runs: DataFrame, source: AnswerSource, client: RateLimitedClient | None
    ) -> tuple[DataFrame, DataFrame]:
        """Retry each pending page of the runs once; return the pending pages and the responses with status 200."""
        pending = unfetched_pages(runs, upsert_pages(self.given, self.recovered()))
        pending = materialize(pending.select(*PAGE_KEY, "site", "url"))
        if source == "archive":
            return pending, materialize(replay_archive(pending, self.given))
        attempts = Store.open(runs.sparkSession, f"{self.folder.folder}/recovery")
        fetched = land_pages(
            pending,
            f"{attempts.folder}/requests-{attempts.version + 1}",
            client or RateLimitedClient(),
        )
        return pending, materialize(
            fetched.where(fetch_succeeded()).join(pending, PAGE_KEY, "left_semi")
        )

    def publish(self, responses: DataFrame, source: AnswerSource) -> None:
        """Publish the responses to the output folder. For `web`, bump the attempt version so the next call refetches."""
        spark = responses.sparkSession
        if not responses.isEmpty():
            latest = Store.open(spark, self.folder.folder)
            (latest if latest.version else self.folder).publish(
                append={RECOVERED_PAGES: responses}
            )
        if source == "web":
            Store.open(spark, f"{self.folder.folder}/recovery").link({})


def _ingest_repaired(runs: DataFrame, pages: DataFrame, out_dir: str) -> DataFrame:
    """Replace the runs' pages, records and log entries in the output folder, and return the log entries."""
    run_ids = runs.select("run_id")
    with_fetch_date = deduplicate_pages(pages).withColumn(
        "fetch_date", F.to_date("fetched_at")
    )
    pages = replace_rows(
        with_fetch_date, f"{out_dir}/repaired_pages", ["fetch_date"], run_ids
    ).drop("fetch_date")
    extents, planned_pages = parse_runs(runs, pages)
    planned_pages = materialize(planned_pages)
    replace_rows(
        accepted_records(planned_pages), f"{out_dir}/raw", RAW_PARTITIONS, run_ids
    )
    return save_run_log(run_log(extents, planned_pages), runs, out_dir)


def recover_failed_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: AnswerSource = "archive",
    client: RateLimitedClient | None = None,
) -> DataFrame:
    """Retry each failed or missing page once, re-ingest the affected runs, and report the records gained per run.

    The `archive` source reuses pages landed by any run for the same URL and makes no requests. The `web` source fetches
    through `client`, three seconds apart per site. A page without a 200 response stays pending. Responses are
    published last, so an interrupted call is safe to rerun, and a recovered page is never requested again.

    The output folder is a data folder whose `landed_pages` table holds the repaired pages.
    """
    out_dir, runs = resolve_output_dir(spark, out_dir), read_table(
        spark, data_dir, "crawl_runs"
    )
    recovery = Recovery.open(spark, data_dir, out_dir)
    (pending, responses), original_pages = (
        recovery.request(runs, source, client),
        recovery.given,
    )

    runs = materialize(runs.join(pending, "run_id", "left_semi"))
    pages = original_pages.join(
        broadcast_if_small(runs.select("run_id")), "run_id", "left_semi"
    )
    repaired = upsert_pages(
        pages,
        recovery.recovered().join(runs, "run_id", "left_semi").unionByName(responses),
    )
    log_after, log_before = run_concurrently(
        spark,
        [
            partial(_ingest_repaired, runs, repaired, out_dir),
            lambda: materialize(run_log(*parse_runs(runs, original_pages))),
        ],
    )
    link_raw_folder(spark, data_dir, out_dir, "raw")
    recovery.publish(responses, source)

    retries_by_run = pending.join(
        responses.select(*PAGE_KEY, "http_status"), PAGE_KEY, "left"
    ).groupBy("run_id")
    retry_counts = retries_by_run.agg(
        F.count("*").alias("n_requested"), F.count("http_status").alias("n_recovered")
    )
    report = retry_counts.join(log_after, "run_id").join(
        log_before.selectExpr("run_id", "n_records AS n_before"), "run_id"
    )
    n_gained = "n_records - n_before AS n_gained"
    return report.selectExpr(
        "run_id",
        "site",
        "n_requested",
        "n_recovered",
        "stop_page",
        "n_records",
        n_gained,
    )
