"""Compute the pages that each crawl run plans to fetch and where the run stopped.

A retail run fetches pages 1 to `page_count` - 1 and stops at the first failure. An auction run fetches
one URL `page_count` times and never stops early. None of this requires reading page bodies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import MAX_BROADCAST_KEYS, lookup_join
from forecourt.session import get_shuffle_partitions
from forecourt.sites.extract import (
    PAGE_KEY,
    DEFAULT_MAX_LOTS,
    fetch_succeeded,
    extract_page_vehicles,
)
from forecourt.sources.tables import (
    RETAIL_SITES,
    SITES,
    read_table,
    repartition_if_small,
)
from forecourt.sources.workspace import materialize

PAGES_PER_BLOCK = 10_000


def is_retail() -> Column:
    """Return whether the row belongs to the portal or the marketplace."""
    return F.col("site").isin(*RETAIL_SITES)


def planned_page_count() -> Column:
    """Return the number of pages a run plans to fetch, or 0 for an unknown site."""
    count = F.greatest("page_count", F.lit(0))
    planned = F.when(is_retail(), count - 1).when(F.col("site") == "auction", count)
    return F.greatest(planned, F.lit(0)).cast("bigint")


def explode_planned_pages(runs: DataFrame) -> DataFrame:
    """Return one row per run and planned page, with its URL. Long runs are distributed across tasks in blocks."""
    blocks = (
        runs.withColumn("last", planned_page_count())
        .where("last > 0")
        .selectExpr("*", f"explode(sequence(1, last, {PAGES_PER_BLOCK})) AS first")
        .repartition(
            get_shuffle_partitions(runs.sparkSession), "run_id", "first"
        )  # explicit count prevents AQE coalescing
    )
    pages = blocks.selectExpr(
        "*",
        f"explode(sequence(first, least(last, first + {PAGES_PER_BLOCK - 1}))) AS n",
    )
    url = """CASE WHEN site = 'portal' AND n > 1 THEN replace(base_url, '.html', n || '.html')
                  WHEN site = 'market' THEN base_url || '?page=' || n
                  ELSE base_url END AS url"""
    return pages.selectExpr("run_id", "int(n) AS page_no", "site", url)


def _classify_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Return the status and `outcome` of each landed row: ok, no_response or http_error."""
    outcome = F.when(fetch_succeeded(), "ok").when(
        F.col("http_status").isNull(), "no_response"
    )
    return pages.select(
        *PAGE_KEY, "http_status", outcome.otherwise("http_error").alias("outcome")
    )


def compute_run_extents(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each run with its `site`, `pages_planned` and, if it stopped early, `stop_page` and `stop_reason`.

    A run can only stop at page 1, at a landed page or right after one, so there is no need to explode its plan.
    """
    landed_or_next = (
        "stack(2, bigint(page_no), outcome, page_no + 1L, NULL) AS (page_no, outcome)"
    )
    first_bad_pages = (
        _classify_fetch_outcomes(pages.where("page_no >= 1"))
        .selectExpr("run_id", landed_or_next)
        .unionByName(
            runs.selectExpr("run_id", "1L AS page_no"), allowMissingColumns=True
        )
        .groupBy(*PAGE_KEY)
        .agg(F.coalesce(F.max("outcome"), F.lit("missing")).alias("outcome"))
        .where("outcome <> 'ok'")
        .groupBy("run_id")
        .agg(
            F.min("page_no").alias("page_no"),
            F.min_by("outcome", "page_no").alias("outcome"),
        )
    )
    has_stopped = is_retail() & (F.col("page_no") <= planned_page_count())
    return runs.join(first_bad_pages, "run_id", "left").select(
        "run_id",
        "site",
        planned_page_count().alias("pages_planned"),
        F.when(has_stopped, F.col("page_no")).cast("int").alias("stop_page"),
        F.when(has_stopped, F.col("outcome")).alias("stop_reason"),
    )


def join_run_extents(pages: DataFrame, extents: DataFrame) -> DataFrame:
    """Join pages to their run's extent and site, keeping only planned pages.

    A page whose site differs from its run's is kept but yields no records.
    """
    # An inner join would let Spark broadcast the pages, whose size it badly underestimates from the compressed files.
    joined = lookup_join(
        pages.withColumnRenamed("site", "page_site"), extents, ["run_id"]
    )
    n_records = F.when(
        F.col("page_site") == F.col("site"), F.col("n_records")
    ).otherwise(0)
    return joined.where("page_no BETWEEN 1 AND coalesce(pages_planned, 0)").withColumn(
        "n_records", n_records
    )


def is_before_stop() -> Column:
    """Return whether the page precedes its run's stop page; always true if the run did not stop early."""
    return F.expr("stop_page IS NULL OR page_no < stop_page")


def _prune_pages(
    pages: DataFrame, extents: DataFrame, n_runs: int, lowest: int, highest: int
) -> DataFrame:
    """Skip other runs' files, drop unplanned pages and null out bodies from the stop page on, before any shuffle.

    With too many runs to broadcast, only the run ID range filter is applied, and `join_run_extents` does the rest.
    """
    pages = pages.where(F.col("run_id").between(lowest, highest))
    if n_runs > MAX_BROADCAST_KEYS:
        return repartition_if_small(pages)
    joined = pages.join(
        F.broadcast(extents.select("run_id", "pages_planned", "stop_page")), "run_id"
    )
    planned = joined.where("page_no BETWEEN 1 AND pages_planned")
    pruned = planned.withColumn(
        "page_bytes", F.when(is_before_stop(), F.col("page_bytes"))
    )
    return repartition_if_small(pruned.select(*pages.columns), sized_like=pages)


def parse_runs(
    runs: DataFrame,
    pages: DataFrame,
    sites: Sequence[str] = SITES,
    max_lots: int | None = DEFAULT_MAX_LOTS,
) -> tuple[DataFrame, DataFrame]:
    """Return the runs' extents and their planned pages. Vehicles are parsed only from pages before the stop page."""
    observation = Observation()
    metrics = ("count(*) AS n_runs", "min(run_id) AS lowest", "max(run_id) AS highest")
    extents = materialize(
        compute_run_extents(runs, pages).observe(observation, *map(F.expr, metrics))
    )
    if set(sites) != set(SITES):
        pages = pages.where(F.col("site").isin(*sites))
    return extents, join_run_extents(
        extract_page_vehicles(
            _prune_pages(pages, extents, **observation.get), sites, max_lots
        ),
        extents,
    )


def unfetched_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the planned pages that failed or never landed, with their URL, status and `outcome`."""
    planned = explode_planned_pages(runs).join(
        _classify_fetch_outcomes(pages).distinct(), PAGE_KEY, "left"
    )
    return planned.fillna("missing", ["outcome"]).where("outcome <> 'ok'")


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every planned fetch of the registered crawls, with its URL."""
    return explode_planned_pages(read_table(spark, data_dir, "crawl_runs"))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the planned pages that failed or never landed; `stops_run` flags those that block a retail run."""
    runs, pages = (
        read_table(spark, data_dir, name) for name in ("crawl_runs", "landed_pages")
    )
    unfetched = lookup_join(
        unfetched_pages(runs, pages),
        compute_run_extents(runs, pages).select("run_id", "stop_page"),
        ["run_id"],
    )
    return unfetched.selectExpr(
        *PAGE_KEY,
        "site",
        "url",
        "outcome AS reason",
        "http_status",
        "page_no <=> stop_page AS stops_run",
    )
