"""Ingestion progress counters, collected as observed metrics to avoid a second pass over the pages."""

import logging
import math
from collections import Counter
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forecourt.plans.crawl.ingest import RAW_PARTITIONS, accepted_records
from forecourt.plans.crawl.runs import is_before_stop, parse_runs
from forecourt.session import create_small_df
from forecourt.sites.extract import DEFAULT_MAX_LOTS, fetch_succeeded
from forecourt.sources import files
from forecourt.sources.parquet import replace_rows
from forecourt.sources.schemas import BIGINT, STRING, schema
from forecourt.sources.tables import SITES, link_raw_folder, read_table
from forecourt.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)


def _page_counts() -> dict[str, Column]:
    """Map each per-site counter name to the expression for its increment per planned page."""
    return {
        "pages_landed": F.lit(True),
        "pages_failed": ~fetch_succeeded(),
        "pages_accepted": is_before_stop(),
        "pages_empty": is_before_stop() & (F.col("n_records") == 0),
        "n_records": F.when(is_before_stop(), F.col("n_records")),
    }


def records_with_metrics(
    planned_pages: DataFrame, observation: Observation
) -> DataFrame:
    """Return the records from accepted pages. The action that computes them also collects `<site>.<counter>` metrics."""
    counters = (
        F.sum(F.when(F.col("site") == site, increment.cast("bigint"))).alias(
            f"{site}.{name}"
        )
        for site in SITES
        for name, increment in _page_counts().items()
    )
    return accepted_records(planned_pages.observe(observation, *counters))


def _split_runs_by_id_range(runs: DataFrame, runs_per_step: int) -> list[DataFrame]:
    """Split runs into `run_id` ranges, which let page scans skip the files of other runs.

    Range sizes are approximate, but every run falls in exactly one range.
    """
    n_runs, min_run_id = runs.agg(F.count("*"), F.min("run_id")).first()
    if not n_runs:
        return []
    n_steps = math.ceil(n_runs / runs_per_step)
    upper_bounds = runs.agg(
        F.percentile_approx("run_id", [(step + 1) / n_steps for step in range(n_steps)])
    ).first()[0]
    id_ranges = pairwise([min_run_id - 1, *sorted(set(upper_bounds))])
    return [
        runs.where(F.col("run_id").between(prev_upper + 1, upper))
        for prev_upper, upper in id_ranges
    ]


def ingest_with_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    runs_per_step: int = 500_000,
    max_lots_per_page: int | None = DEFAULT_MAX_LOTS,
) -> DataFrame:
    """Ingest the runs from all sites into `raw` and return page and record counts per site.

    The counts are the `scrape_logs` totals, plus counts of accepted pages and of accepted pages with no vehicles.
    After every `runs_per_step` runs, the running totals are logged and written to `logs/ingest_counters.json`.
    They are collected in the stage that writes the records, where retried tasks are not double-counted.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    totals = Counter()
    runs, pages = (
        read_table(spark, data_dir, name) for name in ("crawl_runs", "landed_pages")
    )
    batches = _split_runs_by_id_range(runs, runs_per_step)
    for step_no, batch in enumerate(batches, start=1):
        observation = Observation()
        records = materialize(
            records_with_metrics(
                parse_runs(batch, pages, max_lots=max_lots_per_page)[1], observation
            )
        )
        replace_rows(records, f"{out_dir}/raw", RAW_PARTITIONS, batch.select("run_id"))
        link_raw_folder(spark, data_dir, out_dir, "raw")

        totals.update({name: count or 0 for name, count in observation.get.items()})
        progress = {"steps_done": step_no, "n_steps": len(batches), "counters": totals}
        files.write_json(spark, f"{out_dir}/logs/ingest_counters.json", progress)
        log.info(
            "step %d of %d: %s",
            step_no,
            len(batches),
            {site: totals[f"{site}.n_records"] for site in SITES},
        )

    rows = [
        (site, *(totals[f"{site}.{name}"] for name in _page_counts())) for site in SITES
    ]
    return create_small_df(
        spark, rows, schema(site=STRING, **dict.fromkeys(_page_counts(), BIGINT))
    )
