"""Incrementally ingest pages as they land, producing the same records as a batch ingestion of completed runs.

A retail page is only released once all preceding pages of its run have landed successfully. Until then it is buffered,
already parsed, pending a late-arriving page, a successful retry of a failed page, or the registration of its run. Each
call processes only the runs affected by one of these events.
"""

import math
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.dates import local_time
from forecourt.operators.balance import is_skewed
from forecourt.operators.joins import broadcast_if_small, lookup_join, make_key_filter
from forecourt.operators.ordered import with_running_aggregates
from forecourt.operators.ranking import keep_first
from forecourt.plans.crawl.ingest import RAW_PARTITIONS
from forecourt.plans.crawl.runs import is_before_stop, is_retail, compute_run_extents
from forecourt.session import create_small_df
from forecourt.sites.extract import (
    PAGE_KEY,
    fetch_succeeded,
    extract_page_records,
    with_vehicles,
)
from forecourt.sources import files
from forecourt.sources.parquet import read_parquet, write_table
from forecourt.sources.schemas import (
    BIGINT,
    INT,
    LOCAL_TIME,
    STRING,
    TABLE_SCHEMAS,
    schema,
)
from forecourt.sources.store import Store
from forecourt.sources.tables import (
    RECOVERED_PAGES,
    REREAD_PAGES,
    link_raw_folder,
    read_table,
)
from forecourt.sources.workspace import materialize, resolve_output_dir

RELEASED_PAGES_SCHEMA = schema(
    run_id=BIGINT,
    page_no=INT,
    site=STRING,
    ready_at=LOCAL_TIME,
    call_no=INT,
    n_records=BIGINT,
)
SEEN_PAGES_SCHEMA = schema(
    run_id=BIGINT,
    page_no=INT,
    http_status=INT,
    fetched_at=LOCAL_TIME,
    landed_at=LOCAL_TIME,
)
READ_FILES_SCHEMA = schema(
    path=STRING, length=BIGINT, modified_ms=BIGINT, read_until=LOCAL_TIME
)
RUN_IDS_SCHEMA = schema(run_id=BIGINT)
DEFAULT_CUTOFFS = (datetime(2025, 12, 10), datetime(2025, 12, 20))
FILES_PER_INCREMENT = (
    100_000  # a call with more new files is split into multiple increments
)
MAX_PAGES_PER_TASK = 10_000

_FETCH_KEY = [
    *PAGE_KEY,
    "succeeded",
]  # a page is seen at most twice: as a failure, then as a success


class IngestCall(NamedTuple):
    """Parameters of a call that ingests pages landed before `until`. `number` defaults to its first increment's."""

    number: int | None = None
    until: datetime = datetime.max
    is_repair: bool = False


def ingest_progress(spark: SparkSession, out_dir: str) -> Store:
    """Open the ingestion progress store. Version N corresponds to the records of increment N.

    `seen`, `waiting` and `released` are append-only. `touched_runs` holds the runs that the increment processed,
    `unregistered_runs` those that have pages but no plan yet, and `read_files` the watermark of each file.
    """
    return Store.open(spark, f"{out_dir}/ingest_progress")


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Keep one row per page, preferring a successful fetch over a failed one."""
    return keep_first(fetches, PAGE_KEY, [~fetch_succeeded()])


def read_released_pages(progress: Store) -> DataFrame:
    """Read the released pages with their `http_status`. An auction page that failed, then succeeded, appears twice."""
    return progress.read_or_empty(
        "released", StructType([*RELEASED_PAGES_SCHEMA]).add("http_status", INT)
    )


def _with_success_flag(fetches: DataFrame) -> DataFrame:
    return fetches.withColumn("succeeded", fetch_succeeded())


def _find_unread_pages(
    marks: DataFrame, until: datetime
) -> tuple[DataFrame, DataFrame, bool]:
    """Return a batch of unread pages landed before `until`, the updated watermarks, and whether it is the last batch.

    Watermarks are tracked per file, so a late-arriving page is picked up regardless of its timestamp. A file that was
    rewritten is read again.
    """
    spark = marks.sparkSession
    watermark = F.coalesce("read_until", local_time(datetime.min))
    pending_files = (
        marks.where(watermark < local_time(until))
        .orderBy("path")
        .limit(FILES_PER_INCREMENT)
    )
    groups = pending_files.groupBy(watermark).agg(F.collect_list("path")).collect()
    landed_at = F.col("landed_at")
    scans = [
        (read_parquet(spark, TABLE_SCHEMAS["landed_pages"], *paths), local_time(since))
        for since, paths in groups
    ]
    unread = [
        scan.where((landed_at >= since) & (landed_at < local_time(until)))
        for scan, since in scans
    ]

    batch_paths = [path for _, paths in groups for path in paths]
    read_until = F.greatest(
        "read_until",
        F.when(F.col("path") <= max(batch_paths, default=""), local_time(until)),
    )
    pages = (
        reduce(DataFrame.union, unread)
        if unread
        else create_small_df(spark, [], TABLE_SCHEMAS["landed_pages"])
    )
    return (
        pages,
        marks.withColumn("read_until", read_until),
        len(batch_paths) < FILES_PER_INCREMENT,
    )


def _filter_unseen_pages(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the key, status and timestamps of new pages and of successful retries of previously failed pages."""
    in_run_range = F.col("run_id").between(
        *pages.agg(F.min("run_id"), F.max("run_id")).first()
    )
    seen_keys = seen.where(in_run_range).select(
        *PAGE_KEY, F.explode(F.array(F.lit(False), fetch_succeeded()))
    )
    fetches = _with_success_flag(
        deduplicate_fetches(pages.select(*SEEN_PAGES_SCHEMA.names))
    )
    return materialize(
        fetches.join(seen_keys.toDF(*_FETCH_KEY), _FETCH_KEY, "left_anti").select(
            *SEEN_PAGES_SCHEMA.names
        )
    )


def _repartition_if_skewed(pages: DataFrame) -> DataFrame:
    """Repartition skewed pages. Pages that land together share a few files, which would limit parsing parallelism.

    Partitioning by key also co-locates duplicates, so deduplicating the parsed pages needs no further shuffle.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if not is_skewed(pages, cores):
        return pages
    return pages.repartition(
        cores * math.ceil(pages.count() / MAX_PAGES_PER_TASK / cores), *PAGE_KEY
    )


def _select_releasable_fetches(
    fetches: DataFrame, runs: DataFrame, released: DataFrame
) -> DataFrame:
    """Given all fetches of the runs, return those to release now, with their run's `site` and `ready_at`."""
    pages = deduplicate_fetches(fetches)
    planned = lookup_join(
        pages, compute_run_extents(runs, pages), ["run_id"], "inner"
    ).where("page_no BETWEEN 1 AND pages_planned")
    accepted = _with_success_flag(planned.where(is_before_stop())).selectExpr(
        *_FETCH_KEY, "site", "landed_at", "landed_at AS latest"
    )
    with_latest = with_running_aggregates(
        materialize(accepted), ["run_id"], ["page_no"], {"latest": F.max}
    )
    ready_at = (
        F.when(is_retail(), F.col("latest"))
        .otherwise(F.col("landed_at"))
        .alias("ready_at")
    )
    return materialize(
        with_latest.join(_with_success_flag(released), _FETCH_KEY, "left_anti").select(
            *_FETCH_KEY, "site", ready_at
        )
    )


def _save_records(
    released: DataFrame,
    prev_released: DataFrame,
    increment: int,
    data_dir: str,
    out_dir: str,
) -> None:
    """Write an increment's records. Lots from a successful retry supersede any from the failed auction page."""
    spark = released.sparkSession
    records = extract_page_records(released.where("n_records > 0"))
    write_table(
        records, f"{out_dir}/raw_increments/increment={increment}", RAW_PARTITIONS
    )
    link_raw_folder(spark, data_dir, out_dir, "raw_increments")
    superseded = prev_released.where(
        ~fetch_succeeded() & (F.col("n_records") > 0)
    ).join(released, PAGE_KEY, "left_semi")
    if not superseded.isEmpty():
        reread_pages = superseded.selectExpr(
            *PAGE_KEY, f"{increment} AS since_increment"
        )
        Store.open(spark, out_dir).publish(append={REREAD_PAGES: reread_pages})


def _ingest_increment(
    progress: Store,
    runs: DataFrame,
    pages: DataFrame,
    call_no: int,
    data_dir: str,
    out_dir: str,
) -> tuple[dict, dict] | None:
    """Write one increment's records and return the tables to replace and to append to, or None if nothing is new."""
    spark = progress.spark
    seen = progress.read_or_empty("seen", SEEN_PAGES_SCHEMA)
    new_fetches = _filter_unseen_pages(pages, seen)
    unregistered = progress.read_or_empty("unregistered_runs", RUN_IDS_SCHEMA)
    touched_runs = materialize(
        new_fetches.select("run_id")
        .union(unregistered.join(runs, "run_id", "left_semi"))
        .distinct()
    )
    if touched_runs.isEmpty():
        return None

    # Which pages to release depends only on their keys and status, so it is determined before parsing.
    filter_to_touched_runs = make_key_filter(touched_runs)
    prev_released = filter_to_touched_runs(read_released_pages(progress))
    runs = filter_to_touched_runs(runs)
    releasable = _select_releasable_fetches(
        filter_to_touched_runs(seen).union(new_fetches), runs, prev_released
    ).withColumnRenamed("site", "run_site")
    if new_fetches.isEmpty() and releasable.isEmpty():
        return None

    # The join that flags releasable pages reuses the deduplication shuffle, so parsed vehicles are not shuffled again.
    parsed = _with_success_flag(
        with_vehicles(_repartition_if_skewed(pages))
    ).dropDuplicates(_FETCH_KEY)
    parsed = parsed.join(_with_success_flag(new_fetches), _FETCH_KEY, "left_semi")
    flagged = materialize(parsed.join(releasable, _FETCH_KEY, "left"))
    is_releasable = F.col("run_site").isNotNull()

    waiting = _with_success_flag(
        filter_to_touched_runs(progress.read_or_empty("waiting", parsed.schema))
    )
    released = flagged.where(is_releasable).unionByName(
        waiting.join(broadcast_if_small(releasable), _FETCH_KEY)
    )
    release_columns = {
        "call_no": F.lit(call_no),
        "n_records": F.expr("if(site = run_site, n_records, 0)"),
    }
    released = released.withColumns(release_columns | {"site": F.col("run_site")})
    _save_records(released, prev_released, progress.version + 1, data_dir, out_dir)

    unregistered = (
        unregistered.union(touched_runs).distinct().join(runs, "run_id", "left_anti")
    )
    to_append = {
        "seen": new_fetches,
        "waiting": flagged.where(~is_releasable)[parsed.columns],
        "released": released[prev_released.columns],
    }
    return {"touched_runs": touched_runs, "unregistered_runs": unregistered}, to_append


def ingest_for_runs(
    runs: DataFrame, data_dir: str, out_dir: str, call: IngestCall
) -> Store:
    """Ingest new pages, including those recovered into `out_dir`, using the runs' plans; return the progress store."""
    spark = runs.sparkSession
    progress = ingest_progress(spark, out_dir)
    stores = [Store.open(spark, folder) for folder in (data_dir, out_dir)]
    recovered_paths = {
        path
        for store in stores
        if RECOVERED_PAGES in store.tables
        for path in store.paths(RECOVERED_PAGES)
    }
    data_files = files.list_data_files(
        spark, [*stores[0].paths("landed_pages"), *recovered_paths]
    )
    watermarks = data_files.join(
        progress.read_or_empty("read_files", READ_FILES_SCHEMA),
        READ_FILES_SCHEMA.names[:-1],
        "left",
    )

    call_no = call.number or progress.version + 1
    is_last_batch = False
    metadata = {
        "call_no": call_no,
        "until": call.until.isoformat(),
        "is_repair": call.is_repair,
    }
    while not is_last_batch:
        pages, watermarks, is_last_batch = _find_unread_pages(
            materialize(watermarks), call.until
        )
        if changes := _ingest_increment(
            progress, runs, pages, call_no, data_dir, out_dir
        ):
            to_replace, to_append = changes
            progress = progress.publish(
                to_replace | {"read_files": watermarks}, to_append, metadata
            )
    return progress


def ingest_landed_until(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    until: datetime | None = None,
    call_no: int | None = None,
) -> DataFrame:
    """Ingest the new pages that landed before `until` in a single call, and return all released pages.

    Records are written to `raw_increments/increment=N`. Progress is published afterwards, so retrying an interrupted
    call reuses the same N and overwrites its records. A call writes nothing unless it finds new pages,
    or a run that was registered after its pages landed. Released pages are tagged with `call_no`, which defaults to N.
    Pages may arrive out of order. Redelivered pages are deduplicated, except for a successful retry of a failed page.
    """
    runs = read_table(spark, data_dir, "crawl_runs")
    progress = ingest_for_runs(
        runs,
        data_dir,
        resolve_output_dir(spark, out_dir),
        IngestCall(call_no, until or datetime.max),
    )
    return deduplicate_fetches(read_released_pages(progress)).select(
        *RELEASED_PAGES_SCHEMA.names
    )


def ingest_new_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Ingest the backlog with one call per cutoff plus a final call; return the released pages with their `call_no`."""
    out_dir = resolve_output_dir(spark, out_dir)
    for call_no, cutoff in enumerate([*sorted(cutoffs), None], start=1):
        released = ingest_landed_until(
            spark, data_dir, out_dir, until=cutoff, call_no=call_no
        )
    return released
