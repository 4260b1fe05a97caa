"""Incrementally update the store from landed or recovered pages: extract, clean, assign model names and load."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.dates import local_time
from forecourt.operators.joins import broadcast_if_small, make_key_filter
from forecourt.plans.cleaning.listings import deduplicate_listings, get_valid_listings
from forecourt.plans.cleaning.model_names import known_models, with_model_names
from forecourt.plans.cleaning.validate import quarantine_invalid
from forecourt.plans.crawl.incremental import (
    DEFAULT_CUTOFFS,
    RUN_IDS_SCHEMA,
    SEEN_PAGES_SCHEMA,
    IngestCall,
    ingest_for_runs,
    read_released_pages,
    deduplicate_fetches,
)
from forecourt.plans.crawl.monitoring import run_log
from forecourt.plans.crawl.recovery import AnswerSource, Recovery
from forecourt.plans.crawl.runs import is_retail, compute_run_extents
from forecourt.plans.store.load import LOAD_REPORT_SCHEMA, VEHICLE_KEY, plan_load
from forecourt.session import run_concurrently
from forecourt.sites.extract import PAGE_KEY
from forecourt.sources.http import RateLimitedClient
from forecourt.sources.parquet import read_parquet
from forecourt.sources.schemas import BOOLEAN, INT, PAGE_RECORD_SCHEMA
from forecourt.sources.store import Store
from forecourt.sources.tables import RECOVERED_PAGES, read_table
from forecourt.sources.workspace import materialize, resolve_output_dir

RECORD_POSITION_KEY = [*PAGE_KEY, "pos"]
LOADED_VEHICLES_SCHEMA = (
    StructType([*LOAD_REPORT_SCHEMA]).add("call_no", INT).add("is_repair", BOOLEAN)
)
_IDENTITY_KEY = ["title", "model_year", "mileage_km", "stored_car_id", "first_call_no"]


def _upsert_crawl_log(
    store: Store, progress: Store, runs: DataFrame, touched: DataFrame, until: datetime
) -> dict:
    """Return the crawl log with rows upserted for `touched` runs and unlogged started runs, or {} if there are none."""
    crawl_log = store.read_or_empty("scrape_logs")
    started_runs = runs.where(F.col("started_at") < local_time(until)).select("run_id")
    unlogged_runs = started_runs.subtract(
        crawl_log.select("run_id").join(
            broadcast_if_small(started_runs), "run_id", "left_semi"
        )
    )
    stale_runs = materialize(
        touched.join(runs, "run_id", "left_semi").union(unlogged_runs).distinct()
    )
    if stale_runs.isEmpty():
        return {}

    filter_to_stale_runs = make_key_filter(stale_runs)
    seen_pages = deduplicate_fetches(
        filter_to_stale_runs(progress.read_or_empty("seen", SEEN_PAGES_SCHEMA))
    )
    record_counts = deduplicate_fetches(
        filter_to_stale_runs(read_released_pages(progress))
    ).select(*PAGE_KEY, "n_records")
    extents = compute_run_extents(filter_to_stale_runs(runs), seen_pages)
    planned_pages = (
        seen_pages.join(record_counts, PAGE_KEY, "left")
        .join(extents, "run_id")
        .where("page_no BETWEEN 1 AND pages_planned")
    )
    unchanged_rows = crawl_log.join(
        broadcast_if_small(stale_runs), "run_id", "left_anti"
    )
    return {
        "scrape_logs": unchanged_rows.unionByName(
            materialize(run_log(extents, planned_pages))
        )
    }


def _load_increment(
    store: Store, progress: Store, runs: DataFrame, data_dir: str, out_dir: str
) -> Store:
    """Load the retail records of one ingestion checkpoint version and publish the changes atomically."""
    spark = store.spark
    partition_dir = f"increment={progress.version}"
    records = read_parquet(
        spark, PAGE_RECORD_SCHEMA, f"{out_dir}/raw_increments/{partition_dir}"
    ).where(is_retail())
    records = records.withColumnRenamed("fetched_at", "scraped_at").drop("fetch_date")
    affected_runs = progress.read("touched_runs", RUN_IDS_SCHEMA)
    until = datetime.fromisoformat(progress.notes["until"])
    listings, model_lookup, log_changes, _ = run_concurrently(
        spark,
        [
            lambda: materialize(
                deduplicate_listings(
                    get_valid_listings(records, data_dir), RECORD_POSITION_KEY
                )
            ),
            partial(known_models, Store.open(spark, data_dir).read_or_empty("cars")),
            partial(_upsert_crawl_log, store, progress, runs, affected_runs, until),
            partial(
                quarantine_invalid, records, out_dir, f"new_records/{partition_dir}"
            ),
        ],
    )
    makers = read_table(spark, data_dir, "makers")
    load_plan = plan_load(
        store,
        materialize(with_model_names(listings, model_lookup, makers)),
        makers,
        RECORD_POSITION_KEY,
    )
    vehicles = load_plan.vehicles.withColumns(
        {name: F.lit(progress.notes[name]) for name in ("call_no", "is_repair")}
    )
    return store.publish(
        replace={"cars": load_plan.cars} | log_changes,
        append={"prices": load_plan.prices, "loaded_vehicles": vehicles},
        notes=load_plan.notes | {"loaded_increment": progress.version},
    )


def load_landed_pages(
    runs: DataFrame, data_dir: str, out_dir: str, ingest_call: IngestCall = IngestCall()
) -> Store:
    """Ingest one batch of pages eligible under the crawl plans of `runs`, then load all pending increments."""
    spark = runs.sparkSession
    progress = ingest_for_runs(runs, data_dir, out_dir, ingest_call)
    store = Store.open(spark, f"{out_dir}/store", start_from=data_dir)
    pending_versions = range(
        store.notes.get("loaded_increment", 0) + 1, progress.version + 1
    )
    for version in pending_versions:
        store = _load_increment(
            store,
            Store.at_version(spark, progress.folder, version),
            runs,
            data_dir,
            out_dir,
        )
    if pending_versions:
        return store
    log_changes = _upsert_crawl_log(
        store, progress, runs, runs.select("run_id").limit(0), ingest_call.until
    )
    return store.publish(replace=log_changes) if log_changes else store


def _read_loaded_vehicles(store: Store) -> DataFrame:
    """Return every vehicle loaded so far, joined to its current row in the cars table."""
    vehicles = (
        store.read_or_empty("loaded_vehicles", LOADED_VEHICLES_SCHEMA)
        .groupBy(*VEHICLE_KEY, "car_id")
        .agg(
            F.expr("if(every(outcome <> 'insert'), car_id, NULL) AS stored_car_id"),
            F.min("call_no").alias("first_call_no"),
            F.sum("n_prices").alias("n_new_prices"),
            F.expr("sum(if(is_repair, n_prices, 0)) AS n_recovered_prices"),
        )
    )
    return vehicles.join(
        store.read_or_empty("cars").drop(*VEHICLE_KEY), "car_id", "left"
    )


def new_pages_to_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Load newly landed pages into the store's cars, prices and crawl log, and return every vehicle loaded so far.

    Runs one batch per cutoff and a final batch for the remaining pages; scheduled jobs pass no cutoffs. Each batch
    cleans the retail records emitted by ingestion, assigns model names based on the cars in `data_dir`, and loads
    them. A late-arriving page adds prices but never overwrites a newer car record. The store checkpoints the last
    loaded increment, so the job is safe to rerun after an interrupted or completed run.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    runs = read_table(spark, data_dir, "crawl_runs")
    for call_no, cutoff in enumerate([*sorted(cutoffs), datetime.max], start=1):
        store = load_landed_pages(
            runs, data_dir, out_dir, IngestCall(call_no if cutoffs else None, cutoff)
        )
    report_cols = [
        "maker",
        "model_name",
        "total_price_yen",
        "updated_at",
        "n_new_prices",
    ]
    return _read_loaded_vehicles(store).select(*_IDENTITY_KEY, *report_cols)


def backfill_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: AnswerSource = "archive",
    client: RateLimitedClient | None = None,
    answered_at: datetime | None = None,
    call_no: int | None = None,
) -> DataFrame:
    """Recover failed and missing crawl pages and backfill the store, loading each page exactly once.

    Pages are requested from `source` as in `recover_failed_pages`; those without a response remain pending.
    Responses are timestamped with `answered_at`, if given, and replace the failed fetches for every job that reads
    the output directory or its `store`. They are then loaded as in `new_pages_to_store`, along with successful pages
    blocked by the gaps, pages from late-registered runs, and any new pages. The two jobs can share an output
    directory. This job is safe to rerun after an interrupted or completed run. Returns every vehicle loaded so far,
    with `n_recovered_prices` counting the prices added by backfill runs.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    runs = read_table(spark, data_dir, "crawl_runs")
    recovery = Recovery.open(spark, data_dir, out_dir)
    _, responses = recovery.request(runs, source, client)
    timestamp_overrides = (
        dict.fromkeys(["fetched_at", "landed_at"], local_time(answered_at))
        if answered_at
        else {}
    )
    recovery.publish(responses.withColumns(timestamp_overrides), source)
    store = load_landed_pages(
        runs, data_dir, out_dir, IngestCall(call_no, is_repair=True)
    )

    recovery_store = Store.open(spark, out_dir)
    if RECOVERED_PAGES in recovery_store.tables and store.paths(
        RECOVERED_PAGES
    ) != recovery_store.paths(RECOVERED_PAGES):
        store = store.link({RECOVERED_PAGES: recovery_store.paths(RECOVERED_PAGES)})
    report_cols = [
        "total_price_yen",
        "updated_at",
        "n_new_prices",
        "n_recovered_prices",
    ]
    return _read_loaded_vehicles(store).select(*_IDENTITY_KEY, *report_cols)
