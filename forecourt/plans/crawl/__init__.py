"""Crawl jobs: plan and fetch pages, extract their records, and monitor fetching and extraction."""

from forecourt.plans.crawl.counters import ingest_with_counters
from forecourt.plans.crawl.fetch import fetch_planned_pages
from forecourt.plans.crawl.incremental import ingest_landed_until, ingest_new_pages
from forecourt.plans.crawl.ingest import (
    ingest_all_runs,
    ingest_auction_runs,
    ingest_market_runs,
    ingest_portal_runs,
)
from forecourt.plans.crawl.recovery import recover_failed_pages
from forecourt.plans.crawl.runs import page_manifest, pages_to_refetch
from forecourt.plans.crawl.saved_files import ingest_saved_files
from forecourt.plans.crawl.transcoding import detect_page_encodings

__all__ = [
    "page_manifest",
    "fetch_planned_pages",
    "pages_to_refetch",
    "recover_failed_pages",
    "detect_page_encodings",
    "ingest_portal_runs",
    "ingest_market_runs",
    "ingest_auction_runs",
    "ingest_all_runs",
    "ingest_with_counters",
    "ingest_saved_files",
    "ingest_landed_until",
    "ingest_new_pages",
]
