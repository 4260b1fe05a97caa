"""Jobs that update, reconcile and export the store's cars, prices and predictions."""

from forecourt.plans.store.changes import apply_car_changes
from forecourt.plans.store.history import price_change_history, price_summary_per_car
from forecourt.plans.store.increments import backfill_store, new_pages_to_store
from forecourt.plans.store.load import store_new_crawl
from forecourt.plans.store.upkeep import merge_duplicate_cars, store_integrity

__all__ = [
    "store_new_crawl",
    "new_pages_to_store",
    "backfill_store",
    "apply_car_changes",
    "merge_duplicate_cars",
    "store_integrity",
    "price_change_history",
    "price_summary_per_car",
]
