"""Cleaning jobs: normalize, validate and deduplicate raw records into a single listings table."""

from forecourt.plans.cleaning.listings import (
    clean_listings,
    drop_refetched_lots,
    duplicate_groups,
)
from forecourt.plans.cleaning.model_names import resolve_model_names
from forecourt.plans.cleaning.normalize import (
    merge_raw_sources,
    normalize_amounts,
    normalize_dates,
    normalize_names,
    normalize_specs,
    standardize_regions,
)
from forecourt.plans.cleaning.validate import (
    missing_rates,
    rejected_records,
    unparsed_values,
)

__all__ = [
    "merge_raw_sources",
    "normalize_amounts",
    "normalize_dates",
    "normalize_specs",
    "standardize_regions",
    "normalize_names",
    "resolve_model_names",
    "unparsed_values",
    "rejected_records",
    "missing_rates",
    "drop_refetched_lots",
    "duplicate_groups",
    "clean_listings",
]
