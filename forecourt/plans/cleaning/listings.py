"""Build validated, normalized listings from raw records, deduplicated across crawls and sites."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.rules import MIN_LISTINGS, count_nulls, is_valid_listing
from forecourt.functions.text import strip_to_null
from forecourt.operators.ranking import keep_first
from forecourt.plans.cleaning.normalize import (
    YEN_COLUMNS,
    with_key_fields,
    with_maker,
    with_region,
    with_specs,
)
from forecourt.plans.cleaning.validate import quarantine_invalid
from forecourt.session import run_concurrently
from forecourt.sources import files
from forecourt.sources.parquet import write_table
from forecourt.sources.schemas import RAW_FIELDS, SITE_FIELDS
from forecourt.sources.tables import read_records, read_table, site_priority
from forecourt.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

LISTING_FIELDS = [
    *"title maker model_year mileage_km inspection_date accident_history".split(),
    *"warranty displacement_cc transmission".split(),
    *YEN_COLUMNS,
    *"prefecture color grade".split(),
]
DUPLICATE_KEY = ["title", "price_yen", "mileage_km"]
LOT_FIELDS = list(SITE_FIELDS["auction"])


def get_valid_listings(records: DataFrame, data_dir: str) -> DataFrame:
    """Return the valid records, normalized using the maker and prefecture lookup tables in `data_dir`.

    Columns outside `RAW_FIELDS` pass through unchanged.
    """
    makers, prefectures = (
        read_table(records.sparkSession, data_dir, name)
        for name in ("makers", "prefectures")
    )
    valid_records = with_key_fields(records).where(is_valid_listing())
    return (
        with_region(with_maker(with_specs(valid_records), makers), prefectures)
        .withColumns(
            {
                name: strip_to_null(F.col(name))
                for name in ("warranty", "color", "grade")
            }
        )
        .select(
            *(name for name in records.columns if name not in RAW_FIELDS),
            *LISTING_FIELDS,
        )
    )


def _dedup_order(tiebreakers: Sequence[str]) -> Column:
    """Build a sort key that ranks listings by fewest nulls, then site priority, then `tiebreakers`."""
    return F.struct(count_nulls(*LISTING_FIELDS), site_priority(), *tiebreakers).alias(
        "preference"
    )


def deduplicate_listings(listings: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Deduplicate listings on title, price and mileage, keeping the most complete row.

    This also removes exact duplicates, so they need no separate shuffle.
    """
    return keep_first(listings, DUPLICATE_KEY, [_dedup_order(tiebreakers)]).selectExpr(
        *listings.columns
    )


def clean_records(
    records: DataFrame, data_dir: str, out_dir: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Write the cleaned listings, the quarantined records and a listing count report, and return the listings."""
    listings = deduplicate_listings(
        get_valid_listings(records, data_dir), tiebreakers
    ).drop("file_id")
    cleaned, _ = run_concurrently(
        records.sparkSession,
        [
            lambda: write_table(listings, f"{out_dir}/cleaned/listings"),
            lambda: quarantine_invalid(records, out_dir),
        ],
    )
    n_listings = cleaned.count()
    report = {
        "n_listings": n_listings,
        "required": MIN_LISTINGS,
        "passed": n_listings >= MIN_LISTINGS,
    }
    files.write_json(records.sparkSession, f"{out_dir}/reports/cleaning.json", report)
    log.log(
        logging.INFO if report["passed"] else logging.WARNING,
        "cleaning left %s",
        report,
    )
    return cleaned


def clean_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize, validate and deduplicate the raw records from all sites into a single listings table."""
    return clean_records(
        read_records(spark, data_dir),
        data_dir,
        resolve_output_dir(spark, out_dir),
        ["record_id"],
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group of duplicate listings with its size, its sites and the record that deduplication keeps."""
    listings = get_valid_listings(read_records(spark, data_dir), data_dir)
    records = listings.select(
        *DUPLICATE_KEY, "site", "record_id", _dedup_order(["record_id"])
    ).distinct()
    aggregates = [
        F.count("*").alias("n_records"),
        F.sort_array(F.collect_set("site")).alias("sites"),
    ]
    groups = keep_first(records, DUPLICATE_KEY, ["preference"], *aggregates).where(
        "n_records > 1"
    )
    return groups.selectExpr(
        *DUPLICATE_KEY,
        "n_records",
        "sites",
        "size(sites) > 1 AS is_cross_site",
        "site AS kept_site",
        "record_id AS kept_record_id",
    )


def read_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct auction lots, keeping the lowest `record_id`, and normalize their names, year and amounts."""
    records = read_records(spark, data_dir, ("auction",))
    lots = records.groupBy("site", *RAW_FIELDS).agg(
        F.min("record_id").alias("record_id")
    )
    return with_maker(with_key_fields(lots), read_table(spark, data_dir, "makers"))


def drop_refetched_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate auction records produced by repeated fetches of the same result list."""
    records = read_table(spark, data_dir, "auction_records").distinct()
    lots = records.groupBy(*LOT_FIELDS).agg(
        F.min("record_id").alias("record_id"),
        F.count("*").alias("n_copies"),
        F.count_distinct("file_id").alias("n_files"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
    return lots.select(
        "record_id",
        *LOT_FIELDS,
        "n_copies",
        "n_files",
        "first_scraped_at",
        "last_scraped_at",
    )
