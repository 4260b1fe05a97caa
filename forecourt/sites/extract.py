"""Extract raw records from landed pages, in both batch and streaming jobs.

Page bodies account for most of the data volume. They are parsed in the scan task, in a single pass for
all sites, so only the extracted text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.charset import resolve_charset
from forecourt.operators.copies import deduplicate
from forecourt.session import limit_arrow_batch_size
from forecourt.sites import auction, market, portal
from forecourt.sources.schemas import RAW_FIELDS
from forecourt.sources.tables import PAGE_KEY, RETAIL_SITES, SITES

LAYOUTS = {"portal": portal, "market": market, "auction": auction}
HTTP_OK = 200
DEFAULT_MAX_LOTS = 100  # per auction page


def fetch_succeeded() -> Column:
    """Check for HTTP status 200. Evaluates to false rather than null if there was no response."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def is_parsable_page() -> Column:
    """Check whether to parse a page. Retail pages need a successful fetch; auction status codes are unreliable."""
    return fetch_succeeded() | ~F.col("site").isin(*RETAIL_SITES)


def parse_pages(pages: DataFrame, sites: Sequence[str] = SITES) -> DataFrame:
    """Replace the page body with one column of parsed content per site, named after that site.

    A site's column is empty for other sites' pages and for unparsable pages.
    """
    limit_arrow_batch_size(pages.sparkSession)
    body = F.when(is_parsable_page(), F.col("page_bytes"))
    charset = resolve_charset(F.col("page_bytes"), F.col("content_type"))
    parsed_cols = {
        site: LAYOUTS[site].read_page(F.when(F.col("site") == site, body), charset)
        for site in sites
    }
    return pages.withColumns(parsed_cols).drop("page_bytes", "content_type")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages that were delivered more than once."""
    return deduplicate(pages, PAGE_KEY)


def with_vehicles(
    pages: DataFrame,
    sites: Sequence[str] = SITES,
    max_lots: int | None = DEFAULT_MAX_LOTS,
) -> DataFrame:
    """Replace the page body with a `vehicles` array (one entry per record) and its size, `n_records`.

    Auction pages are limited to their first `max_lots` lots (no limit if None). They also get `n_pairs`, the number
    of candidate row pairs (null if there is no table), and `n_lots`, the number of parsable lots.
    """
    parsed_df = parse_pages(pages, sites)
    vehicle_cols = {site: LAYOUTS[site].vehicles(F.col(site)) for site in sites}
    if "auction" in sites:
        lots = F.col("auction")
        result_df = parsed_df.withColumns(
            vehicle_cols | {"n_pairs": F.array_size(auction.row_pairs(lots))}
        )
        limited_lots = lots if max_lots is None else F.slice(lots, 1, max_lots)
        result_df = result_df.withColumns(
            {"n_lots": F.array_size(lots), "auction": limited_lots}
        )
    else:
        result_df = parsed_df.withColumns(vehicle_cols)
    result_df = result_df.withColumn("vehicles", F.arrays_zip(*sites)).drop(*sites)
    return result_df.withColumn("n_records", F.array_size("vehicles").cast("bigint"))


def extract_page_vehicles(
    pages: DataFrame,
    sites: Sequence[str] = SITES,
    max_lots: int | None = DEFAULT_MAX_LOTS,
) -> DataFrame:
    """Apply `with_vehicles` to the landed pages, then deduplicate them."""
    return deduplicate_pages(with_vehicles(pages, sites, max_lots))


def extract_page_records(
    pages: DataFrame, sites: Sequence[str] = SITES, thousands: bool = False
) -> DataFrame:
    """Explode `vehicles` into one record per entry, using the raw table's schema.

    If `thousands` is true, commas are treated as thousands separators; otherwise a comma ends the number.
    """
    fields_by_site = {
        site: LAYOUTS[site].record_fields(F.col(f"vehicle.{site}"), thousands)
        for site in sites
    }
    is_site = {site: F.col("site") == site for site in sites}

    def coalesce_field(name: str) -> Column:
        dtype = RAW_FIELDS[name].simpleString()
        values = [
            F.when(is_site[site], cols[name].cast(dtype))
            for site, cols in fields_by_site.items()
            if name in cols
        ]
        return (F.coalesce(*values) if values else F.lit(None).cast(dtype)).alias(name)

    page_cols = [*PAGE_KEY, "site", "fetched_at"]
    vehicles = pages.select(
        *page_cols, F.posexplode("vehicles").alias("index", "vehicle")
    )
    return vehicles.select(
        *PAGE_KEY,
        (F.col("index") + 1).alias("pos"),
        "site",
        "fetched_at",
        F.col("fetched_at").cast("date").alias("fetch_date"),
        *map(coalesce_field, RAW_FIELDS),
    )
