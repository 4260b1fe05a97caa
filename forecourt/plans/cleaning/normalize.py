"""Normalization transforms. Each adds or replaces columns on raw records from any site, without a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.amounts import whole_units, whole_yen
from forecourt.functions.dates import month_end, western_year
from forecourt.functions.specs import accident_flag, displacement_cc, transmission_class
from forecourt.functions.text import tidy
from forecourt.operators.joins import lookup_by_prefix
from forecourt.sources.parquet import write_table
from forecourt.sources.tables import RETAIL_SITES, read_records, read_table
from forecourt.sources.workspace import resolve_output_dir

RECORD_KEY = ["site", "record_id"]
YEN_COLUMNS = [
    "price_yen",
    "total_price_yen",
    "base_price_yen",
    "price_low_yen",
    "price_high_yen",
]


def with_amounts(records: DataFrame) -> DataFrame:
    """Convert prices to whole yen and mileage to whole kilometers.

    `price_yen` is the total price, or the lower bound of the price range for auction records.
    """
    price_bounds = [whole_yen(F.col("price_low")), whole_yen(F.col("price_high"))]
    amount_columns = {
        "total_price_yen": whole_yen(F.col("total_price")),
        "base_price_yen": whole_yen(F.col("base_price")),
        "price_low_yen": F.least(*price_bounds),
        "price_high_yen": F.greatest(*price_bounds),
        "mileage_km": whole_units(F.col("mileage_km")),
    }
    price = F.expr("if(site = 'auction', price_low_yen, total_price_yen)")
    return records.withColumns(amount_columns).withColumn("price_yen", price)


def with_dates(records: DataFrame) -> DataFrame:
    """Convert `model_year` to a Gregorian year and add the inspection expiry date as `inspection_date`."""
    raw_year = F.col("model_year")
    year = F.when(F.col("site") == "portal", raw_year.try_cast("int")).otherwise(
        western_year(raw_year)
    )
    return records.withColumns(
        {"model_year": year, "inspection_date": month_end(F.col("inspection"))}
    )


def with_specs(records: DataFrame) -> DataFrame:
    """Convert `accident_history` to a flag, classify `transmission` and add `displacement_cc`."""
    return records.withColumns(
        {
            "accident_history": accident_flag(F.col("accident_history")),
            "transmission": transmission_class(F.col("transmission")),
            "displacement_cc": displacement_cc(F.col("displacement")),
        }
    )


def with_title(records: DataFrame) -> DataFrame:
    """Normalize whitespace in `title` and replace blank titles with null."""
    return records.withColumn("title", tidy(F.col("title")))


def with_key_fields(records: DataFrame) -> DataFrame:
    """Normalize the fields used for validation and matching: title, amounts and dates.

    The expensive columns pass through a single-row generator to block predicate pushdown. Spark would otherwise
    push downstream filters below this step and re-evaluate the normalization for every predicate.
    """
    normalized = with_dates(with_amounts(with_title(records)))
    return normalized.selectExpr(
        "* EXCEPT (title, model_year)", "inline(array(struct(title, model_year)))"
    )


def with_maker(records: DataFrame, makers: DataFrame) -> DataFrame:
    """Standardize `maker` by longest prefix match on the maker (auction records) or the title (retail records).

    Titles must already be normalized. Auction makers missing from the lookup table keep their original spelling.
    """
    spellings = makers.selectExpr(
        "spelling AS prefix", "spelling", "maker AS listed_maker"
    )
    prepared = records.withColumn("maker", tidy(F.col("maker")))
    prepared = prepared.withColumn(
        "searched", F.expr("if(site = 'auction', maker, title)")
    )
    joined = lookup_by_prefix(
        prepared, "searched", spellings, ties=["spelling"], ignore_ascii_case=True
    )
    return joined.withColumn("maker", F.coalesce("listed_maker", "maker")).drop(
        "searched", *spellings.columns
    )


def with_region(records: DataFrame, prefectures: DataFrame) -> DataFrame:
    """Add `prefecture` and `area_name` by longest prefix match on the seller's location; the remainder is `city`."""
    prefixes = prefectures.selectExpr(
        "explode(array(prefecture, short_name)) AS prefix", "prefecture", "area_name"
    )
    prepared = records.withColumn("place", tidy(F.col("region_text")))
    joined = lookup_by_prefix(prepared, "place", prefixes, ties=["prefecture"])
    city = F.expr("nullif(trim(substr(place, length(prefix) + 1)), '')")
    return joined.withColumn("city", city).drop("place", "prefix")


def merge_raw_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the three sites' raw records, values unchanged, into one table partitioned by site and scrape date."""
    records = read_records(spark, data_dir).dropDuplicates(["record_id", "site"])
    with_scrape_date = records.withColumn(
        "scrape_date", F.col("scraped_at").cast("date")
    )
    path = f"{resolve_output_dir(spark, out_dir)}/merged_records"
    return write_table(with_scrape_date, path, ["site", "scrape_date"]).drop(
        "scrape_date"
    )


def _select_deduplicated(records: DataFrame, *columns: str) -> DataFrame:
    """Select the record key and `columns`, then deduplicate.

    Duplicate records are identical in every column, so only the selected columns need to be shuffled.
    """
    return records.select(*RECORD_KEY, *columns).distinct()


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's prices in whole yen and mileage in whole kilometers."""
    return _select_deduplicated(
        with_amounts(read_records(spark, data_dir)), *YEN_COLUMNS, "mileage_km"
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's Gregorian model year (converting Japanese era years) and inspection expiry date."""
    return _select_deduplicated(
        with_dates(read_records(spark, data_dir)), "model_year", "inspection_date"
    )


def normalize_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portal record's accident flag, transmission class and displacement in cc."""
    records = with_specs(read_records(spark, data_dir, ("portal",)))
    return _select_deduplicated(
        records, "accident_history", "transmission", "displacement_cc"
    ).drop("site")


def standardize_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retail record's standardized prefecture, area and city."""
    records = with_region(
        read_records(spark, data_dir, RETAIL_SITES),
        read_table(spark, data_dir, "prefectures"),
    )
    return _select_deduplicated(records, "prefecture", "area_name", "city")


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized title and standardized maker."""
    records = with_maker(
        with_title(read_records(spark, data_dir)), read_table(spark, data_dir, "makers")
    )
    return _select_deduplicated(records, "title", "maker")
