"""Input table readers. A data folder is either a store or holds each table as `<name>.parquet` (file or folder)."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.rules import is_plausible_price, is_usable_car
from forecourt.functions.splits import split_columns
from forecourt.operators.copies import deduplicate_scan
from forecourt.operators.joins import broadcast_if_small, lookup_join
from forecourt.operators.ordered import with_running_aggregates
from forecourt.session import limit_arrow_batch_size
from forecourt.sources import files
from forecourt.sources.parquet import read_parquet
from forecourt.sources.schemas import (
    BIGINT,
    INT,
    PAGE_RECORD_SCHEMA,
    RAW_FIELDS,
    SITE_FIELDS,
    TABLE_SCHEMAS,
    schema,
)
from forecourt.sources.store import Store
from forecourt.sources.workspace import materialize

SITES = ("portal", "market", "auction")  # in order of record priority, highest first
RETAIL_SITES = ("portal", "market")
PAGE_KEY = ["run_id", "page_no"]

# Tables that ingestion and recovery output folders hold in addition to their input tables.
RAW_FOLDERS = "raw_folders"
RECOVERED_PAGES = (
    "recovered_pages"  # responses that replace the landed rows with the same key
)
REREAD_PAGES = (
    "reread_pages"  # pages whose records from before a given increment are superseded
)
REREAD_PAGE_SCHEMA = schema(run_id=BIGINT, page_no=INT, since_increment=INT)


def site_priority() -> Column:
    """Return the priority rank of the row's site. Lower values take precedence."""
    return F.expr(f"int(array_position(array{SITES}, site))")


def upsert_pages(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the landed pages by page key."""
    return pages.join(
        broadcast_if_small(updates.select(*PAGE_KEY)), PAGE_KEY, "left_anti"
    ).unionByName(updates)


def _apply_recovered_pages(store: Store, pages: DataFrame) -> DataFrame:
    if RECOVERED_PAGES not in store.tables:
        return pages
    return upsert_pages(
        pages, store.read(RECOVERED_PAGES, TABLE_SCHEMAS["landed_pages"])
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. For `landed_pages`, recovered pages replace their failed fetches."""
    store = Store.open(spark, data_dir)
    return (
        _apply_recovered_pages(store, store.read(name))
        if name == "landed_pages"
        else store.read(name)
    )


def read_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated landed pages on all cores in small batches, without shuffling a large table's page bodies."""
    limit_arrow_batch_size(spark)
    store = Store.open(spark, data_dir)
    landed = store.read("landed_pages")
    return repartition_if_small(
        _apply_recovered_pages(store, deduplicate_scan(landed, PAGE_KEY)),
        sized_like=landed,
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's existing and newly arriving files. For a store, the files come from its origin folder."""
    store = Store.open(spark, data_dir)
    if name in store.tables:
        raise ValueError(
            f"{name} is published in versions; follow it with `follow_table`"
        )
    path = f"{store.origin}/{name}.parquet"
    if files.is_file(spark, path):
        path = f"{store.origin}/{{{name}.parquet}}"  # a file stream source requires a folder or a glob pattern
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def repartition_if_small(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them. Larger scans are not shuffled.

    A stream has no partition count, so pass a batch read of the same files as `sized_like`.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    scan = df if sized_like is None else sized_like
    return df.repartition(cores) if scan.rdd.getNumPartitions() * 2 <= cores else df


def link_raw_folder(
    spark: SparkSession, data_dir: str, out_dir: str, name: str
) -> None:
    """Make `out_dir` a data folder that inherits the tables of `data_dir` but reads records from its subfolder `name`."""
    store = Store.open(spark, out_dir, start_from=data_dir)
    if name not in (raw_folders := store.tables.get(RAW_FOLDERS, [])):
        store.link(
            {f"{site}_records": None for site in SITES}
            | {RAW_FOLDERS: [*raw_folders, name]}
        )


def _assign_record_ids(records: DataFrame) -> DataFrame:
    """Assign IDs ordered by run, page and position: bit-pack all three, or use a running count if any would overflow."""
    if records.where(
        "shiftright(run_id, 35) <> 0 OR shiftright(page_no, 15) <> 0 OR pos >= 8192"
    ).isEmpty():
        with_offsets = records.withColumn(
            "before", F.expr("shiftleft(run_id, 28) + shiftleft(page_no, 13)")
        )
    else:
        sort_keys = [*PAGE_KEY, "site"]
        page_sizes = materialize(
            records.groupBy(*sort_keys).agg(F.max("pos").cast("bigint").alias("before"))
        )
        with_offsets = lookup_join(
            records,
            with_running_aggregates(
                page_sizes, [], sort_keys, {"before": F.sum}, include_row=False
            ),
            sort_keys,
        )
    record_id = "coalesce(before, 0) + pos AS record_id"
    return with_offsets.selectExpr(
        "site", record_id, "run_id AS file_id", "fetched_at AS scraped_at", *RAW_FIELDS
    )


def _read_ingested_records(store: Store) -> DataFrame:
    record_schema = StructType([*PAGE_RECORD_SCHEMA]).add("increment", INT)
    records = reduce(
        DataFrame.union,
        (
            read_parquet(store.spark, record_schema, path)
            for path in store.paths(RAW_FOLDERS)
        ),
    )
    if REREAD_PAGES not in store.tables:
        return records
    reread_pages = (
        store.read(REREAD_PAGES, REREAD_PAGE_SCHEMA)
        .groupBy(*PAGE_KEY)
        .agg(F.max("since_increment").alias("since"))
    )
    return lookup_join(records, reread_pages, PAGE_KEY).where(
        "(increment < since) IS NOT TRUE"
    )


def read_records(
    spark: SparkSession, data_dir: str, sites: tuple[str, ...] = SITES
) -> DataFrame:
    """Read the sites' raw records into a common schema, without deduplicating them.

    Records come from the three record tables or, for an ingestion output folder, from its raw folders.
    """
    store = Store.open(spark, data_dir)
    if RAW_FOLDERS in store.tables and f"{sites[0]}_records" not in store.tables:
        return _assign_record_ids(
            _read_ingested_records(store).where(F.col("site").isin(*sites))
        )

    def read_with_common_schema(site: str) -> DataFrame:
        fields = [
            f"CAST({name if name in SITE_FIELDS[site] else 'NULL'} AS {dtype.simpleString()}) AS {name}"
            for name, dtype in RAW_FIELDS.items()
        ]
        records = store.read(f"{site}_records")
        return records.selectExpr(
            f"'{site}' AS site", "record_id", "file_id", "scraped_at", *fields
        )

    return reduce(DataFrame.unionByName, map(read_with_common_schema, sites))


def usable_cars(cars: DataFrame) -> DataFrame:
    """Filter to cars with a plausible price, year and mileage, and add the split and fold columns."""
    return cars.where(is_usable_car()).withColumns(split_columns(F.col("car_id")))


def read_usable_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable cars from a data folder."""
    return usable_cars(read_table(spark, data_dir, "cars"))


def read_plausible_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price observations whose total is neither null nor a placeholder."""
    return read_table(spark, data_dir, "prices").where(
        is_plausible_price(F.col("total_price_yen"))
    )
