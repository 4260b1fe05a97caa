"""Extract raw records from a folder of saved HTML files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.plans.crawl.ingest import RAW_PARTITIONS
from forecourt.session import run_concurrently
from forecourt.sites.extract import extract_page_records, with_vehicles
from forecourt.sources import files
from forecourt.sources.parquet import replace_rows
from forecourt.sources.saved_pages import FILE_KEY, RUNS_PER_CHUNK, read_saved_pages
from forecourt.sources.tables import link_raw_folder
from forecourt.sources.workspace import materialize_all, resolve_output_dir

log = logging.getLogger(__name__)


def _parse_files(saved: DataFrame) -> DataFrame:
    """Parse vehicles, returning one row per file. `has_bytes` indicates whether any content could be read."""
    return with_vehicles(
        saved.withColumn("has_bytes", F.col("page_bytes").isNotNull()), max_lots=None
    )


def ingest_saved_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tables_dir: str | None = None,
    runs_at_once: int = RUNS_PER_CHUNK,
) -> DataFrame:
    """Extract and save records from a folder of SITE/RUN_ID/PAGE_NO.html files, encoded in UTF-8 or code page 932.

    Files are processed independently: runs need not be registered, and a missing page does not block later ones. Every
    lot is read, and '1,280' parses as 1280. A rerun replaces the records of the files it finds and keeps the rest. Files
    that yield no records are listed in `logs/files_without_records`. The output folder is a data folder for cleaning,
    with the makers, prefectures and other tables of `tables_dir`. `raw_price` is in units of 10,000 yen.
    """
    if not files.exists(spark, data_dir):
        raise FileNotFoundError(f"there is no folder {data_dir}")
    out_dir = resolve_output_dir(spark, out_dir)
    parsed = materialize_all(
        map(_parse_files, read_saved_pages(spark, data_dir, runs_at_once))
    )
    problem = "if(has_bytes, 'no_vehicles', 'empty_or_unreadable') AS problem"
    problem_files = parsed.where("n_records = 0").selectExpr(*FILE_KEY, problem)

    file_keys = parsed.select(*FILE_KEY)
    log_path = f"{out_dir}/logs/files_without_records"
    records, n_problem_files = run_concurrently(
        spark,
        [
            lambda: replace_rows(
                extract_page_records(parsed, thousands=True),
                f"{out_dir}/raw_files",
                RAW_PARTITIONS,
                file_keys,
            ),
            lambda: replace_rows(
                problem_files, log_path, ["problem"], file_keys
            ).count(),
        ],
    )
    link_raw_folder(spark, tables_dir or data_dir, out_dir, "raw_files")
    if n_problem_files:
        log.warning(
            "%d files gave no record; they are listed in %s", n_problem_files, log_path
        )
    return records.selectExpr(
        *FILE_KEY,
        "pos",
        "title",
        "mileage_km",
        "coalesce(total_price, price_low) AS raw_price",
    )
