"""Transcode pages from any Japanese encoding to UTF-8, so that every page job can read them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.encodings import decode_any
from forecourt.session import limit_arrow_batch_size
from forecourt.sources.store import Store
from forecourt.sources.tables import (
    PAGE_KEY,
    RECOVERED_PAGES,
    read_distinct_pages,
    repartition_if_small,
)
from forecourt.sources.workspace import resolve_output_dir

UTF_8_HTML = "text/html; charset=utf-8"


def transcode_pages(pages: DataFrame) -> DataFrame:
    """Transcode any table's `page_bytes` to UTF-8 and update `content_type`, without a shuffle. Null bodies stay null.

    `charset_used` is the source encoding, `is_declared` indicates whether the header declared it, and `is_damaged`
    whether any bytes failed to decode.
    """
    limit_arrow_batch_size(pages.sparkSession)
    decoded = pages.withColumn(
        "_decoded", decode_any(F.col("page_bytes"), F.col("content_type"))
    )
    charset_columns = {
        name: F.col("_decoded")[name]
        for name in ("charset_used", "is_declared", "is_damaged")
    }
    utf8_columns = {
        "page_bytes": F.col("_decoded.text").cast("binary"),
        "content_type": F.lit(UTF_8_HTML),
    }
    return decoded.withColumns(utf8_columns | charset_columns).drop("_decoded")


def publish_transcoded(
    pages: DataFrame, data_dir: str, out_dir: str | None, keys: list[str] = PAGE_KEY
) -> DataFrame:
    """Publish UTF-8 `landed_pages` to a `transcoded` data folder based on `data_dir`; summarize pages with a body."""
    spark = pages.sparkSession
    transcoded = transcode_pages(pages)
    store = Store.open(
        spark, f"{resolve_output_dir(spark, out_dir)}/transcoded", start_from=data_dir
    )
    store = store.publish(replace={"landed_pages": transcoded})
    if RECOVERED_PAGES in store.tables:
        store = store.link({RECOVERED_PAGES: None})
    return (
        store.read("landed_pages", transcoded.schema)
        .dropna(subset="charset_used")
        .selectExpr(
            *keys,
            "charset_used",
            "bigint(length(string(page_bytes))) AS n_chars",
            "sha2(page_bytes, 256) AS text_sha256",
        )
    )


def detect_page_encodings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str | None = None,
) -> DataFrame:
    """Decode pages from UTF-8, code page 932, EUC-JP or ISO-2022-JP, detecting the encoding where none is declared.

    The subfolder `transcoded` becomes a data folder for ingestion and all other page jobs. In place of the landed
    pages, `table` may point to any Parquet table with `page_bytes` and `content_type`; its other columns are reported.
    """
    if table is None:
        return publish_transcoded(
            read_distinct_pages(spark, data_dir), data_dir, out_dir
        )
    pages = spark.read.parquet(table)
    return publish_transcoded(
        repartition_if_small(pages),
        data_dir,
        out_dir,
        pages.drop("page_bytes", "content_type").columns,
    )
