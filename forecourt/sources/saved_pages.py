"""Read pages saved as individual `SITE/RUN_ID/PAGE_NO.html` files, with no HTTP headers or index table.

Spark's file reader holds the file listing on the driver and assigns only a few dozen files per task, which is slow for
millions of small files. Tasks therefore list and read them with Arrow; Spark's reader is the fallback for file systems
that Arrow cannot access.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.charset import guess_charset
from forecourt.session import BATCH_BYTES, limit_arrow_batch_size, create_small_df
from forecourt.sources import files
from forecourt.sources.schemas import BIGINT, STRING, schema
from forecourt.sources.tables import PAGE_KEY, SITES
from forecourt.sources.workspace import materialize

FILE_KEY = ["site", *PAGE_KEY]
RUNS_PER_CHUNK = 10_000  # Spark's reader lists files on the driver, so it reads large folders in chunks
MAX_FILES_PER_TASK = 10_000

_PAGE_PATH_PATTERN = rf"/({'|'.join(SITES)})/(-?\d+)/(-?\d+)\.html$"
_LISTING_SCHEMA = schema(path=STRING, modified_ms=BIGINT)

Batches = Iterator[pa.RecordBatch]


def _parse_file_keys(files_df: DataFrame) -> DataFrame:
    key_types = zip(FILE_KEY, ("string", "bigint", "int"))
    key_columns = {
        name: F.regexp_extract("path", _PAGE_PATH_PATTERN, group).try_cast(dtype)
        for group, (name, dtype) in enumerate(key_types, 1)
    }
    return files_df.withColumns(key_columns).dropna(subset=FILE_KEY).drop("path")


def _to_landed_pages(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        *FILE_KEY,
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.concat(F.lit("text/html; charset="), guess_charset(F.col("content"))).alias(
            "content_type"
        ),
        F.col("content").alias("page_bytes"),
    )


def _opened_by_arrow(spark: SparkSession, folder: str) -> tuple[FileSystem, str] | None:
    """Return the folder's Arrow file system and path, or None if it is missing, unsupported or inaccessible."""
    uri = quote(re.sub("^s3[an]:", "s3:", files.qualified(spark, folder)), safe=":/@")
    try:
        file_system, root = FileSystem.from_uri(uri)
        return (
            (file_system, root)
            if file_system.get_file_info(root).type == FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def _to_listing_batches(entries: Iterable[FileInfo]) -> Batches:
    rows = ((entry.path, (entry.mtime_ns or 0) // 1_000_000) for entry in entries)
    while chunk := list(islice(rows, MAX_FILES_PER_TASK)):
        yield pa.record_batch(list(map(pa.array, zip(*chunk))), _LISTING_SCHEMA.names)


def _iter_folder_entries(
    file_system: FileSystem, folders: Batches, recursive: bool
) -> Iterator[FileInfo]:
    for batch in folders:
        for folder in batch["path"].to_pylist():
            yield from file_system.get_file_info(
                FileSelector(folder, allow_not_found=True, recursive=recursive)
            )


def _has_decodable_path(entry: FileInfo) -> bool:
    try:
        return bool(entry.path)
    except UnicodeDecodeError:
        return False


def _list_entries(file_system: FileSystem, kind: FileType, folders: Batches) -> Batches:
    """List the immediate subfolders of `folders`, or their files recursively, depending on `kind`."""
    entries = _iter_folder_entries(
        file_system, folders, recursive=kind == FileType.File
    )
    return _to_listing_batches(
        entry for entry in entries if entry.type == kind and _has_decodable_path(entry)
    )


def _read_file_bytes(file_system: FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_file(path) as file:
            return file.read() or None
    except OSError:
        return None


def _read_file_batches(file_system: FileSystem, listed: Batches) -> Batches:
    """Read files into batches flushed by byte size, so task memory stays low regardless of file count."""
    for batch in listed:
        contents, n_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), start=1):
            contents.append(_read_file_bytes(file_system, path))
            n_bytes += len(contents[-1] or b"")
            if n_bytes >= BATCH_BYTES or end == len(batch):
                listing_columns = batch[end - len(contents) : end].columns
                yield pa.record_batch(
                    [*listing_columns, pa.array(contents, pa.binary())],
                    [*_LISTING_SCHEMA.names, "content"],
                )
                contents, n_bytes = [], 0


def _read_with_arrow(
    spark: SparkSession, file_system: FileSystem, root: str
) -> DataFrame:
    """List and read files on executors. Only paths are shuffled: by run, then by file to avoid skew from large runs."""
    cores = spark.sparkContext.defaultParallelism
    sites = create_small_df(
        spark, [(f"{root}/{site}",) for site in SITES], schema(path=STRING)
    )
    runs = sites.mapInArrow(
        partial(_list_entries, file_system, FileType.Directory), _LISTING_SCHEMA
    ).repartition(cores, "path")
    all_files = runs.mapInArrow(
        partial(_list_entries, file_system, FileType.File), _LISTING_SCHEMA
    )
    page_files = materialize(all_files.where(F.col("path").rlike(_PAGE_PATH_PATTERN)))

    repartitioned = page_files.repartition(
        cores * math.ceil(page_files.count() / MAX_FILES_PER_TASK / cores) or 1, "path"
    )
    contents = repartitioned.mapInArrow(
        partial(_read_file_batches, file_system),
        "path string, modified_ms bigint, content binary",
    )
    return _parse_file_keys(
        contents.withColumn("modificationTime", F.timestamp_millis("modified_ms"))
    )


def _read_with_spark(spark: SparkSession, run_folders: list[str]) -> DataFrame:
    """Read files with `binaryFile`, left joining from its listing to retain the empty and unreadable files it skips."""
    options = {
        "pathGlobFilter": "*.html",
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": True,
    }
    contents = spark.read.load(
        run_folders, "binaryFile", ignoreMissingFiles=True, **options
    )
    page_files = create_small_df(spark, zip(contents.inputFiles()), schema(path=STRING))
    return _parse_file_keys(page_files).join(
        _parse_file_keys(contents).hint("merge"), FILE_KEY, "left"
    )


def read_saved_pages(
    spark: SparkSession, folder: str, runs_at_once: int = RUNS_PER_CHUNK
) -> Iterator[DataFrame]:
    """Yield the folder's files as landed pages in one or more chunks, skipping paths that do not match the layout.

    The file's modification time is used as `fetched_at`. Empty or unreadable files have null `page_bytes`.
    """
    limit_arrow_batch_size(spark)
    if arrow_location := _opened_by_arrow(spark, folder):
        yield _to_landed_pages(_read_with_arrow(spark, *arrow_location))
        return
    run_folders = (
        run
        for site in SITES
        for run in files.list_subfolders(spark, f"{folder}/{site}")
    )
    yield _to_landed_pages(
        _read_with_spark(spark, list(islice(run_folders, runs_at_once)))
    )
    while chunk := list(islice(run_folders, runs_at_once)):
        yield _to_landed_pages(_read_with_spark(spark, chunk))
