"""Helpers for small JSON files and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find_last_sequence_number(file_exists: Callable[[int], bool]) -> int:
    """Return the last number in a gapless, 1-based file sequence, or 0. Exponential search avoids a listing."""
    last, step = 0, 1
    while step:
        if file_exists(last + step):
            last, step = last + step, step * 2
        else:
            step //= 2
    return last


def list_subfolders(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the immediate subdirectories of `path`, or nothing if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            if (entry := entries.next()).isDirectory():
                yield entry.getPath().toString()


def list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the `path`, `length` and `modified_ms` of the data files in `paths` without opening them."""
    files_df = spark.read.format("binaryFile").load(paths)
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified_ms"
    )


def compute_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the paths, sizes and modification times of the data files in `paths`."""
    return (
        list_data_files(spark, paths)
        .selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))")
        .first()[0]
        if paths
        else ""
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(
            bytearray(json.dumps(content, ensure_ascii=False, indent=1).encode())
        )
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file, raising `FileExistsError` if `path` already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was published by another writer")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the Spark application exits."""
    path = f"{parent}/forecourt-scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path
