"""Helpers for locating tokenizer vocabulary files and broadcasting them to executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path to `file_name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, file_name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file on the driver and broadcast its contents, so executors need no local copy."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary: the limit is {MAX_VOCABULARY_BYTES} bytes"
        )
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
