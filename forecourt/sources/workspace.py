"""Shared storage for intermediate tables, so they survive executor loss."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources import files

log = logging.getLogger(__name__)

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share this machine's files and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        context.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='forecourt-')}")
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpointing to the shared folder so iterative algorithms, such as boosting, can truncate lineage."""
    folder = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, defaulting to a new path in the shared folder."""
    if out_dir is None:
        out_dir = f"{get_shared_dir(spark)}/forecourt-output-{uuid.uuid4().hex}"
        log.info("no output folder given, writing to %s", out_dir)
    return str(out_dir).rstrip("/")


_get_scratch_folder = cache(files.make_temporary_folder)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder. Its contents are deleted when the application exits."""
    return f"{_get_scratch_folder(spark, get_shared_dir(spark))}/{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write `df` to a Parquet table in the shared folder and read it back, so it is computed only once.

    Like a checkpoint, this truncates the lineage. It also enables column pruning downstream and gives
    Spark the table's actual size when deciding whether to broadcast it.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize one or more DataFrames with the same schema as one table, writing each before consuming the next."""
    paths = []
    for df in dfs:
        paths.append(new_scratch_path(df.sparkSession))
        df.write.parquet(paths[-1])
    return df.sparkSession.read.schema(df.schema).parquet(*paths)
