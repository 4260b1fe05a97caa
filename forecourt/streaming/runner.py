"""Helpers for running streaming queries, reading tables incrementally, and exactly-once appends."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt.session import get_shuffle_partitions, create_small_df
from forecourt.sources import files
from forecourt.sources.parquet import read_parquet
from forecourt.sources.schemas import TABLE_SCHEMAS
from forecourt.sources.store import Store
from forecourt.sources.tables import (
    RAW_FOLDERS,
    RECOVERED_PAGES,
    REREAD_PAGES,
    read_stream,
)

FILES_PER_BATCH = 1_000
TASKS_PER_PARTITION_WRITER = 8

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured.

    Late rows must never be dropped, so state never expires and must not be limited by heap size.
    """
    if spark.conf.get(_STATE_STORE_CONFIG_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONFIG_KEY)


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    out_dir: str,
    every: str | None,
) -> None:
    """Run the named queries over all available data or, with trigger interval `every`, until one stops or fails."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        with _use_rocksdb_state_store(spark):
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", f"{out_dir}/_checkpoints/{name}"
                )
                queries.append(writer.trigger(**trigger).start())
        while every and all(query.isActive for query in queries):
            queries[0].awaitTermination(1)
        for query in queries:
            if not (every and query.isActive):
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def build_append_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a Parquet append writer. The sink's metadata log makes each batch visible exactly once."""
    if partition_by:
        # Salt each output partition across a subset of tasks to avoid both a single-writer bottleneck and small files.
        n_writers = max(
            get_shuffle_partitions(df.sparkSession) // TASKS_PER_PARTITION_WRITER, 1
        )
        df = df.repartition(
            *partition_by, F.pmod(F.hash(*df.columns), F.lit(n_writers))
        )
    return (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )


def publishes_versions(store: Store) -> bool:
    """Return whether the store's tables receive data through new versions, not just new files in its origin."""
    return not store.tables.keys() <= {RAW_FOLDERS, RECOVERED_PAGES, REREAD_PAGES}


def build_incremental_writer(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch of a table's new rows to `process_batch`.

    For an unversioned directory, stream its new files. For a versioned store, stream the version manifests and
    read the directories they append, so rows that were written but never published are excluded.
    """
    store = Store.open(spark, data_dir)
    if not publishes_versions(store):
        return read_stream(
            spark, data_dir, name, files_per_batch
        ).writeStream.foreachBatch(process_batch)

    def process_versions(versions_df: DataFrame, batch_id: int) -> None:
        new_paths = []
        for (version,) in versions_df.collect():
            current_paths = Store.at_version(spark, store.folder, version).paths(name)
            previous_store = (
                Store.at_version(spark, store.folder, version - 1)
                if version > 1
                else None
            )
            previous_paths = (
                previous_store.paths(name)
                if previous_store and previous_store.has(name)
                else []
            )
            if current_paths[: len(previous_paths)] != previous_paths:
                raise ValueError(
                    f"version {version} rewrote {name}; start the stream again in a new output folder"
                )
            new_paths += (
                path
                for path in current_paths[len(previous_paths) :]
                if files.exists(spark, path)
            )
        batch_df = (
            read_parquet(spark, TABLE_SCHEMAS[name], *new_paths)
            if new_paths
            else create_small_df(spark, [], TABLE_SCHEMAS[name])
        )
        process_batch(batch_df, batch_id)

    manifests_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        f"{store.folder}/_versions", wholetext=True, pathGlobFilter="*.json"
    )
    versions_df = manifests_df.select(
        F.substring_index("_metadata.file_name", ".", 1).cast("int")
    )
    return versions_df.writeStream.foreachBatch(process_versions)
