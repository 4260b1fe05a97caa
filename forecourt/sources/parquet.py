"""Parquet I/O with idempotent writes.

Jobs write each output to its own named subdirectory of the output directory, and only overwrite that subdirectory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.joins import broadcast_if_small, lookup_join
from forecourt.sources import files
from forecourt.sources.workspace import materialize


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet directories with an explicit schema, keeping partition columns in schema order."""
    return spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)


def _build_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    if partition_by:
        # Unlike repartition, rebalance splits large partitions across tasks and coalesces small ones.
        rows = rows.hint("rebalance", *partition_by)
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*partition_by)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads it back."""
    _build_overwrite_writer(rows, partition_by, "static").parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in `rows` and return the full table."""
    _build_overwrite_writer(rows, partition_by, "dynamic").parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, path)


def _commit_staged_partitions(
    spark: SparkSession, schema: StructType, path: str, partition_by: Sequence[str]
) -> None:
    """Commit any pending staged partitions to the table. Idempotent."""
    journal_path = f"{path}_staged/pending.json"
    if files.exists(spark, journal_path) and (
        pending := files.read_json(spark, journal_path)
    ):
        staged_df = read_parquet(spark, schema, f"{path}_staged/rows")
        for emptied_partition in pending["emptied"]:
            write_table(
                staged_df.drop(*partition_by).where(F.lit(False)),
                f"{path}/{emptied_partition}",
            )
        overwrite_partitions(staged_df, path, partition_by)
        files.write_json(spark, journal_path, None)


def replace_rows(
    rows: DataFrame, path: str, partition_by: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Replace all existing rows that match a key in `keys_df` with `rows`, and return the written rows.

    A sidecar index maps each key to the partitions it has been written to. Partition values must be plain words
    or dates. Rows with new keys are simply appended, and only partitions containing rows to replace are read and
    rewritten. The partition overwrite is not atomic and also affects other keys' rows, so the retained rows are
    staged first and the next call completes any interrupted commit.
    """
    spark = rows.sparkSession
    index_path = f"{path}_index"
    if not files.exists(spark, path):
        return write_table(rows, path, partition_by)

    partition_dir = F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), F.col(name)) for name in partition_by)
    ).alias("folder")

    def build_index(df: DataFrame) -> DataFrame:
        return df.select(*keys_df.columns, partition_dir).distinct()

    def collect_dirs(index_df: DataFrame) -> set[str]:
        return {row.folder for row in index_df.select("folder").distinct().collect()}

    _commit_staged_partitions(spark, rows.schema, path, partition_by)
    existing_df, rows, keys_df = (
        read_parquet(spark, rows.schema, path),
        materialize(rows),
        broadcast_if_small(keys_df),
    )
    if not files.exists(spark, f"{index_path}/_complete.json"):
        write_table(build_index(existing_df), index_path)
        files.write_json(spark, f"{index_path}/_complete.json", True)
    if affected_dirs := collect_dirs(
        lookup_join(
            spark.read.parquet(index_path), keys_df, keys_df.columns, "left_semi"
        )
    ):
        retained_df = lookup_join(
            existing_df.where(partition_dir.isin(list(affected_dirs))),
            keys_df,
            keys_df.columns,
            "left_anti",
        )
        staged_df = write_table(retained_df, f"{path}_staged/rows")
        files.write_json(
            spark,
            f"{path}_staged/pending.json",
            {"emptied": sorted(affected_dirs - collect_dirs(build_index(staged_df)))},
        )
        _commit_staged_partitions(spark, rows.schema, path, partition_by)
    build_index(rows).write.mode("append").parquet(index_path)
    _build_overwrite_writer(rows, partition_by, "static").mode("append").parquet(path)
    return rows
