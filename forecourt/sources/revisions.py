"""Merge-on-read tables with batch upserts whose cost scales with the changed rows rather than the table size."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forecourt.operators.ranking import keep_first
from forecourt.session import create_small_df
from forecourt.sources import files
from forecourt.sources.parquet import read_parquet, write_table
from forecourt.sources.schemas import BIGINT

COMPACTION_FACTOR = 4


def get_latest_revisions(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest `batch_id` for each key."""
    return keep_first(revisions, keys, [-F.col("batch_id")]).select(*revisions.columns)


def _count_batches_in_folder(n_batches: int) -> int:
    """Return the number of batches covered by the directory written when the batch count reaches `n_batches`."""
    return (
        1
        if n_batches % COMPACTION_FACTOR
        else COMPACTION_FACTOR
        * _count_batches_in_folder(n_batches // COMPACTION_FACTOR)
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table in which each batch writes only its changed rows and reads resolve the latest revision per key.

    Batch IDs start at 0 and have no gaps. Compaction is tiered: every 4th batch compacts the last 4 batches, every
    16th the last 16, and so on. A reader therefore opens at most 3 directories per tier (30 after a million batches),
    and a row is rewritten once per tier. Directories are immutable and are no longer read once superseded.
    Each file is sorted by `sort_by`, and compacted directories are globally sorted, so filters on it read few pages.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    sort_by: Sequence[str] = ()

    def _folder(self, n_batches: int) -> str:
        return f"{self.path}/through-{n_batches}"

    def _is_saved(self, n_batches: int) -> bool:
        return files.exists(self.spark, f"{self._folder(n_batches)}/_complete.json")

    def _folders_between(self, start: int, end: int) -> Iterator[str]:
        while end > start:
            yield self._folder(end)
            end -= _count_batches_in_folder(end)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch_id", BIGINT)])
        return (
            read_parquet(self.spark, schema, *paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def folders(self, before_batch: int | None = None) -> list[str]:
        """Return the directories of the snapshot before `before_batch`, or of the latest snapshot by default."""
        end = (
            files.find_last_sequence_number(self._is_saved)
            if before_batch is None
            else before_batch
        )
        return list(self._folders_between(0, end))

    def revise(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch containing at most one row per key. A replayed batch is not written twice."""
        end = batch_id + 1
        if self._is_saved(end):
            df.write.format("noop").mode(
                "overwrite"
            ).save()  # streaming state only advances if the batch is consumed
            return
        df = df.select(
            *self.schema.names, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        if paths_to_compact := list(
            self._folders_between(end - _count_batches_in_folder(end), batch_id)
        ):
            df = get_latest_revisions(df.union(self._read(paths_to_compact)), self.keys)
            df = df.repartitionByRange(*self.sort_by) if self.sort_by else df
        write_table(
            df.sortWithinPartitions(*self.sort_by) if self.sort_by else df,
            self._folder(end),
        )
        files.write_json(self.spark, f"{self._folder(end)}/_complete.json", True)

    def revisions(self, before_batch: int | None = None) -> DataFrame:
        """Return rows with their `batch_id`: the latest revision of each key, plus older ones not yet compacted."""
        return self._read(self.folders(before_batch))

    def current(self) -> DataFrame:
        """Return the latest revision of each key."""
        paths = self.folders()
        revisions = self._read(paths)
        return (
            get_latest_revisions(revisions, self.keys) if len(paths) > 1 else revisions
        ).drop("batch_id")
