"""Versioned tables with atomic multi-table commits: write new Parquet folders, then publish a manifest.

Each version is a small JSON manifest listing the folders of each table. Nothing is overwritten, so a job
that fails midway leaves the latest version intact, and an append writes only its new rows. A store
supports one writer at a time.

A table may have a companion `<name>_revisions` table that is merged on read. The latest revision per key is
an upsert, or a delete if `is_present` is false. The key is the table's first column.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.session import run_concurrently, create_small_df
from forecourt.sources import files
from forecourt.sources.parquet import read_parquet
from forecourt.sources.revisions import get_latest_revisions
from forecourt.sources.schemas import BIGINT, BOOLEAN, TABLE_SCHEMAS


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/_versions/{version:08d}.json"


@dataclass(frozen=True)
class Store:
    """A snapshot of a folder's tables at one version. Unpublished tables resolve to `<name>.parquet` in `origin`."""

    spark: SparkSession
    folder: str
    version: int
    origin: str
    tables: Mapping[str, list[str]]
    notes: Mapping[str, Any]

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, start_from: str | None = None
    ) -> "Store":
        """Open the latest version in `folder`, falling back to the tables of `start_from` if none is published."""
        folder = files.qualified(spark, str(folder))
        if version := files.find_last_sequence_number(
            lambda number: files.exists(spark, _version_path(folder, number))
        ):
            return cls.at_version(spark, folder, version)
        if start_from is None:
            return cls(spark, folder, 0, folder, {}, {})
        base_store = cls.open(spark, start_from)
        return cls(
            spark,
            folder,
            0,
            base_store.origin,
            {name: base_store.paths(name) for name in base_store.tables},
            {},
        )

    @classmethod
    def at_version(cls, spark: SparkSession, folder: str, version: int) -> "Store":
        """Open a published version. Version numbers start at 1."""
        return cls(
            spark,
            folder,
            version,
            **files.read_json(spark, _version_path(folder, version)),
        )

    def _parts(self, name: str) -> list[str]:
        return self.tables.get(name) or [f"{self.origin}/{name}.parquet"]

    def paths(self, name: str) -> list[str]:
        """Resolve a table's Parquet folders. Paths inside the store are saved as relative so it can be moved."""
        return [
            part if ":/" in part else f"{self.folder}/{part}"
            for part in self._parts(name)
        ]

    def has(self, name: str) -> bool:
        """Return whether the table is published or exists in the origin folder."""
        return name in self.tables or files.exists(self.spark, *self.paths(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as of this version. `schema` is required for tables not in `TABLE_SCHEMAS`."""
        base_df = read_parquet(
            self.spark, schema or TABLE_SCHEMAS[name], *self.paths(name)
        )
        if f"{name}_revisions" not in self.tables:
            return base_df
        key = base_df.columns[0]
        revision_schema = (
            StructType([*base_df.schema])
            .add("is_present", BOOLEAN)
            .add("batch_id", BIGINT)
        )
        revisions = read_parquet(
            self.spark, revision_schema, *self.paths(f"{name}_revisions")
        )
        upserts = (
            get_latest_revisions(revisions, [key])
            .where("is_present")
            .select(*base_df.columns)
        )
        return base_df.join(revisions.select(key), key, "left_anti").union(upserts)

    def read_or_empty(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name, schema)
            if self.has(name)
            else create_small_df(self.spark, [], schema or TABLE_SCHEMAS[name])
        )

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> "Store":
        """Atomically commit the changes as the next version and return it."""
        changes = {**(replace or {}), **(append or {})}
        new_parts = {
            name: f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
            for name in changes
        }
        writes = [
            partial(df.write.parquet, f"{self.folder}/{new_parts[name]}")
            for name, df in changes.items()
        ]
        run_concurrently(self.spark, writes)

        existing_parts = {
            name: self._parts(name) for name in append or {} if self.has(name)
        }
        stale_revisions = {f"{name}_revisions": None for name in replace or {}}
        return self.link(
            stale_revisions
            | {
                name: [*existing_parts.get(name, []), part]
                for name, part in new_parts.items()
            },
            notes,
        )

    def link(
        self,
        tables: Mapping[str, Sequence[str] | None],
        notes: Mapping[str, Any] | None = None,
    ) -> "Store":
        """Publish the next version with tables pointing at existing folders. None removes a table from the manifest."""
        table_parts = {
            name: [part.removeprefix(f"{self.folder}/") for part in parts]
            for name, parts in {**self.tables, **tables}.items()
            if parts
        }
        manifest = {
            "origin": self.origin,
            "tables": table_parts,
            "notes": {**self.notes, **(notes or {})},
        }
        files.publish_json(
            self.spark, _version_path(self.folder, self.version + 1), manifest
        )
        return Store(self.spark, self.folder, self.version + 1, **manifest)
