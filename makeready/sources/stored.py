"""Versioned Parquet tables with atomic overwrite and merge.

Tables are hash-bucketed. Each bucket consists of a snapshot plus patches holding the rows changed
since, which are merged on read. Lookups, merges and compaction read only the affected buckets.
Files are never overwritten or deleted, so an interrupted run cannot corrupt what readers see. Each
table supports one writer at a time.
"""

import dataclasses
from collections.abc import Iterable
from functools import cached_property
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from makeready.operators.joins import lookup, anti_join
from makeready.sources.folders import Folder
from makeready.sources.versions import VersionStore

REMOVED = "_removed"
DEFAULT_NUM_BUCKETS = 8

_BUCKET = "bucket"
_VERSION = "_version"
_SNAPSHOT = "snapshot"
_PATCH = "patch"


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A table backed by a :class:`VersionStore`. Each version's manifest lists the bucket folders.

    Attributes:
        schema: The table schema, as a DDL string.
        keys: The key columns that :meth:`merge` upserts on. If empty, it appends.
        bucket_by: The columns hashed to assign a row's bucket. Must be a subset of ``keys``, if set.
        buckets: The number of buckets, fixed until the table is overwritten. Choose it so that one
            task can read a bucket.
        max_patches: The number of patches above which a bucket is compacted into a new snapshot.
        spread_by: A column used to distribute stored rows with null keys across tasks, avoiding
            skew. Only valid if changes never have null keys.
        version: See :meth:`at`.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = DEFAULT_NUM_BUCKETS
    max_patches: int = 16
    spread_by: str | None = None
    version: int | None = None

    @property
    def versions(self) -> VersionStore:
        """The table's version store."""
        return VersionStore(self.spark, self.path)

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return self._fields.names

    def at(self, version: int) -> "StoredTable":
        """Return the table pinned so that reads see earlier versions and writes commit ``version``.

        This makes job steps idempotent: a retried step starts from the same rows and is applied
        once, no matter how many of the job's tables it had already written.
        """
        return dataclasses.replace(self, version=version)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.versions.latest(self.version) is not None

    def read(self) -> DataFrame:
        """Return the table's rows, or an empty DataFrame if it was never written."""
        return self._read(self._note()["folders"].values())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys_df`` on all columns of ``keys_df``.

        Pass a materialized DataFrame, so that Spark knows its size and broadcasts it if small.
        """
        manifest = self._note()
        folders = manifest["folders"]
        if folders and self.bucket_by and set(self.bucket_by) <= set(keys_df.columns):
            bucket_ids = keys_df.agg(
                collect_set(self._bucket(manifest["buckets"]))
            ).first()[0]
            folders = {
                bucket: folders.get(f"{_BUCKET}={bucket}", []) for bucket in bucket_ids
            }
        return lookup(
            self._read(folders.values()), keys_df, keys_df.columns, "left_semi"
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        name = self.versions.new_name(self.version)
        folders = self._write(
            rows.selectExpr(*self._casts), f"{name}/{_SNAPSHOT}", self.buckets
        )
        self.versions.commit(name, {"buckets": self.buckets, "folders": folders})

    def merge(self, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``, replacing all existing rows that have the same key.

        Keys must be unique in ``changes``. Where its optional ``REMOVED`` column is true, the row
        is a tombstone that deletes the key's rows. Returns the changes as they were stored.
        """
        version = self.versions.next_number() if self.version is None else self.version
        name = self.versions.new_name(version)
        manifest = self._note()
        removed_expr = REMOVED if REMOVED in changes.columns else f"false AS {REMOVED}"
        patch = changes.selectExpr(
            *self._casts, removed_expr, f"{version}L AS {_VERSION}"
        )
        patch_folders = self._write(patch, f"{name}/{_PATCH}", manifest["buckets"])
        folders = manifest["folders"]
        folders |= {
            bucket: folders.get(bucket, []) + new
            for bucket, new in patch_folders.items()
        }
        if to_compact := [
            folders.pop(b)
            for b in patch_folders
            if len(folders[b]) > self.max_patches + 1
        ]:
            folders |= self._write(
                self._read(to_compact), f"{name}/{_SNAPSHOT}", manifest["buckets"]
            )
        self.versions.commit(name, manifest)
        return self._scan([f"{name}/{_PATCH}"], self._patch_schema).drop(_VERSION)

    def exchange(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Replace ``old``, a subset of the table, with ``new`` by merging only their diff."""
        joined = old.alias("old").join(
            new.withColumn(REMOVED, lit(False)).alias("new"),
            [expr(f"old.`{key}` <=> new.`{key}`") for key in self.keys],
            "full",
        )
        columns = self.columns
        is_deleted = f"new.{REMOVED} IS NULL"
        is_unchanged = " AND ".join(
            f"old.`{name}` <=> new.`{name}`" for name in columns
        )
        changes = joined.filter(f"NOT ({is_unchanged})").selectExpr(
            *(
                f"if({is_deleted}, old.`{name}`, new.`{name}`) AS `{name}`"
                for name in columns
            ),
            f"{is_deleted} AS {REMOVED}",
        )
        return self.merge(changes)

    def expired(self) -> list[str]:
        """Return the paths of versions that readers and restarted writers no longer need."""
        latest = self.versions.next_number() - 1
        previous_name = self.versions.latest(before=latest) or ""
        manifests = (self.at(latest)._note(), self.at(latest + 1)._note())
        referenced = {
            f.split("/")[0]
            for manifest in manifests
            for f in chain(*manifest["folders"].values())
        }
        unreferenced = set(self.versions.names()) - referenced
        return sorted(
            f"{self.path}/{name}" for name in unreferenced if name < previous_name
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _casts(self) -> list[str]:
        return [
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
            for f in self._fields
        ]

    @property
    def _patch_schema(self) -> str:
        return f"{self.schema}, {REMOVED} boolean, {_VERSION} bigint"

    def _note(self) -> dict:
        return self.versions.note(self.version) or {
            "buckets": self.buckets,
            "folders": {},
        }

    def _bucket(self, buckets: int) -> Column:
        typed_cols = (
            col(name).cast(self._fields[name].dataType) for name in self.bucket_by
        )
        return pmod(xxhash64(*typed_cols), lit(buckets))

    def _write(
        self, rows: DataFrame, folder: str, buckets: int
    ) -> dict[str, list[str]]:
        """Write the rows and return the new folder of each non-empty bucket."""
        path = f"{self.path}/{folder}"
        if not self.bucket_by:
            rows.write.parquet(path)
            return {"": [folder]}
        bucketed = rows.withColumn(_BUCKET, self._bucket(buckets)).hint(
            "rebalance", _BUCKET
        )
        bucketed = bucketed.sortWithinPartitions(_BUCKET, *self.bucket_by)
        bucketed.write.parquet(path, partitionBy=_BUCKET)
        names = Folder(self.spark, path).names()
        return {
            name: [f"{folder}/{name}"] for name in names if name.startswith(_BUCKET)
        }

    def _read(self, buckets: Iterable[list[str]]) -> DataFrame:
        folders = list(chain(*buckets))
        snapshot_folders, patch_folders = (
            [f for f in folders if kind in f] for kind in (_SNAPSHOT, _PATCH)
        )
        if snapshot_folders:
            rows = self._scan(snapshot_folders, self.schema)
        else:
            # Avoid null literals: Spark would constant-fold them into join conditions, causing
            # nested loop joins.
            empty_table = pa.table({name: [] for name in self.columns})
            rows = self.spark.createDataFrame(empty_table, self._fields)
        if not patch_folders:
            return rows
        patches = self._scan(patch_folders, self._patch_schema)
        if self.keys:
            if self.spread_by:
                rows = anti_join(rows, patches, self.keys, self.spread_by)
            else:
                rows = lookup(rows, patches.select(*self.keys), self.keys, "left_anti")
            has_multiple_versions = (
                len({folder.split("/")[0] for folder in patch_folders}) > 1
            )
            patches = self._newest(patches) if has_multiple_versions else patches
        return rows.unionByName(patches.filter(~col(REMOVED)).drop(REMOVED, _VERSION))

    def _scan(self, folders: list[str], schema: str) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _newest(self, patches: DataFrame) -> DataFrame:
        """Return the latest row per key. A window partition has at most one row per patch."""
        latest_version = F.max(_VERSION).over(Window.partitionBy(*self.keys))
        flagged = patches.withColumn("_is_newest", col(_VERSION) == latest_version)
        return flagged.filter("_is_newest").drop("_is_newest")
