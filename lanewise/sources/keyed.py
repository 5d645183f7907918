"""Merge-on-read tables that support upserts and deletes by key on plain Parquet.

A merge writes only the changed rows as a new version, and a read returns the latest row per key.
Merges periodically compact the table into a full snapshot to limit how many versions a read scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.sources.formats import PARQUET
from lanewise.sources.snapshots import SnapshotTable

_VERSION_COLUMN = "_version"

# Tombstone flag: set this column to true on a row passed to `merge` to delete its key.
DELETED_COLUMN = "_deleted"

# Each block of this many versions starts with a full snapshot. Existing tables rely on this value.
VERSIONS_PER_COMPACTION = 32


class KeyedTable:
    """A persisted table with one row per key. Supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> None:
        self._spark = spark
        self._versions = SnapshotTable(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Args:
            before: Read the table as it was before this version. A retryable step passes its own
                version, so that it never reads the output of its previous attempt.
            among: Filter by a semi join on all columns of this DataFrame, which must be key
                columns. The filter is applied before deduplicating across versions.
        """
        paths = self._live_paths(before)
        file_schema = (
            StructType([*self._schema])
            .add(DELETED_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        df = PARQUET.read(self._spark, list(paths.values()), file_schema)
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        if len(paths) > 1:
            df = self._latest_per_key(df)
        return df.where(~F.col(DELETED_COLUMN)).select(*self._schema.names)

    def merge(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Atomically apply upserts and deletes. `changes_df` must have at most one row per key.

        Merging with an existing version number replaces that version, so retries are idempotent.
        """
        if version is None:
            version = max(self._live_paths(), default=-1) + 1
        is_deleted = (
            F.col(DELETED_COLUMN)
            if DELETED_COLUMN in changes_df.columns
            else F.lit(False)
        )
        df = changes_df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema),
            is_deleted.alias(DELETED_COLUMN),
            F.lit(version).cast("long").alias(_VERSION_COLUMN),
        )
        previous_version = max(self._live_paths(version), default=version)
        if (
            previous_version // VERSIONS_PER_COMPACTION
            != version // VERSIONS_PER_COMPACTION
        ):
            existing_df = self.read(version).withColumns(
                {DELETED_COLUMN: F.lit(False), _VERSION_COLUMN: F.lit(previous_version)}
            )
            df = self._latest_per_key(df.unionByName(existing_df)).where(
                ~F.col(DELETED_COLUMN)
            )
        self._versions.publish(self._versions.draft(df, version=version))

    def _live_paths(self, before: int | None = None) -> dict[int, str]:
        """Return the paths of the latest full snapshot and subsequent deltas, keyed by version."""
        history = self._versions.history(before)
        return {
            snapshot.version: snapshot.path
            for snapshot in history
            if snapshot.version // VERSIONS_PER_COMPACTION
            == history[-1].version // VERSIONS_PER_COMPACTION
        }

    def _latest_per_key(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        latest = F.max_by(F.struct(*value_columns), _VERSION_COLUMN).alias("latest")
        return df.groupBy(*self._keys).agg(latest).select(*self._keys, "latest.*")
