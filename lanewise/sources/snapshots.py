"""Versioned snapshot tables that are replaced atomically, so readers never see partial writes.

Each write goes to a new directory and is committed by an empty marker file. If a run stops before
creating the marker, the previous version stays current. This module never deletes old versions,
since readers may still be using them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise.sources.files import Folder
from lanewise.sources.formats import COMPACT_PARQUET, FileFormat

_MARKER_FOLDER = "_published"
_SCHEMA_FILE = "_schema.json"


class NotPublishedError(LookupError):
    """Raised when the table or the requested version has never been published."""


@dataclass(frozen=True)
class Snapshot:
    """A fully written version of a table."""

    table: SnapshotTable
    version: int
    folder_name: str

    @property
    def path(self) -> str:
        """The directory containing this version's files."""
        return f"{self.table.folder.path}/{self.folder_name}"

    @cached_property
    def rows(self) -> DataFrame:
        """The snapshot's data, read using the schema saved at write time."""
        schema_json = self.table.folder.read_text(f"{self.folder_name}/{_SCHEMA_FILE}")
        schema = StructType.fromJson(json.loads(schema_json))
        df = self.table.file_format.read(self.table.spark, [self.path], schema)
        return df.select(*(f"`{name}`" for name in schema.names))


class SnapshotTable:
    """A directory of versioned snapshots. Assumes a single writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = COMPACT_PARQUET
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.file_format = file_format

    def history(self, before: int | None = None) -> list[Snapshot]:
        """Return published snapshots, oldest first, limited to versions below `before` if given.

        If a version was written more than once, the latest write is used.
        """
        folder_by_version = {
            int(name[1:].partition("-")[0]): name
            for name in self.folder.names(_MARKER_FOLDER)
        }
        return [
            Snapshot(self, version, name)
            for version, name in sorted(folder_by_version.items())
            if before is None or version < before
        ]

    def current(self) -> Snapshot:
        """Return the latest published snapshot."""
        history = self.history()
        if not history:
            raise NotPublishedError(f"Nothing has been published at {self.folder.path}")
        return history[-1]

    def draft(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> Snapshot:
        """Write a snapshot without publishing it, so that it can be validated first."""
        if version is None:
            version = (
                max((snapshot.version for snapshot in self.history()), default=0) + 1
            )
        folder_name = (
            f"v{version:08d}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        snapshot = Snapshot(self, version, folder_name)
        self.file_format.write(df, snapshot.path, partition_by)
        self.folder.create(f"{folder_name}/{_SCHEMA_FILE}", df.schema.json())
        return snapshot

    def publish(self, snapshot: Snapshot) -> Snapshot:
        """Atomically publish a draft snapshot by creating its commit marker."""
        self.folder.create(f"{_MARKER_FOLDER}/{snapshot.folder_name}")
        return snapshot

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Snapshot:
        """Write and publish the next version."""
        return self.publish(self.draft(df, partition_by))
