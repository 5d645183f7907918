"""Delimited file exports at fixed paths, where external consumers see only the latest version.

Each export is staged under the sibling directory `<path>_history` and published by renaming.
The previous version is archived in the same directory; this module never deletes data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise.sources.files import Folder
from lanewise.sources.formats import DELIMITED

_DELIVERY_MARKER = "_DELIVERY"


class Export:
    """An export's output directory. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def draft(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Folder:
        """Stage a draft export that is not yet visible to readers."""
        draft = Folder(self._spark, self._unused_history_path("draft"))
        DELIMITED.write(df, draft.path, partition_by)
        draft.create(_DELIVERY_MARKER)
        return draft

    def publish(self, draft: Folder) -> None:
        """Replace the current export with a draft, rolling back on failure.

        The directory is absent between the two renames, but never mixes files from two exports.
        A non-empty directory without the marker file is rejected in case the path is misconfigured.
        """
        if not self._folder.exists():
            draft.move_to(self.path)
            return
        if self._folder.names() and not self._folder.has_file(_DELIVERY_MARKER):
            raise FileExistsError(
                f"{self.path} holds files that are not an earlier delivery"
            )
        backup = Folder(self._spark, self._unused_history_path("replaced"))
        self._folder.move_to(backup.path)
        try:
            draft.move_to(self.path)
        except BaseException:
            backup.move_to(self.path)
            raise

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write and publish an export, then read it back."""
        self.publish(self.draft(df, partition_by))
        return self.read(df.schema)

    def read(self, schema: StructType) -> DataFrame:
        """Read all data files under the export directory."""
        df = DELIMITED.read(self._spark, [self.path], schema)
        return df.select(*(f"`{name}`" for name in schema.names))

    def _unused_history_path(self, prefix: str) -> str:
        name = f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return f"{self.path}_history/{name}"
