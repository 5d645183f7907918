"""Append-only tables written in numbered batches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise.sources.formats import PARQUET
from lanewise.sources.snapshots import SnapshotTable

_PARTITION_COLUMN = "section"
_PARTITION_INDEX = "_sections"


class AppendOnlyTable:
    """A persisted table that is the union of all its batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._batches = SnapshotTable(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, replacing any previous attempt with the same ID, and read it back."""
        draft = self._batches.draft(df.select(*self._schema.names), version=batch_id)
        return self._batches.publish(draft).rows

    def last_batch(self) -> int | None:
        """Return the highest published batch ID, or None if there are no batches."""
        return max((batch.version for batch in self._batches.history()), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`."""
        paths = [batch.path for batch in self._batches.history(before)]
        return PARQUET.read(self._spark, paths, self._schema)


class PartitionedTable(AppendOnlyTable):
    """An append-only table partitioned by an integer expression, such as a week number.

    An index records which batches wrote to each partition, so reads can skip the other batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_expr: Column,
    ) -> None:
        super().__init__(spark, path, schema)
        self._section = partition_expr.alias(_PARTITION_COLUMN)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, replacing any previous attempt with the same ID, and read it back."""
        rebalanced_df = df.select(*self._schema.names, self._section).hint(
            "rebalance", _PARTITION_COLUMN
        )
        draft = self._batches.draft(rebalanced_df, [_PARTITION_COLUMN], batch_id)
        folder = self._batches.folder
        for name in folder.names(draft.folder_name):
            if name.startswith(_PARTITION_COLUMN):
                folder.create(f"{_PARTITION_INDEX}/{name}/{draft.folder_name}")
        return self._batches.publish(draft).rows.drop(_PARTITION_COLUMN)

    def read(
        self, before: int | None = None, sections: Iterable[int] | None = None
    ) -> DataFrame:
        """Read rows, optionally limited to batches below `before` and partitions in `sections`."""
        folder = self._batches.folder
        published_dirs = {batch.folder_name for batch in self._batches.history(before)}
        partition_dirs = (
            set(folder.names(_PARTITION_INDEX)) if published_dirs else set()
        )
        if sections is not None:
            partition_dirs &= {
                f"{_PARTITION_COLUMN}={partition}" for partition in sections
            }
        paths = [
            f"{folder.path}/{batch_dir}/{partition_dir}"
            for partition_dir in sorted(partition_dirs)
            for batch_dir in folder.names(f"{_PARTITION_INDEX}/{partition_dir}")
            if batch_dir in published_dirs
        ]
        return PARQUET.read(self._spark, paths, self._schema)
