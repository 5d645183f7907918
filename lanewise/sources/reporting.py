"""The reporting area: the root directory for all of an environment's outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.types import StructType

from lanewise.session import make_unique_shared_path
from lanewise.sources.appended import AppendOnlyTable, PartitionedTable
from lanewise.sources.environment import Site, resolve_environment
from lanewise.sources.exports import Export
from lanewise.sources.files import Folder
from lanewise.sources.keyed import KeyedTable
from lanewise.sources.run_log import RunLog
from lanewise.sources.snapshots import Snapshot, SnapshotTable


class ReportingArea:
    """Provides access to an environment's tables, exports, quarantine tables and run log."""

    def __init__(self, spark: SparkSession, site: Site) -> None:
        environment = resolve_environment(site)
        self._spark = spark
        self._view_database = environment.view_database
        self._export_folders = environment.exports
        self.path = (
            environment.reporting or make_unique_shared_path(spark, "reporting")
        ).rstrip("/")

    def table(self, name: str) -> SnapshotTable:
        """Return a snapshot table that is fully replaced on each refresh."""
        return SnapshotTable(self._spark, f"{self.path}/tables/{name}")

    def keyed_table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a table that is updated incrementally by merging changes on its keys."""
        return KeyedTable(self._spark, f"{self.path}/incremental/{name}", schema, keys)

    def appended_table(self, name: str, schema: StructType | str) -> AppendOnlyTable:
        """Return an append-only table for streaming micro-batches."""
        return AppendOnlyTable(self._spark, f"{self.path}/incremental/{name}", schema)

    def sectioned_table(
        self, name: str, schema: StructType | str, partition_expr: Column
    ) -> PartitionedTable:
        """Return a partitioned append-only table that supports reading selected partitions."""
        return PartitionedTable(
            self._spark, f"{self.path}/incremental/{name}", schema, partition_expr
        )

    def quarantine(self, name: str) -> SnapshotTable:
        """Return a table for rows that failed validation and need manual correction."""
        return SnapshotTable(self._spark, f"{self.path}/quarantine/{name}")

    def export(self, name: str) -> Export:
        """Return a delimited text export at a fixed path, for consumers outside Spark."""
        return Export(
            self._spark, self._export_folders.get(name, f"{self.path}/exports/{name}")
        )

    def landed(self, table_name: str) -> SnapshotTable:
        """Return the landing table that holds the latest database extract of a source table."""
        return SnapshotTable(self._spark, f"{self.path}/landed/{table_name}")

    def run_log(self) -> RunLog:
        """Return the log of refresh attempts."""
        return RunLog(self._spark, f"{self.path}/run_log")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.path}/streams/{name}"

    def snapshot_tables(self) -> dict[str, SnapshotTable]:
        """Return all snapshot tables, keyed by path relative to the reporting area."""
        root = Folder(self._spark, self.path)
        factories = {
            "tables": self.table,
            "quarantine": self.quarantine,
            "landed": self.landed,
        }
        return {
            f"{subdir}/{name}": factory(name)
            for subdir, factory in factories.items()
            for name in root.names(subdir)
        }

    def publish_view(self, name: str, snapshot: Snapshot) -> None:
        """Register a snapshot as a temp view, and as a catalog view if a database is configured."""
        snapshot.rows.createOrReplaceTempView(name)
        if self._view_database:
            self.create_view(name, f"SELECT * FROM {parquet_relation(snapshot.path)}")

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a catalog view, creating the environment's database if needed."""
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._view_database}")
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self._view_database}.{name} AS {query}"
        )


def parquet_relation(path: str) -> str:
    """Return the SQL table reference for the Parquet files at a path."""
    return f"parquet.`{path.replace('`', '``')}`"
