"""Staging tables for intermediate results in the cluster's shared storage.

Unlike a cached DataFrame, a materialized table truncates the plan's lineage, survives executor
loss, and gives the optimiser accurate size statistics.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources.files import ScratchFolder
from lanewise.sources.formats import PARQUET, FileFormat

# Materializes a DataFrame and returns the stored result: `Staging.store` or `materialize`.
Store = Callable[[DataFrame], DataFrame]


class Staging:
    """Manages a run's staging tables, deleting them on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, file_format: FileFormat = PARQUET) -> None:
        self._spark = spark
        self._format = file_format
        self._folder = ScratchFolder(spark, "staging")
        self._numbers = count()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to staging and read it back, so later steps avoid recomputing it."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        self._format.write(rows, path)
        return self._format.read(self._spark, [path], rows.schema)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame like a checkpoint, retaining the files for lazy downstream reads."""
    return Staging(rows.sparkSession).store(rows)
