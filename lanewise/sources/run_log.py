"""Audit log of report refresh attempts."""

from __future__ import annotations

import json
from contextlib import suppress
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.sources.files import Folder

_SCHEMA = "id bigint, name string, start_time timestamp, end_time timestamp, published_rows bigint"


class RunLog:
    """An append-only log with one small JSON file per start or end record.

    Records are immutable, so a failed run has a start record but no end record.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def start(self, job_name: str) -> int:
        """Record the start of a job run and return its run ID."""
        existing_ids = (
            int(filename.partition("-")[0]) for filename in self._folder.names()
        )
        # Retry with the next ID if a concurrent job claims this one first.
        for run_id in count(max(existing_ids, default=0) + 1):
            with suppress(FileExistsError):
                self._append(
                    run_id, "start", {"name": job_name, "start_time": _utc_now_iso()}
                )
                return run_id

    def finish(self, run_id: int, published_rows: int) -> None:
        """Record the end time and row count of a run that has published its table."""
        self._append(
            run_id,
            "end",
            {"end_time": _utc_now_iso(), "published_rows": published_rows},
        )

    def read(self) -> DataFrame:
        """Return one row per run: id, name, start_time, end_time and published_rows."""
        if not self._folder.names():
            return self._spark.createDataFrame([], _SCHEMA)
        records = self._spark.read.schema(_SCHEMA).json(self._folder.path)
        return records.groupBy("id").agg(
            *(F.max(name).alias(name) for name in records.columns[1:])
        )

    def _append(self, run_id: int, record_type: str, fields: dict) -> None:
        record = json.dumps({"id": run_id, **fields})
        self._folder.create(f"{run_id:08d}-{record_type}.json", record + "\n")


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat()
