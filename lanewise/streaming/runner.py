"""Run checkpointed streaming queries that write to tables and can stop and resume at any point.

On restart, Spark replays the unfinished micro-batch with the same batch ID. To be idempotent, a
batch handler must read its tables as they were before that ID and write its changes under that ID.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.reporting import ReportingArea
from lanewise.sources.staging import Staging

# A streaming DataFrame and its foreachBatch handler, which takes a micro-batch and its batch ID.
Flow = tuple[DataFrame, Callable[[DataFrame, int], object]]

# Maps each streamed table to the tables it joins to and their join keys.
_JOIN_KEYS_BY_TABLE = {
    "lab_events": {"event_roles": "event_id"},
    "event_roles": {"lab_events": "event_id"},
    "iseq_product_metrics": {
        "iseq_flowcell": "id_iseq_flowcell_tmp",
        "iseq_run": "id_run",
        "iseq_run_status": "id_run",
    },
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate-limit settings for a streaming job.

    Attributes:
        interval: Processing-time trigger interval, such as "10 minutes"; the job runs until
            stopped. If unset, the job processes the files added since its last run and returns.
        max_bytes_per_batch: Soft limit on micro-batch size; at least one file is always included.
    """

    interval: str | None = None
    max_bytes_per_batch: int = 64 * 1024**3


CATCH_UP = Pace()


@dataclass(frozen=True)
class Batch:
    """Micro-batch input: the current sources, with the streamed table limited to its new rows."""

    src: Sources
    number: int
    staging: Staging


class StreamRunner:
    """Runs a job's streaming queries, resuming each from its named checkpoint."""

    def __init__(self, spark: SparkSession, site: Site, pace: Pace) -> None:
        self.area = ReportingArea(spark, site)
        self._spark = spark
        self._site = site
        self._pace = pace

    def sources(self) -> Sources:
        """Return the source tables, including all currently available files."""
        return Sources(self._spark, self._site)

    def feed(self, table: str) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        return self.sources().stream(table, self._pace.max_bytes_per_batch)

    def follow(
        self, table: str, checkpoint_name: str, batch_handler: Callable[[Batch], None]
    ) -> None:
        """Stream a source table and process each micro-batch with `batch_handler`.

        The handler uses batch operators, so adaptive query execution can split skewed join keys,
        which it cannot do for stateful streaming joins.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Staging(self._spark) as staging:
                batch_handler(
                    Batch(self._sources_with(table, batch_df), batch_id, staging)
                )

        self.run({checkpoint_name: (self.feed(table), process_batch)})

    def run(self, flows: Mapping[str, Flow]) -> None:
        """Run named flows until all terminate. If one fails, stop the rest and raise its error."""
        active_queries = []
        try:
            for checkpoint_name, flow in flows.items():
                active_queries.append(self._start(checkpoint_name, flow))
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def _start(self, checkpoint_name: str, flow: Flow) -> StreamingQuery:
        stream_df, batch_handler = flow
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        return writer.start(
            checkpointLocation=self.area.stream_checkpoint(checkpoint_name)
        )

    def _sources_with(self, table: str, batch_df: DataFrame) -> Sources:
        """Return the batch's sources, with joined tables filtered to the batch's join key ranges.

        The filters let Spark skip old files without affecting join results.
        """
        src = self.sources()
        join_keys = _JOIN_KEYS_BY_TABLE[table]
        key_ranges = batch_df.agg(
            *(F.array(F.min(key), F.max(key)) for key in join_keys.values())
        ).first()
        filtered_tables = {
            joined_table: src[joined_table].where(F.col(key).between(min_key, max_key))
            for (joined_table, key), (min_key, max_key) in zip(
                join_keys.items(), key_ranges, strict=True
            )
        }
        return src.replacing(**{table: batch_df}, **filtered_tables)
