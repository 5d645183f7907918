"""Streaming jobs that sessionize labware events and alert on overdue libraries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.times import moment, time_bucket
from lanewise.operators import eventlog
from lanewise.operators.changes import diff_snapshots
from lanewise.operators.joins import join_summary
from lanewise.operators.sessions import merge_sessions
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.keyed import DELETED_COLUMN
from lanewise.streaming.runner import CATCH_UP, Batch, Pace, StreamRunner

# Maximum gap between consecutive events in the same labware session.
SESSION_GAP = timedelta(hours=4)

# A library is overdue if it is not completed within this interval of its start.
LIBRARY_DEADLINE = timedelta(days=14)

_SESSION_SCHEMA = """
    subject_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint"""
_STRETCH_SCHEMA = (
    "subject_id bigint, stretch bigint, first_at timestamp_ntz, last_at timestamp_ntz"
)
_START_SCHEMA = (
    "subject_id bigint, event_id bigint, started_at timestamp_ntz, due_at timestamp_ntz"
)


def stream_labware_sessions(
    spark: SparkSession, site: Site, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally sessionize the events for each piece of labware.

    New events are merged with the labware's existing sessions, so a late event can extend a session
    backwards or merge two sessions. Spark's built-in session windows would have to drop it.
    """
    runner = StreamRunner(spark, site, pace)
    session_keys = ["subject_id", "session_start"]
    sessions_table = runner.area.keyed_table(
        "live_labware_sessions", _SESSION_SCHEMA, session_keys
    )

    def process_batch(batch: Batch) -> None:
        event_time = F.col("occured_at")
        timestamped_events = batch.src["lab_events"].where(event_time.isNotNull())
        new_sessions = batch.staging.store(
            eventlog.join_role_subjects(batch.src, timestamped_events, lab.LABWARE)
            .select(
                "subject_id",
                "event_id",
                event_time.alias("session_start"),
                event_time.alias("session_end"),
            )
            .distinct()
            .drop("event_id")
            .withColumn("event_count", F.lit(1))
        )
        existing_sessions = sessions_table.read(
            before=batch.number, among=new_sessions.select("subject_id").distinct()
        )
        merged_sessions = merge_sessions(
            existing_sessions.unionByName(new_sessions), "subject_id", SESSION_GAP
        )
        changes = diff_snapshots(
            existing_sessions,
            merged_sessions,
            session_keys,
            ["session_end", "event_count"],
        ).select(
            *session_keys,
            "new.session_end",
            "new.event_count",
            F.col("new").isNull().alias(DELETED_COLUMN),
        )
        sessions_table.merge(changes, batch.number)

    runner.follow("lab_events", "live_labware_sessions", process_batch)
    return sessions_table.read()


def stream_overdue_libraries(
    spark: SparkSession,
    site: Site,
    period: Period = DEFAULT_PERIOD,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain an alert for each library start whose deadline has passed without a completion.

    One completion can match several starts. An on-time completion that is logged late retracts the
    matching alerts. The `overdue_libraries` table holds only alerts. Pending starts are kept in a
    separate state table, so a later run alerts on newly overdue starts even without new files.
    """
    runner = StreamRunner(spark, site, pace)
    completions_table = runner.area.keyed_table(
        "live_library_completions", _STRETCH_SCHEMA, ["subject_id", "stretch"]
    )
    start_keys = ["subject_id", "event_id"]
    pending_table = runner.area.keyed_table(
        "live_unanswered_libraries", _START_SCHEMA, start_keys
    )
    alerts_table = runner.area.keyed_table(
        "overdue_libraries", _START_SCHEMA, start_keys
    )

    def update_alerts(subject_ids: DataFrame | None = None) -> None:
        """Idempotently reconcile the alerts with the pending starts."""
        is_due = F.col("due_at") <= moment(period.as_of)
        is_recent = F.col("started_at") >= moment(period.cutoff)
        overdue_starts = pending_table.read(among=subject_ids).where(is_due & is_recent)
        changes = diff_snapshots(
            alerts_table.read(among=subject_ids),
            overdue_starts,
            start_keys,
            ["started_at"],
        )
        is_deleted = F.col("new").isNull().alias(DELETED_COLUMN)
        alerts_table.merge(
            changes.select(*start_keys, "new.started_at", "new.due_at", is_deleted)
        )

    def process_batch(batch: Batch) -> None:
        event_types = [lab.LIBRARY_START, lab.LIBRARY_COMPLETE]
        new_events = batch.staging.store(
            eventlog.sample_events(batch.src, event_types, period.cutoff)
            .select("subject_id", "event_id", "event_type", "occured_at")
            .distinct()
        )
        subject_ids = new_events.select("subject_id").distinct()
        existing_completions = completions_table.read(
            before=batch.number, among=subject_ids
        )
        completions_table.merge(
            _aggregate_completions_by_bucket(new_events, existing_completions),
            batch.number,
        )

        pending_starts = pending_table.read(before=batch.number, among=subject_ids)
        starts = pending_starts.withColumn("is_stored", F.lit(True)).unionByName(
            _get_new_library_starts(new_events)
        )
        flagged_starts = _flag_completed_starts(
            starts, completions_table.read(among=subject_ids)
        )
        # Delete stored starts that now have an on-time completion; insert new starts that do not.
        changes = flagged_starts.where(F.col("is_stored") == F.col("is_answered"))
        pending_table.merge(
            changes.withColumnRenamed("is_answered", DELETED_COLUMN), batch.number
        )
        update_alerts(subject_ids)

    update_alerts()
    runner.follow("lab_events", "live_unanswered_libraries", process_batch)
    return alerts_table.read()


def _get_new_library_starts(new_events: DataFrame) -> DataFrame:
    return new_events.where(F.col("event_type") == lab.LIBRARY_START).select(
        "subject_id",
        "event_id",
        F.col("occured_at").alias("started_at"),
        (F.col("occured_at") + F.lit(LIBRARY_DEADLINE)).alias("due_at"),
        F.lit(False).alias("is_stored"),
    )


def _aggregate_completions_by_bucket(
    new_events: DataFrame, existing_completions: DataFrame
) -> DataFrame:
    """Return each sample's first and last completion per `LIBRARY_DEADLINE`-sized time bucket."""
    event_time = F.col("occured_at")
    new_completions = new_events.where(
        F.col("event_type") == lab.LIBRARY_COMPLETE
    ).select(
        "subject_id",
        time_bucket(event_time, LIBRARY_DEADLINE).alias("stretch"),
        event_time.alias("first_at"),
        event_time.alias("last_at"),
    )
    return (
        existing_completions.unionByName(new_completions)
        .groupBy("subject_id", "stretch")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    )


def _flag_completed_starts(
    starts: DataFrame, completion_buckets: DataFrame
) -> DataFrame:
    """Add `is_answered`, which is true for starts with a completion by their deadline.

    The deadline window spans the end of the start's time bucket and the beginning of the next, so
    only the last completion in the former and the first in the latter need checking. This avoids
    joining each start to every completion for its sample.
    """
    boundary_structs = F.array(
        F.struct(
            "stretch",
            F.col("last_at").alias("own_last"),
            F.lit(None).alias("next_first"),
        ),
        F.struct(
            (F.col("stretch") - 1).alias("stretch"),
            F.lit(None).alias("own_last"),
            F.col("first_at").alias("next_first"),
        ),
    )
    boundary_completions = (
        completion_buckets.select("subject_id", F.inline(boundary_structs))
        .groupBy("subject_id", "stretch")
        .agg(
            F.max("own_last").alias("own_last"), F.min("next_first").alias("next_first")
        )
    )
    started_at = F.col("started_at")
    bucketed_starts = starts.withColumn(
        "stretch", time_bucket(started_at, LIBRARY_DEADLINE)
    )
    is_completed = (F.col("own_last") >= started_at) | (
        F.col("next_first") <= F.col("due_at")
    )
    return join_summary(
        bucketed_starts, boundary_completions, "subject_id", "stretch", how="left"
    ).withColumn("is_answered", is_completed.eqNullSafe(True))
