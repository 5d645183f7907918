"""Streaming jobs that join the event feeds and monitor their latency and data quality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_hour,
    seconds_between,
    time_bucket,
)
from lanewise.operators import eventlog
from lanewise.operators.grouping import deduplicate_by_sort
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.streaming.runner import CATCH_UP, Pace, StreamRunner

# Maximum difference in `created_at` for a role to match its event.
MATCH_TOLERANCE = timedelta(days=7)

# An event is late if it was logged more than this many seconds after it occurred.
LATE_AFTER_SECONDS = SECONDS_PER_DAY

_JOINED_SCHEMA = """
    event_id bigint, subject_id bigint, role_type string, event_type string,
    occured_at timestamp_ntz, created_at timestamp_ntz"""


def stream_event_role_join(
    spark: SparkSession, site: Site, pace: Pace = CATCH_UP
) -> DataFrame:
    """Join the event and role streams into a deduplicated table, regardless of arrival order.

    A stream-stream join without a watermark would keep both streams in state indefinitely. Instead,
    incoming rows are stored in partitions by the week they were logged, and each micro-batch reads
    only the weeks it contains and the adjacent weeks.
    """
    runner = StreamRunner(spark, site, pace)
    events = runner.feed("lab_events").dropna(subset=["event_type_id", "created_at"])
    roles = runner.feed("event_roles").dropna()
    combined_stream = events.drop("event_metadata").unionByName(
        roles, allowMissingColumns=True
    )
    week_bucket = time_bucket(F.col("created_at"), MATCH_TOLERANCE)
    arrivals_table = runner.area.sectioned_table(
        "live_feed_arrivals", combined_stream.schema, week_bucket
    )
    joined_table = runner.area.sectioned_table(
        "live_event_roles", _JOINED_SCHEMA, week_bucket
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = arrivals_table.append(batch_df, batch_id)
        batch_weeks = new_rows.select(week_bucket).distinct().collect()
        partitions = {week + offset for (week,) in batch_weeks for offset in (-1, 0, 1)}
        existing_rows = arrivals_table.read(before=batch_id, sections=partitions)
        src = runner.sources()
        matches = _join_events_to_roles(
            src, new_rows, new_rows.union(existing_rows)
        ).union(_join_events_to_roles(src, existing_rows, new_rows))
        existing_matches = joined_table.read(before=batch_id, sections=partitions)
        new_matches = matches.join(
            existing_matches, ["event_id", "subject_id", "role_type"], "left_anti"
        )
        joined_table.append(deduplicate_by_sort(new_matches), batch_id)

    runner.run({"live_event_roles": (combined_stream, process_batch)})
    return joined_table.read().drop("created_at")


def stream_hourly_activity(
    spark: SparkSession, site: Site, pace: Pace = CATCH_UP
) -> DataFrame:
    """Aggregate event counts and logging lag by event-time hour and event type.

    Invalid events are written to `quarantined_events` with a rejection reason.
    """
    runner = StreamRunner(spark, site, pace)
    occured_at = F.col("occured_at")
    created_at = F.col("created_at")
    rejection_reason = (
        F.when(F.col("event_type").isNull(), "unknown_type")
        .when(occured_at.isNull() | created_at.isNull(), "missing_time")
        .when(occured_at > created_at, "logged_before_it_occurred")
    )
    events = (
        runner.feed("lab_events")
        .join(
            eventlog.get_type_lookup(runner.sources(), lab.EVENT_TYPE),
            "event_type_id",
            "left",
        )
        .withColumn("reason", rejection_reason)
    )
    invalid_events = events.where(F.col("reason").isNotNull()).select(
        "event_id", "event_type_id", occured_at, created_at, "reason"
    )
    lag_seconds = seconds_between(occured_at, created_at)
    hourly_activity = (
        events.where(F.col("reason").isNull())
        .groupBy(truncate_to_hour(occured_at).alias("hour_start"), "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(lag_seconds > LATE_AFTER_SECONDS).alias("late_count"),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
    )
    quarantine_table = runner.area.appended_table(
        "quarantined_events", invalid_events.schema
    )
    activity_table = runner.area.keyed_table(
        "live_hourly_activity", hourly_activity.schema, ["hour_start", "event_type"]
    )
    runner.run(
        {
            "quarantined_events": (invalid_events, quarantine_table.append),
            "live_hourly_activity": (hourly_activity, activity_table.merge),
        }
    )
    return activity_table.read()


def _join_events_to_roles(
    src: Sources, event_input: DataFrame, role_input: DataFrame
) -> DataFrame:
    """Join the events in `event_input` to the roles in `role_input` within `MATCH_TOLERANCE`."""
    events = event_input.join(
        eventlog.get_type_lookup(src, lab.EVENT_TYPE), "event_type_id"
    ).select("event_id", "event_type", "occured_at", "created_at")
    roles = role_input.join(
        eventlog.get_type_lookup(src, lab.ROLE_TYPE), "role_type_id"
    ).select(
        "event_id",
        "subject_id",
        "role_type",
        F.col("created_at").alias("role_created_at"),
    )
    time_diff = F.abs(F.col("created_at") - F.col("role_created_at"))
    matched = roles.join(events, "event_id").where(time_diff <= F.lit(MATCH_TOLERANCE))
    return matched.drop("role_created_at")
