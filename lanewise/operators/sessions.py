"""Gap-based sessionization of activity intervals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.times import time_bucket


def merge_sessions(intervals: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap` apart into sessions.

    Input and output both have `session_start`, `session_end` and `event_count`, so single events
    can be merged with existing sessions. Intervals are pre-aggregated by start time into buckets
    of width `gap`, which limits even a skewed key to one row per bucket.
    """
    aggregates = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
    ]
    start = F.col("session_start")
    window = Window.partitionBy(key).orderBy(start)
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(key, time_bucket(start, gap).alias("stretch"))
        .agg(*aggregates)
        .withColumn("follows_gap", start > previous_end + F.lit(gap))
        .withColumn("session_no", F.count_if("follows_gap").over(window))
        .groupBy(key, "session_no")
        .agg(*aggregates)
        .drop("session_no")
    )
