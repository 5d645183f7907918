"""Join helpers for data with skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JOIN_KEY = "_join_key"

_BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def join_summary(
    detail: DataFrame, summary: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join detail rows to a summary with one row per key, using null-safe key equality.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come
    directly from a shuffle. A summary is already partitioned by its keys, so a plain join would
    reuse that partitioning and process the skewed key in one task. Joining on a struct of the keys
    forces a shuffle of the summary, which is the smaller side.
    """
    join_key = F.struct(*keys)
    keyed_summary = summary.withColumn(_JOIN_KEY, join_key).drop(*keys)
    joined = detail.withColumn(_JOIN_KEY, join_key).join(keyed_summary, _JOIN_KEY, how)
    return joined.drop(_JOIN_KEY)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast.

    Stored ids compress so well that millions of rows can fall below the broadcast threshold.
    """
    return df.hint("merge")


def is_small(df: DataFrame, limit_bytes: int = _BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast limit."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = _BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint only if the DataFrame's estimated size is within the limit."""
    return F.broadcast(df) if is_small(df, limit_bytes) else df
