"""Exact percentiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.operators.joins import join_summary


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_width: int = 4096,
) -> DataFrame:
    """Compute the `count`, `mean` and named percentiles of a non-null integer column per group.

    A percentile is the smallest value with at least that percentage of values at or below it
    (the nearest-rank method). A histogram first locates the bucket containing each percentile, and
    only those buckets are sorted. For any group, a task therefore processes at most one row per
    bucket, or `bucket_width` rows.
    """

    def reaches_percentile(cumulative_count: Column, percent: int) -> Column:
        return cumulative_count * 100 >= F.col("count") * percent

    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("bucket", F.floor(F.col(value_col) / bucket_width))
    )

    group_window = Window.partitionBy(*keys)
    count_below = F.col("below")
    bucket_size = F.col("size")
    weighted_value = F.col(value_col).cast("decimal(20,0)") * F.col("copies")
    histogram = (
        value_counts.groupBy(*keys, "bucket")
        .agg(F.sum("copies").alias("size"), F.sum(weighted_value).alias("amount"))
        .withColumns(
            {
                "below": F.sum(bucket_size).over(group_window.orderBy("bucket"))
                - bucket_size,
                "count": F.sum(bucket_size).over(group_window),
                "amount": F.sum("amount").over(group_window),
            }
        )
    )
    contains_percentile = reduce(
        or_,
        (
            reaches_percentile(count_below + bucket_size, p)
            & ~reaches_percentile(count_below, p)
            for p in percentiles.values()
        ),
    )

    running_count = F.sum("copies").over(
        Window.partitionBy(*keys, "bucket").orderBy(value_col)
    )
    ranked = join_summary(
        value_counts, histogram.where(contains_percentile), *keys, "bucket"
    ).withColumn("rank", count_below + running_count)
    return ranked.groupBy(*keys).agg(
        F.max("count").alias("count"),
        F.max(F.col("amount").cast("double") / F.col("count")).alias("mean"),
        *(
            F.min(
                F.when(reaches_percentile(F.col("rank"), percent), F.col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )
