"""Order-independent aggregates that support partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_row_by(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    """Return the group's first row by `order_by`, as a struct of `order_by` and `columns`.

    Reports use this to select one representative row per group. Unlike a per-column minimum, it
    guarantees that all values come from the same row.
    """
    return F.min(F.struct(*order_by, *columns))


def collect_array_union(array_col: Column | str) -> Column:
    """Collect the distinct elements across all arrays in a group."""
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def exact_sum(values: Column) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow."""
    return F.sum(values.cast("decimal(20,0)"))


def rounded_mean(values: Column, weight: Column, scale: int) -> Column:
    """Return the weighted mean of non-null integers, rounded half up in decimal; null if none."""
    weighted_sum = F.sum(values.cast("decimal(20,0)") * weight).cast("decimal(24,0)")
    total_weight = F.sum(F.when(values.isNotNull(), weight))
    return F.round(weighted_sum / total_weight, scale).cast("double")
