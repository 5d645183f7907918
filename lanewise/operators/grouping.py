"""Grouping and list formatting for text with spelling variants."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.text import fold, concat_distinct_texts


def group_by_text(
    df: DataFrame,
    text_keys: Sequence[str],
    *aggregates: Column,
    exact_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by normalized text keys, returning the minimum original spelling of each key."""
    normalized_keys = {f"_folded_{key}": fold(key) for key in text_keys}
    min_spellings = [F.min(key).alias(key) for key in text_keys]
    grouped = df.withColumns(normalized_keys).groupBy(*exact_keys, *normalized_keys)
    return grouped.agg(*min_spellings, *aggregates).drop(*normalized_keys)


def format_list_columns(
    df: DataFrame, columns: Sequence[str], separator: str
) -> DataFrame:
    """Format arrays as sorted, delimited strings with one spelling per value, or null if empty."""
    # One expression for all columns keeps the plan small; a report has up to twelve such lists.
    formatted = F.transform(
        F.array(*columns), lambda texts: concat_distinct_texts(texts, separator)
    )
    output_columns = {
        name: F.col("_lists")[index] for index, name in enumerate(columns)
    }
    return df.withColumn("_lists", formatted).withColumns(output_columns).drop("_lists")


def deduplicate_by_sort(df: DataFrame) -> DataFrame:
    """Deduplicate mostly unique rows using one sort instead of two hash aggregations."""
    row_number = F.row_number().over(Window.partitionBy(*df.columns).orderBy(F.lit(0)))
    return (
        df.withColumn("_copy_no", row_number)
        .where(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
