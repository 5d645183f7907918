"""Parallel JDBC reads of relational database tables."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Target number of key ranges per reader. Smaller ranges combine into more even partitions.
_RANGES_PER_READER = 4


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for a database.

    Attributes:
        url: The JDBC URL.
        properties: Connection properties and Spark JDBC options, such as `user` or `fetchsize`.
        password_variable: The environment variable that holds the password, if one is needed.
        readers: The maximum number of concurrent connections used to read a table.
        tables: Overrides that map a table name to another table or an aliased subquery, for
            databases whose tables or columns are named differently.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    password_variable: str | None = None
    readers: int = 8
    tables: Mapping[str, str] = field(default_factory=dict)

    def connection_properties(self) -> dict[str, str]:
        """Return the JDBC connection properties, including the password."""
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        if self.password_variable:
            properties["password"] = os.environ[self.password_variable]
        return properties


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


def read_table(
    spark: SparkSession, database: Database, table: str, *keys: str
) -> DataFrame:
    """Read a full table in parallel, partitioned on the integer columns `keys`.

    Equal-width ranges produce skewed partitions when IDs are unevenly distributed, so the bounds
    are balanced using row counts computed in the database. Each row is assigned by its first
    non-null key; pass a fallback key if the first is often null.
    The outer ranges are unbounded and the first includes rows whose keys are all null, so every row
    is read exactly once. Without keys, as for a lookup table, a single connection is used.
    """
    table = database.tables.get(table, table)
    properties = database.connection_properties()
    unpartitioned_df = spark.read.jdbc(database.url, table, properties=properties)
    if not keys or database.readers < 2:
        return unpartitioned_df
    columns_by_lowercase = {name.lower(): name for name in unpartitioned_df.columns}
    columns = [
        _quote_identifier(database, columns_by_lowercase.get(key, key)) for key in keys
    ]
    partition_key = (
        f"COALESCE({', '.join(columns)})" if len(columns) > 1 else columns[0]
    )
    bounds = _compute_partition_bounds(spark, database, table, partition_key)
    if not bounds:
        return unpartitioned_df
    predicates = [
        _build_range_predicate(columns, low, high)
        for low, high in pairwise([None, *bounds, None])
    ]
    predicates[0] += f" OR {partition_key} IS NULL"
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=properties
    )


def _build_range_predicate(
    columns: Sequence[str], low: int | None, high: int | None
) -> str:
    """Build an index-friendly predicate testing if the first non-null column is in (low, high]."""
    first, *rest = columns
    bounds = ((">", low), ("<=", high))
    predicate = " AND ".join(
        f"{first} {op} {bound}" for op, bound in bounds if bound is not None
    )
    return (
        f"({predicate} OR {first} IS NULL AND {_build_range_predicate(rest, low, high)})"
        if rest
        else predicate
    )


def _quote_identifier(database: Database, column: str) -> str:
    quote = "`" if database.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    return f"{quote}{column}{quote}"


def _compute_partition_bounds(
    spark: SparkSession, database: Database, table: str, key: str
) -> list[int]:
    """Return the inclusive upper bound of every partition except the last."""
    ranges = _count_rows_per_range(spark, database, table, key, cuts=[])
    total_rows = sum(r.rows for r in ranges)
    target_rows = total_rows / database.readers
    while oversized := [
        r for r in ranges if r.rows > target_rows / 2 and r.low < r.high
    ]:
        split_points = {r.high for r in ranges}
        for low, high, row_count in oversized:
            num_splits = round(_RANGES_PER_READER * row_count / target_rows)
            split_points.update(
                low + (high - low) * i // num_splits for i in range(1, num_splits)
            )
        ranges = _count_rows_per_range(
            spark, database, table, key, sorted(split_points)
        )

    bounds, cumulative_rows = [], 0
    for key_range in ranges[:-1]:
        cumulative_rows += key_range.rows
        if cumulative_rows >= target_rows * (len(bounds) + 1):
            bounds.append(key_range.high)
    return bounds


def _count_rows_per_range(
    spark: SparkSession, database: Database, table: str, key: str, cuts: Sequence[int]
) -> list[_KeyRange]:
    """Query the min key, max key and row count of each non-empty range delimited by `cuts`."""
    cases = " ".join(
        f"WHEN {key} <= {bound} THEN {index}" for index, bound in enumerate(cuts)
    )
    bucket_expr = f"CASE {cases} ELSE {len(cuts)} END" if cuts else "0"
    query = f"""(
        SELECT MIN(split_key) AS low_key, MAX(split_key) AS high_key, COUNT(*) AS row_total
        FROM (
            SELECT {key} AS split_key, {bucket_expr} AS range_no FROM {table} WHERE {key} IS NOT NULL
        ) keyed
        GROUP BY range_no
    ) key_ranges"""
    counts_df = spark.read.jdbc(
        database.url, query, properties=database.connection_properties()
    )
    return sorted(_KeyRange(*map(int, row)) for row in counts_df.collect())
