"""Test helpers for order-independent result comparison and running SQL over source tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewise.sources.schemas import NORMALISED_SCHEMAS


def run_sql(sql: str, source_dir: Path | str) -> pa.Table:
    """Run a query in DuckDB with the source tables in `source_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in NORMALISED_SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).to_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and tiny floating-point errors."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    row_lists = (table.sort_by(sort_keys).to_pylist() for table in (actual, expected))
    for actual_row, expected_row in zip(*row_lists, strict=True):
        mismatched_columns = {
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
