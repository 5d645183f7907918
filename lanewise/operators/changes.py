"""Change detection between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key that was inserted, deleted, or changed in any of `compare_cols`.

    The `old` and `new` structs hold each snapshot's row, or null if it is absent. `changed_columns`
    lists the differing columns in alphabetical order. Comparisons are null-safe.
    """
    snapshots = [
        df.select(*keys, F.struct(*df.columns).alias(version))
        for version, df in (("old", old_df), ("new", new_df))
    ]
    before, after = F.col("old"), F.col("new")
    changed = [
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in sorted(compare_cols)
    ]
    return (
        snapshots[0]
        .join(snapshots[1], list(keys), "full")
        .withColumn("changed_columns", F.array_compact(F.array(*changed)))
        .where(before.isNull() | after.isNull() | (F.size("changed_columns") > 0))
    )
