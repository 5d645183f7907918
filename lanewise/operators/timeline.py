"""Ordered window calculations that scale to groups of any size.

A window sorts each group in one task, which fails when one group holds a large share of a table.
A timeline instead range-partitions the rows into roughly equal slices, regardless of group
boundaries. Each calculation combines a window within a slice with a carry from preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.operators.joins import join_summary
from lanewise.sources.staging import Store, materialize

_SLICE = "_slice"
_CARRY = "_carry"

_ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Timeline:
    """A range-partitioned DataFrame, grouped by `keys` and ordered within groups by `order`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        store: Store = materialize,
    ) -> Timeline:
        """Range-partition `df` and materialize it, as recomputing could change the boundaries."""
        sliced = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(store(sliced), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including the columns added so far."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> Timeline:
        """Return a timeline filtered by `condition`."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_number(self, output_col: str) -> Timeline:
        """Add the 1-based row number within each group."""
        with_carry = self._carried(
            F.count("*"), lambda counts: F.sum(counts).over(self._slices())
        )
        row_number = F.row_number().over(self._slice_rows(F.asc)) + F.zeroifnull(_CARRY)
        return replace(
            self, sliced=with_carry.withColumn(output_col, row_number).drop(_CARRY)
        )

    def with_total_before(self, output_col: str, value_col: str) -> Timeline:
        """Add the running sum of `value_col` over the group's preceding rows, starting at 0."""
        with_carry = self._carried(
            F.sum(value_col), lambda sums: F.sum(sums).over(self._slices())
        )
        window = self._slice_rows(F.asc).rowsBetween(Window.unboundedPreceding, -1)
        total = F.coalesce(F.sum(value_col).over(window), F.lit(0)) + F.zeroifnull(
            _CARRY
        )
        return replace(
            self, sliced=with_carry.withColumn(output_col, total).drop(_CARRY)
        )

    def with_previous(self, output_col: str, value_col: str) -> Timeline:
        """Add the last non-null `value_col` from the group's preceding rows."""
        return self._with_nearest(output_col, value_col, F.max_by, F.asc)

    def with_next(self, output_col: str, value_col: str) -> Timeline:
        """Add the first non-null `value_col` from the group's following rows."""
        return self._with_nearest(output_col, value_col, F.min_by, F.desc)

    def with_trailing(
        self, output_col: str, aggregate: Column, window_size: int
    ) -> Timeline:
        """Add a rolling aggregate over the preceding `window_size` rows; null if there are fewer.

        Rows are numbered and split into overlapping blocks, each prefixed with a copy of the rows
        that precede it.
        """
        block_size = max(_ROWS_PER_BLOCK, window_size)
        row_number = F.col("_place")
        primary_block = F.floor(row_number / block_size)
        blocks = F.array_distinct(
            F.array(primary_block, F.floor((row_number + window_size) / block_size))
        )
        window = (
            Window.partitionBy(*self.keys, "_block")
            .orderBy(row_number)
            .rowsBetween(-window_size, -1)
        )
        sliced = (
            self.with_number("_place")
            .sliced.withColumn("_block", F.explode(blocks))
            .withColumn(
                output_col, F.when(row_number > window_size, aggregate.over(window))
            )
            .where(F.col("_block") == primary_block)
        )
        return replace(self, sliced=sliced.drop("_place", "_block"))

    def _with_nearest(
        self,
        output_col: str,
        value_col: str,
        boundary_agg: Callable[..., Column],
        direction: Callable,
    ) -> Timeline:
        sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*self.order))
        with_carry = self._carried(
            boundary_agg(value_col, sort_key),
            lambda values: F.last(values, ignorenulls=True).over(
                self._slices(direction)
            ),
        )
        window = self._slice_rows(direction).rowsBetween(Window.unboundedPreceding, -1)
        nearest = F.coalesce(F.last(value_col, ignorenulls=True).over(window), _CARRY)
        return replace(
            self, sliced=with_carry.withColumn(output_col, nearest).drop(_CARRY)
        )

    def _carried(
        self, slice_agg: Column, combine: Callable[[Column], Column]
    ) -> DataFrame:
        """Add a carry column that combines the aggregates of the group's preceding slices."""
        carries = (
            self.sliced.groupBy(*self.keys, _SLICE)
            .agg(slice_agg.alias(_CARRY))
            .withColumn(_CARRY, combine(F.col(_CARRY)))
            .where(F.col(_CARRY).isNotNull())
        )
        # Safe to broadcast: only one group can span each partition boundary, so there is at most
        # one carry per shuffle partition.
        return join_summary(
            self.sliced, F.broadcast(carries), *self.keys, _SLICE, how="left"
        )

    def _slices(self, direction: Callable = F.asc) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(direction(_SLICE))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _slice_rows(self, direction: Callable) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(
            *map(direction, self.order)
        )


def as_of_join(
    df: DataFrame,
    time_col: str,
    history: DataFrame,
    history_time_col: str,
    key: str,
    tiebreak: str,
) -> DataFrame:
    """Join each row to the latest `history` row for its key at or before its `time_col`.

    Ties go to the highest `tiebreak`, an integer column. Unmatched rows get null history columns.
    Both inputs are unioned into one timeline to avoid joining each row to its entire history.
    """
    history_columns = [name for name in history.columns if name != key]
    history_rows = history.dropna(subset=[key, history_time_col]).select(
        key,
        F.col(history_time_col).alias("time"),
        F.lit(False).alias("asks"),
        F.col(tiebreak).alias("tiebreak"),
        F.struct(*history_columns).alias("known"),
    )
    left_rows = df.select(
        key,
        F.col(time_col).alias("time"),
        F.lit(True).alias("asks"),
        F.xxhash64(*df.columns).alias("tiebreak"),
        F.struct(*df.columns).alias("asking"),
    )
    combined = history_rows.unionByName(left_rows, allowMissingColumns=True)
    timeline = Timeline.of(combined, [key], ["time", "asks", "tiebreak"])
    joined = timeline.with_previous("latest", "known").rows.where("asks")
    return joined.select("asking.*", "latest.*")
