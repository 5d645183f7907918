"""K-d tree sharding that balances shards by byte size and clusters rows by metadata.

Readers filtering on language, source or length only need to open a few shards. All steps are
DataFrame operations that sort just a few numbers per row; text is shuffled only on write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lanewise.llm.documents import fetch_documents, identity
from lanewise.operators.timeline import Timeline
from lanewise.sources.staging import Staging, Store, materialize

ROW_OVERHEAD_BYTES = 16

_BROADCAST_NODES = 1 << 16


def stored_size() -> Column:
    """Return a document's size in a shard in bytes, including row overhead."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    keep: Sequence[Column | str],
    size: Column,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return each row's `keep` columns, `size`, `shard` and zero-based `slot` within the shard.

    Pass exactly one of `target_bytes` (bytes per shard) or `shards` (shard count). A node covering
    several shards is split along its widest dimension at the byte-weighted median, adjusted when
    the shard count is odd. Shard sizes differ from the mean by at most the size of the largest row.

    Widths are normalised by the whole table's range. Non-numeric dimensions are categorical and
    ordered by hash. Nulls sort first, and a null size counts as 0. Ties are broken by `keep`, so a
    hot key or a group of duplicates spans as many shards as it needs. Duplicate rows each get their
    own slot. Some shards stay empty if there are too few rows.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("Give either target_bytes or shards, as a positive number")
    with Staging(df.sparkSession) as staging:
        # Each row's tree node is the half-open shard range [`shard`, `end`).
        points = staging.store(
            df.select(
                F.struct(*keep).alias("row"),
                F.zeroifnull(size).cast("long").alias("size"),
                F.array(
                    *(_to_coordinate(df, dimension) for dimension in dimensions)
                ).alias("point"),
                F.lit(0).alias("shard"),
            )
        )
        total_bytes, *extents = points.agg(
            F.sum("size"), *map(_axis_extent, range(len(dimensions)))
        ).first()
        total_bytes = total_bytes or 0
        shards = shards or max(1, -(-total_bytes // target_bytes))

        points = points.withColumn("end", F.lit(shards))
        for depth in range((shards - 1).bit_length()):
            points = _split_nodes(
                points, depth, extents, total_bytes / shards, staging.store
            )

        leaves = Timeline.of(
            points.select("row", "size", "shard"), ["shard"], ["row"], materialize
        )
    slot = (F.col("place") - 1).cast("long").alias("slot")
    return leaves.with_number("place").rows.select("row.*", "size", "shard", slot)


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[Column | str],
    target_bytes: int = 1 << 29,
) -> None:
    """Write documents to a new directory, with one Parquet file per `shard=<n>` partition."""
    assignments = assign_shards(
        docs, [identity()], stored_size(), dimensions, target_bytes=target_bytes
    )
    sharded_docs = fetch_documents(docs, assignments.drop("size")).repartition("shard")
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _to_coordinate(df: DataFrame, dimension: Column | str) -> Column:
    value = F.col(dimension) if isinstance(dimension, str) else dimension
    if isinstance(df.select(value).schema[0].dataType, NumericType):
        number = value.cast("double")
        return F.when(F.abs(number) < float("inf"), number)
    return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))


def _axis_extent(axis: int) -> Column:
    coordinate = F.col("point")[axis]
    return F.coalesce(F.max(coordinate) - F.min(coordinate), F.lit(0.0))


def _split_nodes(
    points: DataFrame,
    depth: int,
    extents: Sequence[float],
    shard_bytes: float,
    store: Store,
) -> DataFrame:
    """Split the nodes at the current depth and assign each row to a child node.

    A single distributed sort orders every node along its own split axis, and a running total finds
    the medians. Split points target global byte offsets, so errors do not accumulate.
    """
    widths = F.array(
        *(_axis_extent(axis) / (extent or 1.0) for axis, extent in enumerate(extents))
    )
    widest_axis = (F.array_position(widths, F.array_max(widths)) - 1).cast("int")
    split_axes = points.groupBy("shard").agg(widest_axis.alias("axis"))
    if 2**depth <= _BROADCAST_NODES:
        split_axes = F.broadcast(split_axes)
    projected = points.join(split_axes, "shard").withColumn(
        "along", F.get("point", F.col("axis"))
    )

    shard, end = F.col("shard"), F.col("end")
    midpoint = F.shiftright(shard + end, 1)
    is_left = (midpoint > shard) & (
        F.col("before") + F.col("size") / 2 < midpoint * shard_bytes
    )
    child_bounds = {
        "shard": F.when(is_left, shard).otherwise(midpoint),
        "end": F.when(is_left, midpoint).otherwise(end),
    }
    with Staging(points.sparkSession) as staging:
        ordered = Timeline.of(
            projected, [], ["shard", "along", "row", "size"], staging.store
        )
        reassigned = ordered.with_total_before("before", "size").rows.withColumns(
            child_bounds
        )
        return store(reassigned.select(points.columns))
