"""Tiled pairwise comparison for groups too large for one task, with union-find to compact results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.timeline import Timeline
from lanewise.sources.staging import Store


def build_tile_pairs(
    df: DataFrame,
    order_by: Sequence[str],
    rows_per_tile: int,
    tile_summary: Column,
    may_match: Callable[[Column, Column], Column],
    store: Store,
) -> DataFrame:
    """Split each sorted `group` into tiles and replicate rows for each of their candidate tile pairs.

    `tile_summary` is an aggregate over a tile, and `may_match` checks two summaries for whether any
    of their rows could match. Adds each row's `tile` and the pair's `low` and `high` tiles, which
    are equal when a tile is compared with itself. `order_by` must be unique within a group.
    """
    numbered = Timeline.of(df, ["group"], order_by, store).with_number("tile").rows
    tiled = store(
        numbered.withColumn("tile", F.floor((F.col("tile") - 1) / rows_per_tile))
    )
    summaries = tiled.groupBy("group", "tile").agg(tile_summary.alias("outline"))
    all_pairs = summaries.select(
        "group",
        F.col("tile").alias("high"),
        F.col("outline").alias("high_outline"),
        F.explode(F.sequence(F.lit(0), "tile")).alias("tile"),
    )
    candidate_pairs = all_pairs.join(summaries, ["group", "tile"]).where(
        may_match(F.col("outline"), F.col("high_outline"))
    )
    pair_tiles = F.explode(F.array_distinct(F.array("tile", "high"))).alias("tile")
    pairs_by_tile = candidate_pairs.select(
        "group", F.col("tile").alias("low"), "high", pair_tiles
    )
    return tiled.join(pairs_by_tile, ["group", "tile"])


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components connected by edges from `src` to `dst`, updating `roots` in place.

    `roots` maps each row to the minimum row index in its component. Tasks emit roots instead of
    edges, so the output for n connected rows is O(n) rather than O(n^2).
    """
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
