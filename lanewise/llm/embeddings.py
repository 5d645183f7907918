"""Near-duplicate embedding detection by exact, tiled comparison in principal component order.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates it in
the leading dimensions. The remaining dimensions contribute at most the product of their norms, so
most comparisons exit early, and tile pairs that are far apart on the first axis are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import make_vectorized_udf, broadcast_model, iter_slices
from lanewise.llm.tiles import merge_components, build_tile_pairs
from lanewise.operators.graph import label_components
from lanewise.operators.joins import join_summary
from lanewise.sources.staging import Staging, Store, materialize

_NUM_COORDINATE_BLOCKS = 4
_BATCH_ROWS = 128

# Exceeds the rounding error from rotation. Cosines this close to the threshold are recomputed.
_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, tile_rows: int = 2048
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Rows are linked when they share a `label` and the double-precision cosine similarity of their
    `embedding` is at least `threshold`; no link is missed. `component_id` is the lowest id in the
    connected component, and the row with that id is kept.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different lengths are not linked. Duplicate
    rows are linked to each other. A row with a null id can be linked but is never kept.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )
    point = F.when(is_valid, F.struct("label", "embedding"))
    rows = vectors.select("vec_id", point.alias("point"))
    valid_rows = rows.where(F.col("point").isNotNull())

    with Staging(vectors.sparkSession) as staging:
        distinct_points = staging.store(
            valid_rows.groupBy("point")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        matches = staging.store(
            _compare_tiles(distinct_points, threshold, tile_rows, staging.store)
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        components = label_components(
            matches.select("node", "root").toDF("a", "b"), staging.store
        )
        nodes = distinct_points.join(
            link_counts.join(components, "node"), "node", "left"
        ).withColumns(
            {
                "component": F.coalesce("component", "node"),
                "n_links": F.zeroifnull("links") + F.col("copies") - 1,
            }
        )
        min_ids = nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        members = join_summary(
            valid_rows, nodes.select("point", "component", "n_links"), "point"
        )
        clustered = materialize(
            join_summary(members, min_ids, "component").select(
                "vec_id", "n_links", "component_id"
            )
        )
    invalid_rows = rows.where(F.col("point").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    is_kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return clustered.union(invalid_rows).withColumn("kept", is_kept)


def _compare_tiles(
    distinct_points: DataFrame, threshold: float, tile_rows: int, store: Store
) -> DataFrame:
    """Return each linked `node` with its `links` count and component `root`, per tile pair."""
    group = F.struct("point.label", F.size("point.embedding").alias("length")).alias(
        "group"
    )
    points = distinct_points.select(group, "node", "copies", "point.embedding")
    axes = broadcast_model(
        distinct_points.sparkSession, _compute_principal_axes(points)
    )
    project_udf = make_vectorized_udf(
        lambda vectors: _project_onto_first_axis(vectors, axes.value), pa.float64()
    )

    # Upper bound on the distance between linked unit vectors along any axis.
    max_distance = math.sqrt(2 - 2 * threshold + _TOLERANCE)
    tile_pairs = build_tile_pairs(
        points.withColumn("lead", project_udf(F.col("embedding"))),
        ["lead", "node"],
        tile_rows,
        F.struct(F.min("lead").alias("start"), F.max("lead").alias("end")),
        lambda low, high: high["start"] - low["end"] <= max_distance,
        store,
    )
    return tile_pairs.groupBy("group", "low", "high").applyInArrow(
        lambda rows: _link_tiles(rows, axes.value, threshold),
        "node long, links long, root long",
    )


def _compute_principal_axes(points: DataFrame) -> np.ndarray:
    """Return the principal axes, as columns, of the vectors with the most common length.

    Other vectors are compared without rotation, which is slower but produces the same links.
    """
    dim = points.agg(F.mode("group.length", deterministic=True)).first()[0] or 0

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            for unit_vectors in map(
                _l2_normalize, map(_to_scaled_matrix, iter_slices(batch["embedding"]))
            ):
                total += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    embeddings = points.where(F.col("group.length") == dim).select("embedding")
    partial_moments = embeddings.mapInArrow(
        sum_second_moments, "cell long, moment double"
    )
    cells = (
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    matrix = np.zeros((dim, dim))
    matrix.flat[cells["cell"].to_numpy()] = cells["moment"].to_numpy()
    return np.linalg.eigh(matrix).eigenvectors[:, ::-1].copy()


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so squares stay finite."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_and_rotate(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return (
        _l2_normalize(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _l2_normalize(matrix)
    )


def _project_onto_first_axis(vectors: pa.Array, axes: np.ndarray) -> pa.Array:
    lengths = pc.list_value_length(vectors).to_numpy()
    coordinates = np.empty(len(vectors))
    for length in np.unique(lengths):
        mask = lengths == length
        coordinates[mask] = _normalize_and_rotate(
            _to_scaled_matrix(vectors.filter(mask)), axes[:, :1]
        )[:, 0]
    return pa.array(coordinates)


class _CoordinateBlock(NamedTuple):
    """A contiguous block of each vector's coordinates, and the norm of the coordinates after it."""

    coordinates: np.ndarray
    rest: np.ndarray


def _link_tiles(rows: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Find links between two tiles, or within one tile, in batches of rows."""
    matrix = _to_scaled_matrix(rows["embedding"])
    rotated = _normalize_and_rotate(matrix, axes)
    width = -(-rotated.shape[1] // _NUM_COORDINATE_BLOCKS)
    blocks = [
        _CoordinateBlock(
            rotated[:, end - width : end], np.linalg.norm(rotated[:, end:], axis=1)
        )
        for end in range(width, rotated.shape[1] + width, width)
    ]
    low, high = (
        np.flatnonzero(pc.equal(rows["tile"], rows[side])) for side in ("low", "high")
    )
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for start in range(0, len(low), _BATCH_ROWS):
        batch = low[start : start + _BATCH_ROWS]
        if len(low) == len(rows):
            candidates = high[start:]
            dot_products = np.where(batch[:, None] < candidates, 0.0, -np.inf)
        else:
            candidates = high
            dot_products = np.zeros((len(batch), len(high)))
        a, b, cosines = _find_similar_pairs(
            blocks, batch, candidates, dot_products, threshold - _TOLERANCE
        )

        near_threshold = cosines < threshold + _TOLERANCE
        x = matrix[a[near_threshold]]
        y = matrix[b[near_threshold]]
        cosines[near_threshold] = np.vecdot(x, y) / np.sqrt(
            np.vecdot(x, x) * np.vecdot(y, y)
        )
        a = a[cosines >= threshold]
        b = b[cosines >= threshold]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        merge_components(roots, a, b)
    return pa.table({"node": nodes, "links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _find_similar_pairs(
    blocks: list[_CoordinateBlock],
    a: np.ndarray,
    b: np.ndarray,
    dot_products: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return pairs from `a` and `b` with a dot product of at least `threshold`, and those products.

    After each block, vectors whose upper bound is below the threshold for every pair are pruned.
    """
    for coordinates, tail_norms in blocks:
        dot_products += coordinates[a] @ coordinates[b].T
        is_candidate = (
            dot_products + np.outer(tail_norms[a], tail_norms[b]) >= threshold
        )
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        a = a[rows]
        b = b[columns]
        dot_products = dot_products[rows][:, columns]
        if not len(a):
            break
    rows, columns = np.nonzero(dot_products >= threshold)
    return a[rows], b[columns], dot_products[rows, columns]
