"""Document fingerprints as bottom-k sketches of shingle hashes (Broder, 1997).

A sketch holds a text's k smallest distinct shingle hashes as an ascending array of longs. Sampling
is uniform and consistent across texts, so sketches can be merged and compared without the original
text. Estimates have a standard error of at most about 1 / sqrt(k), and are exact for texts with
fewer than k distinct shingles. Sketches are only compatible if built with the same k.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.batches import make_elementwise_udf
from lanewise.llm.documents import sanitize_text
from lanewise.llm.shingles import shingle_hashes

K = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, k: int = K, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text. Null or blank text produces an empty sketch.

    Differences in ASCII case and whitespace are ignored. A text with fewer than `shingle_words`
    words is treated as a single shingle.
    """

    def compute_bottom_k(text: str) -> np.ndarray:
        bottom_k = np.empty(0, np.int64)
        for chunk in shingle_hashes(text, shingle_words):
            hashes = np.sort(np.concatenate([bottom_k, chunk.view(np.int64)]))
            bottom_k = hashes[np.append(True, hashes[1:] != hashes[:-1])][:k]
        return bottom_k

    return make_elementwise_udf(compute_bottom_k, pa.list_(pa.int64()))(
        sanitize_text(text)
    )


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Merge two sketches into the sketch of the union of their shingles.

    For two chunks of a text that overlap by one word less than a shingle, the result equals the
    sketch of the full text.
    """
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_sketches_by_key(df: DataFrame, keys: Sequence[str], k: int = K) -> DataFrame:
    """Return the merged `sketch` for each group, such as a book's chapters or a source's texts.

    Null keys form a group, and null sketches are ignored. For k up to Spark's window group limit
    (1,000 by default), each task emits at most k hashes per group, regardless of group size.
    """
    hashes = df.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.distinct().withColumn("rank", rank).where(F.col("rank") <= k)
    merged = F.sort_array(F.collect_list("hash")).alias("sketch")
    return bottom_k.groupBy("group").agg(merged).select("group.*", "sketch")


def estimate_jaccard(a: Column, b: Column, k: int = K) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(a, b))
    union_size = (
        _count_comparable_hashes(a, b, k)
        + _count_comparable_hashes(b, a, k)
        - intersection_size
    )
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        intersection_size / union_size
    )


def estimate_containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimate the fraction of the first text's shingles contained in the second.

    The error grows with the ratio of the text lengths. Returns 1 if `a` is empty, and null if the
    second text is so much longer that no hash in `a` falls within the range covered by `b`.
    """
    containment = F.try_divide(
        F.size(F.array_intersect(a, b)), _count_comparable_hashes(a, b, k)
    )
    return F.when(F.size(a) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(sketch_col: Column, k: int = K) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    normalized_kth_hash = F.get(sketch_col, k - 1) / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), normalized_kth_hash),
        F.size(sketch_col).cast("double"),
    )


def sketch_to_hex(sketch_col: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.array_join(
        F.transform(sketch_col, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def _count_comparable_hashes(a: Column, b: Column, k: int) -> Column:
    """Count the hashes in `a` up to the k-th hash of `b`, or all of them if `b` has fewer than k."""
    threshold = F.coalesce(F.get(b, k - 1), F.lit(_MAX_HASH))
    return F.size(F.filter(a, lambda value: value <= threshold))
