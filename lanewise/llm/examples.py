"""Size-bounded sampling of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.documents import sanitize_text
from lanewise.operators.joins import join_summary, broadcast_if_small
from lanewise.sources.staging import Store

# Added to each example's text size so that the byte budget also limits the number of examples.
_EXAMPLE_OVERHEAD_BYTES = 256

_BUCKETS_PER_DOUBLING = 64

# Texts larger than this fraction of the budget are sampled only after all those within it.
_LONG_TEXT_FRACTION = 0.01


def text_reference() -> Column:
    """Build a `reference` column (hash and size) to use in place of the text during sampling."""
    size = F.zeroifnull(F.octet_length("text")).cast("long") + _EXAMPLE_OVERHEAD_BYTES
    return F.struct(
        F.xxhash64(sanitize_text()).alias("hash"), size.alias("size")
    ).alias("reference")


def sample_examples(
    docs: DataFrame, labelled: DataFrame, max_bytes: int, store: Store
) -> DataFrame:
    """Sample distinct rows of `label` and full `text`, using the `reference`s in `labelled`.

    `max_bytes` is split evenly across non-null labels, and a label keeps all its texts if they fit.
    Otherwise texts are taken in hash order, in buckets that each grow by about 1%, for as long as
    they fit; the first bucket is always included. Only the sampled texts are shuffled.
    """
    is_long = F.col("reference.size") > _LONG_TEXT_FRACTION * max_bytes
    sort_key = F.log2(
        F.shiftrightunsigned("reference.hash", 1) + 1.0
    ) + 64 * is_long.cast("int")
    candidates = store(
        labelled.where(F.col("label").isNotNull())
        .select(
            "label", "reference", F.floor(sort_key * _BUCKETS_PER_DOUBLING).alias("lot")
        )
        .distinct()
    )
    bytes_per_label = max_bytes / max(1, candidates.select("label").distinct().count())
    bucket_sizes = candidates.groupBy("label", "lot").agg(
        F.sum("reference.size").alias("size")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("label").orderBy("lot"))
    cutoff_buckets = (
        bucket_sizes.withColumn("so_far", cumulative_size)
        .where(
            (F.col("so_far") <= bytes_per_label) | (F.col("so_far") == F.col("size"))
        )
        .groupBy("label")
        .agg(F.max("lot").alias("last_lot"))
    )
    sampled = store(
        join_summary(candidates, cutoff_buckets, "label")
        .where(F.col("lot") <= F.col("last_lot"))
        .select("label", "reference")
    )
    texts = docs.select(text_reference(), sanitize_text().alias("text"))
    examples = texts.join(broadcast_if_small(sampled), "reference")
    return examples.dropDuplicates(["label", "reference"]).select("label", "text")
