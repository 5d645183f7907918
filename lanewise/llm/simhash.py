"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are read once and never shuffled for the search. Fingerprints are deduplicated first, so
searching any number of exact duplicates costs the same as searching one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import make_elementwise_udf
from lanewise.llm.documents import fetch_documents, identity, sanitize_text
from lanewise.llm.hamming_trie import find_hamming_edges
from lanewise.llm.shingles import shingle_hashes
from lanewise.operators.graph import label_components
from lanewise.operators.joins import join_summary
from lanewise.sources.staging import Staging, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a long with the bits set in over half of the shingle hashes, or 0 if there are no words."""
    return make_elementwise_udf(
        lambda text: _compute_fingerprint(text, shingle_words), pa.int64()
    )(sanitize_text(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Groups are connected components, with edges between fingerprints within Hamming distance
    `max_distance`. Null and blank texts have fingerprint 0, so they share a group. Duplicate rows
    are preserved. Rows with null ids are grouped normally; `component_id` is null only if every id
    in the group is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    groups = _min_rank_per_component(fingerprints, F.col("doc_id"), max_distance)
    return join_summary(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", F.col("lowest").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the lowest id, nulls last."""
    fingerprints = docs.select(
        identity(), simhash("text", shingle_words).alias("fingerprint")
    )
    rank = F.struct(F.col("identity.doc_id").isNull().alias("unnamed"), "identity")
    groups = _min_rank_per_component(fingerprints, rank, max_distance)
    return fetch_documents(docs, groups.select("lowest.identity").distinct())


def _min_rank_per_component(
    fingerprints: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with the minimum rank (`lowest`) in its component."""
    with Staging(fingerprints.sparkSession) as staging:
        nodes = staging.store(
            fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("own"))
        )
        edges = find_hamming_edges(
            nodes.select("fingerprint"), max_distance, staging.store
        )
        components = label_components(edges, staging.store).withColumnRenamed(
            "node", "fingerprint"
        )
        members = nodes.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        min_ranks = members.groupBy("component").agg(F.min("own").alias("lowest"))
        return materialize(
            join_summary(members, min_ranks, "component").select(
                "fingerprint", "lowest"
            )
        )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()
