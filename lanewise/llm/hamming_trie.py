"""Exact Hamming-distance self-join of 64-bit fingerprints using binary tries.

Trie nodes are traversed in pairs. A pair and all its descendants are pruned once the Hamming
distance between the two prefixes exceeds the maximum.

Nothing can be pruned near the root, so the bits are split into blocks, some of which must match
exactly for any two similar fingerprints. One trie is built per combination of leading blocks. Its
top levels require an exact match, so the subtrees below them can be processed independently.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.tiles import merge_components, build_tile_pairs
from lanewise.operators.joins import broadcast_if_small
from lanewise.sources.staging import Store

_BITS = 64
_MAX_LEADING_BLOCKS = 4
_MAX_LEADING_BITS = 40

_PAIRS_PER_BATCH = 1 << 16


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, store: Store, task_rows: int = 16384
) -> DataFrame:
    """Return edges (`a`, `b`) spanning each connected component of similar, distinct fingerprints.

    Small subtrees share a task. A skewed subtree with more than `task_rows` leaves, such as a large
    cluster of near-duplicates, is split into tiles that are compared pairwise. Task and tile sizes
    do not affect the result.
    """
    if not 0 <= max_distance < _BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {_BITS // 4 - 1}")
    num_rows = fingerprints.count()
    keys, leading_bits = _build_trie_keys(
        max_distance, subtrees=4 * num_rows / task_rows
    )
    subtree_id = F.shiftrightunsigned("key", _BITS - leading_bits) * len(keys) + F.col(
        "trie"
    )
    leaves = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*keys)).alias("trie", "key")
    )
    leaves = leaves.select("fingerprint", "key", subtree_id.alias("group"))

    sizes = leaves.groupBy("group").count()
    skewed_groups = broadcast_if_small(
        store(sizes.where(F.col("count") > task_rows).select("group"))
    )
    task_id = F.pmod(
        F.xxhash64("group"), F.lit(2 * num_rows * len(keys) // task_rows + 1)
    )
    task_inputs = leaves.join(skewed_groups, "group", "left_anti").withColumns(
        {
            "task": task_id,
            **dict.fromkeys(["tile", "low", "high"], F.lit(0).cast("long")),
        }
    )
    if not skewed_groups.isEmpty():
        tile_pairs = build_tile_pairs(
            leaves.join(skewed_groups, "group", "left_semi"),
            ["key"],
            task_rows,
            F.struct(
                F.bit_and("key").alias("ones"),
                F.bitwise_not(F.bit_or("key")).alias("zeros"),
            ),
            lambda a, b: _count_conflicting_bits(a, b) + _count_conflicting_bits(b, a)
            <= max_distance,
            store,
        )
        task_inputs = task_inputs.unionByName(
            tile_pairs.withColumn("task", F.xxhash64("group", "low", "high"))
        )
    return task_inputs.groupBy("task").applyInArrow(
        lambda rows: _join_subtrees(rows, max_distance), "a long, b long"
    )


def _build_trie_keys(max_distance: int, subtrees: float) -> tuple[list[Column], int]:
    """Return the permuted fingerprint for each trie and the number of leading bits that must match.

    More leading blocks mean more tries but smaller subtrees, so as few as necessary are used.
    """
    for num_leading in range(1, _MAX_LEADING_BLOCKS + 1):
        num_blocks = max_distance + num_leading
        leading_bits = min(_BITS // num_blocks * num_leading, _MAX_LEADING_BITS)
        if 2**leading_bits >= subtrees:
            break
    blocks = list(pairwise(_BITS * i // num_blocks for i in range(num_blocks + 1)))

    def append_block(key: Column, block: tuple[int, int]) -> Column:
        start, end = block
        bits = F.shiftrightunsigned(
            F.shiftleft("fingerprint", start), _BITS - (end - start)
        )
        return F.shiftleft(key, end - start).bitwiseOR(bits)

    block_orders = (
        [*leading_blocks, *(block for block in blocks if block not in leading_blocks)]
        for leading_blocks in combinations(blocks, num_leading)
    )
    return [
        reduce(append_block, order, F.lit(0).cast("long")) for order in block_orders
    ], leading_bits


def _count_conflicting_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a["ones"].bitwiseAND(b["zeros"]))


class _TrieNodes(NamedTuple):
    """Path-compressed tries over runs of sorted keys, stored as parallel arrays indexed by node."""

    first: np.ndarray  # Index of the node's first leaf
    last: np.ndarray  # Index of the node's last leaf
    open_bits: (
        np.ndarray
    )  # Mask of the bits after the keys' common prefix; zero for a leaf
    left: np.ndarray  # Index of the left child; the right child is at left + 1


def _join_subtrees(rows: pa.Table, max_distance: int) -> pa.Table:
    """Self-join each subtree in a task, or join the two tiles of each tile pair."""
    run_columns = ["group", "low", "high", "tile"]
    rows = rows.sort_by([(name, "ascending") for name in [*run_columns, "key"]])
    run_ids = np.stack([rows[name].to_numpy() for name in run_columns])
    starts = np.flatnonzero(
        np.r_[True, (run_ids[:, 1:] != run_ids[:, :-1]).any(axis=0)]
    )
    keys = rows["key"].to_numpy().view(np.uint64)

    _, low, high, tile = run_ids[:, starts]
    trie_roots = np.flatnonzero(tile == low)
    pairs = np.stack([trie_roots, trie_roots + (low != high)[trie_roots]])
    roots = _traverse_node_pairs(keys, _build_tries(keys, starts), pairs, max_distance)

    fingerprints = rows["fingerprint"].to_numpy()
    is_non_root = roots != np.arange(len(roots))
    return pa.table(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )


def _build_tries(keys: np.ndarray, starts: np.ndarray) -> _TrieNodes:
    """Build a trie for each run of keys, level by level; node n is the root of run n."""
    levels, num_nodes = [], 0
    first = starts
    last = np.r_[starts[1:], len(keys)] - 1
    while len(first):
        open_bits = keys[first] ^ keys[last]
        for shift in (1, 2, 4, 8, 16, 32):
            open_bits |= open_bits >> shift
        is_internal = open_bits != 0
        num_nodes += len(first)
        levels.append(
            (first, last, open_bits, num_nodes + 2 * (np.cumsum(is_internal) - 1))
        )

        first = first[is_internal]
        last = last[is_internal]
        right_prefix = keys[last] & ~(open_bits[is_internal] >> 1)
        low, split = first, last
        while (low < split).any():
            middle = (low + split) // 2
            is_left = keys[middle] < right_prefix
            low = np.where(is_left, middle + 1, low)
            split = np.where(is_left, split, middle)
        first = np.c_[first, split].ravel()
        last = np.c_[split - 1, last].ravel()
    return _TrieNodes(*map(np.concatenate, zip(*levels)))


def _traverse_node_pairs(
    keys: np.ndarray, nodes: _TrieNodes, pairs: np.ndarray, max_distance: int
) -> np.ndarray:
    """Traverse node pairs to find matches, and return the lowest leaf in each leaf's component.

    The traversal is depth-first in bounded batches, which limits memory use on dense matches.
    Pairs whose leaves are already all connected are skipped, which also limits the running time.
    """
    roots = np.arange(len(keys))
    prefix = keys[nodes.first]
    open_bits = nodes.open_bits
    left = nodes.left
    stack = [pairs]
    while stack:
        a, b = stack.pop()
        suffix_mask = open_bits[a] | open_bits[b]
        within_distance = (
            np.bitwise_count((prefix[a] ^ prefix[b]) & ~suffix_mask) <= max_distance
        )
        is_match = within_distance & (suffix_mask == 0)
        merge_components(roots, nodes.first[a[is_match]], nodes.first[b[is_match]])

        a = a[within_distance & ~is_match]
        b = b[within_distance & ~is_match]
        should_expand = ~_are_connected(nodes, roots, a, b)
        self_left = left[a[should_expand & (a == b)]]
        a, b = a[should_expand & (a != b)], b[should_expand & (a != b)]
        expand_a = open_bits[a] >= open_bits[b]
        child = left[np.where(expand_a, a, b)]
        other = np.where(expand_a, b, a)
        child_pairs = np.stack(
            [
                np.r_[self_left, self_left, self_left + 1, child, child + 1],
                np.r_[self_left, self_left + 1, self_left + 1, other, other],
            ]
        )
        batch_starts = range(0, child_pairs.shape[1], _PAIRS_PER_BATCH)
        stack += [
            child_pairs[:, start : start + _PAIRS_PER_BATCH] for start in batch_starts
        ]
    return roots


def _are_connected(
    nodes: _TrieNodes, roots: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return, for each pair, whether all leaves under both nodes are in the same component."""
    connected = roots[nodes.first[a]] == roots[nodes.first[b]]
    root_changes = np.cumsum(np.diff(roots, prepend=0) != 0)
    for side in (a, b):
        node = side[connected]
        connected[connected] = (
            root_changes[nodes.first[node]] == root_changes[nodes.last[node]]
        )
    return connected
