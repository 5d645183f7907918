"""Graph algorithms for entities linked through groups, such as samples that share a lane.

Members are linked via their group, so a group of n members needs n rows rather than n squared.
Iterations are materialized to truncate lineage and survive executor loss. These intermediate
results are deleted once the final result is materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.grouping import union_all
from lanewise.operators.joins import join_summary, hint_shuffle_join
from lanewise.sources.staging import Staging, Store, materialize

_EDGES_PER_STEP = 12


def find_nearest_sources(
    start_nodes: DataFrame, edges: DataFrame, store: Store = materialize
) -> DataFrame:
    """Return each reachable `node` with its nearest `source` (lowest on ties) and `distance`.

    `start_nodes` holds distinct nodes with a `source`; `edges` holds undirected `a`-`b` edges.
    This is a multi-source breadth-first search with no depth limit, in layers several edges deep.
    A layer's frontier can only revisit that layer and the previous one, so only those two are
    checked for visited nodes.
    """
    distance = F.col("distance")
    nearest = F.min(F.struct((distance + F.col("length")).alias("distance"), "source"))
    with Staging(edges.sparkSession) as staging:
        # Add zero-length self-loops so that nodes already reached are retained within an iteration.
        targets = _symmetrize_edges(edges).select("a", F.posexplode(F.array("a", "b")))
        adjacency = staging.store(targets.toDF("node", "length", "onward").distinct())
        layers = [
            staging.store(
                start_nodes.select("node", F.lit(0).alias("distance"), "source")
            )
        ]
        for frontier_distance in count(0, _EDGES_PER_STEP):
            reached = layers[-1].where(distance == frontier_distance)
            if reached.isEmpty():
                return store(union_all(layers))
            for _ in range(_EDGES_PER_STEP):
                candidates = join_summary(adjacency, reached, "node").groupBy(
                    F.col("onward").alias("node")
                )
                reached = candidates.agg(nearest.alias("nearest")).select(
                    "node", "nearest.*"
                )
            layers.append(
                staging.store(reached.join(union_all(layers[-2:]), "node", "left_anti"))
            )


def find_descendants(edges: DataFrame, store: Store = materialize) -> DataFrame:
    """Return each root (`origin`) with every descendant `node` and the minimum `hops` to it.

    `edges` holds distinct rows of `parent`, `child` and the edge weight `hops`. Most nodes have a
    single parent and inherit its roots, so only the nodes where paths merge are searched, and the
    rest are joined on afterwards. Broadcast joins are avoided because every iteration would send
    the whole graph through the driver again.
    """
    total_hops = F.col("hops") + F.col("depth")

    def extend_to_next_merge(paths: DataFrame) -> DataFrame:
        candidates = paths.join(hint_shuffle_join(merge_edges), "stem")
        grouped = candidates.groupBy("origin", F.col("child").alias("stem"))
        return grouped.agg(F.min(total_hops).alias("hops"))

    with Staging(edges.sparkSession) as staging:
        edges = staging.store(edges)
        chain_roots = _find_chain_roots(edges, staging.store)
        chain_root_nodes = chain_roots.where("node = stem").withColumnRenamed(
            "node", "child"
        )
        merge_edges = staging.store(
            edges.join(
                hint_shuffle_join(chain_roots.withColumnRenamed("node", "parent")),
                "parent",
            )
            .join(hint_shuffle_join(chain_root_nodes), "child", "left_semi")
            .groupBy("stem", "child")
            .agg(F.min(total_hops).alias("depth"))
        )
        origins = chain_roots.where("parents = 0").select(
            F.col("node").alias("origin"), "stem", F.lit(0).alias("hops")
        )
        paths = _find_shortest_paths(
            origins, extend_to_next_merge, ["origin", "stem"], staging.store
        )
        descendants = paths.join(
            hint_shuffle_join(chain_roots.where("parents > 0")), "stem"
        )
        return store(descendants.select("origin", "node", total_hops.alias("hops")))


def connected_components(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Materialize one row per member with its `component`, the lowest member connected to it.

    Each group is first represented by its lowest member. This gives a much smaller graph, with an
    edge only where a member connects two groups.
    """
    with Staging(memberships.sparkSession) as staging:
        pairs = staging.store(
            memberships.select(member_col, group_col).dropna().distinct()
        )
        group_hubs = pairs.groupBy(group_col).agg(F.min(member_col).alias("hub"))
        member_hubs = join_summary(pairs, group_hubs, group_col).select(
            member_col, "hub"
        )
        member_nodes = member_hubs.groupBy(member_col).agg(F.min("hub").alias("node"))
        edges = (
            join_summary(member_hubs, member_nodes, member_col)
            .select("hub", "node")
            .toDF("a", "b")
        )
        members = join_summary(
            member_nodes, label_components(edges, staging.store), "node", how="left"
        )
        component = F.coalesce("component", "node").alias("component")
        return materialize(members.select(member_col, component))


def label_components(edges: DataFrame, store: Store = materialize) -> DataFrame:
    """Label each `node` of the `a`-`b` edges with the lowest node in its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the
    lowest-hashing of itself and its neighbours, and nodes with equal labels merge. Each iteration
    removes a fixed fraction of the nodes on average, so even a long chain takes O(log n) of them.
    Intermediate results are deleted at the end, and the final result is materialized by `store`.
    """
    with Staging(edges.sparkSession) as staging:
        label_mappings = []
        remaining_edges = staging.store(_symmetrize_edges(edges))
        for iteration in count():
            if remaining_edges.isEmpty():
                break
            labels = staging.store(_min_hash_neighbour(remaining_edges, iteration))
            label_mappings.append(labels)
            remaining_edges = staging.store(
                _symmetrize_edges(_relabel(remaining_edges, labels))
            )
        if not label_mappings:
            return store(remaining_edges.toDF("node", "component"))

        # Later iterations have fewer nodes, so compose the label mappings in reverse order.
        final_labels = label_mappings.pop()
        while label_mappings:
            final_labels = _compose_labels(label_mappings.pop(), final_labels)
        final_labels = staging.store(final_labels)
        component_ids = final_labels.groupBy("label").agg(
            F.min("node").alias("component")
        )
        return store(
            join_summary(final_labels, component_ids, "label").select(
                "node", "component"
            )
        )


def _find_shortest_paths(
    initial: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    store: Store,
) -> DataFrame:
    """Return the minimum `hops` for every key reachable from the `initial` rows.

    `expand` extends the frontier by one edge and returns one row per key. The search has no depth
    limit and stops when an iteration finds neither a new key nor a shorter path to a visited one.
    """
    frontiers = [store(initial)]
    while not frontiers[-1].isEmpty():
        visited = union_all(frontiers).select(
            F.struct(*keys).alias("key"), F.col("hops").alias("best")
        )
        is_not_shorter = (F.struct(*keys) == F.col("key")) & (
            F.col("hops") >= F.col("best")
        )
        frontiers.append(
            store(
                expand(frontiers[-1]).join(
                    hint_shuffle_join(visited), is_not_shorter, "left_anti"
                )
            )
        )
    return union_all(frontiers).groupBy(*keys).agg(F.min("hops").alias("hops"))


def _find_chain_roots(edges: DataFrame, store: Store) -> DataFrame:
    """Return each `node` with its in-degree (`parents`), chain root (`stem`) and `depth` below it.

    The chain root is the nearest ancestor, or the node itself, that does not have exactly one
    parent. Pointer jumping quadruples the distance covered in each iteration, so a chain takes
    O(log n) iterations. Nodes in or below a cycle with no incoming edges have no chain root and
    are excluded.
    """
    is_chain_root = F.count("parent") != 1
    incoming = edges.withColumnRenamed("child", "node").unionByName(
        edges.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    pointers = incoming.groupBy("node").agg(
        F.count("parent").alias("parents"),
        F.when(is_chain_root, F.col("node")).otherwise(F.min("parent")).alias("stem"),
        F.when(is_chain_root, 0).otherwise(F.min("hops")).alias("depth"),
        is_chain_root.alias("arrived"),
    )
    unresolved_count = None
    while True:
        pointers = store(pointers)
        previous_count = unresolved_count
        unresolved_count = pointers.where("NOT arrived").count()
        if unresolved_count in (0, previous_count):
            return pointers.where("arrived")
        next_pointers = pointers.select(
            F.col("node").alias("stem"),
            F.struct("stem", "depth", "arrived").alias("onward"),
        )
        depth = (F.col("depth") + F.col("onward.depth")).alias("depth")
        for _ in range(3):
            pointers = pointers.join(hint_shuffle_join(next_pointers), "stem").select(
                "node", "parents", "onward.stem", depth, "onward.arrived"
            )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    both_directions = F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b")))
    return edges.where(a != b).select(F.inline(both_directions)).distinct()


def _min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("id"))
        for endpoint in "ab"
    ]
    min_hash_node = F.min(F.least(*hashed_endpoints))["id"]
    return edges.groupBy(F.col("a").alias("node")).agg(min_hash_node.alias("label"))


def _relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    edges = edges.where(F.col("a") < F.col("b"))
    for endpoint in "ab":
        endpoint_labels = labels.select(F.col("node").alias(endpoint), "label")
        edges = (
            edges.join(endpoint_labels, endpoint)
            .withColumn(endpoint, F.col("label"))
            .drop("label")
        )
    return edges


def _compose_labels(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Map `earlier` labels through `later`; unmatched labels are already final and are kept."""
    next_labels = later.select(
        F.col("node").alias("label"), F.col("label").alias("onward")
    )
    resolved = F.coalesce("onward", "label").alias("label")
    return earlier.join(next_labels, "label", "left").select("node", resolved)
