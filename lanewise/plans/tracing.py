"""Graph jobs that trace material through transfers, shared lanes and shared plates to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.text import equals_text
from lanewise.functions.yields import FORWARD_YIELD
from lanewise.operators import eventlog, sequencing, stock
from lanewise.operators.graph import (
    connected_components,
    find_descendants,
    find_nearest_sources,
)
from lanewise.operators.joins import join_summary, hint_shuffle_join
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.staging import Staging, materialize

# A negative control is considered contaminated if its forward yield exceeds this many kilobases.
CONTAMINATED_YIELD_KB = 10_000_000


def labware_ancestry(spark: SparkSession, site: Site) -> DataFrame:
    """Map each origin labware item to all of its descendants in the transfer graph.

    An origin is a transfer source that is never a target. `hops` counts the transfers on the
    shortest path, and `is_final` marks descendants with no outgoing transfers.
    """
    endpoints = materialize(_get_transfer_endpoints(Sources(spark, site)))
    # Model transfers as nodes between their sources and targets; each edge out of one is a hop.
    labware_node, transfer_node = (
        F.struct(F.col(key).alias("id"), F.lit(key == "subject_id").alias("is_labware"))
        for key in ("subject_id", "event_id")
    )
    is_source = F.col("is_source")
    edges = endpoints.select(
        F.when(is_source, labware_node).otherwise(transfer_node).alias("parent"),
        F.when(is_source, transfer_node).otherwise(labware_node).alias("child"),
        F.when(is_source, 0).otherwise(1).alias("hops"),
    )
    paths = (
        find_descendants(edges)
        .where("node.is_labware")
        .withColumn("subject_id", F.col("node.id"))
    )
    leaf_flags = endpoints.groupBy("subject_id").agg(
        F.bool_and(~is_source).alias("is_final")
    )
    return join_summary(paths, hint_shuffle_join(leaf_flags), "subject_id").select(
        F.col("origin.id").alias("origin_id"),
        F.col("subject_id").alias("descendant_id"),
        "hops",
        "is_final",
    )


def pooling_components(spark: SparkSession, site: Site) -> DataFrame:
    """Find connected components of samples that share lanes, to scope a contamination inquiry.

    Controls are excluded, since they are in nearly every lane and would merge all components.
    """
    loadings = sequencing.customer_loadings(Sources(spark, site))
    samples = connected_components(loadings, "id_sample_tmp", "lane_key")
    sizes = samples.groupBy("component").agg(F.count("*").alias("component_size"))
    return join_summary(samples, sizes, "component").withColumnRenamed(
        "component", "component_id"
    )


def contamination_reach(
    spark: SparkSession, site: Site, threshold_kb: int = CONTAMINATED_YIELD_KB
) -> DataFrame:
    """Compute each sample's distance in shared lanes to the nearest contaminated negative control.

    `nearest_source` is that control, with ties broken by lowest ID. Unreachable samples are
    omitted.
    """
    src = Sources(spark, site)
    loadings = sequencing.customer_loadings(src)
    negative_controls = src["lab_samples"].where(
        equals_text("supplier_name", lab.NEGATIVE_CONTROL)
    )
    high_yield = src["iseq_product_metrics"].where(F.col(FORWARD_YIELD) > threshold_kb)
    sample = F.col("id_sample_tmp")
    lane = F.col("lane_key")
    lane_node = F.struct(lane, F.lit(None).cast("long").alias("id_sample_tmp"))
    sample_node = F.struct(F.lit(None).cast("string").alias("lane_key"), sample)
    with Staging(spark) as staging:
        contaminated = staging.store(
            loadings.join(negative_controls, "id_sample_tmp", "left_semi")
            .join(
                high_yield.select("id_iseq_flowcell_tmp").distinct(),
                "id_iseq_flowcell_tmp",
            )
            .select(sample, F.lit(0).alias("hops"), sample.alias("nearest_source"))
            .distinct()
        )
        pools = staging.store(loadings.select(sample, lane).dropna().distinct())
        seed_lanes = pools.join(contaminated, "id_sample_tmp").groupBy(
            lane_node.alias("node")
        )

        # Traverse from lane to lane, using only the few samples that appear in multiple lanes.
        multi_lane_samples = pools.groupBy(sample).count().where(F.col("count") > 1)
        edges = join_summary(
            pools, multi_lane_samples, "id_sample_tmp", how="left_semi"
        )
        reachable = find_nearest_sources(
            seed_lanes.agg(F.min(sample).alias("source")),
            edges.select(lane_node.alias("a"), sample_node.alias("b")),
            staging.store,
        )
        lanes = reachable.select("node.lane_key", "distance", "source").dropna()
        hops = F.shiftright("distance", 1) + 1
        paths = contaminated.union(
            pools.join(lanes, "lane_key").select(sample, hops, "source")
        )
        nearest = F.min(F.struct("hops", "nearest_source")).alias("nearest")
        return materialize(
            paths.groupBy(sample).agg(nearest).select(sample, "nearest.*")
        )


def plate_families(spark: SparkSession, site: Site) -> DataFrame:
    """Group stock plates into families: connected components of plates that share samples.

    The per-plate report counts a shared sample on one plate only, so the plates of a family have
    to be read together. A family's ID is its lowest barcode.
    """
    barcode_col = "labware_human_barcode"
    sample_stock = Sources(spark, site)["stock_resource"].where(
        F.col("id_sample_tmp").isNotNull()
    )
    plate_samples = materialize(stock.plate_members(sample_stock).drop("plate_key"))
    plates = connected_components(plate_samples, barcode_col, "id_sample_tmp")

    # A sample's plates are all in one family, so count it on the lowest to avoid double counting.
    sample_counts = (
        plate_samples.groupBy("id_sample_tmp")
        .agg(F.min(barcode_col).alias(barcode_col))
        .groupBy(barcode_col)
        .count()
    )
    families = (
        plates.join(sample_counts, barcode_col, "left")
        .groupBy("component")
        .agg(
            F.count("*").alias("family_plates"), F.sum("count").alias("family_samples")
        )
    )
    return join_summary(plates, families, "component").withColumnRenamed(
        "component", "family_id"
    )


def _get_transfer_endpoints(src: Sources) -> DataFrame:
    """Return each transfer's sources and targets, excluding those that only form a self-loop."""
    transfers = src["lab_events"].join(
        eventlog.get_type_lookup(src, lab.EVENT_TYPE, [lab.LABWARE_TRANSFERRED]),
        "event_type_id",
    )
    roles = eventlog.get_type_lookup(
        src, lab.ROLE_TYPE, [lab.SOURCE_LABWARE, lab.TARGET_LABWARE]
    )
    subject = F.col("subject_id")
    is_source = F.col("is_source")
    endpoints = (
        src["event_roles"]
        .where(subject.isNotNull())
        .join(roles, "role_type_id")
        .join(hint_shuffle_join(transfers.select("event_id")), "event_id")
        .select(
            "event_id",
            subject,
            (F.col("role_type") == lab.SOURCE_LABWARE).alias("is_source"),
        )
        .distinct()
    )
    opposite_bounds = (
        endpoints.groupBy("event_id", "is_source")
        .agg(F.min(subject).alias("lowest"), F.max(subject).alias("highest"))
        .withColumn("is_source", ~is_source)
    )
    has_distinct_counterpart = (F.col("lowest") != subject) | (
        F.col("highest") != subject
    )
    joined = join_summary(
        endpoints, hint_shuffle_join(opposite_bounds), "event_id", "is_source"
    )
    return joined.where(has_distinct_counterpart).select(endpoints.columns)
