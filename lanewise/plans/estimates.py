"""Approximate dashboard metrics computed from fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.times import (
    truncate_to_month,
    truncate_to_quarter,
    seconds_between,
)
from lanewise.functions.yields import paired_yield
from lanewise.operators import eventlog, sequencing
from lanewise.operators.grouping import group_by_text
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.staging import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def approx_active_samples(spark: SparkSession, site: Site) -> DataFrame:
    """Estimate distinct sample counts per stage, by month and over the trailing twelve months.

    The event log is scanned once: the trailing count comes from a union of the monthly sketches.
    """
    month = F.col("activity_month")
    monthly_sketches = (
        eventlog.sample_events(Sources(spark, site))
        .groupBy(
            F.col("event_type").alias("stage"),
            truncate_to_month("occured_at").alias("activity_month"),
        )
        .agg(F.hll_sketch_agg("subject_id", _HLL_REGISTER_BITS).alias("sketch"))
    )
    stage_window = Window.partitionBy("stage").orderBy(
        F.year(month) * 12 + F.month(month)
    )
    trailing_sketch = F.hll_union_agg("sketch").over(stage_window.rangeBetween(-11, 0))
    return monthly_sketches.select(
        "stage",
        month,
        F.hll_sketch_estimate("sketch").alias("samples"),
        F.hll_sketch_estimate(trailing_sketch).alias("trailing_samples"),
    )


def approx_turnaround_quantiles(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate p50, p90 and p99 turnaround from receipt to each later stage, by receipt quarter."""
    stages = lab.STAGES[lab.STAGES.index(lab.LABWARE_RECEIVED) :]
    received_at = F.col(lab.STAGE_COLUMNS[lab.LABWARE_RECEIVED])
    turnaround_times = [
        F.struct(
            F.lit(stage).alias("stage"),
            seconds_between(received_at, F.col(lab.STAGE_COLUMNS[stage])).alias(
                "seconds"
            ),
        )
        for stage in stages[1:]
    ]
    return (
        eventlog.milestones(
            eventlog.sample_events(Sources(spark, site), stages, period.cutoff)
        )
        .select(
            truncate_to_quarter(received_at).alias("receipt_quarter"),
            F.inline(F.array(*turnaround_times)),
        )
        .where(F.col("seconds") >= 0)
        .groupBy("stage", "receipt_quarter")
        .agg(
            F.count("*").alias("samples"),
            *_approx_quantiles(
                "seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
            ),
        )
    )


def approx_yield_quantiles(spark: SparkSession, site: Site) -> DataFrame:
    """Estimate quantiles of paired-read yield per product, by platform and library type."""
    src = Sources(spark, site)
    products = (
        src["iseq_product_metrics"]
        .withColumn("yield_kb", paired_yield())
        .where(F.col("yield_kb").isNotNull())
        .join(sequencing.first_lanes(src["iseq_run"]), ["id_run", "lane_position"])
        .join(src["iseq_flowcell"], "id_iseq_flowcell_tmp")
        .withColumnsRenamed(
            {"instrument_model": "platform", "pipeline_id_lims": "library"}
        )
    )
    return group_by_text(
        products,
        ["platform", "library"],
        F.count("*").alias("products"),
        *_approx_quantiles("yield_kb", {"p05_kb": 0.05, "p50_kb": 0.5, "p95_kb": 0.95}),
    )


def approx_busiest_subjects(
    spark: SparkSession, site: Site, share: float = 0.005
) -> DataFrame:
    """Find the subjects that account for at least `share` of all role rows, in a single pass.

    All such subjects are returned, and none below half that threshold. The frequent-items sketch
    is sized to keep the frequency error below a quarter of `share`.
    """
    max_candidates = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("subject_id"),
        F.lit(max_candidates),
        F.lit(max_items_tracked),
    )
    src = Sources(spark, site)
    heavy_hitters = (
        src["event_roles"]
        .where(F.col("subject_id").isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("all_rows"))
        .select(F.inline("top"), "all_rows")
        .where(F.col("count") >= F.col("all_rows") * (0.75 * share))
        .select(
            F.col("item").alias("subject_id"), F.col("count").alias("estimated_rows")
        )
    )
    heavy_hitters = materialize(heavy_hitters)
    # Broadcast the heavy hitters (at most `max_candidates` rows) to avoid shuffling the subjects.
    subject_names = src["event_subjects"].join(
        F.broadcast(heavy_hitters), "subject_id", "left_semi"
    )
    return heavy_hitters.join(subject_names, "subject_id", "left").select(
        "subject_id", "friendly_name", "estimated_rows"
    )


def _approx_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return an aliased aggregate expression per quantile, all computed from one sketch."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
