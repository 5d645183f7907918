"""Progress reports by study and programme. A study's members are the samples stocked under it."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.text import fold
from lanewise.functions.times import seconds_between
from lanewise.functions.yields import total_yield
from lanewise.operators import eventlog, sequencing, stock
from lanewise.operators.joins import join_summary
from lanewise.operators.quantiles import exact_percentiles
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources


def study_stage_funnel(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count each study's members that recently reached each stage, with first and last times."""
    src = Sources(spark, site)
    events = eventlog.sample_events(src, since=period.cutoff)
    min_times = eventlog.first_stage_times("_first")
    max_times = eventlog.last_stage_times("_last")
    members = _aggregate_member_events(src, events, min_times, max_times)
    stage_stats = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.count("*").alias("members"),
            F.count(f"{name}_first").alias("reached"),
            F.min(f"{name}_first").alias("first_at"),
            F.max(f"{name}_last").alias("last_at"),
        )
        for stage, name in lab.STAGE_COLUMNS.items()
    ]
    return (
        members.groupBy("id_study_tmp")
        .agg(F.array(*stage_stats).alias("stages"))
        .select("id_study_tmp", F.inline("stages"))
    )


def study_sequencing_outcomes(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count each study's members by sequencing outcome: passed, failed, both or no verdict."""
    src = Sources(spark, site)
    members = _aggregate_member_events(
        src,
        eventlog.sample_outcomes(src, [lab.SEQUENCING_COMPLETE], period.cutoff),
        maxima=[
            F.max("passed").alias("has_passed"),
            F.max("failed").alias("has_failed"),
        ],
    )
    passed = F.col("has_passed")
    failed = F.col("has_failed")
    return members.groupBy("id_study_tmp").agg(
        F.count(passed).alias("completed"),
        F.count_if(passed).alias("passed"),
        F.count_if(failed).alias("failed"),
        F.count_if(passed & failed).alias("passed_and_failed"),
        F.count_if(~passed & ~failed).alias("no_verdict"),
    )


def stage_turnaround_by_study(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the exact mean, median and p90 duration between consecutive stages for each study.

    Members that lack either stage, or reached them out of order, are excluded from that transition.
    """
    src = Sources(spark, site)
    events = eventlog.sample_events(src, since=period.cutoff)
    transitions = [
        F.struct(
            F.lit(from_stage).alias("from_stage"),
            F.lit(to_stage).alias("to_stage"),
            seconds_between(F.col(start_col), F.col(end_col)).alias("seconds"),
        )
        for (from_stage, start_col), (to_stage, end_col) in pairwise(
            lab.STAGE_COLUMNS.items()
        )
    ]
    durations = (
        _aggregate_member_events(src, events, eventlog.first_stage_times())
        .select("id_study_tmp", F.inline(F.array(*transitions)))
        .where(F.col("seconds") >= 0)
    )
    return exact_percentiles(
        durations,
        ["id_study_tmp", "from_stage", "to_stage"],
        "seconds",
        {"median_seconds": 50, "p90_seconds": 90},
    ).withColumnsRenamed({"count": "samples", "mean": "mean_seconds"})


def programme_progress_rollup(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count stocked, received and sequenced samples by study, by programme and overall.

    Counts are distinct at each grain. A sample can belong to several studies, so a total can be
    less than the sum of its subtotals.
    """
    src = Sources(spark, site)
    stages = {"received": lab.LABWARE_RECEIVED, "sequenced": lab.SEQUENCING_COMPLETE}
    members = _aggregate_member_events(
        src,
        eventlog.sample_events(src, list(stages.values()), period.cutoff),
        maxima=[
            F.max(F.col("event_type") == stage).alias(name)
            for name, stage in stages.items()
        ],
    )
    programmes = src["studies"].select(
        "id_study_tmp", "programme", fold("programme").alias("programme_key")
    )
    group_cols = ["id_sample_tmp", "programme_key", "id_study_tmp"]
    grain = (
        F.when(F.grouping("programme_key") == 1, "all")
        .when(F.grouping("id_study_tmp") == 1, "programme")
        .otherwise("study")
    )
    samples_by_grain = (
        members.join(programmes, "id_study_tmp")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            grain.alias("grain"),
            F.min("programme").alias("programme"),
            *(F.bool_or(name).alias(name) for name in stages),
        )
    )
    return (
        samples_by_grain.groupBy("grain", "programme_key", "id_study_tmp")
        .agg(
            F.when(F.col("grain") != "all", F.min("programme")).alias("programme"),
            F.count("*").alias("stocked"),
            *(F.count_if(name).alias(name) for name in stages),
        )
        .select("grain", "programme", "id_study_tmp", "stocked", *stages)
    )


def report_population_gap(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count samples by the tracking reports' inclusion criteria, to show why the reports differ."""
    src = Sources(spark, site)
    active = eventlog.active_studies(src, period.cutoff).select(
        "id_study_tmp", "last_upload"
    )
    studies = src["studies"].select("id_study_tmp").join(active, "id_study_tmp", "left")
    stocked_samples = (
        join_summary(src["stock_resource"], studies, "id_study_tmp")
        .groupBy("id_sample_tmp")
        .agg(F.bool_or(F.col("last_upload").isNotNull()).alias("in_active_study"))
    )
    events = eventlog.sample_events(src, since=period.cutoff)
    last_event = F.max("occured_at").alias("last_event_at")
    event_summaries = eventlog.aggregate_by_uuid(src, events, maxima=[last_event])
    conditions = {
        "has_stock": F.col("in_active_study").isNotNull(),
        "recent_event": F.col("last_event_at").isNotNull(),
        "active_study": F.col("in_active_study").eqNullSafe(True),
        "stale_dilution": F.col("is_stale").eqNullSafe(True),
    }
    return (
        join_summary(
            stock.sample_uuids(src), event_summaries, "subject_uuid", how="left"
        )
        .join(stocked_samples, "id_sample_tmp", "left")
        .join(stock.dilution_spans(src, period.cutoff), "id_sample_tmp", "left")
        .groupBy(*(condition.alias(name) for name, condition in conditions.items()))
        .agg(F.count("*").alias("samples"))
        .select(
            *conditions,
            (F.col("has_stock") & F.col("recent_event")).alias("in_sample_report"),
            (F.col("active_study") & ~F.col("stale_dilution")).alias(
                "in_flowcell_report"
            ),
            "samples",
        )
    )


def study_delivery_gaps(spark: SparkSession, site: Site) -> DataFrame:
    """Summarize each study's data that passed QC but has no storage location for delivery."""
    src = Sources(spark, site)
    passed_lanes = sequencing.first_lanes(src["iseq_run"]).where(
        F.col("qc_seq") == lab.LANE_PASSED
    )
    is_unstored = F.array_min("irods_root_collections").isNull()
    per_sample = (
        src["iseq_product_metrics"]
        .withColumn("unstored_kb", F.when(is_unstored, total_yield()))
        .join(passed_lanes, ["id_run", "lane_position"], "left_semi")
        .join(src["iseq_flowcell"], "id_iseq_flowcell_tmp")
        .groupBy("id_study_tmp", "id_sample_tmp")
        .agg(
            F.count("*").alias("passed_products"),
            F.count("unstored_kb").alias("unstored_products"),
            F.zeroifnull(F.sum("unstored_kb")).alias("unstored_kb"),
        )
    )
    has_no_stored_products = F.col("unstored_products") == F.col("passed_products")
    is_undelivered = F.col("id_sample_tmp").isNotNull() & has_no_stored_products
    sum_cols = ("passed_products", "unstored_products", "unstored_kb")
    return (
        per_sample.groupBy("id_study_tmp")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.count_if(is_undelivered).alias("undelivered_samples"),
        )
        .join(src["studies"].select("id_study_tmp"), "id_study_tmp")
    )


def _aggregate_member_events(
    src: Sources,
    events: DataFrame,
    minima: Sequence[Column] = (),
    maxima: Sequence[Column] = (),
) -> DataFrame:
    """Left join study members to their event aggregates, which are null if they have no events."""
    summaries = eventlog.aggregate_by_uuid(src, events, minima, maxima)
    return join_summary(stock.study_members(src), summaries, "subject_uuid", how="left")
