"""Intermediate event log datasets used to build the tracking reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.identifiers import uuid_hex
from lanewise.functions.times import moment
from lanewise.operators import eventlog
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.reporting import ReportingArea

_FLAT_LOG = "flat_event_log"


def flat_event_log(spark: SparkSession, site: Site) -> DataFrame:
    """Write the event log as a denormalised table, one row per role, and return the stored rows.

    Roles with an unknown event, subject or type are dropped. The table is partitioned by month,
    with a separate partition for undated events, so `recent_flat_events` can prune old partitions.
    """
    src = Sources(spark, site)
    month = F.date_format("month", "yyyy-MM")
    # Rebalancing avoids small files while still splitting a skewed month across many tasks.
    # Add string columns as late as possible, since every later shuffle carries them once per role.
    flat_log = (
        src["event_roles"]
        .join(src["lab_events"], "event_id")
        .join(src["event_subjects"], "subject_id")
        .withColumn("month", F.trunc(F.to_date("occured_at"), "month"))
        .hint("rebalance", "month")
        .join(eventlog.get_type_lookup(src, lab.EVENT_TYPE), "event_type_id")
        .join(eventlog.get_type_lookup(src, lab.ROLE_TYPE), "role_type_id")
        .select(
            F.col("event_id").alias("wh_event_id"),
            "event_type",
            "occured_at",
            "role_type",
            uuid_hex("subject_uuid").alias("subject_uuid"),
            F.col("friendly_name").alias("subject_friendly_name"),
            F.coalesce(month, F.lit("undated")).alias("event_month"),
        )
    )
    table = ReportingArea(spark, site).table(_FLAT_LOG)
    return table.replace(flat_log, partition_by=["event_month"]).rows.drop(
        "event_month"
    )


def recent_flat_events(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Read the stored flat log from the cutoff onwards, pruning earlier monthly partitions."""
    flat_log = ReportingArea(spark, site).table(_FLAT_LOG).current().rows
    in_recent_month = F.col("event_month") >= f"{period.cutoff:%Y-%m}"
    is_recent = F.col("occured_at") >= moment(period.cutoff)
    return flat_log.where(in_recent_month & is_recent).drop("event_month")


def sample_event_pairs(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row per recent stage event and associated sample.

    Both sides are deduplicated before the join, so its tasks do not need a hash table of the
    wider joined rows.
    """
    src = Sources(spark, site)
    events = eventlog.filter_events(src, lab.STAGES, period.cutoff)
    samples = eventlog.get_role_subjects(src, lab.SAMPLE).distinct()
    stage_events = events.select("event_id", "event_type", "occured_at").distinct()
    return samples.join(stage_events, "event_id")


def sample_stage_times(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the first timestamp, last timestamp and count of recent events by sample and stage."""
    return (
        sample_event_pairs(spark, site, period)
        .groupBy("subject_id", "event_type")
        .agg(
            F.min("occured_at").alias("first_at"),
            F.max("occured_at").alias("last_at"),
            F.count("*").alias("event_count"),
        )
    )


def sample_milestones(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row per active sample, with each stage's earliest timestamp in the period."""
    return eventlog.milestones(
        eventlog.sample_events(Sources(spark, site), since=period.cutoff)
    )


def labware_first_created(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the earliest manifest creation time in the period for each plate barcode."""
    return eventlog.manifests_created(Sources(spark, site), period.cutoff).drop(
        "plate_key"
    )


def order_attributes(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each recent order's project and library type, taking the minimum if it has several."""
    return eventlog.get_recent_orders(Sources(spark, site), period.cutoff).select(
        "event_id", "occured_at", "project_subject_id", "library_type"
    )


def sample_order_links(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each sample's recent orders, with the ordered library type and the billed project."""
    links = eventlog.sample_orders(Sources(spark, site), period.cutoff)
    return links.select(
        "subject_id", "event_id", "library_type_ordered", "project_name"
    ).distinct()


def active_studies(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the studies covered by the plate report: those with a recent manifest upload."""
    src = Sources(spark, site)
    study_subjects = eventlog.join_studies(src, src["event_subjects"])
    return (
        eventlog.study_uploads(src, period.cutoff)
        .join(study_subjects, "subject_id")
        .groupBy("id_study_tmp", "id_study_lims", "study_name")
        .agg(
            F.count_distinct("event_id").alias("uploads"),
            F.max("occured_at").alias("last_upload"),
        )
    )
