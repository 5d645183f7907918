"""Diagnostics for records that the reports exclude, merge or resolve to a single value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.identifiers import composite_sample_id
from lanewise.functions.metadata import get_metadata_values
from lanewise.functions.text import distinct_texts, fold
from lanewise.operators import billing, eventlog, sequencing, stock
from lanewise.operators.grouping import group_by_text
from lanewise.operators.joins import join_summary
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.plans.billing import V1_DETAILS, V1_TEXT_KEYS, billable_rows_with_kits
from lanewise.plans.plate_report import PROGRESS_STAGES
from lanewise.plans.sample_flowcell import select_representative_rows
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources


def plates_left_out(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the stock plates excluded from the per-plate report, with the first matching reason.

    Reasons are checked in order: `unknown_samples`, `no_active_study`, `stale_dilution`,
    `counted_elsewhere` (samples counted on an earlier plate), `no_progress` and `no_study_id`.
    """
    src = Sources(spark, site)
    barcode = F.col("labware_human_barcode")
    plate_key = fold(barcode).alias("plate_key")

    samples = (
        src["lab_samples"]
        .join(stock.dilution_spans(src, period.cutoff), "id_sample_tmp", "left")
        .select("id_sample_tmp", F.col("is_stale").eqNullSafe(True).alias("is_stale"))
    )
    active_studies = eventlog.active_studies(src, period.cutoff)
    stale_if_active = F.when(F.col("last_upload").isNotNull(), F.col("is_stale"))
    stock_plates = (
        join_summary(src["stock_resource"], samples, "id_sample_tmp", how="left")
        .where(barcode.isNotNull())
        .join(active_studies, "id_study_tmp", "left")
        .groupBy(plate_key)
        .agg(
            F.min(barcode).alias("labware_human_barcode"),
            F.count("*").alias("stock_rows"),
            F.count("is_stale").alias("known_rows"),
            F.bool_and(stale_if_active).alias("all_stale"),
        )
    )

    events = eventlog.sample_events(src, PROGRESS_STAGES, period.cutoff)
    sample_progress = eventlog.aggregate_by_uuid(
        src, events, maxima=[F.max("occured_at").alias("last_progress")]
    )
    plate_progress = (
        join_summary(
            select_representative_rows(src, period, active_studies),
            sample_progress,
            "subject_uuid",
            how="left",
        )
        .groupBy(plate_key)
        .agg(
            F.count("last_progress").alias("progressing"),
            F.min_by("id_study_lims", "id_study_tmp").alias("study_id"),
        )
    )

    reason = (
        F.when(F.col("known_rows") == 0, "unknown_samples")
        .when(F.col("all_stale").isNull(), "no_active_study")
        .when(F.col("all_stale"), "stale_dilution")
        .when(F.col("progressing").isNull(), "counted_elsewhere")
        .when(F.col("progressing") == 0, "no_progress")
        .when(F.col("study_id").isNull(), "no_study_id")
    )
    return (
        stock_plates.join(plate_progress, "plate_key", "left")
        .select(barcode, "stock_rows", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def composite_id_collisions(spark: SparkSession, site: Site) -> DataFrame:
    """Return samples that share a composite id, which the per-sample report merges into one row."""
    composite_id = composite_sample_id()
    samples = Sources(spark, site)["lab_samples"].withColumn(
        "id_key", fold(composite_id)
    )
    duplicate_ids = (
        samples.groupBy("id_key")
        .agg(
            F.min("id_sample_tmp").alias("lowest_sample"), F.count("*").alias("samples")
        )
        .where(F.col("samples") > 1)
    )
    return join_summary(samples, duplicate_ids, "id_key").select(
        "id_sample_tmp",
        "id_lims",
        "id_sample_lims",
        composite_id.alias("id_sample_lims_composite"),
        "lowest_sample",
        "samples",
    )


def ambiguous_orders(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return recent orders with multiple projects or library types; reports show only one."""
    src = Sources(spark, site)
    project_counts = (
        eventlog.get_role_subjects(src, lab.PROJECT)
        .groupBy("event_id")
        .agg(F.count_distinct("subject_id").alias("projects"))
    )
    library_types = F.col("types")
    joined_types = F.when(
        F.size(library_types) > 0, F.array_join(library_types, lab.TRACKING_SEPARATOR)
    )
    return (
        eventlog.filter_events(src, [lab.ORDER_MADE], period.cutoff)
        .withColumn("types", distinct_texts(get_metadata_values(lab.LIBRARY_TYPE_KEY)))
        .join(project_counts, "event_id", "left")
        .fillna({"projects": 0})
        .where((F.col("projects") > 1) | (F.size(library_types) > 1))
        .select(
            "event_id", "occured_at", "projects", joined_types.alias("library_types")
        )
    )


def mixed_billing_lines(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return v1 billing lines whose products have conflicting values in a detail column.

    Such a line would be priced using only its earliest product's kit or library type.
    `mixed_columns` lists the detail columns that have more than one distinct non-null value.
    """
    billable_rows = billing.with_lane_share(
        billable_rows_with_kits(Sources(spark, site), period), F.lit(1)
    )
    normalised_details = {
        name: fold(F.col(name).cast("string")) for name in sorted(V1_DETAILS)
    }
    conflict_checks = [
        F.when(F.min(value) != F.max(value), name)
        for name, value in normalised_details.items()
    ]
    billing_lines = group_by_text(
        billable_rows,
        V1_TEXT_KEYS,
        billing.lanes_billed().alias("lanes_billed"),
        F.concat_ws(",", *conflict_checks).alias("mixed_columns"),
        exact_keys=["lane_position"],
    )
    return billing_lines.where(F.col("mixed_columns") != "")


def sequencing_verdict_reconciliation(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each sample's sequencing verdict in the event log with its warehouse lane QC verdict.

    The per-plate report uses the former and billing uses the latter. A verdict is `passed`,
    `failed`, `both`, `undecided`, or `none` if there is no recent completion event or lane.
    """
    src = Sources(spark, site)
    completions = eventlog.sample_outcomes(
        src, [lab.SEQUENCING_COMPLETE], period.cutoff
    )
    log_verdicts = (
        eventlog.with_subject_uuid(src, completions)
        .groupBy("subject_uuid")
        .agg(
            F.count_distinct("event_id").alias("completions"),
            _aggregate_verdict(F.col("passed"), F.col("failed")).alias("log_verdict"),
        )
    )
    lanes = sequencing.lane_entries(
        sequencing.completed_runs(src, period.first_midnight)
    )
    qc_flag = F.col("qc_seq")
    warehouse_verdicts = (
        src["iseq_product_metrics"]
        .join(lanes, ["id_run", "lane_position"])
        .join(src["iseq_flowcell"], "id_iseq_flowcell_tmp")
        .groupBy("id_sample_tmp")
        .agg(
            F.count_distinct("id_run", "lane_position").alias("run_lanes"),
            _aggregate_verdict(
                qc_flag == lab.LANE_PASSED, qc_flag == lab.LANE_FAILED
            ).alias("warehouse_verdict"),
        )
    )
    count_columns = ["completions", "run_lanes"]
    verdict_columns = ["log_verdict", "warehouse_verdict"]
    return (
        join_summary(stock.sample_uuids(src), log_verdicts, "subject_uuid", how="left")
        .join(warehouse_verdicts, "id_sample_tmp", "left")
        .select("id_sample_tmp", *count_columns, *verdict_columns)
        .dropna(how="all", subset=count_columns)
        .fillna(0, count_columns)
        .fillna("none", verdict_columns)
        .withColumn("agrees", F.col("log_verdict") == F.col("warehouse_verdict"))
    )


def _aggregate_verdict(passed: Column, failed: Column) -> Column:
    any_passed = F.bool_or(passed)
    any_failed = F.bool_or(failed)
    return (
        F.when(any_passed & any_failed, "both")
        .when(any_passed, "passed")
        .when(any_failed, "failed")
        .otherwise("undecided")
    )
