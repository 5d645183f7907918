"""The per-plate report: how many of a plate's samples reached each stage, and when.

It is not a roll-up of the per-sample report. It covers the stocked samples of recently active
studies, whether or not they have events, and counts each sample on its first plate only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.aggregates import collect_array_union
from lanewise.functions.text import fold
from lanewise.functions.times import moment
from lanewise.operators import eventlog
from lanewise.operators.changes import diff_snapshots
from lanewise.operators.constraints import NOT_NULL, Rule, max_lengths
from lanewise.operators.grouping import format_list_columns
from lanewise.operators.joins import join_summary, hint_shuffle_join
from lanewise.operators.recent_log import RecentLog
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.plans.refresh import Refresh, ReportTable, Workspace, open_workspace
from lanewise.plans.sample_flowcell import STUDY_COLUMNS, select_representative_rows
from lanewise.sources.environment import Site
from lanewise.sources.formats import COMPACT_PARQUET
from lanewise.sources.namespaces import Sources
from lanewise.sources.reporting import ReportingArea
from lanewise.sources.staging import Staging, Store

KEY = "manifest_plate_barcode"
EXPORT = "plates"

COLUMNS = (
    "study_name",
    "study_id",
    "programme",
    "faculty_sponsor",
    "data_access_group",
    "manifest_created",
    "manifest_uploaded",
    KEY,
    "library_type_ordered",
    "library_type",
    "bait_names",
    "project_name",
    "sequencing_cost_code",
    "platform",
    "labware_received",
    "order_made_samples",
    "order_made_first",
    "order_made_last",
    "working_dilution_samples",
    "working_dilution_first",
    "working_dilution_last",
    "library_start_samples",
    "library_start_first",
    "library_start_last",
    "library_complete_samples",
    "library_complete_first",
    "library_complete_last",
    "sequencing_run_start_samples",
    "sequencing_run_start_first",
    "sequencing_run_start_last",
    "sequencing_qc_fail_samples",
    "sequencing_qc_pass_samples",
    "sequencing_qc_complete_first",
    "sequencing_qc_complete_last",
    "irods_root_collections",
)

# A plate is reported once any of its samples reaches one of these; an order is only a request.
PROGRESS_STAGES = [stage for stage in lab.STAGES if stage != lab.ORDER_MADE]

# Maps each list column to its source column in a sample's representative row.
_LOADING_LISTS = {
    "library_type": "pipeline_id_lims",
    "bait_names": "bait_name",
    "sequencing_cost_code": "cost_code",
    "platform": "instrument_model",
}
_LISTS = (
    *_LOADING_LISTS,
    "library_type_ordered",
    "project_name",
    "irods_root_collections",
)

# Steps with first and last timestamps: every stage, plus the working dilution.
_STEPS = (*lab.MILESTONES, "working_dilution")

PER_PLATE_REPORT = ReportTable(
    "per_plate_report",
    KEY,
    [
        Rule("study_id", NOT_NULL),
        *max_lengths(
            manifest_plate_barcode=255,
            study_name=255,
            study_id=20,
            programme=255,
            faculty_sponsor=255,
            data_access_group=255,
        ),
    ],
)


def per_plate_report_refresh(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rebuild the stored per-plate report and return its rows.

    There is one row per plate with a stage event other than an order. Stages are counted
    independently, so a later stage's count can exceed an earlier one's, and a sample sequenced twice
    can count as both failed and passed. Plates missing a barcode or a study id are written to the
    `unidentified_plates` quarantine table instead.
    """
    with open_workspace(spark, site, period) as workspace:
        return PER_PLATE_REFRESH.run(workspace)


def plate_dashboard_extract(
    spark: SparkSession,
    site: Site,
    period: Period = DEFAULT_PERIOD,
    refresh: bool = True,
) -> DataFrame:
    """Export the per-plate report's view as text files for the dashboard, and read them back.

    Pass `refresh=False` after the nightly refresh to export the stored report without rebuilding it.
    """
    with open_workspace(spark, site, period) as workspace:
        area = workspace.area
        if refresh:
            PER_PLATE_REFRESH.run(workspace)
        else:
            area.publish_view(
                PER_PLATE_REPORT.name, area.table(PER_PLATE_REPORT.name).current()
            )
    return area.export(EXPORT).replace(spark.table(PER_PLATE_REPORT.name))


def plate_report_changes(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD, months: int = 1
) -> DataFrame:
    """Return the plates added, removed or changed since the report as of `months` months earlier.

    The earlier report is rebuilt from the events and readings that had arrived by then. Both are
    stored as versions of `per_plate_report_history`; the live report is not modified.
    """
    src = Sources(spark, site)
    earlier = period.months_earlier(months)
    was_recorded = F.col("recorded_at").isNull() | (
        F.col("recorded_at") <= moment(earlier.as_of)
    )
    earlier_src = eventlog.sources_as_of(src, earlier.as_of).replacing(
        qc_result=src["qc_result"].where(was_recorded)
    )
    history = ReportingArea(spark, site).table("per_plate_report_history")

    def write_snapshot(sources: Sources, report_period: Period) -> DataFrame:
        with Staging(spark, COMPACT_PARQUET) as staging:
            log = RecentLog(sources, report_period.cutoff, staging.store)
            plates = build_plate_rows(sources, report_period, log, staging.store)
            return history.replace(filter_identified_plates(plates)).rows.withColumn(
                "plate_key", fold(KEY)
            )

    old = write_snapshot(earlier_src, earlier)
    new = write_snapshot(src, period)
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return diff_snapshots(
        old, new, ["plate_key"], [name for name in COLUMNS if name != KEY]
    ).select(
        F.coalesce(f"new.{KEY}", f"old.{KEY}").alias(KEY),
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", F.array_join("changed_columns", ",")).alias(
            "changed_columns"
        ),
    )


def _build_report(workspace: Workspace) -> DataFrame:
    df = build_plate_rows(
        workspace.src, workspace.period, workspace.log, workspace.staging.store
    )
    plates = workspace.staging.store(df)
    workspace.area.quarantine("unidentified_plates").replace(
        plates.where(~_has_required_ids())
    )
    # The dashboard filters plates by study, so this sort order enables data skipping in each file.
    return filter_identified_plates(plates).sortWithinPartitions("study_name", KEY)


PER_PLATE_REFRESH = Refresh("per_plate_report_refresh", PER_PLATE_REPORT, _build_report)


def _has_required_ids() -> Column:
    return F.col(KEY).isNotNull() & F.col("study_id").isNotNull()


def filter_identified_plates(plates: DataFrame) -> DataFrame:
    """Select the report columns for plates from `build_plate_rows` with a barcode and a study id."""
    return plates.where(_has_required_ids()).select(*COLUMNS)


def build_plate_rows(
    src: Sources, period: Period, log: RecentLog, store: Store
) -> DataFrame:
    """Build the report rows, including those missing a barcode or a study id.

    Samples are pre-aggregated to one row per plate and UUID, so plain counts can replace seven
    distinct counts that would expand every row seven times. The manifest join co-locates each
    plate's samples, which avoids shuffling partial aggregates. Study attributes are joined only
    after aggregating to one row per plate.
    """
    plate_keys = ("plate_key", "stock_without_barcode")
    summary_aggs = [
        F.min(KEY).alias(KEY),
        F.min("id_study_tmp").alias("id_study_tmp"),
        *(F.min(f"{step}_first").alias(f"{step}_first") for step in _STEPS),
        *(F.max(f"{step}_last").alias(f"{step}_last") for step in _STEPS),
        *(F.bool_or(result).alias(result) for result in ("failed", "passed")),
        *(collect_array_union(name).alias(name) for name in _LISTS),
    ]
    count_conditions = {
        **{f"{step}_samples": F.col(f"{step}_first").isNotNull() for step in _STEPS},
        "sequencing_qc_fail_samples": F.col("failed"),
        "sequencing_qc_pass_samples": F.col("passed"),
    }
    count_aggs = [
        F.count_if(condition & F.col("has_uuid")).cast("int").alias(name)
        for name, condition in count_conditions.items()
    ]
    progress_cols = [f"{lab.STAGE_COLUMNS[stage]}_first" for stage in PROGRESS_STAGES]
    subjects = src["event_subjects"].select("subject_id", "subject_uuid")
    samples = select_representative_rows(
        src, period, log.active_studies().select("id_study_tmp"), store
    )
    plates = (
        _get_plate_members(samples)
        .join(log.activity(subjects), "subject_uuid", "left")
        .groupBy(*plate_keys, "subject_uuid")
        .agg(*summary_aggs)
        .withColumn("has_uuid", F.col("subject_uuid").isNotNull())
        .join(hint_shuffle_join(store(log.manifests_created())), "plate_key", "left")
        .groupBy(*plate_keys)
        .agg(
            *summary_aggs,
            *count_aggs,
            F.min("manifest_created").alias("manifest_created"),
        )
        .dropna(how="all", subset=progress_cols)
    )
    study = F.min(F.struct(*STUDY_COLUMNS)).alias("study")
    plates_with_study = (
        join_summary(
            plates, src["studies"].groupBy("id_study_tmp").agg(study), "id_study_tmp"
        )
        .select("*", "study.*")
        .withColumnsRenamed(
            {
                "id_study_lims": "study_id",
                "manifest_uploaded_first": "manifest_uploaded",
                "labware_received_first": "labware_received",
            }
        )
    )
    formatted_plates = format_list_columns(
        plates_with_study, _LISTS, lab.TRACKING_SEPARATOR
    )
    return formatted_plates.select(*COLUMNS, "stock_without_barcode")


def _get_plate_members(samples: DataFrame) -> DataFrame:
    """Select the per-sample columns used in the plate aggregation.

    Stock without a barcode is keyed by its own id. Grouping it under a null key would produce one
    plate of unbounded size and hide which rows need correcting.
    """
    barcode = F.col("labware_human_barcode")
    return samples.select(
        fold(barcode).alias("plate_key"),
        F.when(barcode.isNull(), F.col("id_stock_resource_tmp")).alias(
            "stock_without_barcode"
        ),
        "subject_uuid",
        barcode.alias(KEY),
        "id_study_tmp",
        F.col("qc_early").alias("working_dilution_first"),
        F.col("qc_late").alias("working_dilution_last"),
        *(
            F.array_compact(F.array(source)).alias(name)
            for name, source in _LOADING_LISTS.items()
        ),
        F.col("paths").alias("irods_root_collections"),
    )
