"""Lanes, statuses and kit details of instrument runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.run_xml import concat_element_texts, parse_run_parameters
from lanewise.functions.text import contains_text, equals_text, fold, is_any_of, recode
from lanewise.functions.times import moment
from lanewise.operators.eventlog import get_type_lookup
from lanewise.sources.namespaces import Sources

# Billing labels for instrument codes. Unmapped codes pass through unchanged.
QC_OUTCOMES = {lab.LANE_PASSED: "passed", lab.LANE_FAILED: "failed"}
SBS_VERSIONS = {"1": "v1", "3": "v1.5"}
WORKFLOWS = {"NovaSeqXp": "XP", "NovaSeqStandard": "No XP"}

# The model whose flowcell barcode encodes its reagent kit, and the model that reports a cycle kit.
BARCODED_KIT_MODEL = "MiSeq"
CYCLE_KIT_MODEL = "NovaSeq"

# Substring of the recipe name that indicates the run used a custom primer.
CUSTOM_PRIMER_MARKER = "_CustomPrimer_"


def run_statuses(src: Sources, status_names: Sequence[str] | None = None) -> DataFrame:
    """Return the status rows that have a run id, a date and a known `run_status`."""
    is_valid = F.col("id_run").isNotNull() & F.col("status_date").isNotNull()
    return (
        src["iseq_run_status"]
        .where(is_valid)
        .join(get_type_lookup(src, lab.RUN_STATUS, status_names), "id_run_status_dict")
        .select("id_run", "run_status", "status_date")
    )


def qc_completions(src: Sources, since: datetime | None = None) -> DataFrame:
    """Return each run's first QC completion time and completion count, at or after `since`."""
    statuses = run_statuses(src, [lab.QC_COMPLETE])
    if since is not None:
        statuses = statuses.where(F.col("status_date") >= moment(since))
    return statuses.groupBy("id_run").agg(
        F.min("status_date").alias("qc_complete_date"),
        F.count_distinct("status_date").alias("completions"),
    )


def completed_runs(src: Sources, since: datetime | None = None) -> DataFrame:
    """Return the runs that completed QC at or after `since`, with their `qc_complete_date`."""
    return src["iseq_run"].join(
        qc_completions(src, since).drop("completions"), "id_run"
    )


def lane_entries(runs: DataFrame) -> DataFrame:
    """Explode `lanes` to one row per non-null entry, with run columns and index `lane_entry`."""
    entries = runs.select("*", F.posexplode("lanes").alias("lane_entry", "lane"))
    return entries.where(F.col("lane").isNotNull()).select("*", "lane.*").drop("lane")


def first_lanes(runs: DataFrame) -> DataFrame:
    """Return lane entries deduplicated by run and lane position, keeping the first entry."""
    first_index = F.array_position("lanes.lane_position", F.col("lane_position")) - 1
    return lane_entries(runs).where(F.col("lane_entry") == first_index)


def run_models(src: Sources) -> DataFrame:
    """Return each run's distinct non-null instrument `models`, without normalizing spelling."""
    models = F.array_distinct(F.array_compact("lanes.instrument_model"))
    return src["iseq_run"].select("id_run", models.alias("models"))


def kit_details(runs: DataFrame) -> DataFrame:
    """Return `lane_entries` with the kit, workflow and QC columns used in billing reports.

    The XML is parsed once per run, before rows fan out to lanes and products.
    """
    reagent_names = concat_element_texts(F.col("parameters.reagent_names"))
    has_custom_primer = contains_text(
        concat_element_texts(F.col("parameters.recipes")), CUSTOM_PRIMER_MARKER
    )
    parsed = runs.withColumn("parameters", parse_run_parameters("run_parameters_xml"))
    run_details = parsed.withColumns(
        {
            "sbs_cycle_kit": concat_element_texts(F.col("parameters.cycle_kits")),
            "custom_primer_used": F.when(has_custom_primer, "Yes").otherwise("No"),
            "kit_type": F.substring_index(reagent_names, " ", 1),
            "cycle_number": F.substring_index(reagent_names, " ", -1),
            "sbs_version": recode(F.col("rp__sbs_consumable_version"), SBS_VERSIONS),
            "xp": recode(F.col("rp__workflow_type"), WORKFLOWS),
            "sp": F.col("rp__flow_cell_mode"),
            "read1": F.col("rp__read1_number_of_cycles"),
            "read2": F.col("rp__read2_number_of_cycles"),
        }
    )
    kit_in_barcode = F.substring_index(
        F.substring_index("flowcell_barcode", "-", 2), "-", -1
    )
    return lane_entries(run_details).withColumns(
        {
            "reagent_kit_barcode": F.when(
                equals_text("instrument_model", BARCODED_KIT_MODEL), kit_in_barcode
            ),
            "sbs_cycle_kit": F.when(
                equals_text("instrument_model", CYCLE_KIT_MODEL), F.col("sbs_cycle_kit")
            ),
            "qc_outcome": recode(F.col("qc_seq"), QC_OUTCOMES),
        }
    )


def is_control_study() -> Column:
    """Return a predicate that matches control studies.

    It is null for a null study name, so both it and its negation filter out unnamed studies.
    """
    return is_any_of("study_name", lab.CONTROL_STUDIES)


def customer_loadings(src: Sources) -> DataFrame:
    """Return the flowcell rows that have a lane id and a named, non-control study.

    Adds `study_id`, `study_name` and `lane_key`, the normalized lane id.
    """
    studies = (
        src["studies"]
        .where(~is_control_study())
        .select("id_study_tmp", F.col("id_study_lims").alias("study_id"), "study_name")
    )
    return (
        src["iseq_flowcell"]
        .where(F.col("entity_id_lims").isNotNull())
        .join(studies, "id_study_tmp")
        .withColumn("lane_key", fold("entity_id_lims"))
    )


def loadings_with_study_name(src: Sources) -> DataFrame:
    """Return all flowcell rows with their study's name as `sequenced_study_name`, if known."""
    study_names = src["studies"].select(
        "id_study_tmp", F.col("study_name").alias("sequenced_study_name")
    )
    return src["iseq_flowcell"].join(study_names, "id_study_tmp", "left")
