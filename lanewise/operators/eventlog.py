"""Query the event log for events by type, subjects by role, and stage milestones.

The log contains duplicate role rows. Functions do not deduplicate them unless documented otherwise:
most callers aggregate to a minimum, a maximum or a set, so skipping deduplication saves a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.identifiers import uuid_bytes
from lanewise.functions.metadata import has_metadata_value, min_metadata_value
from lanewise.functions.text import fold
from lanewise.functions.times import moment
from lanewise.operators.joins import join_summary, broadcast_if_small
from lanewise.sources.namespaces import Sources

# Output schema of `milestones`, for tables that persist it.
MILESTONE_SCHEMA = ", ".join(
    ["subject_id bigint", *(f"{name} timestamp_ntz" for name in lab.MILESTONES)]
)

_ID_COLUMNS = {
    lab.EVENT_TYPE: "event_type_id",
    lab.ROLE_TYPE: "role_type_id",
    lab.RUN_STATUS: "id_run_status_dict",
}


def get_type_lookup(
    src: Sources, kind: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return an ID-to-name lookup for one dictionary kind, with the name aliased to `kind`."""
    entries = src["type_dictionary"].where(F.col("kind") == kind)
    if names is not None:
        entries = entries.where(F.col("type_name").isin(*names))
    return broadcast_if_small(
        entries.select(
            F.col("type_id").alias(_ID_COLUMNS[kind]), F.col("type_name").alias(kind)
        )
    )


def filter_events(
    src: Sources,
    types: Sequence[str],
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Filter events by type and inclusive time range, and add `event_type`."""
    event_time = F.col("occured_at")
    events = src["lab_events"].where(event_time.isNotNull())
    if since is not None:
        events = events.where(event_time >= moment(since))
    if until is not None:
        events = events.where(event_time <= moment(until))
    return events.join(get_type_lookup(src, lab.EVENT_TYPE, types), "event_type_id")


def get_role_subjects(src: Sources, role: str) -> DataFrame:
    """Return the (`event_id`, `subject_id`) pairs for a role where both IDs are non-null."""
    roles = src["event_roles"].join(
        get_type_lookup(src, lab.ROLE_TYPE, [role]), "role_type_id", "left_semi"
    )
    has_both_ids = F.col("event_id").isNotNull() & F.col("subject_id").isNotNull()
    return roles.where(has_both_ids).select("event_id", "subject_id")


def join_role_subjects(src: Sources, events: DataFrame, role: str) -> DataFrame:
    """Join each event to every `subject_id` that has the given role in it."""
    return get_role_subjects(src, role).join(events, "event_id")


def sample_events(
    src: Sources,
    types: Sequence[str] = lab.STAGES,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return each sample subject's timestamped events, by default for the seven stages."""
    return join_role_subjects(src, filter_events(src, types, since, until), lab.SAMPLE)


def outcome_flags() -> dict[str, Column]:
    """Build the `passed` and `failed` flags; a sequencing completion can set both or neither."""
    is_completion = F.col("event_type") == lab.SEQUENCING_COMPLETE
    return {
        "passed": is_completion & has_metadata_value(lab.RESULT_KEY, lab.PASSED),
        "failed": is_completion & has_metadata_value(lab.RESULT_KEY, lab.FAILED),
    }


def sample_outcomes(src: Sources, types: Sequence[str], since: datetime) -> DataFrame:
    """Return `sample_events` with `outcome_flags`, computed before the sample join fans out."""
    return join_role_subjects(
        src, filter_events(src, types, since).withColumns(outcome_flags()), lab.SAMPLE
    )


def with_subject_uuid(src: Sources, df: DataFrame, how: str = "inner") -> DataFrame:
    """Add `subject_uuid`, the join key from event subjects to the warehouse tables."""
    return df.join(
        src["event_subjects"].select("subject_id", "subject_uuid"), "subject_id", how
    )


def aggregate_by_uuid(
    src: Sources,
    df: DataFrame,
    minima: Sequence[Column] = (),
    maxima: Sequence[Column] = (),
) -> DataFrame:
    """Compute the given aliased min and max aggregates per `subject_uuid`.

    Pre-aggregates by subject to avoid shuffling a skewed subject's rows just to look up its UUID.
    """
    subjects = df.groupBy("subject_id").agg(*minima, *maxima)
    agg_funcs = [F.min] * len(minima) + [F.max] * len(maxima)
    final_aggs = (
        func(name).alias(name) for func, name in zip(agg_funcs, subjects.columns[1:])
    )
    return with_subject_uuid(src, subjects).groupBy("subject_uuid").agg(*final_aggs)


def sources_as_of(src: Sources, as_of: datetime) -> Sources:
    """Return the sources, excluding events ingested after `as_of`."""
    is_ingested = F.col("created_at").isNull() | (F.col("created_at") <= moment(as_of))
    return src.replacing(lab_events=src["lab_events"].where(is_ingested))


def stage_time(stage: str) -> Column:
    """Return the event timestamp if the event matches the given stage, otherwise null."""
    return F.when(F.col("event_type") == stage, F.col("occured_at"))


def first_stage_times(suffix: str = "") -> list[Column]:
    """Build an earliest-timestamp aggregate per stage, aliased to its column name plus `suffix`."""
    stages = lab.STAGE_COLUMNS.items()
    return [F.min(stage_time(stage)).alias(name + suffix) for stage, name in stages]


def last_stage_times(suffix: str) -> list[Column]:
    """Build a latest-timestamp aggregate per stage, aliased to its column name plus `suffix`."""
    stages = lab.STAGE_COLUMNS.items()
    return [F.max(stage_time(stage)).alias(name + suffix) for stage, name in stages]


def milestones(events: DataFrame) -> DataFrame:
    """Return one row per subject with each stage's earliest timestamp, or null if it has none."""
    return events.groupBy("subject_id").agg(*first_stage_times())


def furthest_stage() -> Column:
    """Return the last stage, in stage order, with a non-null milestone timestamp."""
    stages = reversed(lab.STAGE_COLUMNS.items())
    return F.coalesce(
        *(F.when(F.col(name).isNotNull(), stage) for stage, name in stages)
    )


def with_next_event_time(
    df: DataFrame, start_col: str, events: DataFrame, output_col: str
) -> DataFrame:
    """Add the timestamp of each subject's first event at or after `start_col`.

    `df` must have one row per subject.
    """
    candidates = join_summary(
        events.select("subject_id", "occured_at"),
        df.select("subject_id", start_col),
        "subject_id",
    )
    next_events = (
        candidates.where(F.col("occured_at") >= F.col(start_col))
        .groupBy("subject_id")
        .agg(F.min("occured_at").alias(output_col))
    )
    return df.join(next_events, "subject_id", "left")


def manifests_created(src: Sources, since: datetime) -> DataFrame:
    """Return `first_manifests` for manifests created at or after `since`."""
    created = join_role_subjects(
        src, filter_events(src, [lab.MANIFEST_CREATED], since), lab.LABWARE
    )
    first_created_at = F.min("occured_at").alias("manifest_created")
    return first_manifests(src, created.groupBy("subject_id").agg(first_created_at))


def first_manifests(src: Sources, labware: DataFrame) -> DataFrame:
    """Group labware subjects by normalized barcode (`plate_key`).

    Each row has the minimum original barcode and the earliest `manifest_created`.
    """
    named_subjects = src["event_subjects"].where(F.col("friendly_name").isNotNull())
    return (
        labware.join(named_subjects, "subject_id")
        .groupBy(fold("friendly_name").alias("plate_key"))
        .agg(
            F.min("friendly_name").alias("labware_human_barcode"),
            F.min("manifest_created").alias("manifest_created"),
        )
    )


def get_recent_orders(src: Sources, since: datetime) -> DataFrame:
    """Return one row per recent order, with its minimum project subject ID and library type."""
    projects = (
        get_role_subjects(src, lab.PROJECT)
        .groupBy("event_id")
        .agg(F.min("subject_id").alias("project_subject_id"))
    )
    orders = filter_events(src, [lab.ORDER_MADE], since).select(
        "event_id",
        "occured_at",
        min_metadata_value(lab.LIBRARY_TYPE_KEY).alias("library_type"),
    )
    return orders.join(projects, "event_id", "left")


def with_project_name(src: Sources, df: DataFrame) -> DataFrame:
    """Add the `project_name` for each row's `project_subject_id`, or null if unmatched."""
    project_names = src["event_subjects"].select(
        F.col("subject_id").alias("project_subject_id"),
        F.col("friendly_name").alias("project_name"),
    )
    return df.join(project_names, "project_subject_id", "left")


def sample_orders(src: Sources, since: datetime) -> DataFrame:
    """Return recent orders per sample subject, with `library_type_ordered` and `project_name`."""
    orders = with_project_name(src, get_recent_orders(src, since)).select(
        "event_id", F.col("library_type").alias("library_type_ordered"), "project_name"
    )
    return join_role_subjects(src, orders, lab.SAMPLE)


def study_uploads(src: Sources, since: datetime) -> DataFrame:
    """Return recent manifest upload events, joined to each study subject they reference."""
    return join_role_subjects(
        src, filter_events(src, [lab.MANIFEST_UPLOADED], since), lab.STUDY
    )


def join_studies(src: Sources, df: DataFrame) -> DataFrame:
    """Join the warehouse studies to `df` on `subject_uuid`."""
    studies = src["studies"].withColumn("subject_uuid", uuid_bytes("uuid_study_lims"))
    return studies.join(df, "subject_uuid").drop("subject_uuid")


def active_studies(src: Sources, since: datetime) -> DataFrame:
    """Return studies that have a recently uploaded manifest, with their `last_upload` timestamp."""
    last_upload = F.max("occured_at").alias("last_upload")
    return join_studies(
        src, aggregate_by_uuid(src, study_uploads(src, since), maxima=[last_upload])
    )
