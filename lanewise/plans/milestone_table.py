"""A persisted table of sample milestones, updated incrementally."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.times import moment
from lanewise.operators import eventlog
from lanewise.operators.changes import diff_snapshots
from lanewise.operators.grouping import union_all
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.keyed import DELETED_COLUMN, KeyedTable
from lanewise.sources.namespaces import Sources
from lanewise.sources.reporting import ReportingArea
from lanewise.sources.staging import Staging

_SCHEMA = f"{eventlog.MILESTONE_SCHEMA}, change_kind string, changed_at timestamp_ntz"


def milestone_table_merge(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD, months: int = 1
) -> DataFrame:
    """Merge changes up to `period.as_of` into the milestone table and return it.

    If the table does not exist, it is first initialized as of `months` months earlier. The result
    matches a full rebuild; `change_kind` records how the merge for this period affected each row.
    """
    src = Sources(spark, site)
    table = ReportingArea(spark, site).keyed_table(
        "sample_milestones", _SCHEMA, ["subject_id"]
    )
    watermark = table.read().agg(F.max("changed_at")).first()[0]
    if watermark is None:
        earlier = period.months_earlier(months)
        table.merge(
            _add_change_metadata(
                _compute_milestones_as_of(src, earlier), F.lit("inserted"), earlier
            )
        )
        watermark = earlier.as_of
    if watermark > period.as_of:
        raise ValueError(
            f"The table already stands at {watermark}, and cannot move back"
        )
    _merge_incremental_changes(src, table, watermark, period)

    is_changed = F.col("changed_at") == moment(period.as_of)
    change_kind = F.when(is_changed, F.col("change_kind")).otherwise("unchanged")
    return table.read().select(
        "subject_id", *lab.MILESTONES, change_kind.alias("change_kind")
    )


def _merge_incremental_changes(
    src: Sources, table: KeyedTable, since: datetime, period: Period
) -> None:
    """Recompute and merge only samples with new events or roles, or a milestone before the cutoff.

    A row with a null `created_at` could have arrived at any time, so it is always treated as new.
    """
    is_new = F.col("created_at").isNull() | (F.col("created_at") > moment(since))
    new_events = eventlog.sample_events(
        src.replacing(lab_events=src["lab_events"].where(is_new))
    )
    new_roles = src["event_roles"].where(is_new)
    expired = table.read().where(F.least(*lab.MILESTONES) < moment(period.cutoff))
    subjects = union_all(
        df.select("subject_id") for df in (new_events, new_roles, expired)
    )

    with Staging(src.spark) as staging:
        affected = staging.store(subjects.distinct())
        affected_roles = src["event_roles"].join(affected, "subject_id", "left_semi")
        recomputed = _compute_milestones_as_of(
            src.replacing(event_roles=affected_roles), period
        )
        diff = diff_snapshots(
            table.read(among=affected), recomputed, ["subject_id"], lab.MILESTONES
        )
        change_kind = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
        milestone_cols = {name: F.col("new")[name] for name in lab.MILESTONES}
        changes = diff.withColumns(
            {**milestone_cols, DELETED_COLUMN: F.col("new").isNull()}
        )
        table.merge(_add_change_metadata(changes, change_kind, period))


def _compute_milestones_as_of(src: Sources, period: Period) -> DataFrame:
    events = eventlog.sample_events(
        eventlog.sources_as_of(src, period.as_of), since=period.cutoff
    )
    return eventlog.milestones(events)


def _add_change_metadata(
    df: DataFrame, change_kind: Column, period: Period
) -> DataFrame:
    return df.withColumns(
        {"change_kind": change_kind, "changed_at": moment(period.as_of)}
    )
