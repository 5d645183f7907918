"""Report delivery to downstream consumers, with dry runs in an isolated reporting area."""

from __future__ import annotations

import uuid
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.operators.grouping import union_all
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.plans import billing, plate_report
from lanewise.plans.ingest import relational_layout_ingest
from lanewise.plans.refresh import open_workspace, rehearsal_site
from lanewise.plans.views import deploy_views
from lanewise.sources.environment import Site
from lanewise.sources.exports import Export
from lanewise.sources.files import Folder
from lanewise.sources.schemas import EVENTS, WAREHOUSE
from lanewise.sources.staging import Staging


class _StagedExport(NamedTuple):
    export: Export
    files: Folder
    schema: StructType


def deliver_exports(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Publish the v2 billing report and the per-plate report, and return their locations.

    Both are fully staged before either is published, so a failure during staging changes neither.
    """
    staged_exports = _build_export_drafts(spark, site, period)
    for staged in staged_exports.values():
        staged.export.publish(staged.files)
    locations = [(name, staged.export.path) for name, staged in staged_exports.items()]
    return spark.createDataFrame(locations, "export_name string, location string")


def export_handover(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Dry-run three monthly deliveries and summarise the published data.

    The last delivery is staged but never published. Consumers should see only this period's
    delivery, with no data from the previous or next one.
    """
    site = rehearsal_site(spark, site)
    deliver_exports(spark, site, period.months_earlier(1))
    deliver_exports(spark, site, period)
    unpublished_exports = _build_export_drafts(spark, site, period.months_earlier(-1))

    def read_published_export(name: str) -> DataFrame:
        export, _, schema = unpublished_exports[name]
        return export.read(schema).withColumn("export_name", F.lit(name))

    billing_lines = read_published_export(billing.EXPORT).withColumnRenamed(
        "num_samples", "samples"
    )
    plates = read_published_export(plate_report.EXPORT).withColumnRenamed(
        "library_start_samples", "samples"
    )
    return (
        billing_lines.unionByName(plates, allowMissingColumns=True)
        .groupBy("export_name", "billing_month", "study_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("samples").alias("samples"),
            F.sum("total").alias("lanes_billed"),
        )
    )


def reporting_views_deploy(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Dry-run a view deployment and a source reload, profiling the views for each load.

    The first load uses the site's sources, and the second is built from its normalised tables. The
    views are deployed once and queried by name from fresh sessions.
    """
    database = f"lanewise_rehearsal_{uuid.uuid4().hex}"
    initial_site = replace(rehearsal_site(spark, site), view_database=database)
    landed_source = f"landed:{initial_site.reporting}"
    normalised = {
        EVENTS: initial_site.events,
        WAREHOUSE: initial_site.warehouse,
        **initial_site.normalised,
    }
    reload_site = replace(
        initial_site,
        events=landed_source,
        warehouse=landed_source,
        normalised=normalised,
    )
    staging = Staging(spark)

    def profile_views(load_no: int) -> DataFrame:
        reader_session = spark.newSession()
        profiles = union_all(
            _profile_columns(reader_session.table(f"{database}.{view}"), view)
            for view in views
        )
        return staging.store(profiles.select(F.lit(load_no).alias("load_no"), "*"))

    spark.sql(
        f"CREATE DATABASE {database} LOCATION ?", [f"{initial_site.reporting}/views"]
    )
    try:
        views = [
            row.view for row in deploy_views(spark, initial_site, period).collect()
        ]
        initial_profiles = profile_views(1)
        relational_layout_ingest(spark, reload_site)
        plate_report.per_plate_report_refresh(spark, reload_site, period)
        return initial_profiles.unionByName(profile_views(2))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def _build_export_drafts(
    spark: SparkSession, site: Site, period: Period
) -> dict[str, _StagedExport]:
    def stage_export(
        name: str, df: DataFrame, *partition_columns: str
    ) -> _StagedExport:
        export = workspace.area.export(name)
        return _StagedExport(export, export.draft(df, partition_columns), df.schema)

    with open_workspace(spark, site, period) as workspace:
        src = workspace.src
        store = workspace.staging.store
        billing_lines = billing.build_export_rows(src, period, store)
        plates = plate_report.build_plate_rows(src, period, workspace.log, store)
        return {
            billing.EXPORT: stage_export(
                billing.EXPORT, billing_lines, *billing.EXPORT_FOLDERS
            ),
            plate_report.EXPORT: stage_export(
                plate_report.EXPORT, plate_report.filter_identified_plates(plates)
            ),
        }


def _profile_columns(df: DataFrame, view_name: str) -> DataFrame:
    """Count rows, nulls and distinct values per column in one pass.

    The distinct count is null for double columns.
    """
    string_columns = (df[f"`{name}`"].cast("string") for name in df.columns)
    unpivoted = df.select(F.posexplode(F.array(*string_columns)))
    value_counts = unpivoted.toDF("place", "value").groupBy("place", "value").count()
    # Add a zero-count row per column so that an empty view still reports zeros.
    zero_counts = df.sparkSession.range(len(df.columns)).select(
        "id", F.lit(None), F.lit(0)
    )
    column_name, data_type = (
        F.lit(list(values))[F.col("place")] for values in zip(*df.dtypes)
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("place")
        .agg(
            F.lit(view_name).alias("view_name"),
            column_name.alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.when(data_type != "double", F.count("value")).alias("distinct_values"),
        )
        .drop("place")
    )
