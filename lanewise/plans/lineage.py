"""Sample lineage across the warehouse: stock, dilutions, loadings, products and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.identifiers import composite_sample_id
from lanewise.functions.text import (
    distinct_texts,
    equals_text,
    fold,
    concat_distinct_texts,
)
from lanewise.operators import eventlog, sequencing, stock
from lanewise.operators.grouping import group_by_text
from lanewise.operators.timeline import as_of_join
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources


def cohort_stock(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return stock rows and their submitted studies for all samples with a recent stage event."""
    src = Sources(spark, site)
    active = (
        eventlog.sample_events(src, since=period.cutoff).select("subject_id").distinct()
    )
    cohort = stock.samples(src).join(
        eventlog.with_subject_uuid(src, active), "subject_uuid", "left_semi"
    )
    return (
        src["stock_resource"]
        .join(cohort, "id_sample_tmp")
        .join(src["studies"], "id_study_tmp")
        .select(
            "id_stock_resource_tmp",
            "id_sample_tmp",
            "id_lims",
            "id_sample_lims",
            "id_study_tmp",
            "id_study_lims",
            F.col("study_name").alias("submitted_study_name"),
            "programme",
            "labware_human_barcode",
        )
    )


def dilution_window(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the timestamps of each sample's first and last recent working dilution.

    `status` is `recent` if the sample has recent readings, `stale` if it has only older or undated
    readings, and `none` otherwise.
    """
    src = Sources(spark, site)
    is_stale = F.col("is_stale")
    return (
        src["lab_samples"]
        .join(stock.dilution_spans(src, period.cutoff), "id_sample_tmp", "left")
        .select(
            "id_sample_tmp",
            "qc_early",
            "qc_late",
            F.zeroifnull("recent_readings").alias("recent_readings"),
            F.when(is_stale, "stale")
            .when(~is_stale, "recent")
            .otherwise("none")
            .alias("status"),
        )
    )


def dilution_at_library_start(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Join each recent library start to the sample's latest dilution reading as of that time."""
    src = Sources(spark, site)
    library_starts = (
        eventlog.with_subject_uuid(
            src, eventlog.sample_events(src, [lab.LIBRARY_START], period.cutoff)
        )
        .join(stock.sample_uuids(src), "subject_uuid")
        .select("event_id", "id_sample_tmp", F.col("occured_at").alias("started_at"))
        .distinct()
    )
    readings = stock.dilution_readings(src).select(
        "id_sample_tmp", "id_qc_result_tmp", "recorded_at", "qc_value"
    )
    return as_of_join(
        library_starts,
        "started_at",
        readings,
        "recorded_at",
        "id_sample_tmp",
        "id_qc_result_tmp",
    )


def sequencing_lineage(spark: SparkSession, site: Site) -> DataFrame:
    """Trace each sample through its flowcell rows and products to the instrument.

    A product has one row per distinct instrument model across all lanes of its run. An incomplete
    lineage, such as that of an unsequenced sample, has one row with nulls in the downstream columns.
    """
    src = Sources(spark, site)
    models = sequencing.run_models(src).withColumn("models", distinct_texts("models"))
    samples = src["lab_samples"].select("id_sample_tmp")
    products = src["iseq_product_metrics"]
    loadings = sequencing.loadings_with_study_name(src).join(samples, "id_sample_tmp")
    # Flowcell rows are skewed towards control samples, and Spark cannot split skewed partitions on
    # the right side of a left join. Use inner joins instead, then union in the unmatched rows.
    unmatched_loadings = _find_parents_without_children(
        loadings, products, "id_iseq_flowcell_tmp"
    )
    unmatched_samples = _find_parents_without_children(
        samples, src["iseq_flowcell"], "id_sample_tmp"
    )
    lineage = (
        products.join(models, "id_run", "left")
        .join(loadings, "id_iseq_flowcell_tmp")
        .unionByName(unmatched_loadings, allowMissingColumns=True)
        .unionByName(unmatched_samples, allowMissingColumns=True)
    )
    return lineage.select(
        "id_sample_tmp",
        "id_iseq_flowcell_tmp",
        "id_iseq_product",
        F.explode_outer("models").alias("instrument_model"),
        "id_run",
        "sequenced_study_name",
        "pipeline_id_lims",
        "cost_code",
    )


def plate_storage_paths(spark: SparkSession, site: Site) -> DataFrame:
    """List the storage paths of each stock plate's sample data, across all sequencing attempts.

    Paths are deduplicated before they are collected, so only a plate's final list is held in memory.
    """
    src = Sources(spark, site)
    # Count each product against its first path only (null if it has none) to avoid double counting.
    sample_paths = (
        src["iseq_product_metrics"]
        .join(src["iseq_flowcell"], "id_iseq_flowcell_tmp")
        .select(
            "id_sample_tmp",
            F.posexplode_outer("irods_root_collections").alias("nth", "path"),
        )
        .groupBy("id_sample_tmp", "path")
        .agg(F.count_if(F.zeroifnull("nth") == 0).alias("products"))
    )
    barcode = F.min("labware_human_barcode").alias("labware_human_barcode")
    plate_samples = (
        src["stock_resource"]
        .where(F.col("labware_human_barcode").isNotNull())
        .groupBy(fold("labware_human_barcode").alias("plate_key"), "id_sample_tmp")
        .agg(barcode)
    )
    common_aggs = [barcode, F.zeroifnull(F.sum("products")).alias("products")]
    concatenated_paths = F.array_join(
        F.sort_array(F.collect_list("path")), lab.TRACKING_SEPARATOR
    )
    # Union the plate samples back in to preserve plates that have no products.
    return (
        plate_samples.join(sample_paths, "id_sample_tmp")
        .unionByName(plate_samples, allowMissingColumns=True)
        .groupBy("plate_key", fold("path"))
        .agg(*common_aggs, F.min("path").alias("path"))
        .groupBy("plate_key")
        .agg(
            *common_aggs,
            F.count("path").alias("paths"),
            F.when(F.count("path") > 0, concatenated_paths).alias(
                "irods_root_collections"
            ),
        )
        .drop("plate_key")
    )


def submitted_vs_sequenced_study(spark: SparkSession, site: Site) -> DataFrame:
    """Count the samples submitted under one study but sequenced, and so billed, under another."""
    src = Sources(spark, site)
    submitted = (
        src["stock_resource"]
        .select("id_sample_tmp", F.col("id_study_tmp").alias("submitted_study"))
        .distinct()
    )
    sequenced = (
        src["iseq_flowcell"]
        .groupBy("id_sample_tmp", F.col("id_study_tmp").alias("sequenced_study"))
        .count()
    )
    mismatches = (
        submitted.join(sequenced, "id_sample_tmp")
        .where(F.col("submitted_study") != F.col("sequenced_study"))
        .groupBy("submitted_study", "sequenced_study")
        .agg(F.count("*").alias("samples"), F.sum("count").alias("flowcell_rows"))
    )
    for study_col in ("submitted_study", "sequenced_study"):
        study_names = src["studies"].select(
            F.col("id_study_tmp").alias(study_col),
            F.col("study_name").alias(f"{study_col}_name"),
        )
        mismatches = mismatches.join(study_names, study_col)
    return mismatches.select(
        "submitted_study",
        "sequenced_study",
        "submitted_study_name",
        "sequenced_study_name",
        "samples",
        "flowcell_rows",
    )


def ordered_vs_sequenced_library(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count samples by ordered and sequenced library type to detect library preparation errors."""
    src = Sources(spark, site)
    ordered = (
        eventlog.with_subject_uuid(src, eventlog.sample_orders(src, period.cutoff))
        .join(stock.sample_uuids(src), "subject_uuid")
        .select("id_sample_tmp", "library_type_ordered")
    )
    sequenced = src["iseq_flowcell"].select(
        "id_sample_tmp", F.col("pipeline_id_lims").alias("library_type")
    )
    combinations = (
        ordered.dropna().distinct().join(sequenced.dropna().distinct(), "id_sample_tmp")
    )
    sample_counts = group_by_text(
        combinations,
        ["library_type_ordered", "library_type"],
        F.count_distinct("id_sample_tmp").alias("samples"),
    )
    return sample_counts.withColumn(
        "agrees", fold("library_type_ordered") == fold("library_type")
    )


def sample_search(
    spark: SparkSession, site: Site, supplier_name: str = lab.NEGATIVE_CONTROL
) -> DataFrame:
    """Find samples and their plates by an exact match on the normalized supplier name."""
    src = Sources(spark, site)
    matched_samples = (
        src["lab_samples"]
        .where(equals_text("supplier_name", supplier_name))
        .select(
            "id_sample_tmp",
            composite_sample_id().alias("id_sample_lims_composite"),
            "lab_sample_id",
            "supplier_name",
        )
    )
    plates = (
        src["stock_resource"]
        .join(matched_samples, "id_sample_tmp", "left_semi")
        .groupBy("id_sample_tmp")
        .agg(F.collect_set("labware_human_barcode").alias("plates"))
        .withColumn(
            "plates", concat_distinct_texts(F.col("plates"), lab.TRACKING_SEPARATOR)
        )
    )
    return matched_samples.join(plates, "id_sample_tmp", "left")


def _find_parents_without_children(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    return parents.join(children.select(key).distinct(), key, "left_anti")
