"""Plates, studies and dilution readings of submitted samples."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.identifiers import uuid_bytes
from lanewise.functions.text import equals_text, fold
from lanewise.functions.times import moment
from lanewise.operators.joins import join_summary, hint_shuffle_join
from lanewise.sources.namespaces import Sources

# Maximum valid concentration of a working dilution, in nanograms per microlitre.
MAX_CONCENTRATION = 500


def samples(src: Sources) -> DataFrame:
    """Return all samples with `subject_uuid`, the event log join key (null if malformed)."""
    return src["lab_samples"].withColumn("subject_uuid", uuid_bytes("uuid_sample_lims"))


def sample_uuids(src: Sources) -> DataFrame:
    """Return the `id_sample_tmp` and `subject_uuid` of every sample."""
    return samples(src).select("id_sample_tmp", "subject_uuid")


def filter_to_cohort(src: Sources, cohort: DataFrame) -> Sources:
    """Filter the stock, QC result, flowcell and product tables to the cohort's `id_sample_tmp`.

    The warehouse holds the full history, so reports apply this filter before aggregating.
    A cohort can include most samples, so neither it nor its flowcell rows are broadcast.
    """
    sample_ids = hint_shuffle_join(cohort.select("id_sample_tmp"))
    tables = {
        table: src[table].join(sample_ids, "id_sample_tmp", "left_semi")
        for table in ("stock_resource", "qc_result", "iseq_flowcell")
    }
    products = src["iseq_product_metrics"].join(
        hint_shuffle_join(tables["iseq_flowcell"]), "id_iseq_flowcell_tmp", "left_semi"
    )
    return src.replacing(**tables, iseq_product_metrics=products)


def study_members(src: Sources) -> DataFrame:
    """Return the distinct pairs of known study and known sample in stock, with `subject_uuid`."""
    study_samples = (
        src["stock_resource"]
        .join(src["studies"], "id_study_tmp", "left_semi")
        .select("id_study_tmp", "id_sample_tmp")
        .distinct()
    )
    return study_samples.join(sample_uuids(src), "id_sample_tmp")


def plate_members(stock: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Return the distinct pairs of `plate_key` and `id_sample_tmp`, with the plate's barcode.

    The barcode is the plate's minimum spelling in `stock`. If `among` is given, only those samples
    and their plates are aggregated.
    """
    barcode_col = "labware_human_barcode"
    plate_stock = stock.where(F.col(barcode_col).isNotNull()).withColumn(
        "plate_key", fold(barcode_col)
    )
    members = plate_stock
    if among is not None:
        members = plate_stock.join(among, "id_sample_tmp", "left_semi")
        plate_keys = members.select("plate_key").distinct()
        plate_stock = join_summary(
            plate_stock, plate_keys, "plate_key", how="left_semi"
        )
    barcodes = plate_stock.groupBy("plate_key").agg(
        F.min(barcode_col).alias(barcode_col)
    )
    return join_summary(
        members.select("plate_key", "id_sample_tmp").distinct(), barcodes, "plate_key"
    )


def dilution_readings(src: Sources) -> DataFrame:
    """Return the working dilution readings, matched on the normalized assay name."""
    return src["qc_result"].where(equals_text("assay", lab.DILUTION_ASSAY))


def concentrations(src: Sources) -> DataFrame:
    """Return the valid dilution readings, with the log concentration as `log_dilution`.

    Values above `MAX_CONCENTRATION` were entered in a unit 1000 times too small and are rescaled.
    """
    value = F.col("qc_value")
    corrected = F.when(value > MAX_CONCENTRATION, value / 1000).otherwise(value)
    return (
        dilution_readings(src)
        .where((corrected > 0) & (corrected <= MAX_CONCENTRATION))
        .select(
            "id_sample_tmp",
            "id_qc_result_tmp",
            "recorded_at",
            F.log(corrected).alias("log_dilution"),
        )
    )


def dilution_spans(src: Sources, since: datetime) -> DataFrame:
    """Return each measured sample with its first and last reading times at or after `since`.

    `is_stale` flags samples whose readings are all older or undated; their timestamps are null.
    """
    recent_time = F.when(F.col("recorded_at") >= moment(since), F.col("recorded_at"))
    return (
        dilution_readings(src)
        .groupBy("id_sample_tmp")
        .agg(
            F.min(recent_time).alias("qc_early"),
            F.max(recent_time).alias("qc_late"),
            F.count(recent_time).alias("recent_readings"),
            F.min(recent_time).isNull().alias("is_stale"),
        )
    )
