"""One representative plate, flowcell row and run for each sample of a recently active study."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.aggregates import min_row_by, collect_array_union
from lanewise.functions.identifiers import is_uuid, uuid_hex
from lanewise.operators import eventlog, sequencing, stock
from lanewise.operators.joins import hint_shuffle_join
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.reporting import ReportingArea
from lanewise.sources.schemas import TRACKING_TABLES
from lanewise.sources.staging import Store, materialize

logger = logging.getLogger(__name__)

STUDY_COLUMNS = (
    "id_study_tmp",
    "study_name",
    "programme",
    "faculty_sponsor",
    "id_study_lims",
    "data_access_group",
)


def sample_flowcell_report(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each stocked sample of a recently active study, with one plate, flowcell row and run.

    The result is also registered as the temp view `sample_flowcell_report`. Samples with a
    malformed UUID are kept with a null UUID and written to the `malformed_sample_uuids` quarantine.
    """
    src = Sources(spark, site)
    src.require(TRACKING_TABLES)
    malformed = src["lab_samples"].where(~is_uuid("uuid_sample_lims"))
    quarantine = ReportingArea(spark, site).quarantine("malformed_sample_uuids")
    quarantined = quarantine.replace(
        malformed.select("id_sample_tmp", "uuid_sample_lims")
    )
    if count := quarantined.rows.count():
        logger.warning(
            "%d samples have a malformed UUID; see %s", count, quarantined.path
        )

    report = select_representative_rows(
        src, period, eventlog.active_studies(src, period.cutoff)
    ).select(
        "id_sample_tmp",
        "id_iseq_flowcell_tmp",
        "id_iseq_product",
        "id_run",
        *STUDY_COLUMNS,
        uuid_hex("subject_uuid").alias("sample_uuid"),
        "pipeline_id_lims",
        "bait_name",
        F.col("cost_code").alias("sequencing_cost_code"),
        "instrument_model",
        "id_stock_resource_tmp",
        "labware_human_barcode",
        "qc_early",
        "qc_late",
    )
    report.createOrReplaceTempView("sample_flowcell_report")
    return report


def select_representative_rows(
    src: Sources, period: Period, active_studies: DataFrame, store: Store = materialize
) -> DataFrame:
    """Return one row per sample stocked in an active study, with its first stock and flowcell rows.

    Samples with no dilution measurement are kept, because some pipelines never take one. Samples
    with only stale measurements belong to finished work and are excluded. The result includes the
    `STUDY_COLUMNS` present in `active_studies`.
    """
    study_cols = [name for name in STUDY_COLUMNS if name in active_studies.columns]
    # Materialize the studies so that their size is known. Otherwise Spark broadcasts the stock
    # table to the single task that holds the studies.
    stocked = src["stock_resource"].join(
        store(active_studies.select(*study_cols)), "id_study_tmp"
    )
    first_row = min_row_by(
        ["id_stock_resource_tmp"], ["labware_human_barcode", *study_cols]
    )
    first_stock = store(
        stocked.groupBy("id_sample_tmp")
        .agg(first_row.alias("first"))
        .select("id_sample_tmp", "first.*")
    )
    src = stock.filter_to_cohort(src, first_stock)
    return (
        stock.sample_uuids(src)
        .join(hint_shuffle_join(first_stock), "id_sample_tmp")
        .join(
            hint_shuffle_join(stock.dilution_spans(src, period.cutoff)),
            "id_sample_tmp",
            "left",
        )
        .where(~F.col("is_stale").eqNullSafe(True))
        .join(hint_shuffle_join(_get_first_flowcell_rows(src)), "id_sample_tmp", "left")
    )


def _get_first_flowcell_rows(src: Sources) -> DataFrame:
    """Return each sample's first flowcell row, with its first product and all product `paths`.

    Joins go from runs back to samples, so unsequenced samples never produce null join keys.
    """
    models = sequencing.run_models(src).withColumn(
        "instrument_model", F.array_min("models")
    )
    products = (
        src["iseq_product_metrics"]
        .join(models, "id_run", "left")
        .groupBy("id_iseq_flowcell_tmp")
        .agg(
            min_row_by(["id_iseq_product"], ["id_run", "instrument_model"]).alias(
                "product"
            ),
            collect_array_union(F.array_compact("irods_root_collections")).alias(
                "paths"
            ),
        )
    )
    # Aggregate the product separately, so its long ID is not shuffled unless the caller selects it.
    detail_cols = [
        "pipeline_id_lims",
        "bait_name",
        "cost_code",
        "product.instrument_model",
    ]
    return (
        src["iseq_flowcell"]
        .join(hint_shuffle_join(products), "id_iseq_flowcell_tmp", "left")
        .groupBy("id_sample_tmp")
        .agg(
            min_row_by(["id_iseq_flowcell_tmp"], detail_cols).alias("first"),
            *(
                F.min_by(name, "id_iseq_flowcell_tmp").alias(name)
                for name in ("product", "paths")
            ),
        )
        .select(
            "id_sample_tmp",
            "first.*",
            "product.id_iseq_product",
            "product.id_run",
            "paths",
        )
    )
