"""Billing reports that allocate each sequenced lane to studies and cost codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.aggregates import min_row_by, rounded_mean
from lanewise.operators import billing, sequencing
from lanewise.operators.grouping import group_by_text, format_list_columns
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.reporting import ReportingArea
from lanewise.sources.staging import Staging, Store, materialize

EXPORT = "billing"
EXPORT_FOLDERS = ("billing_month",)

YIELD_PLACES = 4

_CHARGED_TO = ("platform", "project_cost_code", "study_id", "lane_position", "batch_id")
_KIT = (
    "reagent_kit_barcode",
    "sbs_cycle_kit",
    "custom_primer_used",
    "kit_type",
    "cycle_number",
)
_SETTINGS = ("qc_outcome", "sbs_version", "xp", "sp", "read1", "read2")
_CHARGE = ("total", "library", "num_samples", "q20yield")

V1_COLUMNS = (
    *_CHARGED_TO,
    "study_name",
    *_KIT,
    *_SETTINGS,
    *_CHARGE,
    "qc_complete_date",
    "rp__workflow_type",
)
V2_COLUMNS = (
    *_CHARGED_TO,
    "study_name",
    "stock_plate_barcode",
    *_KIT,
    "qc_complete_date",
    *_SETTINGS,
    *_CHARGE,
)

# Column aliases applied in views to match the headings that the finance team uses.
HEADINGS = {"sbs_version": "v1/1.5"}

_TEXT_KEYS = (
    "study_id",
    "project_cost_code",
    "platform",
    "qc_outcome",
    "sp",
    "batch_id",
)
_UNGROUPED = ("study_name", *_KIT, "sbs_version", "read1", "read2")

V1_TEXT_KEYS = (*_TEXT_KEYS, "rp__workflow_type")
V1_DETAILS = (*_UNGROUPED, "xp", "library")
V1_ORDER = ("qc_complete_date", "id_run", "id_iseq_flowcell_tmp", "lane_entry")

V2_TEXT_KEYS = (*_TEXT_KEYS, "xp", "library", "stock_plate_barcode")
V2_LISTS = _UNGROUPED
V2_ORDER = (
    "study_name",
    "project_cost_code",
    "platform",
    "qc_outcome",
    "xp",
    "sp",
    "batch_id",
    "library",
    "lane_position",
    "stock_plate_barcode",
)


def billing_report_v1(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the lanes charged to each study and cost code, by batch and lane position.

    A lane is split equally among its billable products. Each report row takes its kit details,
    library type and date from its earliest product. Also registers the temporary view
    `billing_report_v1`.
    """
    weight = F.lit(1)
    products = billing.with_lane_share(
        billable_rows_with_kits(Sources(spark, site), period), weight
    )
    report = group_by_text(
        products,
        V1_TEXT_KEYS,
        min_row_by(V1_ORDER, V1_DETAILS).alias("earliest"),
        billing.lanes_billed().cast("double").alias("total"),
        F.count_distinct("id_sample_tmp").alias("num_samples"),
        rounded_mean(F.col("q20_yield"), weight, YIELD_PLACES).alias("q20yield"),
        exact_keys=["lane_position"],
    )
    return _with_view(
        report.select("*", "earliest.*").select(*V1_COLUMNS), "billing_report_v1"
    )


def billing_report_v2(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return lane charges further split by library type and stock plate, with kit details as lists.

    A product counts once for each stock row of its sample, so totals can differ from the v1
    report. Sorts by study name and registers the temporary view `billing_report_v2`.
    """
    report = _lines_by_stock_plate(Sources(spark, site), period, materialize).orderBy(
        *V2_ORDER
    )
    return _with_view(report, "billing_report_v2")


def billing_export_files(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Export the v2 billing report as text files partitioned by month, and read them back."""
    with Staging(spark) as staging:
        export_rows = build_export_rows(Sources(spark, site), period, staging.store)
        return (
            ReportingArea(spark, site)
            .export(EXPORT)
            .replace(export_rows, EXPORT_FOLDERS)
        )


def billable_products(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the billing line items: each billable product with its lane share."""
    products = billing.billable_rows(Sources(spark, site), period).select(
        "id_iseq_product",
        "id_run",
        "lane_position",
        "lane_id",
        "id_sample_tmp",
        "study_id",
        "cost_code",
        "platform",
        "qc_complete_date",
        "q20_yield",
        "lane_key",
    )
    return billing.with_lane_share(products, F.lit(1)).drop("lane_key", "lanes")


def lane_shares(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the per-product share and the rounding remainder for each billed lane."""
    row_count = F.col("billable_rows")
    return (
        billing.billable_rows(Sources(spark, site), period)
        .groupBy("lane_key")
        .agg(
            F.min("lane_id").alias("lane_id"),
            F.count("*").alias("billable_rows"),
            F.count_distinct("id_run").alias("runs"),
        )
        .drop("lane_key")
        .withColumn("lane_share", billing.equal_share(row_count))
        .withColumn(
            "remainder", (1 - row_count * F.col("lane_share")).cast(billing.LANES_TYPE)
        )
    )


def billable_rows_with_kits(
    src: Sources, period: Period, *extra_columns: str
) -> DataFrame:
    """Return billable rows with kit details and `extra_columns`, using report column names."""
    products = billing.billable_rows(src, period, sequencing.kit_details)
    aggregation_columns = ("lane_key", "lane_position", "id_sample_tmp", "q20_yield")
    return products.withColumnRenamed("cost_code", "project_cost_code").select(
        *V1_TEXT_KEYS, *V1_DETAILS, *V1_ORDER, *aggregation_columns, *extra_columns
    )


def build_export_rows(src: Sources, period: Period, store: Store) -> DataFrame:
    """Build the v2 report with `billing_month`, rebalanced by month to avoid small files."""
    month = F.date_format(F.to_date("qc_complete_date"), "yyyy-MM")
    report = _lines_by_stock_plate(src, period, store).withColumn(
        "billing_month", month
    )
    return report.hint("rebalance", *EXPORT_FOLDERS)


def _lines_by_stock_plate(src: Sources, period: Period, store: Store) -> DataFrame:
    """Aggregate billable products into v2 report rows, split by stock plate.

    Plates are joined while rows are narrow, and lanes last, which keeps a group's rows co-located.
    A group holds the samples of only one plate, so they are counted with `collect_set`.
    `count_distinct` would shuffle all of the group's lists once per sample.
    """
    weight = F.col("weight")
    src_with_plates = src.replacing(
        iseq_flowcell=billing.join_stock_plates(src, src["iseq_flowcell"])
    )
    products = billable_rows_with_kits(
        src_with_plates, period, "stock_plate_barcode", "known_sample", "weight"
    )
    report = group_by_text(
        billing.with_lane_share(products, weight, store),
        V2_TEXT_KEYS,
        *(F.collect_set(F.col(name).cast("string")).alias(name) for name in V2_LISTS),
        F.min("qc_complete_date").alias("qc_complete_date"),
        billing.lanes_billed().cast("double").alias("total"),
        F.size(F.collect_set("known_sample")).cast("long").alias("num_samples"),
        rounded_mean(F.col("q20_yield"), weight, YIELD_PLACES).alias("q20yield"),
        exact_keys=["lane_position"],
    )
    return format_list_columns(report, V2_LISTS, lab.BILLING_SEPARATOR).select(
        *V2_COLUMNS
    )


def _with_view(report: DataFrame, name: str) -> DataFrame:
    report.withColumnsRenamed(HEADINGS).createOrReplaceTempView(name)
    return report
