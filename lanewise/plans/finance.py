"""Lane usage statements, billing reconciliation and checks for unbilled products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.aggregates import exact_sum
from lanewise.functions.text import fold
from lanewise.functions.times import moment, truncate_to_month
from lanewise.functions.yields import FORWARD_YIELD, REVERSE_YIELD
from lanewise.operators import billing, sequencing
from lanewise.operators.grouping import group_by_text
from lanewise.operators.joins import join_summary
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources


def cost_code_monthly_lanes(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly lane usage by cost code and platform."""
    billable_rows = billing.billable_rows(Sources(spark, site), period)
    month = truncate_to_month("qc_complete_date").alias("billing_month")
    product_counts = billable_rows.groupBy(
        "lane_key", month, "cost_code", "platform", "id_sample_tmp"
    ).count()
    return group_by_text(
        billing.with_lane_share(product_counts, F.col("count")),
        ["cost_code", "platform"],
        billing.lanes_billed().alias("lanes_billed"),
        F.sum("count").alias("products"),
        F.count_distinct("id_sample_tmp").alias("samples"),
        exact_keys=["billing_month"],
    )


def top_studies_per_platform(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD, places: int = 10
) -> DataFrame:
    """Return each platform's top studies by lanes billed, with their fraction of its total."""
    billable_rows = billing.billable_rows(Sources(spark, site), period)
    product_counts = billable_rows.groupBy(
        "lane_key", "platform", "id_study_tmp"
    ).count()
    study_usage = (
        billing.with_lane_share(product_counts, F.col("count"))
        .groupBy(fold("platform").alias("platform_key"), "id_study_tmp")
        .agg(
            F.min("platform").alias("spelling"),
            billing.lanes_billed().alias("lanes_billed"),
        )
    )
    platform_totals = study_usage.groupBy("platform_key").agg(
        F.min("spelling").alias("platform"),
        F.sum("lanes_billed").alias("platform_lanes"),
    )
    # Spark applies the top-N limit within each input partition before shuffling for this window.
    rank_window = Window.partitionBy("platform_key").orderBy(
        F.desc("lanes_billed"), "id_study_tmp"
    )
    top_studies = study_usage.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= places)
    fraction = F.try_divide(F.col("lanes_billed").cast("double"), "platform_lanes")
    return join_summary(top_studies, platform_totals, "platform_key").select(
        "platform",
        "place",
        "id_study_tmp",
        "lanes_billed",
        fraction.alias("platform_fraction"),
    )


def yield_weighted_billing(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each study's yield-weighted lane allocation with the current equal allocation.

    Null and negative yields have zero weight. A lane with zero total yield is split equally.
    """
    forward_yield, reverse_yield = (
        F.greatest(name, F.lit(0)) for name in (FORWARD_YIELD, REVERSE_YIELD)
    )
    study_lane_totals = (
        billing.billable_rows(Sources(spark, site), period)
        .groupBy("lane_key", "id_study_tmp")
        .agg(
            F.count("*").alias("products"),
            exact_sum(forward_yield + reverse_yield).alias("weight"),
        )
    )
    lane_totals = study_lane_totals.groupBy("lane_key").agg(
        F.sum("products").alias("lane_products"), F.sum("weight").alias("lane_weight")
    )
    equal_share = F.col("products") / F.col("lane_products")
    weighted_share = F.coalesce(
        F.try_divide(F.col("weight").cast("double"), "lane_weight"), equal_share
    )
    return (
        join_summary(study_lane_totals, lane_totals, "lane_key")
        .groupBy("id_study_tmp")
        .agg(
            F.sum("products").alias("products"),
            F.sum(equal_share).alias("equal_lanes"),
            F.sum(weighted_share).alias("weighted_lanes"),
        )
    )


def billing_version_reconciliation(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return v1 and v2 billing totals and their difference, by study and cost code."""
    src = Sources(spark, site)
    stock_counts = (
        src["stock_resource"]
        .groupBy("id_sample_tmp")
        .agg(F.count("*").alias("stock_rows"))
        .join(src["lab_samples"].select("id_sample_tmp"), "id_sample_tmp")
    )
    row_counts = (
        join_summary(
            billing.billable_rows(src, period),
            stock_counts,
            "id_sample_tmp",
            how="left",
        )
        .fillna({"stock_rows": 1})
        .groupBy("lane_key", "study_id", F.col("cost_code").alias("project_cost_code"))
        .agg(F.count("*").alias("rows_v1"), F.sum("stock_rows").alias("rows_v2"))
    )
    versions = ("v1", "v2")
    lane_shares = row_counts.groupBy("lane_key").agg(
        *(billing.equal_share(F.sum(f"rows_{v}")).alias(f"share_{v}") for v in versions)
    )
    totals = [
        F.sum(F.col(f"rows_{v}") * F.col(f"share_{v}"))
        .cast(billing.LANES_TYPE)
        .alias(f"total_{v}")
        for v in versions
    ]
    difference = (F.col("total_v2") - F.col("total_v1")).cast(billing.LANES_TYPE)
    return group_by_text(
        join_summary(row_counts, lane_shares, "lane_key"),
        ["study_id", "project_cost_code"],
        *totals,
    ).withColumn("difference", difference)


def unbilled_products(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the products excluded from billing, with the first matching reason."""
    src = Sources(spark, site)
    last_completions = (
        sequencing.run_statuses(src, [lab.QC_COMPLETE])
        .groupBy("id_run")
        .agg(F.max("status_date").alias("last_completion"))
    )
    runs = (
        src["iseq_run"]
        .select("id_run", F.col("lanes.lane_position").alias("positions"))
        .withColumn("has_run", F.lit(True))
        .join(last_completions, "id_run", "left")
    )
    studies = src["studies"].withColumn("is_control", sequencing.is_control_study())
    flowcell_rows = (
        src["iseq_flowcell"]
        .join(studies, "id_study_tmp", "left")
        .withColumn("has_loading", F.lit(True))
    )
    has_lane = F.array_contains("positions", F.col("lane_position")).eqNullSafe(True)
    reason = (
        F.when(F.col("has_run").isNull(), "unknown_run")
        .when(F.col("last_completion").isNull(), "not_qc_complete")
        .when(F.col("last_completion") < moment(period.first_midnight), "aged_out")
        .when(~has_lane, "unknown_lane")
        .when(F.col("has_loading").isNull(), "no_flowcell_row")
        .when(F.col("is_control").isNull(), "no_study_name")
        .when(F.col("is_control"), "control")
        .when(F.col("entity_id_lims").isNull(), "no_lane_id")
    )
    return (
        join_summary(src["iseq_product_metrics"], runs, "id_run", how="left")
        .join(flowcell_rows, "id_iseq_flowcell_tmp", "left")
        .select("id_iseq_product", "id_run", "lane_position", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
