"""Instrument run reports: billing dates, kit consumption and quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.aggregates import exact_sum
from lanewise.functions.run_xml import MALFORMED, document_status, parse_run_parameters
from lanewise.functions.text import fold
from lanewise.functions.times import truncate_to_month, seconds_between
from lanewise.functions.yields import FORWARD_YIELD, total_yield
from lanewise.operators import sequencing
from lanewise.operators.grouping import group_by_text
from lanewise.operators.joins import join_summary
from lanewise.operators.timeline import Timeline
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.reporting import ReportingArea
from lanewise.sources.staging import Staging

# A product counts as `starved` if its lane's mean yield is more than this many times its own.
STARVATION_FACTOR = 10


def run_first_qc_complete(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each run's billing date: its first QC completion from the period's first midnight on.

    A run completed twice moves to its second date once the first falls outside the period.
    """
    return sequencing.qc_completions(Sources(spark, site), period.first_midnight)


def lane_kit_details(spark: SparkSession, site: Site) -> DataFrame:
    """Return the kit, workflow and QC billing columns for every lane of every run."""
    return sequencing.kit_details(Sources(spark, site)["iseq_run"]).select(
        "id_run",
        "lane_position",
        F.col("instrument_model").alias("platform"),
        "reagent_kit_barcode",
        "sbs_cycle_kit",
        "custom_primer_used",
        "kit_type",
        "cycle_number",
        "qc_outcome",
        "sbs_version",
        "xp",
        "sp",
        "read1",
        "read2",
    )


def run_xml_validation(spark: SparkSession, site: Site) -> DataFrame:
    """Validate each run's parameter XML to help diagnose missing kit details on bills.

    Persists and returns the results. Malformed documents are quarantined in `malformed_run_xml`.
    """
    area = ReportingArea(spark, site)
    xml = F.col("run_parameters_xml")
    parameters = F.col("parameters")
    runs = Sources(spark, site)["iseq_run"].withColumn(
        "parameters", parse_run_parameters(xml)
    )
    validation_results = runs.select(
        "id_run",
        document_status(xml, parameters).alias("status"),
        parameters["reagents"].alias("reagents"),
        (F.array_size(parameters["recipes"]) > 0).alias("has_recipe"),
        (F.array_size(parameters["cycle_kits"]) > 0).alias("has_cycle_kit"),
        F.when(parameters.isNull(), xml).alias("run_parameters_xml"),
    )
    with Staging(spark) as staging:
        staged = staging.store(validation_results)
        malformed = staged.where(F.col("status") == MALFORMED).select("id_run", xml)
        area.quarantine("malformed_run_xml").replace(malformed)
        return (
            area.table("run_xml_validation")
            .replace(staged.drop("run_parameters_xml"))
            .rows
        )


def kit_consumption_by_month(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the reagent kits used by billable runs per month, including every kit a run lists."""
    runs = sequencing.completed_runs(Sources(spark, site), period.first_midnight)
    kit_names = F.array_remove(
        parse_run_parameters("run_parameters_xml")["reagent_names"], ""
    )
    kits = runs.select(
        "id_run",
        truncate_to_month("qc_complete_date").alias("qc_month"),
        F.explode(kit_names).alias("kit_name"),
    )
    return group_by_text(
        kits,
        ["kit_name"],
        F.count("*").alias("kits"),
        F.count_distinct("id_run").alias("runs"),
        exact_keys=["qc_month"],
    )


def platform_monthly_quality(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the lane pass rate and total yield, including controls, by platform and month."""
    src = Sources(spark, site)
    lane_yields = (
        src["iseq_product_metrics"]
        .groupBy("id_run", "lane_position")
        .agg(F.sum(total_yield()).alias("yield_kb"))
    )
    lanes = (
        sequencing.lane_entries(sequencing.completed_runs(src, period.first_midnight))
        .join(lane_yields, ["id_run", "lane_position"], "left")
        .withColumn("qc_month", truncate_to_month("qc_complete_date"))
        .withColumnRenamed("instrument_model", "platform")
    )
    passed_count = F.count_if(F.col("qc_seq") == lab.LANE_PASSED)
    failed_count = F.count_if(F.col("qc_seq") == lab.LANE_FAILED)
    return group_by_text(
        lanes,
        ["platform"],
        F.count("*").alias("lane_count"),
        passed_count.alias("passed"),
        failed_count.alias("failed"),
        F.try_divide(passed_count, passed_count + failed_count).alias("pass_rate"),
        F.zeroifnull(F.sum("yield_kb")).alias("yield_kb"),
        exact_keys=["qc_month"],
    )


def run_status_intervals(spark: SparkSession, site: Site) -> DataFrame:
    """Convert each run's status log into numbered intervals to measure time in each status.

    Consecutive rows with the same status are merged. The last interval is open-ended.
    """
    statuses = sequencing.run_statuses(Sources(spark, site)).distinct()
    intervals = (
        Timeline.of(statuses, ["id_run"], ["status_date", "run_status"])
        .with_previous("previous_status", "run_status")
        .where(~F.col("run_status").eqNullSafe(F.col("previous_status")))
        .with_number("period_no")
        .with_next("valid_to", "status_date")
    )
    return intervals.rows.select(
        "id_run",
        F.col("period_no").cast("int"),
        F.col("run_status").alias("status"),
        F.col("status_date").alias("valid_from"),
        "valid_to",
        seconds_between(F.col("status_date"), F.col("valid_to")).alias(
            "duration_seconds"
        ),
    )


def lane_pool_balance(spark: SparkSession, site: Site) -> DataFrame:
    """Measure yield imbalance across each lane's samples, which billing treats as equal.

    `variation` is the coefficient of variation of forward yield; `starved` counts the products
    that yielded under a tenth of the mean. Controls are excluded.
    """
    src = Sources(spark, site)
    lane_keys = ("id_run", "lane_position")
    forward_yield = F.col(FORWARD_YIELD)
    products = _get_products_for_studies(
        src, src["studies"].where(~sequencing.is_control_study())
    )
    products = products.select(*lane_keys, forward_yield).dropna()
    lane_totals = products.groupBy(*lane_keys).agg(
        F.count("*").alias("lane_size"), exact_sum(forward_yield).alias("lane_yield")
    )
    lane_size = F.col("lane_size")
    lane_yield = F.col("lane_yield")
    is_low_yield = (
        forward_yield.cast("decimal(20,0)") * STARVATION_FACTOR * lane_size < lane_yield
    )
    mean_yield = F.max("lane_yield").cast("double") / F.count("*")
    return (
        join_summary(products, lane_totals, *lane_keys)
        .groupBy(*lane_keys)
        .agg(
            F.count("*").alias("products"),
            mean_yield.alias("mean_yield"),
            F.try_divide(F.stddev_pop(forward_yield), mean_yield).alias("variation"),
            F.count_if(is_low_yield).alias("starved"),
        )
    )


def control_yield_drift(
    spark: SparkSession, site: Site, baseline_size: int = 20
) -> DataFrame:
    """Compare each control's forward yield with a trailing mean to monitor instrument health.

    Controls are partitioned by instrument model and flow cell mode, and ordered by QC completion.
    `is_low` flags a yield below half of the baseline.
    """
    src = Sources(spark, site)
    controls = (
        _get_products_for_studies(
            src, src["studies"].where(sequencing.is_control_study())
        )
        .join(
            sequencing.first_lanes(sequencing.completed_runs(src)),
            ["id_run", "lane_position"],
        )
        .dropna(subset=[FORWARD_YIELD, "instrument_model"])
        .select(
            fold("instrument_model").alias("model_key"),
            fold("rp__flow_cell_mode").alias("mode_key"),
            "id_run",
            "id_iseq_product",
            F.col("instrument_model").alias("platform"),
            F.col("qc_complete_date").alias("completed_at"),
            F.col(FORWARD_YIELD).alias("forward_yield"),
        )
    )
    timeline = Timeline.of(
        controls,
        ["model_key", "mode_key"],
        ["completed_at", "id_run", "id_iseq_product"],
    )
    is_low = (F.col("forward_yield") < F.col("baseline") / 2).eqNullSafe(True)
    return timeline.with_trailing(
        "baseline", F.avg("forward_yield"), baseline_size
    ).rows.select(
        "id_iseq_product",
        "platform",
        "completed_at",
        "forward_yield",
        "baseline",
        is_low.alias("is_low"),
    )


def _get_products_for_studies(src: Sources, studies: DataFrame) -> DataFrame:
    flowcells = src["iseq_flowcell"].join(studies, "id_study_tmp", "left_semi")
    return src["iseq_product_metrics"].join(
        flowcells, "id_iseq_flowcell_tmp", "left_semi"
    )
