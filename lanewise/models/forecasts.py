"""Forecasts of lane failure, yield and library turnaround.

Each job trains on work completed before `split` and predicts for work started on or after it, using
only features known at the start time. The actual outcome is also returned where available.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.aggregates import min_row_by
from lanewise.functions.metadata import min_metadata_value
from lanewise.functions.text import fold
from lanewise.functions.times import days_between, moment
from lanewise.functions.yields import FORWARD_YIELD
from lanewise.models.learning import numbers, traits, with_estimate, with_probability
from lanewise.operators import eventlog, sequencing, stock
from lanewise.operators.joins import join_summary
from lanewise.operators.timeline import as_of_join
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.staging import materialize

DEFAULT_SPLIT = datetime(2025, 7, 1)

_LANE = ["id_run", "lane_position"]


def lane_failure_risk(
    spark: SparkSession, site: Site, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Predict each lane's probability of failing QC from its instrument and sample dilutions."""
    src = Sources(spark, site)
    runs = _started_runs(src)
    pools = (
        _loaded_products(src, runs)
        .groupBy(*_LANE)
        .agg(
            F.count("*").alias("pool_size"), F.avg("log_dilution").alias("log_dilution")
        )
    )
    qc_result = F.col("qc_seq")
    failed = F.when(
        qc_result.isin(lab.LANE_FAILED, lab.LANE_PASSED), qc_result == lab.LANE_FAILED
    )
    examples = (
        sequencing.first_lanes(runs)
        .join(pools, _LANE, "left")
        .select(
            *_LANE,
            "started_at",
            failed.alias("failed"),
            F.when(_started_before(split), failed.cast("double")).alias("label"),
            traits(platform="instrument_model", mode="rp__flow_cell_mode"),
            numbers(F.col("log_dilution"), F.log("pool_size")),
        )
    )
    scored = with_probability(materialize(examples), "risk")
    return scored.where(~_started_before(split)).select(*_LANE, "risk", "failed")


def product_yield_forecast(
    spark: SparkSession, site: Site, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Predict each product's forward yield for pool planning.

    Flow cell capacity, read length, pool size and sample concentration all affect yield
    multiplicatively, so the model is linear in log space.
    """
    src = Sources(spark, site)
    runs = _started_runs(src)
    products = _loaded_products(src, runs)
    run_settings = runs.select(
        "id_run", "rp__flow_cell_mode", "rp__read1_number_of_cycles"
    )
    instrument_models = sequencing.first_lanes(src["iseq_run"]).select(
        *_LANE, "instrument_model"
    )
    pools = (
        products.groupBy(*_LANE)
        .agg(
            F.count("*").alias("pool_size"),
            F.avg("log_dilution").alias("pool_dilution"),
        )
        .join(run_settings, "id_run")
        .join(instrument_models, _LANE, "left")
    )
    sample_dilution = F.col("log_dilution")
    examples = join_summary(products, pools, *_LANE).select(
        "id_iseq_product",
        "id_study_tmp",
        "started_at",
        F.col(FORWARD_YIELD).alias("actual_kb"),
        F.when(_started_before(split), F.log(FORWARD_YIELD)).alias("label"),
        traits(
            platform="instrument_model",
            mode="rp__flow_cell_mode",
            flow_cell=F.concat_ws("/", fold("instrument_model"), "rp__flow_cell_mode"),
            library="pipeline_id_lims",
        ),
        numbers(
            F.log("pool_size"),
            F.log("rp__read1_number_of_cycles"),
            sample_dilution,
            F.when(sample_dilution.isNull(), F.col("pool_dilution")),
        ),
    )
    return (
        with_estimate(materialize(examples), "log_yield", group="id_study_tmp")
        .where(~_started_before(split))
        .select(
            "id_iseq_product", F.exp("log_yield").alias("predicted_kb"), "actual_kb"
        )
    )


def library_turnaround_forecast(
    spark: SparkSession, site: Site, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Predict the days from each sample's first order to library completion.

    Features are the order's library type and priority, and the programme of the sample's stock.
    """
    src = Sources(spark, site)
    orders = eventlog.filter_events(src, [lab.ORDER_MADE]).select(
        "event_id",
        F.col("occured_at").alias("ordered_at"),
        min_metadata_value(lab.LIBRARY_TYPE_KEY).alias("library_type"),
        min_metadata_value(lab.PRIORITY_KEY).alias("priority"),
    )
    first_orders = (
        eventlog.join_role_subjects(src, orders, lab.SAMPLE)
        .groupBy("subject_id")
        .agg(
            min_row_by(["ordered_at", "event_id"], ["library_type", "priority"]).alias(
                "first"
            )
        )
        .select("subject_id", "first.*")
    )
    programmes = (
        src["stock_resource"]
        .join(src["studies"], "id_study_tmp")
        .join(stock.sample_uuids(src).dropna(), "id_sample_tmp")
        .groupBy("subject_uuid")
        .agg(F.min_by("programme", "id_stock_resource_tmp").alias("programme"))
    )
    completions = eventlog.sample_events(src, [lab.LIBRARY_COMPLETE])
    timings = eventlog.with_next_event_time(
        first_orders, "ordered_at", completions, "completed_at"
    )
    turnaround_days = days_between(F.col("ordered_at"), F.col("completed_at"))
    examples = join_summary(
        eventlog.with_subject_uuid(src, timings, how="left"),
        programmes,
        "subject_uuid",
        how="left",
    ).select(
        "subject_id",
        "ordered_at",
        turnaround_days.alias("actual_days"),
        F.when(F.col("completed_at") < moment(split), F.log1p(turnaround_days)).alias(
            "label"
        ),
        traits(library="library_type", priority="priority", programme="programme"),
        numbers(),
    )
    return (
        with_estimate(materialize(examples), "log_days")
        .where(F.col("ordered_at") >= moment(split))
        .select(
            "subject_id",
            "ordered_at",
            F.expm1("log_days").alias("predicted_days"),
            "actual_days",
        )
    )


def _started_before(split: datetime) -> Column:
    return F.col("started_at") < moment(split)


def _started_runs(src: Sources) -> DataFrame:
    """Return runs that have a dated status, with the earliest status date as `started_at`."""
    starts = (
        src["iseq_run_status"]
        .groupBy("id_run")
        .agg(F.min("status_date").alias("started_at"))
    )
    return src["iseq_run"].join(starts.dropna(), "id_run")


def _loaded_products(src: Sources, runs: DataFrame) -> DataFrame:
    """Return the runs' products that have a flowcell row, with their latest pre-run dilution."""
    loaded = src["iseq_product_metrics"].join(
        src["iseq_flowcell"], "id_iseq_flowcell_tmp"
    )
    products = join_summary(
        loaded, runs.select("id_run", "started_at"), "id_run"
    ).select(
        "id_iseq_product",
        *_LANE,
        FORWARD_YIELD,
        "started_at",
        "id_sample_tmp",
        "id_study_tmp",
        "pipeline_id_lims",
        (F.col("started_at") - F.lit(timedelta(microseconds=1))).alias("last_known_at"),
    )
    return as_of_join(
        products,
        "last_known_at",
        stock.concentrations(src),
        "recorded_at",
        "id_sample_tmp",
        "id_qc_result_tmp",
    )
