"""Live dashboard tables for sample, plate and run status, and for lane billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.times import moment
from lanewise.operators import billing, eventlog, sequencing, stock
from lanewise.operators.joins import join_summary
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.streaming.runner import CATCH_UP, Batch, Pace, StreamRunner

_SAMPLE_SCHEMA = f"{eventlog.MILESTONE_SCHEMA}, furthest_stage string"
_MEMBER_SCHEMA = "plate_key string, stage string, id_sample_tmp bigint"
_PLATE_SCHEMA = """
    plate_key string, labware_human_barcode string, stage string, samples bigint,
    first_at timestamp_ntz, last_at timestamp_ntz"""
_CHARGE_SCHEMA = f"""
    lane_key string, lane_id string, id_study_tmp bigint, products bigint,
    total {billing.LANES_TYPE}"""


def stream_sample_milestones(
    spark: SparkSession,
    site: Site,
    period: Period = DEFAULT_PERIOD,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each sample's earliest time per stage and furthest stage as event roles arrive."""
    runner = StreamRunner(spark, site, pace)
    milestones_table = runner.area.keyed_table(
        "live_sample_milestones", _SAMPLE_SCHEMA, ["subject_id"]
    )

    def process_batch(batch: Batch) -> None:
        events = eventlog.sample_events(batch.src, since=period.cutoff)
        new_milestones = batch.staging.store(eventlog.milestones(events))
        earliest_milestones = (
            milestones_table.read(
                before=batch.number, among=new_milestones.select("subject_id")
            )
            .unionByName(new_milestones, allowMissingColumns=True)
            .groupBy("subject_id")
            .agg(*(F.min(name).alias(name) for name in lab.MILESTONES))
        )
        milestones_table.merge(
            earliest_milestones.withColumn("furthest_stage", eventlog.furthest_stage()),
            batch.number,
        )

    runner.follow("event_roles", "live_sample_milestones", process_batch)
    return milestones_table.read()


def stream_run_status_board(
    spark: SparkSession,
    site: Site,
    period: Period = DEFAULT_PERIOD,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each run's latest status and the date it became billable."""
    runner = StreamRunner(spark, site, pace)
    streaming_src = runner.sources().replacing(
        iseq_run_status=runner.feed("iseq_run_status")
    )
    status_date = F.col("status_date")
    latest_status = F.max(F.struct(status_date, "run_status"))
    is_qc_complete = F.col("run_status") == lab.QC_COMPLETE
    is_billable = is_qc_complete & (status_date >= moment(period.first_midnight))
    run_updates = (
        sequencing.run_statuses(streaming_src)
        .groupBy("id_run")
        .agg(
            latest_status["run_status"].alias("current_status"),
            latest_status["status_date"].alias("status_since"),
            F.min(F.when(is_billable, status_date)).alias("qc_complete_date"),
        )
    )
    status_table = runner.area.keyed_table(
        "live_run_status", run_updates.schema, ["id_run"]
    )
    runner.run({"live_run_status": (run_updates, status_table.merge)})
    return status_table.read()


def stream_plate_progress(
    spark: SparkSession,
    site: Site,
    period: Period = DEFAULT_PERIOD,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the distinct sample count and first and last event times per plate and stage.

    A sample is counted on every plate it belongs to. A separate state table holds one row per
    counted plate, stage and sample, which avoids collecting a plate's samples into a single set.
    """
    runner = StreamRunner(spark, site, pace)
    progress_keys = ["plate_key", "stage"]
    member_keys = ["plate_key", "stage", "id_sample_tmp"]
    members_table = runner.area.keyed_table(
        "live_plate_members", _MEMBER_SCHEMA, member_keys
    )
    progress_table = runner.area.keyed_table(
        "live_plate_progress", _PLATE_SCHEMA, progress_keys
    )

    def process_batch(batch: Batch) -> None:
        sample_stages = batch.staging.store(_aggregate_sample_stages(batch, period))
        existing_members = members_table.read(
            before=batch.number, among=sample_stages.select(member_keys)
        )
        flagged_stages = sample_stages.join(
            existing_members.withColumn("is_known", F.lit(True)), member_keys, "left"
        )
        is_new = F.col("is_known").isNull()
        progress_updates = (
            progress_table.read(
                before=batch.number,
                among=sample_stages.select(progress_keys).distinct(),
            )
            .unionByName(
                flagged_stages.withColumn("samples", is_new.cast("int")),
                allowMissingColumns=True,
            )
            .groupBy(*progress_keys)
            .agg(
                F.min("labware_human_barcode").alias("labware_human_barcode"),
                F.sum("samples").alias("samples"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
            )
        )
        members_table.merge(flagged_stages.where(is_new), batch.number)
        progress_table.merge(progress_updates, batch.number)

    runner.follow("lab_events", "live_plate_progress", process_batch)
    return progress_table.read().drop("plate_key")


def stream_lane_billing(
    spark: SparkSession,
    site: Site,
    period: Period = DEFAULT_PERIOD,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert charges per lane and study as products arrive.

    A new product reduces every other product's share of the lane, so all charges for that lane
    are recomputed.
    """
    runner = StreamRunner(spark, site, pace)
    charge_keys = ["lane_key", "id_study_tmp"]
    charges_table = runner.area.keyed_table(
        "live_lane_charges", _CHARGE_SCHEMA, charge_keys
    )

    def process_batch(batch: Batch) -> None:
        lane_id = F.min("lane_id").alias("lane_id")
        run_ids = batch.src["iseq_product_metrics"].select("id_run").distinct()
        statuses = join_summary(
            batch.src["iseq_run_status"], run_ids, "id_run", how="left_semi"
        )
        src = batch.src.replacing(iseq_run_status=statuses)
        grouped_products = billing.billable_rows(src, period).groupBy(*charge_keys)
        new_counts = batch.staging.store(
            grouped_products.agg(lane_id, F.count("*").alias("products"))
        )
        total_counts = (
            charges_table.read(
                before=batch.number, among=new_counts.select("lane_key").distinct()
            )
            .unionByName(new_counts, allowMissingColumns=True)
            .groupBy(*charge_keys)
            .agg(lane_id, F.sum("products").alias("products"))
        )
        charge_updates = billing.with_lane_share(
            total_counts, F.col("products"), batch.staging.store
        )
        charges_table.merge(
            charge_updates.withColumnRenamed("lanes", "total"), batch.number
        )

    runner.follow("iseq_product_metrics", "live_lane_charges", process_batch)
    return charges_table.read().drop("lane_key")


def _aggregate_sample_stages(batch: Batch, period: Period) -> DataFrame:
    """Return the batch's first and last event times per plate, stage and sample."""
    src = batch.src
    sample_stages = batch.staging.store(
        eventlog.with_subject_uuid(
            src, eventlog.sample_events(src, since=period.cutoff)
        )
        .groupBy("subject_uuid", F.col("event_type").alias("stage"))
        .agg(
            F.min("occured_at").alias("first_at"), F.max("occured_at").alias("last_at")
        )
        .join(stock.sample_uuids(src), "subject_uuid")
        .drop("subject_uuid")
    )
    plates = stock.plate_members(src["stock_resource"], among=sample_stages)
    return sample_stages.join(plates, "id_sample_tmp")
