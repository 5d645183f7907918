"""Sample progress through the laboratory over time, derived only from the event log.

Running totals are computed after aggregating samples by day or week, so each window partition
holds one row per date regardless of the number of samples.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.times import (
    moment,
    truncate_to_month,
    truncate_to_week,
    whole_days_between,
)
from lanewise.operators import eventlog
from lanewise.operators.joins import join_summary
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.staging import materialize


def stalled_samples(
    spark: SparkSession,
    site: Site,
    period: Period = DEFAULT_PERIOD,
    patience_days: int = 30,
) -> DataFrame:
    """Return unfinished samples whose latest event is more than `patience_days` days old."""
    events = eventlog.sample_events(
        Sources(spark, site), since=period.cutoff, until=period.as_of
    )
    last_event_at = F.col("last_event_at")
    is_idle = last_event_at < moment(period.as_of - timedelta(days=patience_days))
    return (
        events.groupBy("subject_id")
        .agg(*eventlog.first_stage_times(), F.max("occured_at").alias("last_event_at"))
        .where(is_idle & F.col(lab.STAGE_COLUMNS[lab.SEQUENCING_COMPLETE]).isNull())
        .select(
            "subject_id",
            eventlog.furthest_stage().alias("furthest_stage"),
            last_event_at,
            whole_days_between(last_event_at, moment(period.as_of)).alias("idle_days"),
        )
    )


def stage_order_violations(spark: SparkSession, site: Site) -> DataFrame:
    """Find sample stages whose previous stage is missing (`skipped`) or came later (`backwards`).

    Uses the full event history, so a stage older than the reporting period is not a violation.
    """
    transitions = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(prev_stage).alias("previous_stage"),
            F.col(time_col).alias("stage_at"),
            F.col(prev_time_col).alias("previous_at"),
        )
        for (prev_stage, prev_time_col), (stage, time_col) in pairwise(
            lab.STAGE_COLUMNS.items()
        )
    ]
    stage_at = F.col("stage_at")
    previous_at = F.col("previous_at")
    violation = F.when(previous_at.isNull(), "skipped").when(
        stage_at < previous_at, "backwards"
    )
    return (
        eventlog.milestones(eventlog.sample_events(Sources(spark, site)))
        .select("subject_id", F.inline(F.array(*transitions)))
        .withColumn("problem", violation)
        .dropna(subset=["stage_at", "problem"])
    )


def weekly_stage_throughput(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count samples first reaching each stage per week, with a running total and rolling mean."""
    first_day = period.first_midnight.date()
    first_monday = first_day + timedelta(days=-first_day.weekday() % 7)
    weekly_counts = (
        eventlog.sample_events(Sources(spark, site), until=period.as_of)
        .groupBy("subject_id", F.col("event_type").alias("stage"))
        .agg(truncate_to_week(F.min("occured_at")).alias("week_start"))
        .groupBy("stage", "week_start")
        .agg(F.count("*").alias("samples"))
    )
    weeks = _build_stage_calendar(
        spark, "week_start", first_monday, period.as_of.date(), step_days=7
    )
    stage_window = Window.partitionBy("stage").orderBy("week_start")
    return (
        weeks.join(weekly_counts, ["stage", "week_start"], "left")
        .fillna({"samples": 0})
        .withColumn("running_total", F.sum("samples").over(stage_window))
        .withColumn(
            "four_week_mean", F.avg("samples").over(stage_window.rowsBetween(-3, 0))
        )
    )


def daily_work_in_progress(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each stage's end-of-day sample count and the mean days spent in that stage.

    A sample's current stage is the furthest it has reached. Counts are running sums of +1 on stage
    entry and -1 on exit, which avoids exploding each sample into one row per day.
    """
    first_day = period.first_midnight.date()
    last_day = period.as_of.date() - timedelta(days=1)
    milestone_dates = [F.to_date(name) for name in lab.MILESTONES]
    stage_intervals = [
        F.struct(
            F.lit(stage).alias("stage"),
            milestone_dates[index].alias("arrived"),
            F.array_min(F.array(*milestone_dates[index + 1 :]))
            .cast("date")
            .alias("left"),
        )
        for index, stage in enumerate(lab.STAGES)
    ]
    entered = F.col("arrived")
    exited = F.col("left")
    sign = F.col("sign")
    change_date = F.when(sign > 0, entered).otherwise(exited)
    daily_deltas = (
        eventlog.milestones(eventlog.sample_events(Sources(spark, site)))
        .select(F.inline(F.array(*stage_intervals)))
        .where(entered.isNotNull() & (exited.isNull() | (entered < exited)))
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .where(change_date.isNotNull())
        .groupBy("stage", F.greatest(change_date, F.lit(first_day)).alias("report_day"))
        .agg(
            F.sum(sign).alias("moved"),
            F.sum(sign * F.unix_date(entered)).alias("arrival_days"),
        )
    )
    window = Window.partitionBy("stage").orderBy("report_day")
    sample_count = F.zeroifnull(F.sum("moved").over(window))
    total_age_days = sample_count * F.unix_date("report_day") - F.sum(
        "arrival_days"
    ).over(window)
    return (
        _build_stage_calendar(spark, "report_day", first_day, last_day, step_days=1)
        .join(daily_deltas, ["stage", "report_day"], "left")
        .select(
            "report_day",
            "stage",
            sample_count.alias("samples"),
            F.try_divide(total_age_days, sample_count).alias("mean_age_days"),
        )
    )


def time_to_result_curve(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the fraction of each monthly intake cohort awaiting a result, by days since receipt.

    Uses the Kaplan-Meier estimator: unfinished samples are right-censored at `period.as_of`, so
    turnaround time is not underestimated for recent months.
    """
    src = Sources(spark, site)
    receipts = (
        eventlog.sample_events(src, [lab.LABWARE_RECEIVED], until=period.as_of)
        .groupBy("subject_id")
        .agg(F.min("occured_at").alias("received_at"))
    )
    completions = eventlog.sample_events(
        src, [lab.SEQUENCING_COMPLETE], until=period.as_of
    )
    ended_at = F.coalesce("finished_at", moment(period.as_of))
    duration_counts = (
        eventlog.with_next_event_time(
            receipts, "received_at", completions, "finished_at"
        )
        .groupBy(
            truncate_to_month("received_at").alias("intake_month"),
            whole_days_between(F.col("received_at"), ended_at).alias("elapsed_days"),
        )
        .agg(F.count("*").alias("ended"), F.count("finished_at").alias("finished"))
    )
    window = Window.partitionBy("intake_month")
    survival = 1 - F.col("finished") / F.col("at_risk")
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("ended").over(window.orderBy(F.desc("elapsed_days")))
        )
        .where(F.col("finished") > 0)
        .withColumn(
            "still_waiting", F.product(survival).over(window.orderBy("elapsed_days"))
        )
        .select("intake_month", "elapsed_days", "at_risk", "finished", "still_waiting")
    )


def resequencing_after_failure(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the first subsequent pass and retry count for each sample that failed sequencing."""
    src = Sources(spark, site)
    event_types = [lab.SEQUENCING_START, lab.SEQUENCING_COMPLETE]
    events = (
        eventlog.sample_outcomes(src, event_types, period.cutoff)
        .select(
            "subject_id", "event_id", "event_type", "occured_at", "passed", "failed"
        )
        .distinct()
    )
    ts = F.col("occured_at")
    first_failed_at = F.col("first_failed_at")
    failures = (
        events.where("failed")
        .groupBy("subject_id")
        .agg(F.min(ts).alias("first_failed_at"))
    )
    events_since_failure = materialize(
        join_summary(events, failures, "subject_id").where(ts >= first_failed_at)
    )
    recoveries = (
        events_since_failure.where(F.col("passed") & (ts > first_failed_at))
        .groupBy("subject_id")
        .agg(F.min(ts).alias("recovered_at"))
    )
    is_retry = (
        (F.col("event_type") == lab.SEQUENCING_START)
        & (ts > first_failed_at)
        & (ts <= F.coalesce("recovered_at", ts))
    )
    return (
        join_summary(events_since_failure, recoveries, "subject_id", how="left")
        .groupBy("subject_id", "first_failed_at", "recovered_at")
        .agg(
            F.count_if("failed").alias("failures"),
            F.count_if(is_retry).alias("retries"),
        )
        .select("subject_id", "failures", "first_failed_at", "recovered_at", "retries")
    )


def _build_stage_calendar(
    spark: SparkSession, name: str, first: date, last: date, step_days: int
) -> DataFrame:
    """Build a date spine with one row per `stage` and date, for zero-filling inactive dates."""
    dates = F.sequence(F.lit(first), F.lit(last), F.lit(timedelta(days=step_days)))
    stages = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([*lab.STAGES])).alias("stage")
    )
    return stages.withColumn(name, F.explode(dates))
