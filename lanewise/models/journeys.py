"""Unsupervised clustering and anomaly detection for journeys through the laboratory."""

from __future__ import annotations

from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.times import days_between, moment
from lanewise.operators import eventlog, stock
from lanewise.operators.joins import join_summary
from lanewise.operators.timeline import Timeline
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.reporting import ReportingArea
from lanewise.sources.staging import materialize

# An unfinished sample counts as dropped out after this many days of inactivity.
DROP_OUT_AFTER_DAYS = 90

# In a normal distribution, the 10th and 90th percentiles lie this many standard deviations apart.
_DECILE_RANGE_IN_DEVIATIONS = 2.563

# Lower bound on a metric's spread, so that a metric with near-zero variance across plates
# does not dominate the anomaly score.
_LEAST_SPREAD = 0.1


def sample_journey_clusters(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD, clusters: int = 5
) -> DataFrame:
    """Cluster samples by step duration, using only those that completed all stages in order.

    The features are ln(1 + days) for each of the six steps; `distance` is the Euclidean distance to
    the cluster centroid. Cluster sizes and centroids are written to the `journey_clusters` table.
    """
    steps = _step_days()
    events = eventlog.sample_events(Sources(spark, site), since=period.cutoff)
    start_time, end_time = (F.col(lab.MILESTONES[index]) for index in (0, -1))
    journeys = materialize(
        eventlog.milestones(events)
        .dropna()
        .where(F.least(*steps.values()) >= 0)
        .select(
            "subject_id",
            days_between(start_time, end_time).alias("total_days"),
            *(F.log1p(days).alias(step) for step, days in steps.items()),
        )
    )
    clustered = _assign_clusters(
        journeys.withColumn("point", F.array(*steps)), clusters
    )
    centroid = F.array(*map(F.avg, steps)).alias("mean_point")
    summary = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("samples"), centroid
    )
    centroids = (
        ReportingArea(spark, site).table("journey_clusters").replace(summary).rows
    )

    squared_diffs = [
        (F.col(step) - F.col("mean_point")[i]) ** 2 for i, step in enumerate(steps)
    ]
    # There is one centroid per cluster, so the table is always small enough to broadcast.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "subject_id",
        "cluster_id",
        F.sqrt(sum(squared_diffs)).alias("distance"),
        "total_days",
    )


def unusual_plate_journeys(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank all recently active plates by anomaly score.

    A plate's metrics are its samples' step durations and dilution, and the fractions that dropped
    out, were repeated, failed or had out-of-order stages. A robust baseline for each metric is
    estimated from all plates and written to the `plate_norms` table. `score` combines the absolute
    z-scores; `main_reason` is the metric with the largest, reported with the plate's `observed`
    value and the `typical` value.
    """
    metrics = materialize(_compute_plate_metrics(Sources(spark, site), period))
    value, typical = F.col("value"), F.col("typical")
    deciles = F.percentile_approx(value, [0.1, 0.5, 0.9])
    # The interdecile range resists outliers. Fractions are bounded, and often 0 at both deciles.
    spread = F.when(
        F.col("measure").startswith("share_"), F.stddev_pop(value)
    ).otherwise((deciles[2] - deciles[0]) / _DECILE_RANGE_IN_DEVIATIONS)
    metric_stats = metrics.groupBy("measure").agg(
        deciles[1].alias("typical"),
        F.greatest(spread, F.lit(_LEAST_SPREAD)).alias("spread"),
        F.zeroifnull(F.avg("variance")).alias("sample_variance"),
    )
    baselines = (
        ReportingArea(spark, site).table("plate_norms").replace(metric_stats).rows
    )

    # Account for sampling error: a small plate needs a larger deviation to get the same score.
    variance_of_mean = F.col("sample_variance") / F.col("measured")
    z_score = F.abs(value - typical) / F.sqrt(F.col("spread") ** 2 + variance_of_mean)
    reason = F.struct(
        z_score.alias("departure"),
        F.col("measure").alias("main_reason"),
        _inverse_log_transform(value).alias("observed"),
        _inverse_log_transform(typical).alias("typical"),
    )
    # Safe to broadcast: there is one baseline row for each of a fixed set of metrics.
    plates = (
        metrics.join(F.broadcast(baselines), "measure")
        .groupBy("labware_human_barcode")
        .agg(
            F.max("measured").alias("samples"),
            F.round(F.sqrt(F.sum(z_score**2)), 6).alias("score"),
            F.max(reason).alias("reason"),
        )
        .withColumn("ordinariness", -F.col("score"))
    )
    ranked = Timeline.of(
        plates, [], ["ordinariness", "labware_human_barcode"]
    ).with_number("place")
    return ranked.rows.select(
        "place", "labware_human_barcode", "samples", "score", "reason.*"
    ).drop("departure")


def _step_days() -> dict[str, Column]:
    """Build columns for the days between consecutive milestones, named after the later one."""
    return {
        f"days_to_{end}": days_between(F.col(start), F.col(end))
        for start, end in pairwise(lab.MILESTONES)
    }


def _assign_clusters(points: DataFrame, clusters: int) -> DataFrame:
    """Assign each `point` a `cluster_id` using k-means.

    Samples on a plate share timings, so the model is fitted to distinct points weighted by count.
    """
    features = array_to_vector("point").alias("features")
    weighted = materialize(points.groupBy("point").count())
    if weighted.count() < 2:
        return points.withColumn("cluster_id", F.lit(0))
    k_means = KMeans(
        k=clusters, seed=0, maxIter=50, weightCol="count", predictionCol="cluster_id"
    )
    return k_means.fit(weighted.select(features, "count")).transform(
        points.select("*", features)
    )


def _compute_plate_metrics(src: Sources, period: Period) -> DataFrame:
    """Compute the mean, variance and sample count (`measured`) per plate and metric."""
    steps = _step_days()
    is_unfinished = F.col(lab.MILESTONES[-1]).isNull()
    is_idle = (
        days_between(F.col("last_event_at"), moment(period.as_of)) > DROP_OUT_AFTER_DAYS
    )
    sample_metrics = {
        **{step: F.when(days >= 0, F.log1p(days)) for step, days in steps.items()},
        "dilution": F.col("log_dilution"),
        "share_dropped_out": (is_unfinished & is_idle).cast("double"),
        "share_repeated": F.col("repeated").cast("double"),
        "share_failed": F.when(~is_unfinished, F.col("failed").cast("double")),
        "share_backwards": (F.least(*steps.values()) < 0).cast("double"),
    }
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("measured"),
            F.avg(name).alias("value"),
            F.when(F.count(name) > 1, F.var_pop(name)).alias("variance"),
        )
        for name in sample_metrics
    ]
    samples = _sample_journeys(src, period).withColumns(sample_metrics)
    return (
        join_summary(
            stock.plate_members(src["stock_resource"]), samples, "id_sample_tmp"
        )
        .groupBy("labware_human_barcode")
        .agg(F.array(*summaries).alias("summaries"))
        .select("labware_human_barcode", F.inline("summaries"))
        .where(F.col("measured") > 0)
    )


def _sample_journeys(src: Sources, period: Period) -> DataFrame:
    """Return milestones, failure and repeat flags, and mean dilution per recently active sample."""
    starts = [
        lab.STAGE_COLUMNS[stage] for stage in (lab.LIBRARY_START, lab.SEQUENCING_START)
    ]
    dilutions = (
        stock.concentrations(src)
        .groupBy("id_sample_tmp")
        .agg(F.avg("log_dilution").alias("log_dilution"))
    )
    histories = eventlog.aggregate_by_uuid(
        src,
        eventlog.sample_outcomes(src, lab.STAGES, period.cutoff),
        minima=eventlog.first_stage_times(),
        maxima=[
            *eventlog.last_stage_times("_last"),
            F.max("occured_at").alias("last_event_at"),
            F.max("failed").alias("failed"),
        ],
    ).withColumn(
        "repeated",
        F.greatest(*(F.col(f"{name}_last") > F.col(name) for name in starts)),
    )
    samples = join_summary(stock.sample_uuids(src), histories, "subject_uuid")
    return samples.join(dilutions, "id_sample_tmp", "left")


def _inverse_log_transform(value: Column) -> Column:
    """Convert a log-transformed metric back to its original scale."""
    metric = F.col("measure")
    return (
        F.when(metric.startswith("days_to_"), F.expm1(value))
        .when(metric == "dilution", F.exp(value))
        .otherwise(value)
    )
