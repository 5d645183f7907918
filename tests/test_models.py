"""Evaluate forecasts on held-out rows, and clusters and rankings on known synthetic patterns."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise import Environment, ReportingArea
from lanewise import vocabulary as names
from lanewise.models import forecasts, journeys
from lanewise.models.learning import numbers, traits, with_estimate
from lanewise.plans.event_log_sql import SAMPLE_MILESTONES
from lanewise.plans.shared_sql import EVENT_LOG_CTES, RUN_CTES, statement
from tests.comparison import sorted_rows, run_sql
from tests.laboratory import Laboratory

RUN_STARTS = "starts AS (SELECT id_run, min(status_date) AS began FROM iseq_run_status GROUP BY 1)"
SPLIT = forecasts.DEFAULT_SPLIT


def test_lane_failure_risk_ranks_failed_lanes_higher(spark, data_dir):
    folder = data_dir / "sf0.1"
    sql = statement(
        *RUN_CTES, RUN_STARTS, "SELECT * FROM first_lanes JOIN starts USING (id_run)"
    )
    lanes = run_sql(sql, folder).to_pandas()

    risks = forecasts.lane_failure_risk(spark, folder).toPandas()

    assert len(risks) == (lanes.began >= SPLIT).sum()
    assert risks.risk.between(0, 1).all()
    failed, passed = (
        risks.risk[risks.failed == label].to_numpy() for label in (True, False)
    )
    assert (failed[:, None] > passed).mean() > 0.7


def test_yield_forecast_beats_median_baseline(spark, data_dir):
    folder = data_dir / "sf0.01"
    sql = statement(
        RUN_STARTS,
        """
        SELECT id_iseq_product, began, q20_yield_kb_forward_read AS kb
        FROM iseq_product_metrics JOIN iseq_flowcell USING (id_iseq_flowcell_tmp)
        JOIN iseq_run USING (id_run) JOIN starts USING (id_run)""",
    )
    products = run_sql(sql, folder).to_pandas()
    median = products.kb[(products.began < SPLIT) & (products.kb > 0)].median()

    forecast = forecasts.product_yield_forecast(spark, folder).toPandas()

    assert sorted(forecast.id_iseq_product) == sorted(
        products.id_iseq_product[products.began >= SPLIT]
    )
    assert np.isfinite(np.log(forecast.predicted_kb)).all()
    labelled = forecast[forecast.actual_kb > 0]
    error = np.log(labelled.predicted_kb / labelled.actual_kb).abs().mean()
    assert error < 0.5 * np.log(median / labelled.actual_kb).abs().mean()


def test_rare_categories_affect_estimates_at_high_cardinality(spark):
    # Of 600 studies and 300 kits, the last of each is the rarest and alone affects the label.
    row_id = F.col("id")
    study, kit = (
        F.when(row_id.between(start, start + 19), count - 1).otherwise(
            row_id % (count - 1)
        )
        for start, count in ((0, 600), (20, 300))
    )
    label = (study == 599).cast("double") + (kit == 299).cast("double")
    training_df = spark.range(30_000).select(
        row_id,
        study.alias("study"),
        label.alias("label"),
        traits(kit=F.hex(kit)),
        numbers(),
    )

    scored_df = with_estimate(training_df, "estimate", group="study").where(
        row_id.isin(0, 20, 100)
    )

    (_, rare_study), (_, rare_kit), (_, baseline) = sorted_rows(
        scored_df, "id", "estimate"
    )
    assert rare_study > baseline + 0.5
    assert rare_kit > baseline + 0.05
    assert baseline == pytest.approx(0, abs=0.01)


def test_turnaround_forecast_beats_median_baseline(spark, data_dir):
    folder = data_dir / "sf0.1"
    sql = statement(
        *EVENT_LOG_CTES,
        """
        SELECT *, (epoch_us(done) - epoch_us(ordered)) / 86400e6 AS took
        FROM (
            SELECT *, (
                SELECT min(occured_at) FROM stage_log
                WHERE subject_id = made.subject_id AND stage_no = 5 AND occured_at >= ordered
            ) AS done
            FROM (
                SELECT subject_id, min(occured_at) AS ordered
                FROM stage_log WHERE stage_no = 3 GROUP BY 1
            ) made
        )
        ORDER BY subject_id""",
    )
    orders = run_sql(sql, folder).to_pandas()
    median = orders.took[orders.done < SPLIT].median()

    forecast = (
        forecasts.library_turnaround_forecast(spark, folder)
        .orderBy("subject_id")
        .toPandas()
    )

    np.testing.assert_allclose(
        forecast.actual_days, orders.took[orders.ordered >= SPLIT]
    )
    assert (forecast.predicted_days >= 0).all()
    error = (forecast.predicted_days - forecast.actual_days).abs().mean()
    assert error < 0.6 * (median - forecast.actual_days).abs().mean()


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (forecasts.lane_failure_risk, "risk"),
        (forecasts.product_yield_forecast, "predicted_kb"),
        (forecasts.library_turnaround_forecast, "predicted_days"),
    ],
)
@pytest.mark.parametrize("split", [datetime(2000, 1, 1), datetime(2024, 1, 1)])
def test_forecasts_handle_dirty_data_and_little_or_no_history(
    spark, messy_tables, job, prediction, split
):
    values = job(spark, messy_tables, split).toPandas()[prediction]

    assert len(values) > 0 and np.isfinite(values).all() and (values >= 0).all()


def test_forecasts_do_not_leak_future_data(spark, tmp_path):
    def predict_yields(folder, future_yield, future_dilution):
        lab, rng = Laboratory(folder), random.Random(3)
        for i in range(30):
            sample = lab.sample(str(i))
            dilution = rng.uniform(2, 20)
            lab.reading(sample, "2025-01-01", dilution)
            lab.product(
                lab.loading(sample, 1), lab.run("2025-02-01"), int(dilution * 1000)
            )
        lab.reading(sample, "2025-08-01", future_dilution)
        lab.product(lab.loading(sample, 1), lab.run("2025-08-01"), future_yield)
        return sorted_rows(
            forecasts.product_yield_forecast(spark, lab.save()), "predicted_kb"
        )[0]

    assert predict_yields(tmp_path / "low", 1, 0.1) == pytest.approx(
        predict_yields(tmp_path / "high", 10**9, 99.0)
    )


def test_journey_clusters_are_compact_and_centroids_are_stored(
    spark, data_dir, tmp_path
):
    folder = str(data_dir / "sf0.01")
    env = Environment(folder, folder, reporting=str(tmp_path))
    times = (
        run_sql(SAMPLE_MILESTONES, folder)
        .to_pandas()
        .set_index("subject_id")
        .sort_index()
    )
    step_days = (times.dropna().diff(axis=1).iloc[:, 1:] / timedelta(days=1)).astype(
        float
    )
    step_days = step_days[(step_days >= 0).all(axis=1)]

    actual = (
        journeys.sample_journey_clusters(spark, env).orderBy("subject_id").toPandas()
    )

    assert list(actual.subject_id) == list(step_days.index)
    np.testing.assert_allclose(actual.total_days, step_days.sum(axis=1))
    points = np.log1p(step_days.to_numpy())
    centroids = np.array(
        [points[actual.cluster_id == i].mean(axis=0) for i in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster_id]
    )
    assert (distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.95
    stored = sorted_rows(
        ReportingArea(spark, env).table("journey_clusters").current().rows
    )
    np.testing.assert_allclose([centroid for _, _, centroid in stored], centroids)
    assert [size for _, size, _ in stored] == list(np.bincount(actual.cluster_id))


def add_plate(lab, barcode, step_days, result="passed"):
    samples = [lab.sample(f"{barcode}-{well}", 1, barcode) for well in range(8)]
    event_time = datetime(2025, 1, 1)
    for stage, days in zip(names.STAGES, [0, *step_days], strict=False):
        event_time += timedelta(days=days)
        lab.event(stage, event_time.isoformat(), [("result", result)], sample=samples)


def test_clustering_handles_fewer_journeys_than_clusters(spark, lab):
    assert journeys.sample_journey_clusters(spark, lab.save()).count() == 0

    add_plate(lab, "PL1", [1] * 6)
    actual_df = journeys.sample_journey_clusters(spark, lab.save())

    assert (
        sorted_rows(actual_df, "cluster_id", "distance", "total_days")
        == [(0, pytest.approx(0), 6)] * 8
    )


def test_anomalous_plates_rank_first_with_expected_reasons(spark, lab):
    rng = random.Random(4)
    for i in range(60):
        add_plate(lab, f"PL{i}", [rng.uniform(2, 4) for _ in range(6)])
    add_plate(lab, "SLOW", [3, 3, 3, 90, 3, 3])
    add_plate(lab, "FAILED", [3] * 6, result="failed")
    add_plate(lab, "LOST", [3, 3])

    ranking = (
        journeys.unusual_plate_journeys(spark, lab.save()).orderBy("place").collect()
    )

    assert [plate.place for plate in ranking] == list(range(1, 64))
    assert {
        plate.labware_human_barcode: plate.main_reason for plate in ranking[:3]
    } == {
        "SLOW": "days_to_library_complete",
        "FAILED": "share_failed",
        "LOST": "share_dropped_out",
    }
    assert (ranking[0].observed, ranking[0].typical) == pytest.approx((90, 3), rel=0.1)
    assert ranking[2].score > 2 * ranking[3].score
