"""Tests for study and sample progress reports, using cases small enough to verify by hand."""

from datetime import date

import pytest

from lanewise.plans import progress, studies
from lanewise.plans.explanations import sequencing_verdict_reconciliation
from lanewise.plans.nightly import nightly_refresh_run_log
from lanewise.plans.plate_report import plate_report_changes
from tests.comparison import sorted_rows
from tests.laboratory import Laboratory, parse_time

REEF, FEN, RETRIED, UNDECIDED, STALLED, IDLE = range(1, 7)

RECEIVED = "labware.received"
ORDERED = "order_made"
COMPLETE = "sequencing_complete"


@pytest.fixture(scope="module")
def four_samples(tmp_path_factory):
    """Create four samples in the active study Reef; the retried sample also belongs to Fen."""
    lab = Laboratory(tmp_path_factory.mktemp("studies"))
    lab.study("Reef", programme="water")
    lab.study("Fen", programme="Water ")
    for name in ("retried", "undecided", "stalled", "idle"):
        lab.sample(name)
    for sample in (RETRIED, UNDECIDED, STALLED, IDLE) * 2:
        lab.stock(sample, REEF, "PL1")
    lab.stock(RETRIED, FEN, "PL2")
    lab.sample("unstocked")
    lab.reading(IDLE, "2020-01-01")

    lab.event("sample_manifest.updated", "2025-01-01", study=REEF)
    lab.event(RECEIVED, "2023-01-01", sample=IDLE)
    lab.event(RECEIVED, "2025-01-06", sample=[RETRIED, RETRIED, UNDECIDED, STALLED])
    lab.event(ORDERED, "2025-01-06 00:00:10.9", sample=RETRIED)
    lab.event(ORDERED, "2025-01-06 00:00:40", sample=UNDECIDED)
    lab.event(ORDERED, "2025-01-05", sample=STALLED)
    lab.event(COMPLETE, "2025-01-16", [("result", "failed")], sample=RETRIED)
    for start in ("2025-01-16", "2025-01-20", "2025-02-01", "2025-02-02"):
        lab.event("sequencing_start", start, sample=RETRIED)
    lab.event(COMPLETE, "2025-02-01", [("Result", "PASSED")], sample=[RETRIED, RETRIED])
    lab.event(COMPLETE, "2025-01-26 23:00", [("result", "pending")], sample=UNDECIDED)

    passed_run = lab.run("2025-02-01")
    failed_run = lab.run("2025-01-16", qc_seq=0)
    loading = lab.loading(RETRIED, REEF)
    lab.product(loading, failed_run, 100, 100)
    lab.product(loading, passed_run, 1, 2, paths=[None])
    lab.product(loading, passed_run, 10, 20, paths=[""])
    lab.product(lab.loading(IDLE, REEF), passed_run, 4, None)
    return lab.save()


def test_funnel_counts_stages_independently(spark, four_samples):
    funnel_df = studies.study_stage_funnel(spark, four_samples)

    rows = {
        (study, stage): tuple(rest) for study, stage, *rest in sorted_rows(funnel_df)
    }
    assert len(rows) == 14
    assert rows[REEF, RECEIVED] == (
        4,
        3,
        parse_time("2025-01-06"),
        parse_time("2025-01-06"),
    )
    assert rows[REEF, "library_start"] == (4, 0, None, None)
    assert rows[REEF, COMPLETE] == (
        4,
        2,
        parse_time("2025-01-16"),
        parse_time("2025-02-01"),
    )
    assert rows[FEN, "sequencing_start"] == (
        1,
        1,
        parse_time("2025-01-16"),
        parse_time("2025-02-02"),
    )


def test_sample_can_count_as_both_passed_and_failed(spark, four_samples):
    assert sorted_rows(studies.study_sequencing_outcomes(spark, four_samples)) == [
        (REEF, 2, 1, 1, 1, 1),
        (FEN, 1, 1, 1, 1, 0),
    ]


def test_turnaround_excludes_negative_durations(spark, four_samples):
    assert sorted_rows(studies.stage_turnaround_by_study(spark, four_samples)) == [
        (REEF, RECEIVED, ORDERED, 2, 25.0, 10, 40),
        (REEF, "sequencing_start", COMPLETE, 1, 0.0, 0, 0),
        (FEN, RECEIVED, ORDERED, 1, 10.0, 10, 10),
        (FEN, "sequencing_start", COMPLETE, 1, 0.0, 0, 0),
    ]


def test_rollup_counts_shared_sample_once(spark, four_samples):
    assert sorted_rows(studies.programme_progress_rollup(spark, four_samples)) == [
        ("all", None, None, 4, 3, 2),
        ("programme", "Water ", None, 4, 3, 2),
        ("study", "Water ", FEN, 1, 1, 1),
        ("study", "water", REEF, 4, 3, 2),
    ]


def test_population_gap_counts_each_sample_once_by_inclusion_criteria(
    spark, four_samples
):
    assert sorted_rows(studies.report_population_gap(spark, four_samples)) == [
        (False, False, False, False, False, False, 1),
        (True, False, True, True, False, False, 1),
        (True, True, True, False, True, True, 3),
    ]


def test_delivery_gaps_count_only_passed_lanes(spark, four_samples):
    assert sorted_rows(studies.study_delivery_gaps(spark, four_samples)) == [
        (REEF, 3, 2, 7, 1)
    ]


def test_reconciles_event_log_and_warehouse_verdicts(spark, four_samples):
    assert sorted_rows(sequencing_verdict_reconciliation(spark, four_samples)) == [
        (RETRIED, 2, 2, "both", "both", True),
        (UNDECIDED, 1, 0, "undecided", "none", False),
        (IDLE, 0, 1, "none", "passed", False),
    ]


def test_stalled_sample_furthest_stage_can_differ_from_latest(spark, four_samples):
    stalled_df = progress.stalled_samples(spark, four_samples)

    assert sorted_rows(stalled_df) == [
        (STALLED, ORDERED, parse_time("2025-01-06"), 380)
    ]


def test_detects_skipped_and_out_of_order_stages(spark, four_samples):
    result_df = progress.stage_order_violations(spark, four_samples)

    assert sorted_rows(
        result_df.where(result_df.stage != RECEIVED), "subject_id", "stage", "problem"
    ) == [
        (RETRIED, "sequencing_start", "skipped"),
        (UNDECIDED, COMPLETE, "skipped"),
        (STALLED, ORDERED, "backwards"),
    ]


def test_weeks_start_on_monday(spark, four_samples):
    weekly_rows = sorted_rows(progress.weekly_stage_throughput(spark, four_samples))

    orders_by_week = {
        week: tuple(rest) for stage, week, *rest in weekly_rows if stage == ORDERED
    }
    assert len(weekly_rows) == 735
    assert orders_by_week[date(2024, 12, 30)] == (1, 1, 0.25)
    assert orders_by_week[date(2025, 1, 6)] == (2, 3, 0.75)
    assert orders_by_week[date(2025, 1, 27)] == (0, 3, 0.5)


def test_work_in_progress_never_reverts_to_earlier_stage(spark, four_samples):
    daily_rows = sorted_rows(progress.daily_work_in_progress(spark, four_samples))

    nonempty_stages = [
        row[1:] for row in daily_rows if row[0] == date(2025, 1, 17) and row[2]
    ]
    assert len(daily_rows) == 5110
    assert nonempty_stages == [
        (RECEIVED, 1, 747.0),
        (ORDERED, 2, 11.5),
        (COMPLETE, 1, 1.0),
    ]


def test_survival_curve_keeps_unfinished_sample_in_risk_set(spark, four_samples):
    assert sorted_rows(progress.time_to_result_curve(spark, four_samples)) == [
        (date(2025, 1, 1), 10, 3, 1, pytest.approx(2 / 3)),
        (date(2025, 1, 1), 20, 2, 1, pytest.approx(1 / 3)),
    ]


def test_counts_retries_after_failure_up_to_and_including_recovery(spark, four_samples):
    result_df = progress.resequencing_after_failure(spark, four_samples)

    assert sorted_rows(result_df) == [
        (RETRIED, 1, parse_time("2025-01-16"), parse_time("2025-02-01"), 2)
    ]


def test_detects_plates_added_changed_and_removed_over_a_month(spark, lab):
    study = lab.study("A")
    added, changed, removed, unchanged = (
        lab.sample(name, study, name) for name in "ACRS"
    )
    lab.event(
        "sample_manifest.updated",
        "2025-01-01",
        sample=[changed, unchanged],
        study=study,
    )
    lab.event(RECEIVED, "2024-01-01", sample=removed)
    lab.event(RECEIVED, "2025-06-01", logged="2026-01-01", sample=added)
    lab.event(COMPLETE, "2026-01-02", sample=changed)

    assert sorted_rows(plate_report_changes(spark, lab.save())) == [
        ("A", "added", None),
        ("C", "changed", "sequencing_qc_complete_first,sequencing_qc_complete_last"),
        ("R", "removed", None),
    ]
