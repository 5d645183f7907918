"""Tests for the tracking reports, using cases small enough to verify by hand."""

from dataclasses import replace
from datetime import datetime

import pytest

from lanewise import Period, ReportingArea
from lanewise.plans import event_log
from lanewise.plans.explanations import plates_left_out
from lanewise.plans.milestone_table import milestone_table_merge
from lanewise.plans.nightly import run_refreshes
from lanewise.plans.plate_report import (
    per_plate_report_refresh,
    plate_dashboard_extract,
)
from lanewise.plans.sample_flowcell import sample_flowcell_report
from tests.comparison import sorted_rows
from tests.laboratory import TYPE_IDS, Laboratory, parse_time

PERIOD = Period(datetime(2026, 6, 15, 12))


@pytest.fixture(scope="module")
def seven_samples(tmp_path_factory):
    """Create seven samples, each covering one report rule. Study A is active; study B is not."""
    lab = Laboratory(tmp_path_factory.mktemp("tracking"))
    active = lab.study("A", programme="Reefs")
    inactive = lab.study("B", programme="Fens")
    resequenced = lab.sample("1", active, "PL1")
    unmeasured = lab.sample("2", active, "pl1 ")
    stale = lab.sample("3", active, "PL1")
    only_ordered = lab.sample("4", active, "PL2")
    in_inactive_study = lab.sample("10", inactive, "PL3", supplier_name="x" * 300)
    unstocked = lab.sample("6")
    without_events = lab.sample("7", active, "PL1")

    lab.event("sample_manifest.created", "2025-01-01", labware=lab.subject("Pl1"))
    lab.event("sample_manifest.updated", "2025-01-02", sample=resequenced, study=active)
    for event_time in ("2024-01-01", "2025-02-01", "2025-02-05"):
        lab.event(
            "library_start", event_time, sample=[resequenced, resequenced, unstocked]
        )
    lab.event(
        "sequencing_complete", "2025-03-01", [("result", "failed")], sample=resequenced
    )
    lab.event(
        "sequencing_complete", "2025-03-09", [("RESULT", "Passed")], sample=resequenced
    )
    lab.event("library_start", "2025-02-03", sample=unmeasured)
    lab.event("library_start", "2025-01-20", sample=stale)
    metadata = [("library_type", "Standard")]
    lab.event(
        "order_made",
        "2025-04-01",
        metadata,
        sample=only_ordered,
        project=lab.subject("X"),
    )
    lab.event("labware.received", "2025-05-01", sample=in_inactive_study)

    lab.reading(resequenced, "2025-01-10")
    lab.reading(resequenced, "2025-01-12")
    lab.reading(stale, "2023-05-01")
    lab.reading(without_events, "2025-01-08")

    first_loading = lab.loading(resequenced, active, pipeline_id_lims="b")
    lab.product(first_loading, lab.run(model="NovaSeq"), paths=["/b", None, "/a"])
    lab.product(first_loading, lab.run(model="BenchSeq"), paths=["/A", "/c"])
    second_loading = lab.loading(resequenced, inactive, pipeline_id_lims="a")
    lab.product(second_loading, lab.run(model="MiSeq"), paths=["/d"])
    return lab.save()


def test_sample_flowcell_report_excludes_stale_samples_and_inactive_studies(
    spark, seven_samples
):
    sample_flowcell_report(spark, seven_samples, PERIOD)

    columns = ("labware_human_barcode", "qc_early", "qc_late", "instrument_model")
    assert sorted_rows(spark.table("sample_flowcell_report"), *columns) == [
        ("PL1", parse_time("2025-01-08"), parse_time("2025-01-08"), None),
        ("PL1", parse_time("2025-01-10"), parse_time("2025-01-12"), "NovaSeq"),
        ("PL2", None, None, None),
        ("pl1 ", None, None, None),
    ]


def test_per_plate_report_aggregates_samples_and_matches_dashboard_extract(
    spark, seven_samples
):
    [plate] = per_plate_report_refresh(spark, seven_samples, PERIOD).collect()

    def get_stage_metrics(stage):
        return tuple(
            plate[f"{stage}_{suffix}"] for suffix in ("samples", "first", "last")
        )

    assert (plate.manifest_plate_barcode, plate.manifest_created) == (
        "PL1",
        parse_time("2025-01-01"),
    )
    assert get_stage_metrics("order_made") == (0, None, None)
    assert get_stage_metrics("working_dilution") == (
        2,
        parse_time("2025-01-08"),
        parse_time("2025-01-12"),
    )
    assert get_stage_metrics("library_start") == (
        2,
        parse_time("2025-02-01"),
        parse_time("2025-02-05"),
    )
    assert (plate.sequencing_qc_fail_samples, plate.sequencing_qc_pass_samples) == (
        1,
        1,
    )
    assert (plate.library_type, plate.irods_root_collections) == ("b", "/A; /b; /c")
    assert plate_dashboard_extract(spark, seven_samples, refresh=False).collect() == [
        plate
    ]


def test_plates_without_barcode_or_study_id_are_quarantined(spark, lab):
    study = lab.study("A")
    no_id_study = lab.study("B", id_study_lims=None)
    samples = [lab.sample("1", study, "PL1"), lab.sample("2", no_id_study, "PL2")]
    samples.append(lab.sample("3", study, None))
    lab.event(
        "sample_manifest.updated",
        "2025-01-02",
        sample=samples,
        study=[study, no_id_study],
    )
    site = lab.save()

    report_df = per_plate_report_refresh(spark, site, PERIOD)

    key_columns = ("manifest_plate_barcode", "study_id")
    quarantined_df = (
        ReportingArea(spark, site).quarantine("unidentified_plates").current().rows
    )
    assert sorted_rows(report_df, *key_columns) == [("PL1", "id-A")]
    assert sorted_rows(quarantined_df, *key_columns) == [(None, "id-A"), ("PL2", None)]


def test_reports_reason_for_each_excluded_plate(spark, lab):
    active = lab.study("A")
    inactive = lab.study("B")
    no_id_study = lab.study("C", id_study_lims=None)
    lab.stock(999, active, "P1")
    lab.sample("quiet", inactive, "P2")
    lab.reading(lab.sample("stale", active, "P3"), None)
    moved = lab.sample("moved", active, "SHOWN", "P4")
    lab.event("order_made", "2025-01-01", sample=lab.sample("ordered", active, "P5"))
    samples = [moved, lab.sample("anonymous", no_id_study, "P6")]
    lab.event(
        "sample_manifest.updated",
        "2025-01-02",
        sample=samples,
        study=[active, no_id_study],
    )

    assert sorted_rows(plates_left_out(spark, lab.save(), PERIOD)) == [
        ("P1", 1, "unknown_samples"),
        ("P2", 1, "no_active_study"),
        ("P3", 1, "stale_dilution"),
        ("P4", 1, "counted_elsewhere"),
        ("P5", 1, "no_progress"),
        ("P6", 1, "no_study_id"),
    ]


def test_malformed_uuid_is_reported_without_dropping_sample(spark, lab):
    study = lab.study("A")
    sample = lab.sample("1", study, "PL1", uuid_sample_lims="pending")
    lab.event("sample_manifest.updated", "2025-01-02", study=study)
    site = lab.save()

    report_df = sample_flowcell_report(spark, site, PERIOD)

    quarantined_df = (
        ReportingArea(spark, site).quarantine("malformed_sample_uuids").current().rows
    )
    assert sorted_rows(report_df, "id_sample_tmp", "sample_uuid") == [(sample, None)]
    assert sorted_rows(quarantined_df) == [(sample, "pending")]


def test_reporting_window_includes_cutoff_and_future_events(spark, lab):
    event_times = ["2024-06-15 11:59:59.999999", "2024-06-15 12:00", "2030-01-01", None]
    for event_time in event_times:
        lab.event("library_start", event_time, sample=1)

    pairs_df = event_log.sample_event_pairs(spark, lab.save(), PERIOD)

    assert sorted_rows(pairs_df, "occured_at") == [
        (parse_time(event_times[1]),),
        (parse_time(event_times[2]),),
    ]


def test_order_uses_lowest_project_id_even_if_name_is_null(spark, lab):
    projects = [lab.subject(None), lab.subject("Named")]
    metadata = [
        ("library_type", None),
        ("library_type", "b"),
        ("LIBRARY_TYPE ", "B"),
        ("other", "A"),
    ]
    lab.event("order_made", "2025-01-01", metadata, sample=7, project=projects)

    links_df = event_log.sample_order_links(spark, lab.save(), PERIOD)

    assert sorted_rows(
        links_df, "subject_id", "library_type_ordered", "project_name"
    ) == [(7, "B", None)]


def test_milestone_merge_is_incremental_idempotent_and_forward_only(spark, lab):
    unchanged, late, partly_expired, expired, new, linked_later = range(1, 7)
    order_event_id = lab.event(
        "order_made", "2025-03-01", sample=[unchanged, late, partly_expired]
    )
    lab.event("order_made", "2024-06-01", sample=[partly_expired, expired])
    lab.event("order_made", "2025-02-01", logged="2026-06-01", sample=[late, new])
    lab.event("order_made", "2025-01-01", logged="2026-07-01", sample=unchanged)
    site = lab.save()
    columns = ("subject_id", "order_made", "change_kind")
    expected = [
        (unchanged, parse_time("2025-03-01"), "unchanged"),
        (late, parse_time("2025-02-01"), "updated"),
        (partly_expired, parse_time("2025-03-01"), "updated"),
        (new, parse_time("2025-02-01"), "inserted"),
    ]

    assert sorted_rows(milestone_table_merge(spark, site, PERIOD), *columns) == expected
    assert sorted_rows(milestone_table_merge(spark, site, PERIOD), *columns) == expected

    lab.add(
        "event_roles",
        order_event_id,
        linked_later,
        TYPE_IDS["sample"],
        parse_time("2026-07-01"),
    )
    next_month_df = milestone_table_merge(
        spark, lab.save(), Period(datetime(2026, 7, 15))
    )
    changed_rows = sorted_rows(
        next_month_df.where("change_kind <> 'unchanged'"), *columns
    )
    assert changed_rows == [
        (unchanged, parse_time("2025-01-01"), "updated"),
        (linked_later, parse_time("2025-03-01"), "inserted"),
    ]
    with pytest.raises(ValueError, match="cannot move back"):
        milestone_table_merge(spark, site, PERIOD)


def test_flat_event_log_is_partitioned_by_month_and_overwritten_on_rerun(spark, lab):
    sample = lab.subject("S")
    for event_time in ("2023-05-31 23:59", "2025-01-01", "2025-01-20", None):
        lab.event("order_made", event_time, sample=sample)
    site = lab.save()
    event_log.flat_event_log(spark, site)

    stored_df = event_log.flat_event_log(spark, site)

    partitions = {
        path.split("/")[-2].removeprefix("event_month=")
        for path in stored_df.inputFiles()
    }
    assert (stored_df.count(), partitions) == (4, {"2023-05", "2025-01", "undated"})
    recent_df = event_log.recent_flat_events(spark, site, Period(datetime(2027, 1, 10)))
    assert sorted_rows(recent_df, "occured_at") == [(parse_time("2025-01-20"),)]
