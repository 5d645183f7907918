"""Tests for financial statements, checks and the ledger, using cases verifiable by hand."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from lanewise.plans import explanations, finance
from lanewise.plans.ledger import billing_ledger_close
from tests.comparison import sorted_rows
from tests.laboratory import Laboratory

ALDER, BIRCH = 901, 902


@pytest.fixture(scope="module")
def two_lanes(tmp_path_factory):
    """Create lane 1, run in March and April with one sample per study, and lane 2 with no yield."""
    lab = Laboratory(tmp_path_factory.mktemp("finance"))
    lab.add("studies", ALDER, "a", None, "Alder")
    lab.add("studies", BIRCH, "b", None, "Birch")
    multi_stock_sample = lab.sample("1", ALDER, "PL1", "PL1", "PL2")
    alder_flowcell_id = lab.loading(multi_stock_sample, ALDER, "L1", cost_code="ca")
    birch_flowcell_id = lab.loading(lab.sample("2"), BIRCH, "l1 ", cost_code=None)
    control_flowcell_id = lab.loading(lab.sample("3"), lab.study("Comp PhiX"), "L1")
    for run in (lab.run("2025-03-31 23:59"), lab.run("2025-04-01", model="NOVASEQ")):
        lab.product(alder_flowcell_id, run, 20, 10)
        lab.product(birch_flowcell_id, run, 10, -4)
        lab.product(control_flowcell_id, run, 500, 500)
    lane2_flowcell_id = lab.loading(None, ALDER, "L2", cost_code="CA")
    lab.product(lane2_flowcell_id, lab.run("2025-04-30"), None, 0)
    return lab.save()


def test_lane_run_in_two_months_is_split_across_both(spark, two_lanes):
    assert sorted_rows(finance.cost_code_monthly_lanes(spark, two_lanes)) == [
        (date(2025, 3, 1), None, "NovaSeq", Decimal("0.25"), 1, 1),
        (date(2025, 3, 1), "ca", "NovaSeq", Decimal("0.25"), 1, 1),
        (date(2025, 4, 1), None, "NOVASEQ", Decimal("0.25"), 1, 1),
        (date(2025, 4, 1), "CA", "NOVASEQ", Decimal("1.25"), 2, 1),
    ]


def test_top_study_fraction_is_relative_to_platform_total(spark, two_lanes):
    top_studies_df = finance.top_studies_per_platform(spark, two_lanes, places=1)

    assert sorted_rows(top_studies_df) == [("NOVASEQ", 1, ALDER, Decimal("1.5"), 0.75)]


def test_yield_weighted_billing(spark, two_lanes):
    assert sorted_rows(finance.yield_weighted_billing(spark, two_lanes)) == [
        (ALDER, 3, 1.5, 1.75),
        (BIRCH, 2, 0.5, 0.25),
    ]


def test_reconciliation_shows_charge_differences_from_stock_rows(spark, two_lanes):
    assert sorted_rows(finance.billing_version_reconciliation(spark, two_lanes)) == [
        ("a", "CA", Decimal("1.5"), Decimal("1.75"), Decimal("0.25")),
        ("b", None, Decimal("0.5"), Decimal("0.25"), Decimal("-0.25")),
    ]


def test_unbilled_product_reports_first_matching_reason(spark, lab):
    run, study = lab.run("2024-01-22"), lab.study("A")
    lab.product(lab.loading(1, study), run)
    expected_reasons = {
        lab.product(None, None): "unknown_run",
        lab.product(None, lab.run(None)): "not_qc_complete",
        lab.product(None, lab.run("2024-01-21 23:59", lanes=[])): "aged_out",
        lab.product(
            None, lab.run("2020-01-01", "2025-01-01", lanes=None)
        ): "unknown_lane",
        lab.product(999, run): "no_flowcell_row",
        lab.product(lab.loading(1, lab.study(None), None), run): "no_study_name",
        lab.product(lab.loading(1, lab.study("HERON PHIX "), None), run): "control",
        lab.product(lab.loading(1, study, None), run): "no_lane_id",
    }

    unbilled_df = finance.unbilled_products(spark, lab.save())

    assert (
        dict(sorted_rows(unbilled_df, "id_iseq_product", "reason")) == expected_reasons
    )


def test_billing_line_is_mixed_only_when_non_null_values_differ(spark, lab):
    run = lab.run("2025-01-01")
    libraries_by_study = {
        "mixed": ["Exome", "Genome"],
        "alike": ["Exome", "EXOME ", None],
    }
    for name, libraries in libraries_by_study.items():
        study = lab.study(name)
        for library in libraries:
            lab.product(lab.loading(1, study, pipeline_id_lims=library), run)

    mixed_df = explanations.mixed_billing_lines(spark, lab.save())

    columns = ("study_id", "lanes_billed", "mixed_columns")
    assert sorted_rows(mixed_df, *columns) == [("id-mixed", Decimal("0.4"), "library")]


def test_ledger_posts_adjustments_without_rewriting_closed_months(spark, lab):
    def close_ledger(last_close):
        ledger_df = billing_ledger_close(spark, lab.save(), last_close=last_close)
        return [
            (f"{close_date:%y-%m}", f"{month:%y-%m}", *rest)
            for close_date, month, *rest in sorted_rows(ledger_df)
        ]

    study = lab.study("A")
    old_flowcell_id, rerun_flowcell_id = (
        lab.loading(1, study, code, cost_code=code) for code in ("old", "rerun")
    )
    lab.product(old_flowcell_id, lab.run("2022-02-01", "2023-06-15"))
    lab.product(rerun_flowcell_id, lab.run("2024-02-29 23:59"))
    lab.product(rerun_flowcell_id, lab.run("2024-03-01"))
    posted_entries = [
        ("24-02", "22-02", "old", "opening", 1, 1),
        ("24-03", "23-06", "old", "adjustment", 1, 1),
        ("24-03", "24-02", "rerun", "charge", 1, 1),
        ("24-04", "24-02", "rerun", "adjustment", Decimal("-0.5"), Decimal("0.5")),
        ("24-04", "24-03", "rerun", "charge", Decimal("0.5"), Decimal("0.5")),
    ]
    assert close_ledger(datetime(2024, 4, 1)) == posted_entries
    files_before = set(Path(lab.folder, "reporting").rglob("*"))

    # Add a late-arriving product for a month that is already closed.
    lab.product(lab.loading(2, study, "old", cost_code=None), lab.run("2023-06-01"))
    assert close_ledger(datetime(2024, 4, 1)) == posted_entries
    assert set(Path(lab.folder, "reporting").rglob("*")) == files_before
    assert close_ledger(datetime(2024, 6, 1)) == [
        *posted_entries,
        ("24-05", "23-06", None, "adjustment", Decimal("0.5"), Decimal("0.5")),
        ("24-05", "23-06", "old", "adjustment", Decimal("-0.5"), Decimal("0.5")),
    ]
