"""Tests for the billing reports, using cases small enough to verify by hand."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lanewise import Period, ReportingArea, Sources
from lanewise.operators.billing import billable_rows, join_stock_plates
from lanewise.plans import billing, finance, runs
from tests.comparison import sorted_rows
from tests.laboratory import Laboratory, parse_time

PERIOD = Period(datetime(2026, 6, 15, 12))
CHARGE = ("total", "num_samples", "q20yield")


@pytest.fixture(scope="module")
def one_lane(tmp_path_factory):
    """Create a failed lane with three customer samples (one on two plates) and a control."""
    lab = Laboratory(tmp_path_factory.mktemp("billing"))
    study_a = lab.study("A")
    study_b = lab.study("B")
    control_study = lab.study("heron phix ")
    run = lab.run("2025-03-01", qc_seq=0, rp__sbs_consumable_version="3")
    lab.product(
        lab.loading(lab.sample("a", study_a, "PL1", "PL2"), study_a), run, 10, 20
    )
    lab.product(lab.loading(lab.sample("b", study_a, "PL1"), study_a), run, 40, None)
    lab.product(lab.loading(lab.sample("c"), study_b), run, 5, 5)
    lab.product(lab.loading(lab.sample("d"), control_study), run, 1, 1)
    return lab.save()


def test_report_v1_rounds_each_share_before_summing(spark, one_lane):
    report = billing.billing_report_v1(spark, one_lane, PERIOD)

    assert sorted_rows(report, "study_name", "qc_outcome", *CHARGE) == [
        ("A", "failed", 0.6666666666, 2, 30.0),
        ("B", "failed", 0.3333333333, 1, 10.0),
    ]
    assert sorted_rows(
        spark.sql("SELECT DISTINCT `v1/1.5` FROM billing_report_v1")
    ) == [("v1.5",)]


def test_report_v2_counts_sample_once_per_stock_row_and_is_sorted(spark, one_lane):
    report = billing.billing_report_v2(spark, one_lane, PERIOD)

    assert report.select("study_name", "stock_plate_barcode", *CHARGE).collect() == [
        ("A", "PL1", 0.5, 2, 30.0),
        ("A", "PL2", 0.25, 1, 30.0),
        ("B", None, 0.25, 1, 10.0),
    ]
    assert "v1/1.5" in spark.table("billing_report_v2").columns


def test_lane_shares_report_rounding_remainder(spark, one_lane):
    assert sorted_rows(billing.lane_shares(spark, one_lane, PERIOD)) == [
        ("L1", 3, 1, Decimal("0.3333333333"), Decimal("0.0000000001"))
    ]


def test_export_is_partitioned_by_month_and_overwrites_previous_export(spark, one_lane):
    export = ReportingArea(spark, one_lane).export("billing")

    assert billing.billing_export_files(spark, one_lane, PERIOD).count() == 3
    [file] = Path(export.path).glob("billing_month=2025-03/*.csv")
    assert file.read_text().startswith("platform,project_cost_code,study_id,")

    assert billing.billing_export_files(
        spark, one_lane, Period(datetime(2030, 1, 1))
    ).isEmpty()
    assert not list(Path(export.path).rglob("*.csv"))


def test_stock_plate_join_splits_skewed_key_across_partitions(spark, lab, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    study, run = lab.study("A"), lab.run("2025-03-01")
    skewed_sample = lab.sample("hot", study, *(f"PL{number}" for number in range(4999)))
    for sample in (skewed_sample, lab.sample("unstocked")):
        lab.product(lab.loading(sample, study), run)
    site = lab.save()
    src = Sources(spark, site)

    joined_df = join_stock_plates(src, billable_rows(src, PERIOD)).select(
        "stock_plate_barcode"
    )
    partition_sizes = Counter(
        partition
        for _, partition in joined_df.withColumn(
            "task", F.spark_partition_id()
        ).collect()
    )

    assert partition_sizes.total() == 5000 and max(partition_sizes.values()) < 2000
    totals = sorted_rows(billing.billing_report_v2(spark, site, PERIOD), "total")
    assert totals == [(0.0002,)] * 5000


def test_rerun_lane_is_billed_once_and_lists_both_kits(spark, lab):
    study = lab.study("A")
    flowcell_ids = [lab.loading(lab.sample("a"), study), lab.loading(999, study)]
    for completed_at, cycles in (("2025-04-01", 151), ("2025-03-01", 75)):
        run = lab.run(completed_at, rp__read1_number_of_cycles=cycles)
        for flowcell_id in flowcell_ids:
            lab.product(flowcell_id, run)
    site = lab.save()
    columns = ("total", "num_samples", "read1", "qc_complete_date")

    report_v1 = billing.billing_report_v1(spark, site, PERIOD)
    report_v2 = billing.billing_report_v2(spark, site, PERIOD)

    assert sorted_rows(report_v1, *columns) == [(1.0, 2, 75, parse_time("2025-03-01"))]
    assert sorted_rows(report_v2, *columns) == [
        (1.0, 1, "151;75", parse_time("2025-03-01"))
    ]


def test_cutoff_date_is_not_billed(spark, lab):
    lab.run("2024-06-15 23:00")
    midnight_run = lab.run("2024-06-16 00:00")
    reopened_run = lab.run("2024-01-01", "2025-01-01", "2025-01-01", "2025-02-01")

    assert sorted_rows(runs.run_first_qc_complete(spark, lab.save(), PERIOD)) == [
        (midnight_run, parse_time("2024-06-16"), 1),
        (reopened_run, parse_time("2025-01-01"), 2),
    ]


def test_billed_and_unbilled_products_are_disjoint_and_exhaustive(spark, messy_tables):
    def collect_product_ids(df):
        return {row.id_iseq_product for row in df.select("id_iseq_product").collect()}

    billed_ids = collect_product_ids(billing.billable_products(spark, messy_tables))
    unbilled_ids = collect_product_ids(finance.unbilled_products(spark, messy_tables))

    assert not billed_ids & unbilled_ids
    assert billed_ids | unbilled_ids == collect_product_ids(
        spark.read.parquet(f"{messy_tables}/iseq_product_metrics.parquet")
    )


def reagent(name):
    return f"<ConsumableInfo><Type>Reagent</Type><Name>{name}</Name></ConsumableInfo>"


# Synthetic run XML documents, each with its expected status, kit type and cycle number.
# Several are deliberately malformed or malicious.
DOCUMENTS = [
    (
        f"<R>{reagent('10B Kit 300c')}<D>{reagent('25B Kit 100c')}</D></R>",
        "valid",
        "10B",
        "100c",
    ),
    (reagent("A&amp;B &#233;"), "valid", "A&B", "é"),
    (
        f"<R xmlns='urn:x'><!-- {reagent('no')} -->{reagent('<![CDATA[<a> b]]>')}</R>",
        "valid",
        "<a>",
        "b",
    ),
    (
        f"<?xml version='1.0' encoding='utf-16'?><R>{reagent('µ 1')}</R>\n",
        "valid",
        "µ",
        "1",
    ),
    (f"<R>{reagent('')}{reagent('x y')}</R>", "valid", "x", "y"),
    (reagent("x").replace("Reagent", "reagent"), "valid", "", ""),
    (
        "<!DOCTYPE R [<!ENTITY e SYSTEM 'file:///etc/hostname'>]>" + reagent("&e;"),
        "valid",
        "",
        "",
    ),
    ("<R>" * 5000 + reagent("deep") + "</R>" * 5000, "valid", "deep", "deep"),
    (None, "missing", None, None),
    ("", "malformed", None, None),
    (f"<R>{reagent('x')}", "malformed", None, None),
    (reagent("x") + "text", "malformed", None, None),
    (reagent("x") * 2, "malformed", None, None),
    (reagent("a & b"), "malformed", None, None),
]


def test_run_xml_is_parsed_and_malformed_documents_are_quarantined(spark, lab):
    for document, *_ in DOCUMENTS:
        lab.run(run_parameters_xml=document)
    site = lab.save()

    validation_df = runs.run_xml_validation(spark, site)
    details_df = runs.lane_kit_details(spark, site).join(validation_df, "id_run")

    actual = sorted_rows(
        details_df, "id_run", "status", "kit_type", "cycle_number", "custom_primer_used"
    )
    assert [row[1:] for row in actual] == [(*case[1:], "No") for case in DOCUMENTS]
    quarantined_df = (
        ReportingArea(spark, site).quarantine("malformed_run_xml").current().rows
    )
    assert [document for _, document in sorted_rows(quarantined_df)] == [
        document for document, status, *_ in DOCUMENTS if status == "malformed"
    ]
