"""Tests for persistent views and fixed export directories from a consumer's perspective."""

import csv
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from lanewise.period import DEFAULT_PERIOD
from lanewise.plans import billing, handover
from lanewise.plans.plate_report_sql import PER_PLATE_REPORT_REFRESH
from lanewise.plans.sample_flowcell import sample_flowcell_report
from lanewise.sources.exports import Export
from lanewise.sources.files import Folder
from lanewise.sources.reporting import ReportingArea
from tests.comparison import sorted_rows


def test_landed_files_use_zstd_compression(spark, lab):
    landed = (
        ReportingArea(spark, lab.save())
        .landed("event_roles")
        .replace(spark.range(0, 9, 1, 1))
    )

    [file] = landed.rows.inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_views_reflect_new_load_without_redeployment(spark, lab):
    study = lab.study("A")
    sample = lab.sample("1", study, "PL1")
    lab.event("sample_manifest.updated", "2025-01-02", sample=sample, study=study)
    run = lab.run("2025-02-01")
    product = lab.product(lab.loading(sample, study), run)
    lab.add("iseq_run_lane_metrics", 1, run, 1, None, "FC", 1)
    lab.add("iseq_run_lane_metrics", 2, run, 1, None, "FC", 0)
    lab.add("seq_product_irods_locations", 1, product, "/moved")

    profiles_df = handover.reporting_views_deploy(spark, lab.save())

    column_stats = {row[:3]: row[3:] for row in sorted_rows(profiles_df)}

    def get_stats_per_load(view, column):
        return [column_stats[load, view, column] for load in (1, 2)]

    assert len(column_stats) == 2 * (23 + 23 + 19 + 35)
    assert get_stats_per_load("billing_report_view", "qc_outcome") == [
        (1, 0, 1),
        (2, 0, 2),
    ]
    assert get_stats_per_load("billing_report_view_v2", "v1/1.5") == [
        (1, 1, 0),
        (2, 2, 0),
    ]
    assert get_stats_per_load("billing_report_view_v2", "total") == [
        (1, 0, None),
        (2, 0, None),
    ]
    assert get_stats_per_load("sample_flowcell_view", "instrument_model") == [
        (1, 0, 1),
        (1, 1, 0),
    ]
    assert get_stats_per_load("sample_tracking_view", "irods_root_collections") == [
        (1, 1, 0),
        (1, 0, 1),
    ]


def read_raw_rows(folder):
    """Read all CSV rows under a directory without this library, as an external consumer would."""
    files = sorted(Path(folder).rglob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


@pytest.fixture
def ageing(lab):
    """Create three studies billed in different months, which age out of the lookback in turn."""
    billing_dates = {
        "December": "2023-12-25",
        "January": "2024-01-25",
        "March": "2024-03-01",
    }
    for name, billing_date in billing_dates.items():
        study = lab.study(name)
        sample = lab.sample(name, study, f"plate of {name}")
        lab.event("sample_manifest.updated", billing_date, sample=sample, study=study)
        lab.event("library_start", "2025-01-01", sample=sample)
        lab.product(lab.loading(sample, study, lane=name), lab.run(billing_date))
    return lab.save()


def test_export_directory_contains_only_latest_delivery(spark, ageing, tmp_path):
    export_dirs = {"billing": f"{tmp_path}/finance", "plates": f"{tmp_path}/board"}
    env = replace(ageing, exports=export_dirs)

    for period in (DEFAULT_PERIOD.months_earlier(1), DEFAULT_PERIOD):
        assert (
            dict(sorted_rows(handover.deliver_exports(spark, env, period)))
            == env.exports
        )

    for folder in env.exports.values():
        assert sorted(row["study_name"] for row in read_raw_rows(folder)) == [
            "January",
            "March",
        ]
    partitions = sorted(path.name for path in tmp_path.glob("finance/billing_month=*"))
    assert partitions == ["billing_month=2024-01", "billing_month=2024-03"]


def test_interrupted_delivery_leaves_exports_unchanged(spark, ageing):
    assert sorted_rows(handover.export_handover(spark, ageing)) == [
        ("billing", "2024-01", "id-January", 1, 1, 1.0),
        ("billing", "2024-03", "id-March", 1, 1, 1.0),
        ("plates", None, "id-January", 1, 1, None),
        ("plates", None, "id-March", 1, 1, None),
    ]


def test_failed_publish_rolls_back_to_previous_delivery(spark, tmp_path):
    export = Export(spark, f"{tmp_path}/numbers")
    export.replace(spark.range(1))

    with pytest.raises((OSError, Py4JJavaError)):
        export.publish(Folder(spark, f"{tmp_path}/no such draft"))

    assert read_raw_rows(export.path) == [{"id": "0"}]


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "home").mkdir()
    (tmp_path / "home" / "thesis.txt").write_text("only copy")

    with pytest.raises(FileExistsError, match="not an earlier delivery"):
        Export(spark, f"{tmp_path}/home").replace(spark.range(1))

    assert [file.name for file in (tmp_path / "home").iterdir()] == ["thesis.txt"]
