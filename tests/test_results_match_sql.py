"""Verify that every job with an exact result returns the same rows as its reference SQL."""

import pytest

from lanewise.plans import billing, progress, quality
from lanewise.plans.runs import run_status_intervals
from lanewise.plans.tracing import labware_ancestry, pooling_components
from lanewise.streaming.feeds import stream_event_role_join, stream_hourly_activity
from tests.comparison import assert_same_rows, run_sql
from tests.laboratory import Laboratory
from tests.side_by_side import run_cases_concurrently
from tests.statements import BATCH_JOBS, get_reference_sql

EMPTY_INPUT_SENSITIVE_JOBS = [
    billing.billing_export_files,
    progress.weekly_stage_throughput,
    quality.source_namespace_load,
    quality.broken_link_audit,
    quality.report_constraint_check,
    labware_ancestry,
    pooling_components,
    stream_event_role_join,
]

# Minimum result row count for a meaningful comparison on each dataset.
MIN_EXPECTED_ROWS = {"messy": 1, "empty": 0}


def assert_job_matches_sql(spark, job, input_dir):
    expected = run_sql(get_reference_sql(job), input_dir)
    assert_same_rows(job(spark, input_dir).toArrow(), expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def checked_rows(request, spark, messy_tables, tmp_path_factory):
    input_dirs = {
        "messy": messy_tables,
        "empty": Laboratory(tmp_path_factory.mktemp("empty")).save().events,
    }
    return run_cases_concurrently(
        request,
        lambda job, tables: assert_job_matches_sql(spark, job, input_dirs[tables]),
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        *((job, "messy") for job in BATCH_JOBS),
        *((job, "empty") for job in EMPTY_INPUT_SENSITIVE_JOBS),
    ],
)
def test_job_matches_reference_sql(checked_rows, job, tables):
    assert checked_rows[job, tables].result() >= MIN_EXPECTED_ROWS[tables]


@pytest.fixture(scope="module")
def checked_examples(request, spark, data_dir):
    return run_cases_concurrently(
        request, lambda job: assert_job_matches_sql(spark, job, data_dir / "sf0.01")
    )


@pytest.mark.parametrize(
    "job",
    [progress.daily_work_in_progress, run_status_intervals, stream_hourly_activity],
)
def test_job_matches_reference_sql_in_dst_time_zone(
    spark, messy_tables, configure, job
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_job_matches_sql(spark, job, messy_tables)
