"""Streaming jobs end at the batch answer, whatever the arrival order, batches and restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from lanewise import Period, ReportingArea
from lanewise.streaming import boards, feeds, lab_work
from lanewise.streaming.runner import Pace, StreamRunner
from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.laboratory import parse_time
from tests.messy import generate_messy_laboratory
from tests.side_by_side import run_cases_concurrently
from tests.statements import STREAMING_JOBS, get_reference_sql

STREAMED_TABLES = {
    boards.stream_sample_milestones: ["event_roles"],
    boards.stream_run_status_board: ["iseq_run_status"],
    boards.stream_plate_progress: ["lab_events"],
    boards.stream_lane_billing: ["iseq_product_metrics"],
    feeds.stream_event_role_join: ["lab_events", "event_roles"],
    feeds.stream_hourly_activity: ["lab_events"],
    lab_work.stream_labware_sessions: ["lab_events"],
    lab_work.stream_overdue_libraries: ["lab_events"],
}

ONE_FILE_PER_BATCH = Pace(max_bytes_per_batch=1)


def run_with_restart(spark, job, folder):
    """Run a job that is stopped in its second batch, and run it again once the rest has come."""
    lab = generate_messy_laboratory(folder, seed=2)
    undelivered = {table: list(lab.rows[table]) for table in STREAMED_TABLES[job]}

    def deliver(third):
        for table, rows in undelivered.items():
            lab.rows[table] = rows[third::3]
        return lab.save()

    deliver(0)
    site = deliver(1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, site, pace=ONE_FILE_PER_BATCH)
    return job(spark, deliver(2), pace=ONE_FILE_PER_BATCH).toArrow(), site.events


@pytest.fixture(scope="module")
def after_restart(request, spark, tmp_path_factory):
    """Makes each job die once: after a batch has written its tables, but before Spark notes it."""
    run, stopped_areas = StreamRunner.run, set()

    def doomed(apply):
        def apply_and_stop(batch, number):
            apply(batch, number)
            if number == 1:
                raise RuntimeError("stopped by the test")

        return apply_and_stop

    def run_doomed_once(runner, flows):
        if runner.area.path not in stopped_areas:
            stopped_areas.add(runner.area.path)
            flows = {
                name: (rows, doomed(apply)) for name, (rows, apply) in flows.items()
            }
        run(runner, flows)

    root = tmp_path_factory.mktemp("streams")
    with patch.object(StreamRunner, "run", run_doomed_once):
        return run_cases_concurrently(
            request, lambda job: run_with_restart(spark, job, root / job.__name__)
        )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_shuffled_deliveries_with_a_stop_in_between(after_restart, job):
    final, tables = after_restart[(job,)].result()

    expected = run_sql(get_reference_sql(job), tables)
    assert expected.num_rows > 10
    assert_same_rows(final, expected)


def test_a_table_that_is_a_single_file_can_be_streamed(spark, data_dir):
    job = boards.stream_run_status_board
    folder = data_dir / "sf0.001"
    assert_same_rows(
        job(spark, folder).toArrow(), run_sql(get_reference_sql(job), folder)
    )


def test_a_running_stream_picks_up_new_files_of_a_catalog_table(spark, lab):
    lab.run("2025-01-01")
    site = replace(lab.save(), warehouse="catalog:streamed")
    spark.sql("CREATE DATABASE streamed")
    spark.catalog.createTable(
        "streamed.iseq_run_status", f"{site.events}/iseq_run_status.parquet"
    )
    board = ReportingArea(spark, site).keyed_table(
        "live_run_status", "id_run bigint", ["id_run"]
    )

    def wait_for_runs(count):
        deadline = time.monotonic() + 120
        while board.read().count() < count:
            assert time.monotonic() < deadline and not job.done()

    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            boards.stream_run_status_board, spark, site, pace=Pace("1 second")
        )
        try:
            wait_for_runs(1)
            lab.run("2025-02-01")
            lab.save()
            wait_for_runs(2)
        finally:
            for query in spark.streams.active:
                query.stop()

    assert job.result().count() == 2


def test_a_late_event_joins_two_sessions(spark, lab):
    lab.event("labware.received", "2025-01-01 08:00", labware=1)
    lab.event("library_start", "2025-01-01 16:00", labware=1)
    assert lab_work.stream_labware_sessions(spark, lab.save()).count() == 2

    lab.event("order_made", "2025-01-01 12:00", logged="2025-03-01", labware=[1, 1])
    sessions = lab_work.stream_labware_sessions(spark, lab.save())

    assert sorted_rows(sessions) == [
        (1, parse_time("2025-01-01 08:00"), parse_time("2025-01-01 16:00"), 3)
    ]


def get_alerts_table(spark, site):
    columns = "subject_id bigint, event_id bigint"
    key = ["subject_id", "event_id"]
    return ReportingArea(spark, site).keyed_table("overdue_libraries", columns, key)


def test_alerts_are_stored_while_the_stream_runs(spark, lab):
    overdue = lab.event("library_start", "2025-01-01", sample=1)
    lab.event("library_start", "2026-01-20", sample=2)
    site = lab.save()
    alerts = get_alerts_table(spark, site)
    deadline = time.monotonic() + 120

    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            lab_work.stream_overdue_libraries, spark, site, pace=Pace("1 second")
        )
        try:
            while not any(query.lastProgress for query in spark.streams.active):
                assert time.monotonic() < deadline and not job.done()
                time.sleep(0.2)
            assert sorted_rows(alerts.read()) == [(1, overdue)]
        finally:
            for query in spark.streams.active:
                query.stop()


def test_a_batch_of_products_reads_only_its_own_runs_statuses(
    spark, lab, configure, written_plans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    _, run, _ = (lab.run("2025-01-01") for _ in range(3))
    lab.product(lab.loading(1, lab.study("A")), run)

    assert boards.stream_lane_billing(spark, lab.save()).count() == 1

    [scan] = re.findall(
        r"FileScan .*/iseq_run_status\.parquet.*", "".join(written_plans)
    )
    assert f"GreaterThanOrEqual(id_run,{run}), LessThanOrEqual(id_run,{run})" in scan


def test_an_alert_comes_with_time_and_goes_with_a_late_completion(spark, lab):
    def alerts(as_of):
        site = lab.save()
        returned = lab_work.stream_overdue_libraries(spark, site, Period(as_of))
        stored = get_alerts_table(spark, site).read()
        assert sorted_rows(stored) == sorted_rows(returned, *stored.columns)
        return stored.count()

    lab.event("library_start", "2025-01-01", sample=[1, 2])
    assert alerts(datetime(2025, 1, 14)) == 0
    assert alerts(datetime(2025, 1, 15)) == 2

    lab.event("library_complete", "2025-01-15", logged="2025-02-01", sample=1)
    lab.event("library_complete", "2025-01-15 00:00:00.000001", sample=2)
    assert alerts(datetime(2025, 2, 2)) == 1


def test_unusable_events_are_quarantined_with_a_reason(spark, lab):
    lab.event("order_made", "2025-01-01 10:30", logged="2025-01-02 10:30:01")
    lab.event("order_made", None, logged="2025-01-01")
    lab.event("order_made", "2025-01-02", logged="2025-01-01")
    lab.add("lab_events", 99, 12345, parse_time("2025-01-01"), parse_time("2025-01-01"))
    site = lab.save()

    hourly = feeds.stream_hourly_activity(spark, site)

    assert sorted_rows(hourly) == [
        (parse_time("2025-01-01 10:00"), "order_made", 1, 1, 86_401)
    ]
    quarantine = ReportingArea(spark, site).appended_table(
        "quarantined_events", "reason string"
    )
    assert sorted_rows(quarantine.read()) == [
        ("logged_before_it_occurred",),
        ("missing_time",),
        ("unknown_type",),
    ]
