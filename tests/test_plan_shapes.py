"""Tests for the physical plan properties that the reports need in order to scale."""

import re

import pytest

from lanewise.plans import billing, event_log, finance, nightly, sample_flowcell
from lanewise.plans.plate_report import (
    per_plate_report_refresh,
    plate_dashboard_extract,
    plate_report_changes,
)
from lanewise.plans.quality import resent_event_groups
from lanewise.plans.studies import study_stage_funnel
from lanewise.plans.tracing import labware_ancestry
from lanewise.streaming.feeds import stream_event_role_join


@pytest.fixture
def plan_of(spark, messy_tables, configure, capsys, written_plans):
    """Return a function that explains every job step as if tables were too large to broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(job):
        job(spark, messy_tables).explain()
        return "".join([*written_plans, capsys.readouterr().out])

    return explain


def find_scans(plan, table):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


def get_downstream_steps(plan, scan):
    """Return the plan operators downstream of a scan, in execution order."""
    steps, depth = [], len(plan)
    for line in reversed(plan[: plan.index(scan) + 1].splitlines()):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            steps.append(line[indent:])
            depth = indent
    return "\n".join(steps)


def get_shuffle_keys(plan, table):
    """Return the first partition key of each shuffle downstream of the table's only scan."""
    [scan] = find_scans(plan, table)
    return re.findall(
        r"Exchange hashpartitioning\((\w+)", get_downstream_steps(plan, scan)
    )


def assert_plan_scales(plan):
    for step in ("Cartesian", "NestedLoop", "Expand", "Window", "BatchEval"):
        assert step not in plan
    assert plan.count("BroadcastExchange") == plan.count("type_dictionary.parquet")
    single_partition_inputs = re.findall(r"SinglePartition.*\n(.*)", plan)
    assert all(
        "keys=[], functions=[partial_min(event_id" in step
        for step in single_partition_inputs
    )


def assert_filtered_before_aggregation(plan):
    for table in ("qc_result", "iseq_flowcell", "iseq_product_metrics"):
        assert find_scans(plan, table)
        for scan in find_scans(plan, table):
            assert (
                "LeftSemi" in get_downstream_steps(plan, scan).partition("Aggregate")[0]
            )


def test_nightly_refresh_scans_roles_once_and_aggregates_only_its_cohorts(plan_of):
    plan = plan_of(nightly.run_refreshes)

    [roles_scan] = find_scans(plan, "event_roles")
    assert re.search(r"event_id#\d+L >= Subquery", roles_scan)
    assert_plan_scales(plan)
    assert_filtered_before_aggregation(plan)


@pytest.mark.parametrize("job", [sample_flowcell.sample_flowcell_report])
def test_on_demand_reports_aggregate_only_their_cohorts(plan_of, job):
    plan = plan_of(job)

    assert len(find_scans(plan, "event_roles")) == 1
    assert_plan_scales(plan)
    assert_filtered_before_aggregation(plan)


@pytest.mark.parametrize(
    ("job", "parses"),
    [
        (billing.billing_report_v1, 1),
        (billing.billing_report_v2, 1),
        (billing.billable_products, 0),
    ],
)
def test_billing_scans_products_once_and_never_shuffles_run_xml(plan_of, job, parses):
    plan = plan_of(job)

    assert_plan_scales(plan)
    assert len(find_scans(plan, "iseq_product_metrics")) == 1
    assert plan.count("ArrowEvalPython") == parses
    [runs_scan] = find_scans(plan, "iseq_run")
    assert ("run_parameters_xml" in runs_scan) == parses
    before_shuffle, _, after_shuffle = get_downstream_steps(plan, runs_scan).partition(
        "Exchange"
    )
    assert before_shuffle.count("ArrowEvalPython") == parses
    assert "run_parameters_xml" not in before_shuffle.splitlines()[-1] + after_shuffle


def test_roles_are_partially_aggregated_before_shuffle_by_subject(plan_of):
    plan = plan_of(study_stage_funnel)

    [roles_scan] = find_scans(plan, "event_roles")
    before_shuffle, shuffle, _ = get_downstream_steps(plan, roles_scan).partition(
        "Exchange hashpartitioning(subject_id"
    )
    assert shuffle and "partial_min" in before_shuffle


def test_cutoff_filter_is_pushed_down_and_metadata_column_is_pruned(plan_of):
    plan = plan_of(event_log.sample_milestones)

    assert "GreaterThanOrEqual(occured_at,2024-01-21T12:00)" in plan
    assert "event_metadata" not in plan


def test_top_studies_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(finance.top_studies_per_platform)
    )


def test_roles_are_compared_only_for_events_with_matching_fingerprints(plan_of):
    plan = plan_of(resent_event_groups)

    assert re.search(
        r"Aggregate\(keys=\[event_id#\d+L\], functions=\[partial_min\(hash", plan
    )
    assert re.search(r"keys=\[event_type_id#\d+L, occured_at#\d+, extremes#\d+\]", plan)


def test_jobs_use_small_advisory_partition_size_unless_overridden(spark, messy_tables):
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(size_key, "1g")

    for session in (default_session, tuned_session):
        resent_event_groups(session, messy_tables)

    assert (default_session.conf.get(size_key), tuned_session.conf.get(size_key)) == (
        "16m",
        "1g",
    )


def test_billing_export_aggregation_reuses_lane_join_partitioning(plan_of):
    plan = plan_of(billing.billing_export_files)

    assert get_shuffle_keys(plan, "iseq_product_metrics") == [
        "id_iseq_flowcell_tmp",
        "id_run",
    ]
    assert "merge_collect_set" not in plan


def test_nightly_refresh_shuffles_roles_before_pivoting_by_subject(plan_of):
    plan = plan_of(nightly.run_refreshes)

    assert get_shuffle_keys(plan, "event_roles") == ["event_id"]
    pivot_parents = re.findall(
        r"(.*)\n.*Aggregate\(keys=\[subject_id.*partial_min\(CASE", plan
    )
    assert pivot_parents and not any("Exchange" in step for step in pivot_parents)


def test_plate_sample_aggregates_exclude_study_details_and_product_ids(plan_of):
    plan = plan_of(plate_report_changes)

    sample_aggregates = "".join(re.findall(r"Aggregate\(keys?=\[id_sample_tmp.*", plan))
    assert (
        "labware_human_barcode" in sample_aggregates
        and "bait_name" in sample_aggregates
    )
    assert "faculty_sponsor" not in sample_aggregates
    assert not re.search(r"product#\d+[,)]", sample_aggregates)


def test_stage_times_use_one_hash_aggregate_in_join_tasks(plan_of):
    plan = plan_of(event_log.sample_stage_times)

    [roles_scan] = find_scans(plan, "event_roles")
    after_join = get_downstream_steps(plan, roles_scan).partition("SortMergeJoin")[2]
    assert after_join.partition("Exchange")[0].count("HashAggregate") == 1


def test_stream_join_uses_sort_merge_join_without_hash_aggregate(plan_of):
    plan = plan_of(stream_event_role_join)

    assert "SortMergeJoin" in plan and "HashAggregate" not in plan


def test_ancestry_broadcasts_only_type_dictionary_despite_high_threshold(
    plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})

    plan = plan_of(labware_ancestry)

    assert plan.count("BroadcastExchange") == plan.count("type_dictionary.parquet")


@pytest.mark.parametrize("job", [per_plate_report_refresh, plate_dashboard_extract])
def test_stock_is_not_broadcast_when_joined_to_few_studies(
    spark, lab, configure, written_plans, job
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    study = lab.study("A")
    samples = [lab.sample(str(i), study, f"PL{i}") for i in range(1000)]
    lab.event("sample_manifest.updated", "2025-01-02", sample=samples, study=study)

    assert job(spark, lab.save()).count() == 1000

    [plan] = [plan for plan in written_plans if find_scans(plan, "stock_resource")]
    [stock_scan] = find_scans(plan, "stock_resource")
    assert "BroadcastExchange" not in get_downstream_steps(plan, stock_scan)


@pytest.mark.parametrize(
    "job", [plate_dashboard_extract, sample_flowcell.sample_flowcell_report]
)
def test_sample_and_flowcell_joins_use_sort_merge_despite_high_threshold(
    plan_of, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})

    joins = re.findall(
        r"(\w+Join) \[(?:id_sample_tmp|id_iseq_flowcell_tmp)#", plan_of(job)
    )

    assert set(joins) == {"SortMergeJoin"}


@pytest.mark.parametrize("job", [plate_dashboard_extract])
def test_semi_join_filter_keys_are_never_broadcast(plan_of, configure, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})

    joins = re.findall(r"(\w+Join) \[(?:id_\w+|subject_id)#.* LeftSemi", plan_of(job))

    assert set(joins) == {"SortMergeJoin"}


def test_flat_event_log_adds_string_columns_after_last_shuffle(plan_of):
    plan = plan_of(event_log.flat_event_log)

    assert get_shuffle_keys(plan, "event_roles") == ["event_id", "subject_id", "month"]
    [roles_scan] = find_scans(plan, "event_roles")
    before_last_shuffle = get_downstream_steps(plan, roles_scan).rpartition("Exchange")[
        0
    ]
    assert not re.search(r"hex\(|event_type#|role_type#", before_last_shuffle)
