"""Tests that sketch-based estimates stay within their documented error bounds."""

import pytest

from lanewise.plans import estimates
from lanewise.plans.shared_sql import EVENT_LOG_CTES, RUN_CTES, key, seconds, statement
from tests.comparison import run_sql


@pytest.fixture(params=["messy", "example"])
def tables(request, messy_tables, data_dir):
    return messy_tables if request.param == "messy" else data_dir / "sf0.1"


def query_exact_rows(sql, tables):
    return [tuple(row.values()) for row in run_sql(sql, tables).to_pylist()]


def assert_quantiles(result_df, exact_rows, quantiles, tolerance):
    values_by_group = {(key1, key2): values for key1, key2, values in exact_rows}
    rows = result_df.collect()
    assert {row[:2] for row in rows} == values_by_group.keys()
    for key1, key2, count, *quantile_estimates in rows:
        values = values_by_group[key1, key2]
        assert count == len(values) and quantile_estimates == sorted(quantile_estimates)
        for quantile, estimate in zip(quantiles, quantile_estimates, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + tolerance) * count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - tolerance) * count
            )


def test_active_samples(spark, tables):
    sql = statement(
        *EVENT_LOG_CTES,
        """
        monthly AS (
            SELECT DISTINCT event_type, date_trunc('month', occured_at)::DATE AS begun, subject_id
            FROM stage_log
        )""",
        """
        SELECT event_type, shown.begun, count(*) FILTER (monthly.begun = shown.begun),
            count(DISTINCT subject_id)
        FROM (SELECT DISTINCT event_type, begun FROM monthly) shown JOIN monthly USING (event_type)
        WHERE monthly.begun BETWEEN shown.begun - INTERVAL 11 MONTH AND shown.begun
        GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    rows = sorted(estimates.approx_active_samples(spark, tables).collect())

    for row, exact_row in zip(rows, query_exact_rows(sql, tables), strict=True):
        assert row[:2] == exact_row[:2]
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_turnaround_quantiles(spark, tables):
    sql = statement(
        *EVENT_LOG_CTES,
        """
        firsts AS (
            SELECT subject_id, event_type, stage_no, min(occured_at) AS first_at
            FROM recent_log GROUP BY ALL
        )""",
        f"""
        SELECT later.event_type, date_trunc('quarter', receipt.first_at)::DATE,
            list({seconds("receipt.first_at", "later.first_at")})
        FROM firsts receipt JOIN firsts later USING (subject_id)
        WHERE receipt.stage_no = 2 AND later.stage_no > 2 AND later.first_at >= receipt.first_at
        GROUP BY 1, 2""",
    )
    result_df = estimates.approx_turnaround_quantiles(spark, tables)

    assert_quantiles(
        result_df, query_exact_rows(sql, tables), [0.5, 0.9, 0.99], tolerance=0.005
    )


def test_yield_quantiles(spark, tables):
    sql = statement(
        *RUN_CTES,
        f"""
        SELECT min(instrument_model), min(pipeline_id_lims),
            list(q20_yield_kb_forward_read + q20_yield_kb_reverse_read)
        FROM iseq_product_metrics
        JOIN first_lanes USING (id_run, lane_position)
        JOIN iseq_flowcell USING (id_iseq_flowcell_tmp)
        WHERE q20_yield_kb_forward_read + q20_yield_kb_reverse_read IS NOT NULL
        GROUP BY {key("instrument_model")}, {key("pipeline_id_lims")}""",
    )
    result_df = estimates.approx_yield_quantiles(spark, tables)

    assert_quantiles(
        result_df, query_exact_rows(sql, tables), [0.05, 0.5, 0.95], tolerance=0.01
    )


def test_busiest_subjects(spark, tables):
    sql = """
        SELECT subject_id, friendly_name, count(*)
        FROM event_roles LEFT JOIN event_subjects USING (subject_id)
        WHERE subject_id IS NOT NULL GROUP BY ALL"""
    exact_counts = {
        (subject, name): count for subject, name, count in query_exact_rows(sql, tables)
    }
    total = sum(exact_counts.values())

    rows = estimates.approx_busiest_subjects(spark, tables).collect()

    approx_counts = {(subject, name): count for subject, name, count in rows}
    assert approx_counts.keys() >= {
        subject for subject, count in exact_counts.items() if count >= 0.005 * total
    }
    for subject, count in approx_counts.items():
        assert exact_counts[subject] >= 0.0025 * total
        assert count == pytest.approx(exact_counts[subject], abs=0.0025 * total)
