"""DuckDB SQL equivalents of the `finance` jobs."""

from lanewise.plans.shared_sql import (
    BILLING_CTES,
    CONTROL_STUDIES,
    RUN_CTES,
    key,
    statement,
)

COST_CODE_MONTHLY_LANES = statement(
    *BILLING_CTES,
    f"""
    SELECT date_trunc('month', qc_complete_date)::DATE AS billing_month,
        min(cost_code) AS cost_code, min(instrument_model) AS platform,
        sum(lane_share)::DECIMAL(28, 10) AS lanes_billed,
        count(*) AS products, count(DISTINCT id_sample_tmp) AS samples
    FROM billable GROUP BY 1, {key("billable.cost_code")}, {key("instrument_model")}""",
)

TOP_STUDIES_PER_PLATFORM = statement(
    *BILLING_CTES,
    f"""
    SELECT min(spelling) OVER same_model AS platform,
        (row_number() OVER (same_model ORDER BY lanes_billed DESC, id_study_tmp))::INT AS place,
        id_study_tmp, lanes_billed,
        lanes_billed::DOUBLE / sum(lanes_billed) OVER same_model AS platform_fraction
    FROM (
        SELECT {key("instrument_model")} AS model, id_study_tmp, min(instrument_model) AS spelling,
            sum(lane_share)::DECIMAL(28, 10) AS lanes_billed
        FROM billable GROUP BY ALL
    )
    WINDOW same_model AS (PARTITION BY model)
    QUALIFY place <= 10""",
)

YIELD_WEIGHTED_BILLING = statement(
    *BILLING_CTES,
    """
    SELECT id_study_tmp, count(*) AS products, sum(1 / lane_rows) AS equal_lanes,
        sum(CASE WHEN lane_weight = 0 THEN 1 / lane_rows ELSE weight / lane_weight END)
            AS weighted_lanes
    FROM (
        SELECT id_study_tmp,
            greatest(q20_yield_kb_forward_read, 0) + greatest(q20_yield_kb_reverse_read, 0)
                AS weight,
            count(*) OVER (PARTITION BY lane_key) AS lane_rows,
            sum(weight) OVER (PARTITION BY lane_key) AS lane_weight
        FROM billable
    )
    GROUP BY id_study_tmp""",
)

BILLING_VERSION_RECONCILIATION = statement(
    *BILLING_CTES,
    f"""
    SELECT min(id_study_lims) AS study_id, min(cost_code) AS project_cost_code,
        (sum(lane_share) FILTER (report = 1))::DECIMAL(28, 10) AS total_v1,
        (sum(lane_share) FILTER (report = 2))::DECIMAL(28, 10) AS total_v2,
        (total_v2 - total_v1)::DECIMAL(28, 10) AS difference
    FROM (
        SELECT 1 AS report, id_study_lims, cost_code, lane_share FROM billable
        UNION ALL
        SELECT 2, id_study_lims, cost_code, lane_share FROM billable_by_stock
    )
    GROUP BY {key("id_study_lims")}, {key("cost_code")}""",
)

UNBILLED_PRODUCTS = statement(
    *RUN_CTES,
    f"""
    SELECT * FROM (
        SELECT id_iseq_product, id_run, lane_position,
            CASE
                WHEN NOT EXISTS (FROM iseq_run WHERE id_run = product.id_run) THEN 'unknown_run'
                WHEN id_run NOT IN (SELECT id_run FROM statuses WHERE status = 'qc complete')
                    THEN 'not_qc_complete'
                WHEN id_run NOT IN (SELECT id_run FROM completions) THEN 'aged_out'
                WHEN NOT EXISTS (
                    FROM run_lanes
                    WHERE id_run = product.id_run AND lane_position = product.lane_position
                ) THEN 'unknown_lane'
                WHEN iseq_flowcell.id_iseq_flowcell_tmp IS NULL THEN 'no_flowcell_row'
                WHEN study_name IS NULL THEN 'no_study_name'
                WHEN {key("study_name")} IN {CONTROL_STUDIES} THEN 'control'
                WHEN entity_id_lims IS NULL THEN 'no_lane_id'
            END AS reason
        FROM iseq_product_metrics product
        LEFT JOIN iseq_flowcell USING (id_iseq_flowcell_tmp)
        LEFT JOIN studies USING (id_study_tmp)
    )
    WHERE reason IS NOT NULL""",
)
