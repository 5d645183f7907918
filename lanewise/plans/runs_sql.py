"""DuckDB SQL equivalents of the `runs` jobs."""

from lanewise.plans.shared_sql import (
    CONTROL_STUDIES,
    DOCUMENTS,
    LANE_KITS,
    RUN_CTES,
    key,
    seconds,
    statement,
)

RUN_FIRST_QC_COMPLETE = statement(*RUN_CTES, "SELECT * FROM completions")

LANE_KIT_DETAILS = statement(
    *RUN_CTES,
    DOCUMENTS,
    LANE_KITS,
    """
    SELECT id_run, lane_position, instrument_model AS platform,
        lane_kits.* EXCLUDE (id_run, entry_no)
    FROM run_lanes JOIN lane_kits USING (id_run, entry_no)""",
)

RUN_XML_VALIDATION = statement(
    DOCUMENTS,
    """
    SELECT id_run,
        CASE WHEN run_parameters_xml IS NULL THEN 'missing'
            WHEN documents.id_run IS NULL THEN 'malformed' ELSE 'valid' END AS status,
        len(reagents)::INT AS reagents, len(recipes) > 0 AS has_recipe,
        len(cycle_kits) > 0 AS has_cycle_kit
    FROM iseq_run LEFT JOIN documents USING (id_run)""",
)

KIT_CONSUMPTION_BY_MONTH = statement(
    *RUN_CTES,
    DOCUMENTS,
    f"""
    SELECT date_trunc('month', qc_complete_date)::DATE AS qc_month, min(kit) AS kit_name,
        count(*) AS kits, count(DISTINCT id_run) AS runs
    FROM (SELECT id_run, unnest(kit_names) AS kit FROM documents) JOIN completions USING (id_run)
    GROUP BY 1, {key("kit")}""",
)

PLATFORM_MONTHLY_QUALITY = statement(
    *RUN_CTES,
    f"""
    SELECT date_trunc('month', qc_complete_date)::DATE AS qc_month,
        min(instrument_model) AS platform, count(*) AS lane_count,
        count(*) FILTER (qc_seq = 1) AS passed, count(*) FILTER (qc_seq = 0) AS failed,
        passed / nullif(passed + failed, 0) AS pass_rate,
        coalesce(sum((
            SELECT sum(coalesce(q20_yield_kb_forward_read, 0)
                + coalesce(q20_yield_kb_reverse_read, 0))
            FROM iseq_product_metrics
            WHERE id_run = run_lanes.id_run AND lane_position = run_lanes.lane_position
        )), 0)::BIGINT AS yield_kb
    FROM run_lanes JOIN completions USING (id_run)
    GROUP BY 1, {key("instrument_model")}""",
)

RUN_STATUS_INTERVALS = statement(
    *RUN_CTES,
    f"""
    SELECT id_run, (row_number() OVER history)::INT AS period_no, status,
        status_date AS valid_from, lead(status_date) OVER history AS valid_to,
        {seconds("valid_from", "valid_to")} AS duration_seconds
    FROM (
        SELECT * FROM statuses
        QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY id_run ORDER BY status_date, status)
    )
    WINDOW history AS (PARTITION BY id_run ORDER BY status_date, status)""",
)

LANE_POOL_BALANCE = f"""
    SELECT id_run, lane_position, count(*) AS products, mean_yield,
        stddev_pop(forward_yield) / nullif(mean_yield, 0) AS variation,
        count(*) FILTER (forward_yield * 10 < mean_yield) AS starved
    FROM (
        SELECT id_run, lane_position, q20_yield_kb_forward_read AS forward_yield,
            avg(forward_yield) OVER (PARTITION BY id_run, lane_position) AS mean_yield
        FROM iseq_product_metrics
        JOIN iseq_flowcell USING (id_iseq_flowcell_tmp)
        JOIN studies USING (id_study_tmp)
        WHERE {key("study_name")} NOT IN {CONTROL_STUDIES}
            AND id_run IS NOT NULL AND lane_position IS NOT NULL AND forward_yield IS NOT NULL
    )
    GROUP BY id_run, lane_position, mean_yield"""

CONTROL_YIELD_DRIFT = statement(
    *RUN_CTES,
    f"""
    SELECT id_iseq_product, instrument_model AS platform, completed_at,
        q20_yield_kb_forward_read AS forward_yield,
        CASE WHEN count(*) OVER earlier = 20 THEN avg(forward_yield) OVER earlier END AS baseline,
        coalesce(forward_yield < baseline / 2, false) AS is_low
    FROM iseq_product_metrics
    JOIN first_lanes USING (id_run, lane_position)
    JOIN iseq_flowcell USING (id_iseq_flowcell_tmp)
    JOIN studies USING (id_study_tmp)
    JOIN (
        SELECT id_run, min(status_date) AS completed_at
        FROM statuses WHERE status = 'qc complete' GROUP BY id_run
    ) USING (id_run)
    WHERE {key("study_name")} IN {CONTROL_STUDIES}
        AND forward_yield IS NOT NULL AND instrument_model IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY {key("instrument_model")}, {key("rp__flow_cell_mode")}
        ORDER BY completed_at, id_run, id_iseq_product
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)""",
)
