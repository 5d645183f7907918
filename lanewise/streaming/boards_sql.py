"""DuckDB reference queries for the final tables of the `boards` jobs."""

from lanewise.plans.shared_sql import (
    BILLING_CTES,
    EVENT_LOG_CTES,
    MILESTONE_COLUMNS,
    RUN_CTES,
    SAMPLES,
    key,
    statement,
)

STREAM_SAMPLE_MILESTONES = statement(
    *EVENT_LOG_CTES,
    f"""
    SELECT subject_id, {MILESTONE_COLUMNS}, arg_max(event_type, stage_no) AS furthest_stage
    FROM recent_log GROUP BY subject_id""",
)

STREAM_RUN_STATUS_BOARD = statement(
    *RUN_CTES,
    """
    SELECT id_run, status AS current_status, status_date AS status_since, qc_complete_date
    FROM statuses LEFT JOIN completions USING (id_run)
    QUALIFY row_number() OVER (PARTITION BY id_run ORDER BY status_date DESC, status DESC) = 1""",
)

STREAM_PLATE_PROGRESS = statement(
    *EVENT_LOG_CTES,
    SAMPLES,
    f"""
    SELECT plate AS labware_human_barcode, event_type AS stage,
        count(DISTINCT id_sample_tmp) AS samples,
        min(occured_at) AS first_at, max(occured_at) AS last_at
    FROM (
        SELECT id_sample_tmp,
            min(labware_human_barcode) OVER (PARTITION BY {key("labware_human_barcode")}) AS plate
        FROM stock_resource WHERE labware_human_barcode IS NOT NULL
    )
    JOIN samples USING (id_sample_tmp)
    JOIN recent_log USING (uuid)
    GROUP BY ALL""",
)

STREAM_LANE_BILLING = statement(
    *BILLING_CTES,
    """
    SELECT min(entity_id_lims) AS lane_id, id_study_tmp, count(*) AS products,
        sum(lane_share)::DECIMAL(28, 10) AS total
    FROM billable GROUP BY lane_key, id_study_tmp""",
)
