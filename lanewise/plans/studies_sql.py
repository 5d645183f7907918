"""DuckDB reference queries for the `studies` jobs."""

from lanewise.plans.shared_sql import (
    CUTOFF,
    DILUTIONS,
    EVENT_LOG_CTES,
    RUN_CTES,
    SAMPLES,
    STUDY_UPLOADS,
    key,
    seconds,
    statement,
)

_MEMBER_EVENTS = (
    *EVENT_LOG_CTES,
    SAMPLES,
    """
    member_events AS (
        SELECT * FROM stock_resource
        JOIN samples USING (id_sample_tmp)
        JOIN studies USING (id_study_tmp)
        LEFT JOIN recent_log USING (uuid)
    )""",
)

STUDY_STAGE_FUNNEL = statement(
    *_MEMBER_EVENTS,
    """
    SELECT id_study_tmp, stage, count(DISTINCT id_sample_tmp) AS members,
        count(DISTINCT id_sample_tmp) FILTER (event_type = stage) AS reached,
        min(occured_at) FILTER (event_type = stage) AS first_at,
        max(occured_at) FILTER (event_type = stage) AS last_at
    FROM (SELECT *, unnest((SELECT list(stage) FROM stages)) AS stage FROM member_events)
    GROUP BY id_study_tmp, stage""",
)

STUDY_SEQUENCING_OUTCOMES = statement(
    *_MEMBER_EVENTS,
    """
    SELECT id_study_tmp, completed, passes AS passed, failures AS failed,
        passes + failures - verdicts AS passed_and_failed, completed - verdicts AS no_verdict
    FROM (
        SELECT id_study_tmp,
            count(DISTINCT id_sample_tmp) FILTER (event_type = 'sequencing_complete') AS completed,
            count(DISTINCT id_sample_tmp) FILTER (passed) AS passes,
            count(DISTINCT id_sample_tmp) FILTER (failed) AS failures,
            count(DISTINCT id_sample_tmp) FILTER (passed OR failed) AS verdicts
        FROM member_events GROUP BY id_study_tmp
    )""",
)

STAGE_TURNAROUND_BY_STUDY = statement(
    *_MEMBER_EVENTS,
    """
    firsts AS (
        SELECT id_study_tmp, id_sample_tmp, stage_no, event_type, min(occured_at) AS first_at
        FROM member_events GROUP BY ALL
    )""",
    f"""
    SELECT id_study_tmp, from_stage, to_stage, count(*) AS samples, avg(took) AS mean_seconds,
        list(took ORDER BY took)[(count(*) + 1) // 2] AS median_seconds,
        list(took ORDER BY took)[(count(*) * 9 + 9) // 10] AS p90_seconds
    FROM (
        SELECT id_study_tmp, earlier.event_type AS from_stage, later.event_type AS to_stage,
            {seconds("earlier.first_at", "later.first_at")} AS took
        FROM firsts earlier JOIN firsts later USING (id_study_tmp, id_sample_tmp)
        WHERE later.stage_no = earlier.stage_no + 1 AND took >= 0
    )
    GROUP BY id_study_tmp, from_stage, to_stage""",
)

_PROGRESS_COUNTS = """
    count(DISTINCT id_sample_tmp) AS stocked,
    count(DISTINCT id_sample_tmp) FILTER (event_type = 'labware.received') AS received,
    count(DISTINCT id_sample_tmp) FILTER (event_type = 'sequencing_complete') AS sequenced"""

PROGRAMME_PROGRESS_ROLLUP = statement(
    *_MEMBER_EVENTS,
    f"""
    SELECT 'study' AS grain, programme, id_study_tmp, {_PROGRESS_COUNTS}
    FROM member_events GROUP BY programme, id_study_tmp
    UNION ALL
    SELECT 'programme', min(programme), NULL, {_PROGRESS_COUNTS}
    FROM member_events GROUP BY {key("programme")}
    UNION ALL
    SELECT 'all', NULL, NULL, {_PROGRESS_COUNTS} FROM member_events HAVING count(*) > 0""",
)

REPORT_POPULATION_GAP = statement(
    *EVENT_LOG_CTES,
    SAMPLES,
    DILUTIONS,
    STUDY_UPLOADS,
    f"""
    SELECT *, has_stock AND recent_event AS in_sample_report,
        active_study AND NOT stale_dilution AS in_flowcell_report, count(*) AS samples
    FROM (
        SELECT
            EXISTS (FROM stock_resource JOIN studies USING (id_study_tmp)
                WHERE id_sample_tmp = samples.id_sample_tmp) AS has_stock,
            EXISTS (FROM recent_log WHERE uuid = samples.uuid) AS recent_event,
            EXISTS (FROM stock_resource JOIN study_uploads USING (id_study_tmp)
                WHERE id_sample_tmp = samples.id_sample_tmp) AS active_study,
            (SELECT count(*) > 0 AND count(*) FILTER (recorded_at >= {CUTOFF}) = 0
                FROM dilutions WHERE id_sample_tmp = samples.id_sample_tmp) AS stale_dilution
        FROM samples
    )
    GROUP BY ALL""",
)

STUDY_DELIVERY_GAPS = statement(
    *RUN_CTES,
    """
    SELECT id_study_tmp, count(*) AS passed_products,
        count(*) FILTER (NOT is_stored) AS unstored_products,
        coalesce(sum(kb) FILTER (NOT is_stored), 0)::BIGINT AS unstored_kb,
        count(DISTINCT id_sample_tmp) - count(DISTINCT id_sample_tmp) FILTER (is_stored)
            AS undelivered_samples
    FROM (
        SELECT *, coalesce(list_count(irods_root_collections) > 0, false) AS is_stored,
            coalesce(q20_yield_kb_forward_read, 0) + coalesce(q20_yield_kb_reverse_read, 0) AS kb
        FROM iseq_product_metrics
    )
    JOIN first_lanes USING (id_run, lane_position)
    JOIN iseq_flowcell USING (id_iseq_flowcell_tmp)
    JOIN studies USING (id_study_tmp)
    WHERE qc_seq = 1
    GROUP BY id_study_tmp""",
)
