"""DuckDB SQL equivalents of the `explanations` jobs."""

from lanewise.plans.plate_report_sql import PER_PLATE_REPORT_REFRESH
from lanewise.plans.sample_flowcell_sql import SAMPLE_FLOWCELLS
from lanewise.plans.shared_sql import (
    BILLING_CTES,
    DOCUMENTS,
    LANE_KITS,
    EVENT_LOG_CTES,
    ORDERS,
    RUN_CTES,
    SAMPLES,
    key,
    distinct_string_agg,
    statement,
)

PLATES_LEFT_OUT = statement(
    *SAMPLE_FLOWCELLS,
    f"""
    SELECT min(stock.labware_human_barcode) AS labware_human_barcode, count(*) AS stock_rows,
        CASE WHEN count(samples.id_sample_tmp) = 0 THEN 'unknown_samples'
            WHEN count(*) FILTER (
                samples.id_sample_tmp IS NOT NULL
                AND stock.id_study_tmp IN (SELECT id_study_tmp FROM study_uploads)
            ) = 0 THEN 'no_active_study'
            WHEN count(shown.id_sample_tmp) FILTER (
                stock.id_study_tmp IN (SELECT id_study_tmp FROM study_uploads)
            ) = 0 THEN 'stale_dilution'
            WHEN count(*) FILTER (shown.id_stock_resource_tmp = stock.id_stock_resource_tmp) = 0
                THEN 'counted_elsewhere'
            WHEN count(*) FILTER (
                shown.id_stock_resource_tmp = stock.id_stock_resource_tmp
                AND sample_uuid IN (SELECT uuid FROM recent_log WHERE event_type <> 'order_made')
            ) = 0 THEN 'no_progress'
            ELSE 'no_study_id' END AS reason
    FROM stock_resource stock
    LEFT JOIN samples ON samples.id_sample_tmp = stock.id_sample_tmp
    LEFT JOIN sample_flowcells shown ON shown.id_sample_tmp = stock.id_sample_tmp
    WHERE stock.labware_human_barcode IS NOT NULL AND {key("stock.labware_human_barcode")} NOT IN (
        SELECT {key("manifest_plate_barcode")} FROM ({PER_PLATE_REPORT_REFRESH}))
    GROUP BY {key("stock.labware_human_barcode")}""",
)

COMPOSITE_ID_COLLISIONS = f"""
    SELECT id_sample_tmp, id_lims, id_sample_lims,
        id_lims || '_' || id_sample_lims AS id_sample_lims_composite,
        min(id_sample_tmp) OVER same_id AS lowest_sample, count(*) OVER same_id AS samples
    FROM lab_samples
    WINDOW same_id AS (PARTITION BY {key("id_lims || '_' || id_sample_lims")})
    QUALIFY samples > 1"""

AMBIGUOUS_ORDERS = statement(
    *EVENT_LOG_CTES,
    ORDERS,
    f"""
    SELECT event_id, occured_at, count(DISTINCT subject_id) AS projects,
        {distinct_string_agg("meta_value")} AS library_types
    FROM recent_orders
    LEFT JOIN (SELECT event_id, subject_id FROM role_log WHERE role_type = 'project')
        USING (event_id)
    LEFT JOIN (
        SELECT * FROM (SELECT event_id, unnest(event_metadata, recursive := true) FROM lab_events)
        WHERE {key("meta_key")} = 'library_type'
    ) USING (event_id)
    GROUP BY event_id, occured_at
    HAVING projects > 1 OR count(DISTINCT {key("meta_value")}) > 1""",
)

_DETAIL_COLUMNS = (
    "custom_primer_used",
    "cycle_number",
    "kit_type",
    "library",
    "read1",
    "read2",
    "reagent_kit_barcode",
    "sbs_cycle_kit",
    "sbs_version",
    "study_name",
    "xp",
)
_CONFLICT_CHECKS = ", ".join(
    f"CASE WHEN count(DISTINCT {key(f'{name}::VARCHAR')}) > 1 THEN '{name}' END"
    for name in _DETAIL_COLUMNS
)

MIXED_BILLING_LINES = statement(
    *BILLING_CTES,
    DOCUMENTS,
    LANE_KITS,
    f"""
    SELECT lane_position, min(id_study_lims) AS study_id, min(cost_code) AS project_cost_code,
        min(instrument_model) AS platform, min(qc_outcome) AS qc_outcome, min(sp) AS sp,
        min(id_flowcell_lims) AS batch_id, min(rp__workflow_type) AS rp__workflow_type,
        sum(lane_share)::DECIMAL(28, 10) AS lanes_billed, concat_ws(',', {_CONFLICT_CHECKS}) AS mixed_columns
    FROM (
        SELECT *, pipeline_id_lims AS library FROM billable JOIN lane_kits USING (id_run, entry_no)
    ) item
    GROUP BY lane_position, {key("id_study_lims")}, {key("cost_code")}, {key("instrument_model")},
        {key("item.qc_outcome")}, {key("item.sp")}, {key("id_flowcell_lims")},
        {key("item.rp__workflow_type")}
    HAVING mixed_columns <> ''""",
)

_VERDICT = """
    CASE WHEN bool_or(passed) AND bool_or(failed) THEN 'both' WHEN bool_or(passed) THEN 'passed'
        WHEN bool_or(failed) THEN 'failed' ELSE 'undecided' END"""

SEQUENCING_VERDICT_RECONCILIATION = statement(
    *EVENT_LOG_CTES,
    *RUN_CTES,
    SAMPLES,
    f"""
    SELECT id_sample_tmp, coalesce(logged.n, 0) AS completions, coalesce(run.n, 0) AS run_lanes,
        coalesce(logged.verdict, 'none') AS log_verdict,
        coalesce(run.verdict, 'none') AS warehouse_verdict,
        log_verdict = warehouse_verdict AS agrees
    FROM (
        SELECT id_sample_tmp, count(DISTINCT event_id) AS n, {_VERDICT} AS verdict
        FROM samples JOIN recent_log USING (uuid)
        WHERE event_type = 'sequencing_complete' GROUP BY id_sample_tmp
    ) logged
    FULL JOIN (
        SELECT id_sample_tmp, count(DISTINCT (id_run, lane_position)) AS n, {_VERDICT} AS verdict
        FROM samples
        JOIN iseq_flowcell USING (id_sample_tmp)
        JOIN iseq_product_metrics USING (id_iseq_flowcell_tmp)
        JOIN completions USING (id_run)
        JOIN (SELECT *, qc_seq = 1 AS passed, qc_seq = 0 AS failed FROM run_lanes)
            USING (id_run, lane_position)
        GROUP BY id_sample_tmp
    ) run USING (id_sample_tmp)""",
)
