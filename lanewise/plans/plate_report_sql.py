"""DuckDB SQL equivalents of the `plate_report` jobs."""

from lanewise.plans.sample_flowcell_sql import SAMPLE_FLOWCELLS
from lanewise.plans.shared_sql import (
    CUTOFF,
    MANIFESTS,
    ORDERS,
    key,
    distinct_string_agg,
    statement,
)


def _funnel_columns_sql(prefix: str, event_type: str) -> str:
    return f"""
        (count(DISTINCT uuid) FILTER (event_type = '{event_type}'))::INT AS {prefix}_samples,
        min(log.occured_at) FILTER (event_type = '{event_type}') AS {prefix}_first,
        max(log.occured_at) FILTER (event_type = '{event_type}') AS {prefix}_last"""


PER_PLATE_REPORT_REFRESH = statement(
    *SAMPLE_FLOWCELLS,
    MANIFESTS,
    ORDERS,
    f"""
    SELECT first(study_name ORDER BY id_study_tmp) AS study_name,
        first(id_study_lims ORDER BY id_study_tmp) AS study_id,
        first(programme ORDER BY id_study_tmp) AS programme,
        first(faculty_sponsor ORDER BY id_study_tmp) AS faculty_sponsor,
        first(data_access_group ORDER BY id_study_tmp) AS data_access_group,
        min(manifest_created) AS manifest_created,
        min(log.occured_at) FILTER (event_type = 'sample_manifest.updated') AS manifest_uploaded,
        min(labware_human_barcode) AS manifest_plate_barcode,
        {distinct_string_agg("library_type_ordered")} AS library_type_ordered,
        {distinct_string_agg("pipeline_id_lims")} AS library_type,
        {distinct_string_agg("bait_name")} AS bait_names,
        {distinct_string_agg("project_name")} AS project_name,
        {distinct_string_agg("sequencing_cost_code")} AS sequencing_cost_code,
        {distinct_string_agg("instrument_model")} AS platform,
        min(log.occured_at) FILTER (event_type = 'labware.received') AS labware_received,
        {_funnel_columns_sql("order_made", "order_made")},
        (count(DISTINCT sample_uuid) FILTER (qc_early IS NOT NULL))::INT
            AS working_dilution_samples,
        min(qc_early) AS working_dilution_first,
        max(qc_late) AS working_dilution_last,
        {_funnel_columns_sql("library_start", "library_start")},
        {_funnel_columns_sql("library_complete", "library_complete")},
        {_funnel_columns_sql("sequencing_run_start", "sequencing_start")},
        (count(DISTINCT uuid) FILTER (failed))::INT AS sequencing_qc_fail_samples,
        (count(DISTINCT uuid) FILTER (passed))::INT AS sequencing_qc_pass_samples,
        min(log.occured_at) FILTER (stage_no = 7) AS sequencing_qc_complete_first,
        max(log.occured_at) FILTER (stage_no = 7) AS sequencing_qc_complete_last,
        {distinct_string_agg("path")} AS irods_root_collections
    FROM sample_flowcells
    LEFT JOIN recent_log log ON uuid = sample_uuid
    LEFT JOIN recent_orders USING (event_id)
    LEFT JOIN manifests ON {key("manifest_barcode")} = {key("labware_human_barcode")}
    LEFT JOIN (
        SELECT id_iseq_flowcell_tmp, unnest(irods_root_collections) AS path
        FROM iseq_product_metrics
    ) USING (id_iseq_flowcell_tmp)
    WHERE labware_human_barcode IS NOT NULL
    GROUP BY {key("labware_human_barcode")}
    HAVING bool_or(event_type <> 'order_made') AND study_id IS NOT NULL""",
)

PLATE_DASHBOARD_EXTRACT = PER_PLATE_REPORT_REFRESH

_EARLIER_PLATE_REPORT = f"""
    WITH lab_events AS (
        SELECT * FROM main.lab_events WHERE (created_at > '2025-12-21 12:00') IS NOT TRUE
    ), qc_result AS (
        SELECT * FROM main.qc_result WHERE (recorded_at > '2025-12-21 12:00') IS NOT TRUE
    )
    SELECT * FROM ({PER_PLATE_REPORT_REFRESH.replace(CUTOFF, "TIMESTAMP '2023-12-21 12:00'")})"""


def _unpivot_report_sql(report_sql: str) -> str:
    return f"""
        SELECT *, {key("manifest_plate_barcode")} AS plate
        FROM (SELECT COLUMNS(*)::VARCHAR FROM ({report_sql}))
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (manifest_plate_barcode))))"""


PLATE_REPORT_CHANGES = f"""
    SELECT coalesce(later.manifest_plate_barcode, earlier.manifest_plate_barcode)
            AS manifest_plate_barcode,
        CASE WHEN earlier.plate IS NULL THEN 'added' WHEN later.plate IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        string_agg(later.name, ',' ORDER BY later.name) FILTER (earlier.plate IS NOT NULL)
            AS changed_columns
    FROM ({_unpivot_report_sql(_EARLIER_PLATE_REPORT)}) earlier
    FULL JOIN ({_unpivot_report_sql(PER_PLATE_REPORT_REFRESH)}) later
        ON earlier.plate = later.plate AND earlier.name = later.name
    WHERE earlier.cell IS DISTINCT FROM later.cell
    GROUP BY 1, 2"""
