"""DuckDB SQL equivalents of the `event_log` jobs."""

from lanewise.plans.shared_sql import (
    EVENT_LOG_CTES,
    MANIFESTS,
    MILESTONE_COLUMNS,
    ORDERS,
    STUDY_UPLOADS,
    key,
    statement,
)

FLAT_EVENT_LOG = statement(
    *EVENT_LOG_CTES,
    """
    SELECT event_id AS wh_event_id, event_type, occured_at, role_type, uuid AS subject_uuid,
        friendly_name AS subject_friendly_name
    FROM role_log WHERE uuid IS NOT NULL""",
)

SAMPLE_EVENT_PAIRS = statement(
    *EVENT_LOG_CTES,
    "SELECT event_id, subject_id, event_type, occured_at FROM recent_log",
)

SAMPLE_STAGE_TIMES = statement(
    *EVENT_LOG_CTES,
    """
    SELECT subject_id, event_type, min(occured_at) AS first_at, max(occured_at) AS last_at,
        count(DISTINCT event_id) AS event_count
    FROM recent_log GROUP BY ALL""",
)

SAMPLE_MILESTONES = statement(
    *EVENT_LOG_CTES,
    f"SELECT subject_id, {MILESTONE_COLUMNS} FROM recent_log GROUP BY ALL",
)

LABWARE_FIRST_CREATED = statement(
    *EVENT_LOG_CTES,
    MANIFESTS,
    f"""
    SELECT min(manifest_barcode) AS labware_human_barcode, min(manifest_created) AS manifest_created
    FROM manifests GROUP BY {key("manifest_barcode")}""",
)

ORDER_ATTRIBUTES = statement(
    *EVENT_LOG_CTES,
    ORDERS,
    """
    SELECT event_id, occured_at, project AS project_subject_id, library_type_ordered AS library_type
    FROM recent_orders""",
)

SAMPLE_ORDER_LINKS = statement(
    *EVENT_LOG_CTES,
    ORDERS,
    """
    SELECT subject_id, event_id, library_type_ordered, project_name
    FROM recent_log JOIN recent_orders USING (event_id)""",
)

ACTIVE_STUDIES = statement(
    *EVENT_LOG_CTES,
    STUDY_UPLOADS,
    """
    SELECT id_study_tmp, id_study_lims, study_name, count(DISTINCT event_id) AS uploads,
        max(occured_at) AS last_upload
    FROM studies JOIN study_uploads USING (id_study_tmp) GROUP BY ALL""",
)
