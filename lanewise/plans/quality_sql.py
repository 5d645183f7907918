"""DuckDB SQL equivalents of the `quality` jobs."""

from lanewise.plans.shared_sql import RUN_LANES, key, statement, normalized_uuid
from lanewise.sources.schemas import NAMESPACE_BY_TABLE, SCHEMAS

_UNION_ALL = " UNION ALL "

SOURCE_NAMESPACE_LOAD = _UNION_ALL.join(f"""
    SELECT '{NAMESPACE_BY_TABLE[table]}' AS source_namespace, '{table}' AS table_name, column_name,
        (SELECT count(*) FROM {table}) AS row_count, null_count
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM {table})
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))""" for table in SCHEMAS)


def _constraint_check_sql(
    table: str, column: str, rule: str, violation_expr: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
            count(*) AS checked_rows, count(*) FILTER (offends) AS violations
        FROM (SELECT {violation_expr} AS offends FROM {table})"""


def _max_length_check_sql(table: str, column: str, max_length: int) -> str:
    return _constraint_check_sql(
        table, column, "max_length", f"length({column}) > {max_length}"
    )


def _sample_uniqueness_check_sql(column: str, value_expr: str) -> str:
    is_duplicate = f"count({value_expr}) OVER (PARTITION BY {key(value_expr)}) > 1"
    return _constraint_check_sql("lab_samples", column, "unique", is_duplicate)


REPORT_CONSTRAINT_CHECK = _UNION_ALL.join(
    [
        _max_length_check_sql("lab_samples", "id_lims", 10),
        _max_length_check_sql("lab_samples", "id_sample_lims", 255),
        _max_length_check_sql("lab_samples", "lab_sample_id", 255),
        _max_length_check_sql("lab_samples", "sample_name", 255),
        _max_length_check_sql("lab_samples", "supplier_name", 255),
        _max_length_check_sql("studies", "id_study_lims", 20),
        _max_length_check_sql("studies", "study_name", 255),
        _max_length_check_sql("studies", "programme", 255),
        _max_length_check_sql("studies", "faculty_sponsor", 255),
        _max_length_check_sql("studies", "data_access_group", 255),
        _max_length_check_sql("stock_resource", "labware_human_barcode", 255),
        _constraint_check_sql(
            "studies", "id_study_lims", "not_null", "id_study_lims IS NULL"
        ),
        _constraint_check_sql(
            "stock_resource",
            "labware_human_barcode",
            "not_null",
            "labware_human_barcode IS NULL",
        ),
        _sample_uniqueness_check_sql("uuid_sample_lims", "uuid_sample_lims"),
        _sample_uniqueness_check_sql(
            "id_sample_lims_composite", "id_lims || '_' || id_sample_lims"
        ),
    ]
)


def _foreign_key_check_sql(
    table: str, column: str, target: str, match: str | None = None
) -> str:
    exists_expr = f"EXISTS (FROM {target} WHERE {match or column} = referring.{column})"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) FILTER ({column} IS NULL) AS null_rows,
            count({column}) FILTER (NOT {exists_expr}) AS dangling_rows
        FROM {table} referring"""


def _type_foreign_key_check_sql(table: str, column: str, kind: str) -> str:
    return _foreign_key_check_sql(
        table, column, "type_dictionary", f"kind = '{kind}' AND type_id"
    )


BROKEN_LINK_AUDIT = statement(
    RUN_LANES,
    _UNION_ALL.join(
        [
            _foreign_key_check_sql("event_roles", "event_id", "lab_events"),
            _foreign_key_check_sql("event_roles", "subject_id", "event_subjects"),
            _type_foreign_key_check_sql("lab_events", "event_type_id", "event_type"),
            _type_foreign_key_check_sql("event_roles", "role_type_id", "role_type"),
            _type_foreign_key_check_sql(
                "iseq_run_status", "id_run_status_dict", "run_status"
            ),
            _foreign_key_check_sql("stock_resource", "id_sample_tmp", "lab_samples"),
            _foreign_key_check_sql("qc_result", "id_sample_tmp", "lab_samples"),
            _foreign_key_check_sql("iseq_flowcell", "id_sample_tmp", "lab_samples"),
            _foreign_key_check_sql("stock_resource", "id_study_tmp", "studies"),
            _foreign_key_check_sql("iseq_flowcell", "id_study_tmp", "studies"),
            _foreign_key_check_sql(
                "iseq_product_metrics", "id_iseq_flowcell_tmp", "iseq_flowcell"
            ),
            _foreign_key_check_sql("iseq_product_metrics", "id_run", "iseq_run"),
            _foreign_key_check_sql("iseq_run_status", "id_run", "iseq_run"),
            _foreign_key_check_sql(
                "iseq_product_metrics",
                "lane_position",
                "run_lanes",
                "id_run = referring.id_run AND lane_position",
            ),
        ]
    ),
)

UUID_RECONCILIATION = f"""
    SELECT entity, entity_id, CASE WHEN digits IS NOT NULL THEN lower(given) END AS uuid,
        subject_id,
        CASE WHEN given IS NULL THEN 'missing' WHEN digits IS NULL THEN 'malformed'
            WHEN subject_id IS NULL THEN 'unmatched' ELSE 'matched' END AS status
    FROM (
        SELECT *, {normalized_uuid("given")} AS digits
        FROM (
            SELECT 'sample' AS entity, id_sample_tmp AS entity_id, uuid_sample_lims AS given
            FROM lab_samples
            UNION ALL
            SELECT 'study', id_study_tmp, uuid_study_lims FROM studies
        )
    )
    LEFT JOIN event_subjects ON lower(hex(subject_uuid)) = digits"""

_FREE_TEXT_VALUES = _UNION_ALL.join(
    f"SELECT '{column}' AS column_name, {column} AS spelling FROM {table}"
    for table, column in [
        ("studies", "study_name"),
        ("studies", "programme"),
        ("stock_resource", "labware_human_barcode"),
        ("qc_result", "assay"),
        ("iseq_flowcell", "cost_code"),
        ("iseq_flowcell", "pipeline_id_lims"),
        ("iseq_flowcell", "bait_name"),
    ]
)

SPELLING_VARIANTS = f"""
    SELECT column_name, min(spelling) AS canonical, count(*) AS spellings,
        sum(uses)::BIGINT AS row_count, first(spelling ORDER BY uses DESC, spelling) AS commonest
    FROM (SELECT *, count(*) AS uses FROM ({_FREE_TEXT_VALUES}) GROUP BY ALL)
    GROUP BY column_name, {key("spelling")}
    HAVING count(*) > 1"""

RESENT_EVENT_GROUPS = """
    SELECT min(event_id) AS first_event_id, max(event_id) AS last_event_id, event_type_id,
        occured_at, count(*) AS copies, len(members) AS cast_size
    FROM lab_events
    JOIN (
        SELECT event_id, list_sort(list(DISTINCT [role_type_id, subject_id])) AS members
        FROM event_roles WHERE role_type_id IS NOT NULL AND subject_id IS NOT NULL
        GROUP BY event_id
    ) USING (event_id)
    WHERE event_type_id IS NOT NULL AND occured_at IS NOT NULL
    GROUP BY event_type_id, occured_at, members
    HAVING count(*) > 1"""
