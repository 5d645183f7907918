"""DuckDB SQL equivalents of the `ingest` jobs."""

_LANE_COLUMNS = ("lane_position", "instrument_model", "flowcell_barcode", "qc_seq")

_ROW_COUNT_TABLES = (
    "event_roles",
    "event_subjects",
    "studies",
    "lab_samples",
    "stock_resource",
    "qc_result",
    "iseq_flowcell",
    "iseq_run_status",
)


def _child_summary_sql(
    parent_table: str,
    join_key: str,
    child_table: str,
    child_key: str,
    *value_columns: str,
) -> str:
    entry_sql = " || '|' || ".join(
        f"coalesce(child.{column}::VARCHAR, '~')" for column in value_columns
    )
    return f"""
        SELECT '{parent_table}' AS table_name, {join_key}::VARCHAR AS row_id, count({child_key}) AS entries,
            coalesce(string_agg({entry_sql}, '|' ORDER BY {child_key}) FILTER ({child_key} IS NOT NULL), '')
                AS content
        FROM {parent_table} LEFT JOIN {child_table} child USING ({join_key}) GROUP BY {join_key}"""


_CHILD_SUMMARIES = " UNION ALL ".join(
    [
        _child_summary_sql(
            "lab_events",
            "event_id",
            "event_metadata_rows",
            "metadata_id",
            "meta_key",
            "meta_value",
        ),
        _child_summary_sql(
            "iseq_run",
            "id_run",
            "iseq_run_lane_metrics",
            "id_lane_metrics_tmp",
            *_LANE_COLUMNS,
        ),
        _child_summary_sql(
            "iseq_product_metrics",
            "id_iseq_product",
            "seq_product_irods_locations",
            "id_location_tmp",
            "irods_root_collection",
        ),
        "SELECT 'type_dictionary', kind || '|' || type_id, NULL, type_name FROM type_dictionary",
        *(
            f"SELECT '{table}', NULL, count(*), NULL FROM {table}"
            for table in _ROW_COUNT_TABLES
        ),
    ]
)

RELATIONAL_LAYOUT_INGEST = f"""
    SELECT listing.*, run_parameters_xml
    FROM ({_CHILD_SUMMARIES}) listing
    LEFT JOIN iseq_run_info ON (table_name, row_id) = ('iseq_run', id_run::VARCHAR)"""


def _drift_audit_sql(
    column: str,
    parent_table: str,
    parent_key: str,
    landed_query: str,
    source_query: str,
) -> str:
    return f"""
        SELECT '{column}' AS column_name, id::VARCHAR AS parent_id,
            coalesce(id IN (SELECT {parent_key} FROM {parent_table}), false) AS parent_known,
            count(*) FILTER (side = 'both') AS matched,
            count(*) FILTER (side = 'landed') AS only_landed,
            count(*) FILTER (side = 'source') AS only_source
        FROM (
            SELECT 'both' AS side, {parent_key} AS id FROM ({landed_query} INTERSECT ALL {source_query})
            UNION ALL SELECT 'landed', {parent_key} FROM ({landed_query} EXCEPT ALL {source_query})
            UNION ALL SELECT 'source', {parent_key} FROM ({source_query} EXCEPT ALL {landed_query})
        )
        GROUP BY id HAVING only_landed + only_source > 0"""


SOURCE_DRIFT_AUDIT = " UNION ALL ".join(
    [
        _drift_audit_sql(
            "event_metadata",
            "lab_events",
            "event_id",
            "SELECT event_id, unnest(e) FROM lab_events, unnest(event_metadata) t(e)",
            "SELECT event_id, meta_key, meta_value FROM event_metadata_rows",
        ),
        _drift_audit_sql(
            "lanes",
            "iseq_run",
            "id_run",
            f"SELECT id_run, e.{', e.'.join(_LANE_COLUMNS)} FROM iseq_run, unnest(lanes) t(e)",
            f"SELECT id_run, {', '.join(_LANE_COLUMNS)} FROM iseq_run_lane_metrics",
        ),
        _drift_audit_sql(
            "irods_root_collections",
            "iseq_product_metrics",
            "id_iseq_product",
            "SELECT id_iseq_product, unnest(irods_root_collections) FROM iseq_product_metrics",
            "SELECT id_iseq_product, irods_root_collection FROM seq_product_irods_locations",
        ),
        _drift_audit_sql(
            "run_parameters_xml",
            "iseq_run",
            "id_run",
            "SELECT id_run, run_parameters_xml AS xml FROM iseq_run WHERE xml IS NOT NULL",
            "SELECT id_run, run_parameters_xml AS xml FROM iseq_run_info WHERE xml IS NOT NULL",
        ),
    ]
)
