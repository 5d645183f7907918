"""Expected source table schemas, grouped by logical namespace.

Each table's first column is its primary key, except in event_roles and iseq_run_status, which have
none. All other columns are nullable and foreign keys may be orphaned. Jobs read twelve source
tables, three of which nest data from four child tables in the laboratory's databases.
"""

EVENTS = "events"
WAREHOUSE = "warehouse"

# Source table schemas, excluding nested columns.
_PARENT_SCHEMAS = {
    EVENTS: {
        "type_dictionary": "type_id bigint, kind string, type_name string",
        "lab_events": """
            event_id bigint, event_type_id bigint,
            occured_at timestamp_ntz, created_at timestamp_ntz""",
        "event_roles": """
            event_id bigint, subject_id bigint, role_type_id bigint, created_at timestamp_ntz""",
        "event_subjects": "subject_id bigint, subject_uuid binary, friendly_name string",
    },
    WAREHOUSE: {
        "studies": """
            id_study_tmp bigint, id_study_lims string, uuid_study_lims string, study_name string,
            programme string, faculty_sponsor string, data_access_group string""",
        "lab_samples": """
            id_sample_tmp bigint, id_lims string, id_sample_lims string, uuid_sample_lims string,
            lab_sample_id string, supplier_name string, sample_name string""",
        "stock_resource": """
            id_stock_resource_tmp bigint, id_sample_tmp bigint, id_study_tmp bigint,
            labware_human_barcode string""",
        "qc_result": """
            id_qc_result_tmp bigint, id_sample_tmp bigint, assay string, qc_value double,
            units string, recorded_at timestamp_ntz""",
        "iseq_flowcell": """
            id_iseq_flowcell_tmp bigint, id_sample_tmp bigint, id_study_tmp bigint,
            id_flowcell_lims string, entity_id_lims string, cost_code string,
            pipeline_id_lims string, bait_name string""",
        "iseq_product_metrics": """
            id_iseq_product string, id_iseq_flowcell_tmp bigint, id_run bigint, lane_position int,
            q20_yield_kb_forward_read bigint, q20_yield_kb_reverse_read bigint""",
        "iseq_run": """
            id_run bigint, rp__sbs_consumable_version string, rp__workflow_type string,
            rp__flow_cell_mode string, rp__read1_number_of_cycles int,
            rp__read2_number_of_cycles int""",
        "iseq_run_status": "id_run bigint, id_run_status_dict bigint, status_date timestamp_ntz",
    },
}

_NESTED_COLUMNS = {
    "lab_events": [
        "event_metadata array<struct<meta_key: string, meta_value: string>>"
    ],
    "iseq_product_metrics": ["irods_root_collections array<string>"],
    "iseq_run": [
        "run_parameters_xml string",
        """lanes array<struct<
            lane_position: int, instrument_model: string, flowcell_barcode: string, qc_seq: int
        >>""",
    ],
}

_CHILD_SCHEMAS = {
    EVENTS: {
        "event_metadata_rows": """
            metadata_id bigint, event_id bigint, meta_key string, meta_value string""",
    },
    WAREHOUSE: {
        "iseq_run_lane_metrics": """
            id_lane_metrics_tmp bigint, id_run bigint,
            lane_position int, instrument_model string, flowcell_barcode string, qc_seq int""",
        "iseq_run_info": "id_run bigint, run_parameters_xml string",
        "seq_product_irods_locations": """
            id_location_tmp bigint, id_iseq_product string, irods_root_collection string""",
    },
}

_SCHEMAS_BY_NAMESPACE = {
    namespace: _PARENT_SCHEMAS[namespace] | _CHILD_SCHEMAS[namespace]
    for namespace in _PARENT_SCHEMAS
}

NAMESPACE_BY_TABLE = {
    table: namespace
    for namespace, tables in _SCHEMAS_BY_NAMESPACE.items()
    for table in tables
}
NORMALISED_SCHEMAS = _SCHEMAS_BY_NAMESPACE[EVENTS] | _SCHEMAS_BY_NAMESPACE[WAREHOUSE]
SCHEMAS = {
    table: ", ".join([columns, *_NESTED_COLUMNS.get(table, [])])
    for table, columns in (_PARENT_SCHEMAS[EVENTS] | _PARENT_SCHEMAS[WAREHOUSE]).items()
}

TRACKING_TABLES = [table for table in SCHEMAS if table != "iseq_run_status"]
BILLING_TABLES = [
    "type_dictionary",
    "studies",
    "iseq_flowcell",
    "iseq_product_metrics",
    "iseq_run",
    "iseq_run_status",
]
