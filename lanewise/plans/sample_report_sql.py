"""DuckDB reference queries for the `sample_report` jobs."""

from lanewise.plans.shared_sql import (
    CUTOFF,
    DILUTIONS,
    EVENT_LOG_CTES,
    MANIFESTS,
    MILESTONE_COLUMNS,
    ORDERS,
    RUN_LANES,
    SAMPLES,
    key,
    distinct_string_agg,
    statement,
)

RELEVANT_SAMPLES_REFRESH = statement(
    *EVENT_LOG_CTES,
    "SELECT DISTINCT subject_id, uuid::UUID::VARCHAR AS uuid FROM recent_log",
)


def _per_sample_report_sql(stock_condition: str) -> str:
    return statement(
        *EVENT_LOG_CTES,
        SAMPLES,
        DILUTIONS,
        ORDERS,
        MANIFESTS,
        RUN_LANES,
        f"""
        stocked AS (
            SELECT *, id_lims || '_' || id_sample_lims AS composite, {key("composite")} AS row_key
            FROM samples
            JOIN (SELECT uuid, {MILESTONE_COLUMNS} FROM recent_log GROUP BY uuid) USING (uuid)
            JOIN stock_resource USING (id_sample_tmp)
            JOIN studies USING (id_study_tmp)
            WHERE {stock_condition}
        )""",
        """
        lowest AS (
            SELECT * FROM stocked
            QUALIFY 1 = row_number() OVER (
                PARTITION BY row_key ORDER BY id_sample_tmp, id_study_tmp)
        )""",
        f"""
        gathered AS (
            SELECT row_key, min(composite) AS composite,
                {distinct_string_agg("sequenced.study_name")} AS sequenced_study_name,
                {distinct_string_agg("labware_human_barcode")} AS manifest_plate_barcode,
                {distinct_string_agg("stocked.id_study_lims")} AS study_id,
                {distinct_string_agg("stocked.programme")} AS programme,
                {distinct_string_agg("stocked.faculty_sponsor")} AS faculty_sponsor,
                {distinct_string_agg("stocked.data_access_group")} AS data_access_group,
                {distinct_string_agg("library_type_ordered")} AS library_type_ordered,
                {distinct_string_agg("pipeline_id_lims")} AS library_type,
                {distinct_string_agg("bait_name")} AS bait_names,
                {distinct_string_agg("project_name")} AS project_name,
                {distinct_string_agg("cost_code")} AS sequencing_cost_code,
                {distinct_string_agg("instrument_model")} AS platform,
                min(manifest_created) AS manifest_created,
                min(recorded_at) AS working_dilution
            FROM stocked
            LEFT JOIN manifests ON {key("manifest_barcode")} = {key("labware_human_barcode")}
            LEFT JOIN (SELECT * FROM dilutions WHERE recorded_at >= {CUTOFF}) USING (id_sample_tmp)
            LEFT JOIN (SELECT * FROM recent_log JOIN recent_orders USING (event_id)) USING (uuid)
            LEFT JOIN iseq_flowcell USING (id_sample_tmp)
            LEFT JOIN studies sequenced ON sequenced.id_study_tmp = iseq_flowcell.id_study_tmp
            LEFT JOIN iseq_product_metrics USING (id_iseq_flowcell_tmp)
            LEFT JOIN run_lanes USING (id_run)
            GROUP BY row_key
        )""",
        """
        SELECT gathered.composite AS id_sample_lims_composite, id_lims, id_sample_lims,
            lab_sample_id, sample_name, supplier_name, study_name AS submitted_study_name,
            gathered.* EXCLUDE (row_key, composite, working_dilution),
            manifest_uploaded, labware_received, order_made, working_dilution, library_start,
            library_complete, sequencing_run_start, sequencing_qc_complete
        FROM lowest JOIN gathered USING (row_key)
        ORDER BY 1""",
    )


PER_SAMPLE_REPORT_REFRESH = _per_sample_report_sql("true")

PER_SAMPLE_REPORT_FOR_PROGRAMMES = _per_sample_report_sql(
    f"{key('programme')} IN ('coastal microbes', 'crop resilience')"
)
