"""DuckDB SQL equivalents of the `lineage` jobs."""

from lanewise.plans.shared_sql import (
    CUTOFF,
    DILUTIONS,
    EVENT_LOG_CTES,
    ORDERS,
    RUN_LANES,
    SAMPLES,
    key,
    distinct_string_agg,
    statement,
)

COHORT_STOCK = statement(
    *EVENT_LOG_CTES,
    SAMPLES,
    """
    SELECT id_stock_resource_tmp, id_sample_tmp, id_lims, id_sample_lims, id_study_tmp,
        id_study_lims, study_name AS submitted_study_name, programme, labware_human_barcode
    FROM stock_resource JOIN samples USING (id_sample_tmp) JOIN studies USING (id_study_tmp)
    WHERE uuid IN (SELECT uuid FROM recent_log)""",
)

DILUTION_WINDOW = statement(
    DILUTIONS,
    f"""
    SELECT id_sample_tmp,
        min(recorded_at) FILTER (recorded_at >= {CUTOFF}) AS qc_early,
        max(recorded_at) FILTER (recorded_at >= {CUTOFF}) AS qc_late,
        count(*) FILTER (recorded_at >= {CUTOFF}) AS recent_readings,
        CASE WHEN recent_readings > 0 THEN 'recent'
            WHEN count(id_qc_result_tmp) > 0 THEN 'stale' ELSE 'none' END AS status
    FROM lab_samples LEFT JOIN dilutions USING (id_sample_tmp)
    GROUP BY id_sample_tmp""",
)

DILUTION_AT_LIBRARY_START = statement(
    *EVENT_LOG_CTES,
    SAMPLES,
    DILUTIONS,
    """
    SELECT event_id, samples.id_sample_tmp, occured_at AS started_at,
        id_qc_result_tmp, recorded_at, qc_value
    FROM recent_log
    JOIN samples USING (uuid)
    LEFT JOIN dilutions
        ON dilutions.id_sample_tmp = samples.id_sample_tmp AND recorded_at <= occured_at
    WHERE event_type = 'library_start'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id, samples.id_sample_tmp
        ORDER BY recorded_at DESC, id_qc_result_tmp DESC)""",
)

SEQUENCING_LINEAGE = statement(
    RUN_LANES,
    f"""
    SELECT id_sample_tmp, id_iseq_flowcell_tmp, id_iseq_product, instrument_model, id_run,
        study_name AS sequenced_study_name, pipeline_id_lims, cost_code
    FROM lab_samples
    LEFT JOIN iseq_flowcell USING (id_sample_tmp)
    LEFT JOIN studies USING (id_study_tmp)
    LEFT JOIN iseq_product_metrics USING (id_iseq_flowcell_tmp)
    LEFT JOIN (
        SELECT id_run, min(instrument_model) AS instrument_model
        FROM run_lanes WHERE instrument_model IS NOT NULL
        GROUP BY id_run, {key("run_lanes.instrument_model")}
    ) USING (id_run)""",
)

PLATE_STORAGE_PATHS = f"""
    SELECT min(labware_human_barcode) AS labware_human_barcode,
        count(DISTINCT id_iseq_product) AS products,
        count(DISTINCT {key("path")}) AS paths,
        {distinct_string_agg("path")} AS irods_root_collections
    FROM stock_resource
    LEFT JOIN iseq_flowcell USING (id_sample_tmp)
    LEFT JOIN iseq_product_metrics USING (id_iseq_flowcell_tmp)
    LEFT JOIN (
        SELECT id_iseq_product, unnest(irods_root_collections) AS path FROM iseq_product_metrics
    ) USING (id_iseq_product)
    WHERE stock_resource.labware_human_barcode IS NOT NULL
    GROUP BY {key("stock_resource.labware_human_barcode")}"""

SUBMITTED_VS_SEQUENCED_STUDY = """
    SELECT submitted.id_study_tmp AS submitted_study, sequenced.id_study_tmp AS sequenced_study,
        submitted.study_name AS submitted_study_name, sequenced.study_name AS sequenced_study_name,
        count(DISTINCT id_sample_tmp) AS samples,
        count(DISTINCT id_iseq_flowcell_tmp) AS flowcell_rows
    FROM stock_resource
    JOIN iseq_flowcell USING (id_sample_tmp)
    JOIN studies submitted ON submitted.id_study_tmp = stock_resource.id_study_tmp
    JOIN studies sequenced ON sequenced.id_study_tmp = iseq_flowcell.id_study_tmp
    WHERE submitted.id_study_tmp <> sequenced.id_study_tmp
    GROUP BY ALL"""

ORDERED_VS_SEQUENCED_LIBRARY = statement(
    *EVENT_LOG_CTES,
    SAMPLES,
    ORDERS,
    f"""
    SELECT min(ordered) AS library_type_ordered, min(pipeline_id_lims) AS library_type,
        count(DISTINCT id_sample_tmp) AS samples,
        {key("ordered")} = {key("pipeline_id_lims")} AS agrees
    FROM recent_log
    JOIN (SELECT event_id, library_type_ordered AS ordered FROM recent_orders) USING (event_id)
    JOIN samples USING (uuid)
    JOIN iseq_flowcell USING (id_sample_tmp)
    WHERE ordered IS NOT NULL AND pipeline_id_lims IS NOT NULL
    GROUP BY {key("ordered")}, {key("pipeline_id_lims")}""",
)

SAMPLE_SEARCH = f"""
    SELECT id_sample_tmp, id_lims || '_' || id_sample_lims AS id_sample_lims_composite,
        lab_sample_id, supplier_name, {distinct_string_agg("labware_human_barcode")} AS plates
    FROM lab_samples LEFT JOIN stock_resource USING (id_sample_tmp)
    WHERE {key("supplier_name")} = 'negative control'
    GROUP BY 1, 2, 3, 4"""
