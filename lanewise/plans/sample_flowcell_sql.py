"""DuckDB reference query for the `sample_flowcell` job."""

from lanewise.plans.shared_sql import (
    CUTOFF,
    DILUTIONS,
    EVENT_LOG_CTES,
    RUN_LANES,
    SAMPLES,
    STUDY_UPLOADS,
    statement,
)

SAMPLE_FLOWCELLS = (
    *EVENT_LOG_CTES,
    SAMPLES,
    DILUTIONS,
    STUDY_UPLOADS,
    RUN_LANES,
    f"""
    sample_flowcells AS (
        SELECT id_sample_tmp, id_iseq_flowcell_tmp, id_iseq_product, id_run, studies.id_study_tmp,
            study_name, programme, faculty_sponsor, id_study_lims, data_access_group,
            uuid AS sample_uuid, pipeline_id_lims, bait_name, cost_code AS sequencing_cost_code,
            instrument_model, id_stock_resource_tmp, labware_human_barcode,
            min(recorded_at) OVER (PARTITION BY id_sample_tmp) AS qc_early,
            max(recorded_at) OVER (PARTITION BY id_sample_tmp) AS qc_late
        FROM samples
        JOIN stock_resource USING (id_sample_tmp)
        JOIN studies ON studies.id_study_tmp = stock_resource.id_study_tmp
        LEFT JOIN dilutions USING (id_sample_tmp)
        LEFT JOIN iseq_flowcell USING (id_sample_tmp)
        LEFT JOIN iseq_product_metrics USING (id_iseq_flowcell_tmp)
        LEFT JOIN run_lanes USING (id_run)
        WHERE studies.id_study_tmp IN (SELECT id_study_tmp FROM study_uploads)
            AND (id_qc_result_tmp IS NULL OR recorded_at >= {CUTOFF})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY id_sample_tmp
            ORDER BY id_stock_resource_tmp, id_iseq_flowcell_tmp, id_iseq_product,
                instrument_model NULLS LAST)
    )""",
)

SAMPLE_FLOWCELL_REPORT = statement(*SAMPLE_FLOWCELLS, "SELECT * FROM sample_flowcells")
