"""DuckDB SQL reference implementations of the `billing` jobs."""

from lanewise.plans.shared_sql import (
    BILLING_CTES,
    DOCUMENTS,
    LANE_KITS,
    key,
    distinct_string_agg,
    statement,
)

# The mean to four decimal places, rounded half away from zero using integer arithmetic.
_MEAN_YIELD = """
    ((abs(sum(q20_yield)) * 20000 + count(q20_yield)) // (2 * count(q20_yield)))
    * sign(sum(q20_yield)) / 1e4"""

_SHARED_COLUMNS = f"""
    min(instrument_model) AS platform, min(cost_code) AS project_cost_code,
    min(id_study_lims) AS study_id, lane_position, min(id_flowcell_lims) AS batch_id,
    min(lane_kits.qc_outcome) AS qc_outcome, min(lane_kits.sp) AS sp,
    sum(lane_share)::DOUBLE AS total, {_MEAN_YIELD} AS q20yield"""

_SHARED_KEYS = f"""
    {key("id_study_lims")}, {key("cost_code")}, {key("instrument_model")},
    {key("lane_kits.qc_outcome")}, {key("lane_kits.sp")}, {key("id_flowcell_lims")},
    lane_position"""

BILLING_REPORT_V1 = statement(
    *BILLING_CTES,
    DOCUMENTS,
    LANE_KITS,
    f"""
    SELECT platform, project_cost_code, study_id, lane_position, batch_id, line.study_name,
        kit.reagent_kit_barcode, kit.sbs_cycle_kit, kit.custom_primer_used, kit.kit_type,
        kit.cycle_number, qc_outcome, kit.sbs_version, kit.xp, sp, kit.read1, kit.read2, total,
        line.pipeline_id_lims AS library, num_samples, q20yield, line.qc_complete_date,
        workflow AS rp__workflow_type
    FROM (
        SELECT {_SHARED_COLUMNS}, min(rp__workflow_type) AS workflow,
            count(DISTINCT id_sample_tmp) AS num_samples,
            first(billable ORDER BY qc_complete_date, id_run, id_iseq_flowcell_tmp) AS line,
            first(lane_kits ORDER BY qc_complete_date, id_run, entry_no) AS kit
        FROM billable JOIN lane_kits USING (id_run, entry_no)
        GROUP BY {_SHARED_KEYS}, {key("rp__workflow_type")}
    )""",
)

BILLING_REPORT_V2 = statement(
    *BILLING_CTES,
    DOCUMENTS,
    LANE_KITS,
    f"""
    SELECT platform, project_cost_code, study_id, lane_position, batch_id, study_name,
        stock_plate_barcode, reagent_kit_barcode, sbs_cycle_kit, custom_primer_used, kit_type,
        cycle_number, qc_complete_date, qc_outcome, sbs_version, xp, sp, read1, read2, total,
        library, num_samples, q20yield
    FROM (
        SELECT {_SHARED_COLUMNS}, min(lane_kits.xp) AS xp, min(pipeline_id_lims) AS library,
            min(labware_human_barcode) AS stock_plate_barcode,
            min(qc_complete_date) AS qc_complete_date,
            count(DISTINCT known_sample) AS num_samples,
            {distinct_string_agg("study_name", ";")} AS study_name,
            {distinct_string_agg("reagent_kit_barcode", ";")} AS reagent_kit_barcode,
            {distinct_string_agg("sbs_cycle_kit", ";")} AS sbs_cycle_kit,
            {distinct_string_agg("custom_primer_used", ";")} AS custom_primer_used,
            {distinct_string_agg("kit_type", ";")} AS kit_type,
            {distinct_string_agg("cycle_number", ";")} AS cycle_number,
            {distinct_string_agg("sbs_version", ";")} AS sbs_version,
            {distinct_string_agg("read1", ";")} AS read1,
            {distinct_string_agg("read2", ";")} AS read2
        FROM billable_by_stock JOIN lane_kits USING (id_run, entry_no)
        GROUP BY {_SHARED_KEYS}, {key("lane_kits.xp")}, {key("pipeline_id_lims")},
            {key("labware_human_barcode")}
    )""",
)

BILLING_EXPORT_FILES = f"""
    SELECT *, strftime(qc_complete_date, '%Y-%m') AS billing_month FROM ({BILLING_REPORT_V2})"""

BILLABLE_PRODUCTS = statement(
    *BILLING_CTES,
    """
    SELECT id_iseq_product, id_run, lane_position, entity_id_lims AS lane_id, id_sample_tmp,
        id_study_lims AS study_id, cost_code, instrument_model AS platform, qc_complete_date,
        q20_yield, lane_share
    FROM billable""",
)

LANE_SHARES = statement(
    *BILLING_CTES,
    """
    SELECT min(entity_id_lims) AS lane_id, count(*) AS billable_rows,
        count(DISTINCT id_run) AS runs, lane_share,
        (1 - sum(lane_share))::DECIMAL(28, 10) AS remainder
    FROM billable GROUP BY lane_key, lane_share""",
)
