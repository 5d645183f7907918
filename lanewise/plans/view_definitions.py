"""Spark SQL definitions of the billing and sample-flowcell reports, for persistent views.

A catalog stores a view as SQL text, so it cannot call Python or materialize intermediate results.
These queries reimplement the `billing` and `sample_flowcell` jobs with built-in functions and the
same constants, and tests check that the results match. `prefix` qualifies the source table names.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from lanewise import vocabulary as lab
from lanewise.functions.text import fold_sql, normalize_literal
from lanewise.operators import sequencing
from lanewise.operators.billing import SHARE_TYPE
from lanewise.period import Period
from lanewise.plans import billing
from lanewise.plans.sample_flowcell import STUDY_COLUMNS


def billing_v1(prefix: str, period: Period) -> str:
    """Return the SQL for the v1 billing report."""
    detail_aggs = {
        name: f"min(details).{name}"
        for name in ("qc_complete_date", *billing.V1_DETAILS)
    }
    return f"""
        WITH {_billable_ctes_sql(prefix, period)},
        charged AS (SELECT *, id_sample_tmp AS counted_sample FROM billable)
        {_billing_lines_sql(billing.V1_COLUMNS, billing.V1_TEXT_KEYS, detail_aggs)}"""


def billing_v2(prefix: str, period: Period) -> str:
    """Return the SQL for the v2 billing report."""
    detail_aggs = {name: _distinct_string_agg_sql(name) for name in billing.V2_LISTS}
    # Each billing line covers one plate, so the set is small. COUNT(DISTINCT) would shuffle all
    # of the line's list aggregates once per sample.
    detail_aggs["num_samples"] = "bigint(size(collect_set(counted_sample)))"
    return f"""
        WITH {_billable_ctes_sql(prefix, period)},
        plates AS (
            SELECT loaded.id_sample_tmp AS loaded_sample, known.id_sample_tmp AS counted_sample,
                labware_human_barcode AS stock_plate_barcode
            FROM (SELECT DISTINCT id_sample_tmp FROM {prefix}iseq_flowcell) loaded
            LEFT JOIN {prefix}lab_samples known ON known.id_sample_tmp = loaded.id_sample_tmp
            LEFT JOIN {prefix}stock_resource stock ON stock.id_sample_tmp = known.id_sample_tmp
        ),
        charged AS (SELECT * FROM billable JOIN plates ON id_sample_tmp <=> loaded_sample)
        SELECT * FROM ({_billing_lines_sql(billing.V2_COLUMNS, billing.V2_TEXT_KEYS, detail_aggs)})
        ORDER BY {", ".join(billing.V2_ORDER)}"""


def sample_flowcell(prefix: str, period: Period) -> str:
    """Return the SQL for the sample-flowcell report.

    Each stocked sample in a recently active study is listed with one plate, flowcell row and run.
    """
    cutoff = f"TIMESTAMP_NTZ '{period.cutoff}'"
    study_columns = ", ".join(STUDY_COLUMNS)
    return f"""
        WITH uploaders AS (
            SELECT DISTINCT subject_id
            FROM {prefix}event_roles JOIN {prefix}lab_events USING (event_id)
            WHERE occured_at >= {cutoff}
                AND event_type_id IN {_type_ids_sql(prefix, lab.EVENT_TYPE, lab.MANIFEST_UPLOADED)}
                AND role_type_id IN {_type_ids_sql(prefix, lab.ROLE_TYPE, lab.STUDY)}
        ),
        active_studies AS (
            SELECT * FROM {prefix}studies
            WHERE unhex({_normalized_uuid_sql("uuid_study_lims")}) IN (
                SELECT subject_uuid FROM {prefix}event_subjects JOIN uploaders USING (subject_id)
            )
        ),
        cohort AS (
            SELECT id_sample_tmp,
                min(struct(id_stock_resource_tmp, labware_human_barcode, struct({study_columns}) AS study))
                    AS stock
            FROM {prefix}stock_resource JOIN active_studies USING (id_study_tmp)
            GROUP BY id_sample_tmp
        ),
        dilutions AS (
            SELECT id_sample_tmp, count(*) AS readings,
                min(recorded_at) FILTER (WHERE recorded_at >= {cutoff}) AS qc_early,
                max(recorded_at) FILTER (WHERE recorded_at >= {cutoff}) AS qc_late
            FROM {prefix}qc_result SEMI JOIN cohort USING (id_sample_tmp)
            WHERE {_is_in_sql("assay", [lab.DILUTION_ASSAY])}
            GROUP BY id_sample_tmp
        ),
        loadings AS (
            SELECT id_sample_tmp, min(id_iseq_flowcell_tmp) AS id_iseq_flowcell_tmp,
                min(struct(id_iseq_flowcell_tmp, pipeline_id_lims, bait_name, cost_code)) AS loading
            FROM {prefix}iseq_flowcell SEMI JOIN cohort USING (id_sample_tmp)
            GROUP BY id_sample_tmp
        ),
        models AS (
            SELECT id_run, array_min(lanes.instrument_model) AS instrument_model
            FROM {prefix}iseq_run
        ),
        products AS (
            SELECT id_sample_tmp, min(struct(id_iseq_product, id_run, instrument_model)) AS product
            FROM {prefix}iseq_product_metrics
            JOIN loadings USING (id_iseq_flowcell_tmp)
            LEFT JOIN models USING (id_run)
            GROUP BY id_sample_tmp
        )
        SELECT id_sample_tmp, id_iseq_flowcell_tmp, product.id_iseq_product, product.id_run,
            stock.study.*, {_normalized_uuid_sql("uuid_sample_lims")} AS sample_uuid,
            loading.pipeline_id_lims, loading.bait_name, loading.cost_code AS sequencing_cost_code,
            product.instrument_model, stock.id_stock_resource_tmp, stock.labware_human_barcode,
            qc_early, qc_late
        FROM {prefix}lab_samples
        JOIN cohort USING (id_sample_tmp)
        LEFT JOIN dilutions USING (id_sample_tmp)
        LEFT JOIN loadings USING (id_sample_tmp)
        LEFT JOIN products USING (id_sample_tmp)
        WHERE readings IS NULL OR qc_early IS NOT NULL"""


def _billable_ctes_sql(prefix: str, period: Period) -> str:
    """Build the `billable` and `kits` CTEs, kept separate so that lane counts avoid XML parsing.

    `xpath` fails the whole query on malformed XML, so a parser bundled with Spark checks it first.
    """
    return f"""
        completions AS (
            SELECT id_run, min(status_date) AS qc_complete_date
            FROM {prefix}iseq_run_status
            WHERE status_date >= TIMESTAMP_NTZ '{period.first_midnight}'
                AND id_run_status_dict IN {_type_ids_sql(prefix, lab.RUN_STATUS, lab.QC_COMPLETE)}
            GROUP BY id_run
        ),
        documents AS (
            SELECT *, CASE WHEN try_reflect('scala.xml.XML', 'loadString', run_parameters_xml)
                IS NOT NULL THEN run_parameters_xml END AS document
            FROM {prefix}iseq_run
        ),
        kits AS (
            SELECT id_run, {_element_text_sql("//SbsCycleKit")} AS cycle_kits,
                {_element_text_sql('//ConsumableInfo[Type="Reagent"]/Name')} AS reagents,
                substring_index(reagents, ' ', 1) AS kit_type,
                substring_index(reagents, ' ', -1) AS cycle_number,
                {_element_text_sql("//RecipeVersion")} AS recipes,
                contains({fold_sql("recipes")}, {_key_literal_sql(sequencing.CUSTOM_PRIMER_MARKER)}) AS is_custom,
                if(is_custom, 'Yes', 'No') AS custom_primer_used,
                {_recode_sql("rp__sbs_consumable_version", sequencing.SBS_VERSIONS)} AS sbs_version,
                {_recode_sql("rp__workflow_type", sequencing.WORKFLOWS)} AS xp,
                rp__workflow_type, rp__flow_cell_mode AS sp,
                rp__read1_number_of_cycles AS read1, rp__read2_number_of_cycles AS read2
            FROM documents
        ),
        lane_entries AS (
            SELECT id_run, qc_complete_date, lane_entry, lane.lane_position, lane.flowcell_barcode,
                lane.instrument_model AS platform,
                {_recode_sql("string(lane.qc_seq)", sequencing.QC_OUTCOMES)} AS qc_outcome
            FROM (SELECT id_run, posexplode(lanes) AS (lane_entry, lane) FROM {prefix}iseq_run)
            JOIN completions USING (id_run)
        ),
        billable AS (
            SELECT *, {fold_sql("entity_id_lims")} AS lane_key, id_study_lims AS study_id,
                cost_code AS project_cost_code, id_flowcell_lims AS batch_id,
                pipeline_id_lims AS library,
                q20_yield_kb_forward_read + q20_yield_kb_reverse_read AS q20_yield
            FROM {prefix}iseq_flowcell
            JOIN {prefix}studies USING (id_study_tmp)
            JOIN {prefix}iseq_product_metrics USING (id_iseq_flowcell_tmp)
            JOIN lane_entries USING (id_run, lane_position)
            WHERE entity_id_lims IS NOT NULL AND NOT {_is_in_sql("study_name", lab.CONTROL_STUDIES)}
        )"""


def _billing_lines_sql(
    columns: Iterable[str], keys: Iterable[str], detail_aggs: Mapping[str, str]
) -> str:
    """Split each lane evenly across its `charged` rows, then group by lane position and `keys`."""
    agg_exprs = {
        "lane_position": "lane_position",
        "total": "double(sum(lane_share))",
        "num_samples": "count(DISTINCT counted_sample)",
        "q20yield": f"double(round(avg(q20_yield::DECIMAL(26, 6)), {billing.YIELD_PLACES}))",
        **detail_aggs,
    }
    select_exprs = (
        f"{agg_exprs.get(name, f'min({name})')} AS `{billing.HEADINGS.get(name, name)}`"
        for name in columns
    )
    return f"""
        SELECT {", ".join(select_exprs)}
        FROM (
            SELECT *,
                CASE WHEN {_is_in_sql("platform", [sequencing.BARCODED_KIT_MODEL])}
                    THEN substring_index(substring_index(flowcell_barcode, '-', 2), '-', -1)
                    END AS reagent_kit_barcode,
                CASE WHEN {_is_in_sql("platform", [sequencing.CYCLE_KIT_MODEL])}
                    THEN cycle_kits END AS sbs_cycle_kit,
                struct({", ".join((*billing.V1_ORDER, *billing.V1_DETAILS))}) AS details
            FROM charged
            JOIN (
                SELECT struct(lane_key) AS lane,
                    (1::{SHARE_TYPE} / count(*))::{SHARE_TYPE} AS lane_share
                FROM charged GROUP BY lane_key
            ) ON struct(lane_key) = lane
            JOIN kits USING (id_run)
        )
        GROUP BY lane_position, {", ".join(map(fold_sql, keys))}"""


def _type_ids_sql(prefix: str, kind: str, type_name: str) -> str:
    condition = f"kind = '{kind}' AND type_name = '{type_name}'"
    return f"(SELECT type_id FROM {prefix}type_dictionary WHERE {condition})"


def _key_literal_sql(value: object) -> str:
    return f"'{normalize_literal(str(value))}'"


def _is_in_sql(column: str, values: Iterable[str]) -> str:
    return f"{fold_sql(column)} IN ({', '.join(map(_key_literal_sql, values))})"


def _recode_sql(code_expr: str, labels: Mapping[str | int, str]) -> str:
    cases = " ".join(
        f"WHEN {_key_literal_sql(code)} THEN '{label}'"
        for code, label in labels.items()
    )
    return f"CASE {fold_sql(code_expr)} {cases} ELSE {code_expr} END"


def _element_text_sql(xpath: str) -> str:
    return f"array_join(xpath(document, '{xpath}/text()'), ' ')"


def _normalized_uuid_sql(column: str) -> str:
    pattern = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
    return f"CASE WHEN {column} RLIKE r'{pattern}' THEN replace(lower({column}), '-', '') END"


def _distinct_string_agg_sql(value: str) -> str:
    sorted_values = f"sort_array(collect_set(string({value})))"
    normalized_keys = f"transform({sorted_values}, other -> {fold_sql('other')})"
    is_first_occurrence = (
        f"array_position({normalized_keys}, {fold_sql('spelling')}) = place + 1"
    )
    deduped = f"filter({sorted_values}, (spelling, place) -> {is_first_occurrence})"
    return f"CASE WHEN count({value}) > 0 THEN array_join({deduped}, '{lab.BILLING_SEPARATOR}') END"
