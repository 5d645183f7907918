"""Shared SQL for the DuckDB reference queries, which give each job's output for the default period.

The queries are deliberately simple: they join first and aggregate afterwards. They share no logic
with the Spark jobs, so they serve as an independent check.
"""

AS_OF = "TIMESTAMP '2026-01-21 12:00'"
CUTOFF = "TIMESTAMP '2024-01-21 12:00'"

CONTROL_STUDIES = "('heron phix', 'illumina controls', 'comp phix')"


def statement(*parts: str) -> str:
    """Build a query from CTEs and a final SELECT, deduplicating the CTEs."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",".join(dict.fromkeys(ctes)) + select


def key(expr: str) -> str:
    """Return SQL that normalizes text by lowercasing and stripping accents and trailing spaces."""
    folded = f"translate(lower(strip_accents(rtrim({expr}, ' '))), 'łø', 'lo')"
    return f"replace(replace(replace({folded}, 'æ', 'ae'), 'œ', 'oe'), 'ß', 'ss')"


def distinct_string_agg(expr: str, separator: str = "; ") -> str:
    """Return a SQL aggregate that sorts and concatenates the distinct non-null values.

    Values are deduplicated by normalized key, keeping the lexicographically smallest variant. The
    result is null if there are no values.
    """
    values = f"list(DISTINCT {expr}::VARCHAR) FILTER ({expr} IS NOT NULL)"
    smaller = f"[other FOR other IN {values} IF {key('other')} = {key('own')} AND other < own]"
    deduplicated = f"[own FOR own IN {values} IF len({smaller}) = 0]"
    return f"list_aggregate(list_sort({deduplicated}), 'string_agg', '{separator}')"


def normalized_uuid(expr: str) -> str:
    """Return SQL that normalizes a UUID to 32 lowercase hex digits, or null if it is malformed."""
    pattern = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
    digits = f"replace(lower({expr}), '-', '')"
    return f"CASE WHEN regexp_full_match(lower({expr}), '{pattern}') THEN {digits} END"


def seconds(start: str, end: str) -> str:
    """Return SQL for the whole seconds between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


def rounded_reciprocal(row_count: str) -> str:
    """Return SQL for `1 / row_count`, rounded half up to ten places using integer arithmetic."""
    return f"((20000000000 + {row_count}) // (2 * {row_count}) * 0.0000000001)::DECIMAL(11, 10)"


STAGES = """
stages (stage_no, stage) AS (
    VALUES (1, 'sample_manifest.updated'), (2, 'labware.received'), (3, 'order_made'),
        (4, 'library_start'), (5, 'library_complete'), (6, 'sequencing_start'),
        (7, 'sequencing_complete')
)"""

MILESTONE_COLUMNS = """
    min(occured_at) FILTER (event_type = 'sample_manifest.updated') AS manifest_uploaded,
    min(occured_at) FILTER (event_type = 'labware.received') AS labware_received,
    min(occured_at) FILTER (event_type = 'order_made') AS order_made,
    min(occured_at) FILTER (event_type = 'library_start') AS library_start,
    min(occured_at) FILTER (event_type = 'library_complete') AS library_complete,
    min(occured_at) FILTER (event_type = 'sequencing_start') AS sequencing_run_start,
    min(occured_at) FILTER (event_type = 'sequencing_complete') AS sequencing_qc_complete"""

TYPED_EVENTS = f"""
typed_events AS (
    SELECT event_id, type_name AS event_type, occured_at, created_at,
        list_min([m.meta_value FOR m IN event_metadata IF {key("m.meta_key")} = 'library_type'])
            AS library_type,
        [{key("m.meta_value")} FOR m IN coalesce(event_metadata, [])
            IF {key("m.meta_key")} = 'result' AND type_name = 'sequencing_complete'] AS results
    FROM lab_events JOIN type_dictionary ON type_id = event_type_id AND kind = 'event_type'
)"""

ROLE_LOG = """
role_log AS (
    SELECT typed_events.*, type_name AS role_type, subject_id, friendly_name,
        lower(hex(subject_uuid)) AS uuid, event_roles.created_at AS role_created_at
    FROM event_roles
    JOIN typed_events USING (event_id)
    JOIN type_dictionary ON type_id = role_type_id AND kind = 'role_type'
    LEFT JOIN event_subjects USING (subject_id)
    WHERE subject_id IS NOT NULL
)"""

STAGE_LOG = """
stage_log AS (
    SELECT DISTINCT event_id, subject_id, uuid, event_type, stage_no, occured_at, created_at,
        list_contains(results, 'passed') AS passed, list_contains(results, 'failed') AS failed
    FROM role_log JOIN stages ON stage = event_type
    WHERE role_type = 'sample' AND occured_at IS NOT NULL
)"""

RECENT_LOG = f"""
recent_log AS (SELECT * FROM stage_log WHERE occured_at >= {CUTOFF})"""

EVENT_LOG_CTES = (STAGES, TYPED_EVENTS, ROLE_LOG, STAGE_LOG, RECENT_LOG)

SAMPLES = f"""
samples AS (SELECT *, {normalized_uuid("uuid_sample_lims")} AS uuid FROM lab_samples)"""

DILUTIONS = f"""
dilutions AS (
    SELECT * FROM qc_result WHERE {key("assay")} = 'working dilution - plate reader v1.0'
)"""

ORDERS = f"""
recent_orders AS (
    SELECT made.*, friendly_name AS project_name
    FROM (
        SELECT event_id, occured_at, library_type AS library_type_ordered,
            (SELECT min(subject_id) FROM role_log
             WHERE role_log.event_id = typed_events.event_id AND role_type = 'project') AS project
        FROM typed_events WHERE event_type = 'order_made' AND occured_at >= {CUTOFF}
    ) made
    LEFT JOIN event_subjects ON subject_id = project
)"""

MANIFESTS = f"""
manifests AS (
    SELECT friendly_name AS manifest_barcode, occured_at AS manifest_created
    FROM role_log
    WHERE role_type = 'labware' AND event_type = 'sample_manifest.created'
        AND occured_at >= {CUTOFF} AND friendly_name IS NOT NULL
)"""

STUDY_UPLOADS = f"""
study_uploads AS (
    SELECT id_study_tmp, event_id, occured_at
    FROM studies JOIN role_log ON uuid = {normalized_uuid("uuid_study_lims")}
    WHERE role_type = 'study' AND event_type = 'sample_manifest.updated' AND occured_at >= {CUTOFF}
)"""

STATUSES = """
statuses AS (
    SELECT DISTINCT id_run, type_name AS status, status_date
    FROM iseq_run_status
    JOIN type_dictionary ON type_id = id_run_status_dict AND kind = 'run_status'
    WHERE id_run IS NOT NULL AND status_date IS NOT NULL
)"""

COMPLETIONS = f"""
completions AS (
    SELECT id_run, min(status_date) AS qc_complete_date, count(*) AS completions
    FROM statuses WHERE status = 'qc complete' AND status_date::DATE >= {CUTOFF}
    GROUP BY id_run
)"""

RUN_LANES = """
run_lanes AS (
    SELECT * EXCLUDE (lane), lane.*
    FROM (
        SELECT * EXCLUDE (lanes, run_parameters_xml),
            unnest(lanes) AS lane, generate_subscripts(lanes, 1) AS entry_no
        FROM iseq_run
    )
    WHERE lane IS NOT NULL
)"""

FIRST_LANES = """
first_lanes AS (
    SELECT * FROM run_lanes WHERE lane_position IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_run, lane_position ORDER BY entry_no) = 1
)"""

RUN_CTES = (STATUSES, COMPLETIONS, RUN_LANES, FIRST_LANES)

# DuckDB has no XML parser. This validates tag nesting with a stack, which is enough for documents
# without comments or CDATA sections; tests with hand-written documents cover the rest.
DOCUMENTS = r"""
documents AS (
    SELECT id_run,
        regexp_extract_all(body, '<SbsCycleKit>([^<]*)<', 1) AS cycle_kits,
        regexp_extract_all(body, '<RecipeVersion>([^<]*)<', 1) AS recipes,
        [element FOR element
            IN regexp_extract_all(body, '(?s)<ConsumableInfo[ >].*?</ConsumableInfo>')
            IF contains(element, '<Type>Reagent</Type>')] AS reagents,
        [replace(replace(replace(name, '&lt;', '<'), '&gt;', '>'), '&amp;', '&') FOR name
            IN regexp_extract_all(array_to_string(reagents, ''), '<Name>([^<]+)<', 1)] AS kit_names
    FROM (
        SELECT id_run, regexp_replace(run_parameters_xml, '^<\?xml[^>]*>', '') AS body FROM iseq_run
    )
    WHERE regexp_full_match(body, '(?s)\s*<.*>\s*') AND '' = list_reduce(
        regexp_extract_all(body, '<(/?\w+)(?: [^>]*[^/>])?>', 1),
        lambda stack, tag: CASE
            WHEN tag[1] <> '/' THEN stack || '/' || tag
            WHEN ends_with(stack, tag) THEN left(stack, -length(tag))
            ELSE 'mismatched' END,
        '')
)"""

LANE_KITS = f"""
lane_kits AS (
    SELECT id_run, entry_no,
        CASE WHEN {key("instrument_model")} = 'miseq'
            THEN coalesce(string_split(flowcell_barcode, '-')[2], flowcell_barcode)
            END AS reagent_kit_barcode,
        CASE WHEN {key("instrument_model")} = 'novaseq' AND cycle_kits IS NOT NULL
            THEN coalesce(array_to_string(cycle_kits, ' '), '') END AS sbs_cycle_kit,
        CASE WHEN contains({key("array_to_string(recipes, ' ')")}, '_customprimer_')
            THEN 'Yes' ELSE 'No' END AS custom_primer_used,
        CASE WHEN reagents IS NOT NULL
            THEN coalesce(string_split(kit_names[1], ' ')[1], '') END AS kit_type,
        CASE WHEN reagents IS NOT NULL
            THEN coalesce(string_split(kit_names[-1], ' ')[-1], '') END AS cycle_number,
        CASE qc_seq WHEN 1 THEN 'passed' WHEN 0 THEN 'failed' ELSE qc_seq::VARCHAR END
            AS qc_outcome,
        CASE {key("rp__sbs_consumable_version")} WHEN '1' THEN 'v1' WHEN '3' THEN 'v1.5'
            ELSE rp__sbs_consumable_version END AS sbs_version,
        CASE {key("rp__workflow_type")} WHEN 'novaseqxp' THEN 'XP'
            WHEN 'novaseqstandard' THEN 'No XP' ELSE rp__workflow_type END AS xp,
        rp__flow_cell_mode AS sp,
        rp__read1_number_of_cycles AS read1,
        rp__read2_number_of_cycles AS read2
    FROM run_lanes LEFT JOIN documents USING (id_run)
)"""

POOLED = f"""
pooled AS (
    SELECT *, {key("entity_id_lims")} AS lane_key
    FROM iseq_flowcell JOIN studies USING (id_study_tmp)
    WHERE entity_id_lims IS NOT NULL AND {key("study_name")} NOT IN {CONTROL_STUDIES}
)"""

BILLABLE = f"""
billable AS (
    SELECT *, q20_yield_kb_forward_read + q20_yield_kb_reverse_read AS q20_yield,
        {rounded_reciprocal("count(*) OVER (PARTITION BY lane_key)")} AS lane_share
    FROM iseq_product_metrics
    JOIN pooled USING (id_iseq_flowcell_tmp)
    JOIN completions USING (id_run)
    JOIN run_lanes USING (id_run, lane_position)
)"""

BILLABLE_BY_STOCK = f"""
billable_by_stock AS (
    SELECT billable.* EXCLUDE (lane_share), labware_human_barcode,
        lab_samples.id_sample_tmp AS known_sample,
        {rounded_reciprocal("count(*) OVER (PARTITION BY lane_key)")} AS lane_share
    FROM billable
    LEFT JOIN lab_samples ON lab_samples.id_sample_tmp = billable.id_sample_tmp
    LEFT JOIN stock_resource ON stock_resource.id_sample_tmp = lab_samples.id_sample_tmp
)"""

BILLING_CTES = (*RUN_CTES, POOLED, BILLABLE, BILLABLE_BY_STOCK)
