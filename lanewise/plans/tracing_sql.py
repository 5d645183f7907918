"""DuckDB reference queries for the `tracing` jobs."""

from lanewise.plans.shared_sql import EVENT_LOG_CTES, POOLED, key, statement

LABWARE_ANCESTRY = statement(
    *EVENT_LOG_CTES,
    """
    links AS (
        SELECT DISTINCT giver.subject_id AS parent, taker.subject_id AS child
        FROM role_log giver JOIN role_log taker USING (event_id)
        WHERE giver.event_type = 'labware.transferred' AND parent <> child
            AND giver.role_type = 'source_labware' AND taker.role_type = 'target_labware'
    )""",
    """
    routes (origin_id, descendant_id, hops) USING KEY (origin_id, descendant_id) AS (
        SELECT parent, child, 1 FROM links WHERE parent NOT IN (SELECT child FROM links)
        UNION ALL
        SELECT DISTINCT routes.origin_id, child, routes.hops + 1
        FROM routes
        JOIN links ON parent = routes.descendant_id
        ANTI JOIN recurring.routes seen
            ON seen.origin_id = routes.origin_id AND seen.descendant_id = child
    )""",
    "SELECT *, descendant_id NOT IN (SELECT parent FROM links) AS is_final FROM routes",
)

_SHARED_LANE_EDGES = """
    neighbours AS (
        SELECT DISTINCT one.id_sample_tmp AS node, other.id_sample_tmp AS neighbour
        FROM pooled one JOIN pooled other USING (lane_key)
        WHERE node IS NOT NULL AND neighbour IS NOT NULL
    )"""

_COMPONENTS = """
    components (node, component) USING KEY (node) AS (
        SELECT DISTINCT node, node FROM neighbours
        UNION ALL
        SELECT neighbour, min(components.component)
        FROM components
        JOIN neighbours USING (node)
        JOIN recurring.components seen ON seen.node = neighbour
        WHERE components.component < seen.component
        GROUP BY neighbour
    )"""

POOLING_COMPONENTS = statement(
    POOLED,
    _SHARED_LANE_EDGES,
    _COMPONENTS,
    """
    SELECT node AS id_sample_tmp, component AS component_id,
        count(*) OVER (PARTITION BY component) AS component_size
    FROM components""",
)

CONTAMINATION_REACH = statement(
    POOLED,
    _SHARED_LANE_EDGES,
    f"""
    reach (id_sample_tmp, hops, nearest_source) USING KEY (id_sample_tmp) AS (
        SELECT DISTINCT id_sample_tmp, 0, id_sample_tmp
        FROM pooled
        JOIN lab_samples USING (id_sample_tmp)
        JOIN iseq_product_metrics USING (id_iseq_flowcell_tmp)
        WHERE {key("supplier_name")} = 'negative control' AND q20_yield_kb_forward_read > 10000000
        UNION ALL
        SELECT neighbour, min(reach.hops) + 1, min(reach.nearest_source)
        FROM reach
        JOIN neighbours ON node = reach.id_sample_tmp
        ANTI JOIN recurring.reach seen ON seen.id_sample_tmp = neighbour
        GROUP BY neighbour
    )""",
    "SELECT * FROM reach",
)

PLATE_FAMILIES = statement(
    f"""
    holdings AS (
        SELECT DISTINCT id_sample_tmp,
            min(labware_human_barcode) OVER (PARTITION BY {key("labware_human_barcode")}) AS node
        FROM stock_resource WHERE id_sample_tmp IS NOT NULL AND labware_human_barcode IS NOT NULL
    )""",
    """
    neighbours AS (
        SELECT DISTINCT one.node, other.node AS neighbour
        FROM holdings one JOIN holdings other USING (id_sample_tmp)
    )""",
    _COMPONENTS,
    """
    SELECT DISTINCT node AS labware_human_barcode, component AS family_id,
        count(DISTINCT node) OVER (PARTITION BY component) AS family_plates,
        count(DISTINCT id_sample_tmp) OVER (PARTITION BY component) AS family_samples
    FROM components JOIN holdings USING (node)""",
)
