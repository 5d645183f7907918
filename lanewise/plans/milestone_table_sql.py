"""DuckDB SQL equivalent of the `milestone_table` job."""

from lanewise.plans.shared_sql import (
    AS_OF,
    EVENT_LOG_CTES,
    MILESTONE_COLUMNS,
    statement,
)


def _milestones_as_of_sql(as_of: str) -> str:
    return f"""
        SELECT subject_id, {MILESTONE_COLUMNS}
        FROM stage_log
        WHERE (created_at > {as_of}) IS NOT TRUE AND occured_at >= {as_of} - INTERVAL 2 YEAR
        GROUP BY subject_id"""


MILESTONE_TABLE_MERGE = statement(
    *EVENT_LOG_CTES,
    f"""
    SELECT later.*,
        CASE WHEN earlier.subject_id IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS change_kind
    FROM ({_milestones_as_of_sql(AS_OF)}) later
    LEFT JOIN ({_milestones_as_of_sql("TIMESTAMP '2025-12-21 12:00'")}) earlier
        ON earlier.subject_id = later.subject_id""",
)
