"""DuckDB reference queries for the final tables of the `lab_work` jobs."""

from lanewise.plans.shared_sql import AS_OF, EVENT_LOG_CTES, statement

STREAM_LABWARE_SESSIONS = statement(
    """
    handled AS (
        SELECT DISTINCT subject_id, event_id, occured_at
        FROM event_roles
        JOIN lab_events USING (event_id)
        JOIN type_dictionary ON type_id = role_type_id AND kind = 'role_type'
        WHERE type_name = 'labware' AND subject_id IS NOT NULL AND occured_at IS NOT NULL
    )""",
    """
    marked AS (
        SELECT *, occured_at > INTERVAL 4 HOUR
            + lag(occured_at) OVER (PARTITION BY subject_id ORDER BY occured_at) AS follows_gap
        FROM handled
    )""",
    """
    SELECT subject_id, min(occured_at) AS session_start, max(occured_at) AS session_end,
        count(*) AS event_count
    FROM (
        SELECT *, count(*) FILTER (follows_gap)
            OVER (PARTITION BY subject_id ORDER BY occured_at) AS session_no
        FROM marked
    )
    GROUP BY subject_id, session_no""",
)

STREAM_OVERDUE_LIBRARIES = statement(
    *EVENT_LOG_CTES,
    f"""
    SELECT * FROM (
        SELECT subject_id, event_id, occured_at AS started_at,
            occured_at + INTERVAL 14 DAY AS due_at
        FROM recent_log WHERE event_type = 'library_start'
    ) started
    WHERE due_at <= {AS_OF} AND NOT EXISTS (
        FROM stage_log
        WHERE subject_id = started.subject_id AND event_type = 'library_complete'
            AND occured_at BETWEEN started_at AND due_at)""",
)
