"""DuckDB reference queries for the final tables of the `feeds` jobs."""

from lanewise.plans.shared_sql import EVENT_LOG_CTES, seconds, statement

STREAM_EVENT_ROLE_JOIN = statement(
    *EVENT_LOG_CTES,
    """
    SELECT DISTINCT event_id, subject_id, role_type, event_type, occured_at
    FROM role_log
    WHERE role_created_at BETWEEN created_at - INTERVAL 7 DAY AND created_at + INTERVAL 7 DAY""",
)

STREAM_HOURLY_ACTIVITY = statement(
    *EVENT_LOG_CTES,
    f"""
    SELECT date_trunc('hour', occured_at) AS hour_start, event_type, count(*) AS event_count,
        count(*) FILTER (lag_seconds > 86400) AS late_count, max(lag_seconds) AS max_lag_seconds
    FROM (SELECT *, {seconds("occured_at", "created_at")} AS lag_seconds FROM typed_events)
    WHERE occured_at <= created_at
    GROUP BY ALL""",
)
