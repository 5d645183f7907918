"""DuckDB SQL equivalents of the `progress` jobs."""

from lanewise.plans.shared_sql import AS_OF, EVENT_LOG_CTES, seconds, statement

_FIRST_STAGE_TIMES = """
    firsts AS (
        SELECT subject_id, stage_no, event_type AS stage, min(occured_at) AS first_at
        FROM stage_log GROUP BY ALL
    )"""

STALLED_SAMPLES = statement(
    *EVENT_LOG_CTES,
    f"""
    SELECT subject_id, arg_max(event_type, stage_no) AS furthest_stage,
        max(occured_at) AS last_event_at,
        ({seconds("max(occured_at)", AS_OF)} // 86400)::INT AS idle_days
    FROM recent_log WHERE occured_at <= {AS_OF}
    GROUP BY subject_id
    HAVING max(stage_no) < 7 AND last_event_at < {AS_OF} - INTERVAL 30 DAY""",
)

STAGE_ORDER_VIOLATIONS = statement(
    *EVENT_LOG_CTES,
    _FIRST_STAGE_TIMES,
    """
    SELECT later.subject_id, later.stage, stages.stage AS previous_stage,
        later.first_at AS stage_at, earlier.first_at AS previous_at,
        CASE WHEN previous_at IS NULL THEN 'skipped' ELSE 'backwards' END AS problem
    FROM firsts later
    JOIN stages ON stages.stage_no = later.stage_no - 1
    LEFT JOIN firsts earlier
        ON earlier.subject_id = later.subject_id AND earlier.stage_no = stages.stage_no
    WHERE previous_at IS NULL OR stage_at < previous_at""",
)

WEEKLY_STAGE_THROUGHPUT = statement(
    *EVENT_LOG_CTES,
    _FIRST_STAGE_TIMES,
    """
    weeks AS (
        SELECT stage,
            unnest(generate_series(DATE '2024-01-22', DATE '2026-01-19', INTERVAL 7 DAY))::DATE
                AS week_start
        FROM stages
    )""",
    f"""
    SELECT weeks.stage, week_start, count(subject_id) AS samples,
        (sum(count(subject_id)) OVER so_far)::BIGINT AS running_total,
        avg(count(subject_id)) OVER (so_far ROWS 3 PRECEDING) AS four_week_mean
    FROM weeks
    LEFT JOIN firsts ON firsts.stage = weeks.stage AND first_at <= {AS_OF}
        AND first_at >= week_start AND first_at < week_start + 7
    GROUP BY weeks.stage, week_start
    WINDOW so_far AS (PARTITION BY weeks.stage ORDER BY week_start)""",
)

DAILY_WORK_IN_PROGRESS = statement(
    *EVENT_LOG_CTES,
    _FIRST_STAGE_TIMES,
    """
    days AS (
        SELECT stage,
            unnest(generate_series(DATE '2024-01-22', DATE '2026-01-20', INTERVAL 1 DAY))::DATE
                AS report_day
        FROM stages
    )""",
    """
    standing AS (
        SELECT report_day, subject_id, arg_max(stage, stage_no) AS stage,
            arg_max(first_at::DATE, stage_no) AS since
        FROM days JOIN firsts USING (stage) WHERE first_at::DATE <= report_day
        GROUP BY report_day, subject_id
    )""",
    """
    SELECT report_day, stage, count(subject_id) AS samples, avg(report_day - since) AS mean_age_days
    FROM days LEFT JOIN standing USING (report_day, stage)
    GROUP BY report_day, stage""",
)

TIME_TO_RESULT_CURVE = statement(
    *EVENT_LOG_CTES,
    _FIRST_STAGE_TIMES,
    f"""
    waits AS (
        SELECT date_trunc('month', first_at)::DATE AS intake_month, finished_at,
            ({seconds("first_at", f"coalesce(finished_at, {AS_OF})")} // 86400)::INT AS waited
        FROM (
            SELECT first_at, (
                SELECT min(occured_at) FROM stage_log
                WHERE subject_id = firsts.subject_id AND event_type = 'sequencing_complete'
                    AND occured_at BETWEEN first_at AND {AS_OF}
            ) AS finished_at
            FROM firsts WHERE stage = 'labware.received' AND first_at <= {AS_OF}
        )
    )""",
    """
    SELECT *, product(1 - finished / at_risk)
        OVER (PARTITION BY intake_month ORDER BY elapsed_days) AS still_waiting
    FROM (
        SELECT intake_month, elapsed_days, count(*) FILTER (waited >= elapsed_days) AS at_risk,
            count(finished_at) FILTER (waited = elapsed_days) AS finished
        FROM (
            SELECT DISTINCT intake_month, waited AS elapsed_days
            FROM waits WHERE finished_at IS NOT NULL
        )
        JOIN waits USING (intake_month)
        GROUP BY intake_month, elapsed_days
    )""",
)

RESEQUENCING_AFTER_FAILURE = statement(
    *EVENT_LOG_CTES,
    """
    failing AS (
        SELECT subject_id, count(*) AS failures, min(occured_at) AS first_failed_at
        FROM recent_log WHERE failed GROUP BY subject_id
    )""",
    """
    followed AS (
        SELECT *, (
            SELECT min(occured_at) FROM recent_log
            WHERE subject_id = failing.subject_id AND passed AND occured_at > first_failed_at
        ) AS recovered_at
        FROM failing
    )""",
    """
    SELECT *, (
        SELECT count(*) FROM recent_log
        WHERE subject_id = followed.subject_id AND event_type = 'sequencing_start'
            AND occured_at > first_failed_at AND (occured_at > recovered_at) IS NOT TRUE
    ) AS retries
    FROM followed""",
)
