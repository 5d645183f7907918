"""DuckDB SQL for the expected output of the `nightly` crash recovery drill."""

from lanewise.plans import plate_report_sql, sample_report_sql

NIGHTLY_REFRESH_RUN_LOG = f"""
    SELECT 1::BIGINT AS run_id, 'per_plate_report_refresh' AS job_name, true AS finished,
        count(*) AS published_rows
    FROM ({plate_report_sql.PER_PLATE_REPORT_REFRESH})
    UNION ALL
    SELECT 2, 'per_sample_report_refresh', false, NULL
    UNION ALL
    SELECT 3, 'per_sample_report_refresh', true, count(*)
    FROM ({sample_report_sql.PER_SAMPLE_REPORT_REFRESH})"""
