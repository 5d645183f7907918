"""DuckDB SQL equivalent of the `ledger` job."""

from lanewise.plans.shared_sql import (
    POOLED,
    RUN_CTES,
    key,
    rounded_reciprocal,
    statement,
)

BILLING_LEDGER_CLOSE = statement(
    *RUN_CTES,
    POOLED,
    """
    billed_runs AS (
        SELECT closed_on, id_run, date_trunc('month', min(status_date))::DATE AS billing_month
        FROM generate_series(DATE '2024-02-01', DATE '2026-02-01', INTERVAL 1 MONTH) t(closed_on)
        JOIN statuses ON status_date < closed_on AND status_date >= closed_on - INTERVAL 2 YEAR
        WHERE status = 'qc complete'
        GROUP BY ALL
    )""",
    f"""
    balances AS (
        SELECT closed_on, billing_month, code, sum(lane_share) AS lanes
        FROM (
            SELECT closed_on, billing_month, [{key("cost_code")}] AS code,
                {rounded_reciprocal("count(*) OVER (PARTITION BY closed_on, lane_key)")} AS lane_share
            FROM iseq_product_metrics
            JOIN pooled USING (id_iseq_flowcell_tmp)
            JOIN billed_runs USING (id_run)
            JOIN run_lanes USING (id_run, lane_position)
        )
        GROUP BY ALL
    )""",
    f"""
    SELECT closed_on::DATE AS closed_on, billing_month, spelling AS cost_code,
        CASE WHEN closed_on = DATE '2024-02-01' THEN 'opening'
            WHEN billing_month + INTERVAL 1 MONTH = closed_on THEN 'charge'
            ELSE 'adjustment' END AS entry_kind,
        (coalesce(lanes, 0) - coalesce(earlier, 0))::DECIMAL(28, 10) AS amount,
        coalesce(lanes, 0)::DECIMAL(28, 10) AS balance
    FROM balances
    FULL JOIN (
        SELECT closed_on + INTERVAL 1 MONTH AS closed_on, billing_month, code, lanes AS earlier
        FROM balances
    ) USING (closed_on, billing_month, code)
    JOIN (
        SELECT [{key("cost_code")}] AS code, min(cost_code) AS spelling
        FROM iseq_flowcell GROUP BY ALL
    ) USING (code)
    WHERE amount <> 0 AND closed_on <= DATE '2026-02-01'
        AND billing_month >= closed_on - INTERVAL 2 YEAR""",
)
