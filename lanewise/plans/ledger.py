"""The billing ledger: an append-only record of the charges posted at each monthly close.

The billing reports are fully recomputed, so a rerun lane or the sliding lookback window can change
their totals for a month that is already billed. The ledger posts such changes as adjustments.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.text import fold
from lanewise.operators import billing, sequencing
from lanewise.operators.joins import join_summary
from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.reporting import ReportingArea
from lanewise.sources.schemas import BILLING_TABLES
from lanewise.sources.staging import Staging, Store

FIRST_CLOSE = datetime(2024, 2, 1)
LAST_CLOSE = datetime(2026, 2, 1)

_SCHEMA = f"""
    closed_on date, billing_month date, cost_code string, entry_kind string,
    amount {billing.LANES_TYPE}, balance {billing.LANES_TYPE}"""


def billing_ledger_close(
    spark: SparkSession,
    site: Site,
    period: Period = DEFAULT_PERIOD,
    first_close: datetime = FIRST_CLOSE,
    last_close: datetime = LAST_CLOSE,
) -> DataFrame:
    """Append any pending monthly closes to the ledger and return all its entries.

    A close falls on the first of a month and uses the period's lookback window. For each billing
    month and cost code, it posts the difference between the `balance` and the total already posted
    as `amount`. Months outside the lookback window are final. Each close is appended atomically.
    """
    src = Sources(spark, site)
    ledger = ReportingArea(spark, site).appended_table("billing_ledger", _SCHEMA)
    first, last = (
        close.year * 12 + close.month - 1 for close in (first_close, last_close)
    )
    last_posted = ledger.last_batch()
    closes = range(first if last_posted is None else last_posted + 1, last + 1)
    if not closes:
        return ledger.read()

    src.require(BILLING_TABLES)
    close, month = F.col("close"), F.col("month")
    entry_kind = (
        F.when(F.lit(last_posted is None) & (close == first), "opening")
        .when(month == close - 1, "charge")
        .otherwise("adjustment")
    )
    cost_codes = (
        src["iseq_flowcell"]
        .groupBy(_cost_code_key())
        .agg(F.min("cost_code").alias("cost_code"))
    )
    with Staging(spark) as staging:
        lookback = 12 * period.lookback_years
        changes = _compute_balance_changes(
            _compute_balances(src, closes, lookback, staging.store),
            ledger.read(),
            closes,
        )
        changes_in_window = changes.where(month >= close - lookback)
        entries = join_summary(changes_in_window, cost_codes, "code_key").withColumns(
            {
                "closed_on": _first_day(close),
                "billing_month": _first_day(month),
                "entry_kind": entry_kind,
            }
        )
        entries = staging.store(entries.sortWithinPartitions(close))
        for close_month in closes:
            ledger.append(entries.where(close == close_month), close_month)
    return ledger.read()


def _month_number(time_col: str) -> Column:
    return (F.year(time_col) * 12 + F.month(time_col) - 1).alias("month")


def _first_day(month_number: Column) -> Column:
    return F.make_date(F.floor(month_number / 12), month_number % 12 + 1, F.lit(1))


def _cost_code_key() -> Column:
    return fold("cost_code").alias("code_key")


def _compute_balances(
    src: Sources, closes: range, lookback: int, store: Store
) -> DataFrame:
    """Sum billed lanes by `close`, `month` and `code_key`, counting products once for all closes."""
    month = F.col("month")
    start_close = F.greatest(month + 1, F.lit(closes[0]))
    end_close = F.least(month + lookback, F.lit(closes[-1]))
    billed_runs = (
        sequencing.run_statuses(src, [lab.QC_COMPLETE])
        .select("id_run", _month_number("status_date"))
        .where(start_close <= end_close)
        .withColumn("close", F.explode(F.sequence(start_close, end_close)))
        .groupBy("id_run", "close")
        .agg(F.min(month).alias("month"))
    )
    products = billing.customer_products(src, sequencing.lane_entries(src["iseq_run"]))
    counts = (
        products.groupBy("id_run", "lane_key", _cost_code_key())
        .count()
        .join(billed_runs, "id_run")
    )
    lanes_by_close = counts.withColumn("lane_key", F.struct("close", "lane_key"))
    return (
        billing.with_lane_share(lanes_by_close, F.col("count"), store)
        .groupBy("close", month, "code_key")
        .agg(billing.lanes_billed().alias("balance"))
    )


def _compute_balance_changes(
    balances: DataFrame, posted: DataFrame, closes: range
) -> DataFrame:
    """Return non-zero balance deltas between closes, comparing the first close to the ledger."""
    close, balance = F.col("close"), F.col("balance")
    current_entry = F.struct(close, balance, balance.alias("amount"))
    reversal = F.struct(
        (close + 1).alias("close"),
        F.lit(0).alias("balance"),
        (-balance).alias("amount"),
    )
    deltas = balances.select(
        "month", "code_key", F.inline(F.array(current_entry, reversal))
    )
    posted_reversals = posted.select(
        _month_number("billing_month"),
        _cost_code_key(),
        F.lit(closes[0]),
        F.lit(0),
        -F.col("amount"),
    )
    return (
        deltas.union(posted_reversals)
        .where(close <= closes[-1])
        .groupBy(close, "month", "code_key")
        .agg(
            *(
                F.sum(name).cast(billing.LANES_TYPE).alias(name)
                for name in ("amount", "balance")
            )
        )
        .where(F.col("amount") != 0)
    )
