"""Select billable products and allocate each one's share of its lane."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.yields import paired_yield
from lanewise.operators import sequencing
from lanewise.operators.joins import join_summary
from lanewise.period import Period
from lanewise.sources.namespaces import Sources
from lanewise.sources.schemas import BILLING_TABLES
from lanewise.sources.staging import Store, materialize

# Shares are rounded to ten decimal places before summing, so three thirds bill as 0.9999999999.
SHARE_TYPE = "decimal(11,10)"
LANES_TYPE = "decimal(28,10)"


def billable_rows(
    src: Sources,
    period: Period,
    extract_lanes: Callable[[DataFrame], DataFrame] = sequencing.lane_entries,
) -> DataFrame:
    """Return customer products from runs that completed QC in the period, with lane and study.

    Pass `sequencing.kit_details` as `extract_lanes` to include the kit columns. It is applied
    before any join, so the nested run documents are never shuffled.
    """
    src.require(BILLING_TABLES)
    completions = sequencing.qc_completions(src, period.first_midnight).drop(
        "completions"
    )
    return customer_products(
        src, extract_lanes(src["iseq_run"]).join(completions, "id_run")
    )


def customer_products(src: Sources, lanes: DataFrame) -> DataFrame:
    """Return customer products for the given lane entries, with their flowcell row and study.

    Failed lanes are included. Duplicate lane positions in a run produce duplicate product rows.
    """
    return (
        src["iseq_product_metrics"]
        .withColumn("q20_yield", paired_yield())
        .join(sequencing.customer_loadings(src), "id_iseq_flowcell_tmp")
        .join(lanes, ["id_run", "lane_position"])
        .withColumnsRenamed(
            {
                "entity_id_lims": "lane_id",
                "id_flowcell_lims": "batch_id",
                "pipeline_id_lims": "library",
                "instrument_model": "platform",
            }
        )
    )


def join_stock_plates(src: Sources, df: DataFrame) -> DataFrame:
    """Join each flowcell row to every `stock_plate_barcode` that its sample is stocked on.

    `weight` is the number of stock rows an output row represents. Unstocked and unknown samples
    keep one row with weight 1; `known_sample` is null for unknown ones. Adding placeholder rows for
    these allows an inner join, in which a skewed sample on many plates can also be split.
    """
    join_key = "id_sample_tmp"
    known = src["lab_samples"].select(join_key, F.col(join_key).alias("known_sample"))
    stocked = (
        src["stock_resource"]
        .groupBy(join_key, F.col("labware_human_barcode").alias("stock_plate_barcode"))
        .agg(F.count("*").alias("weight"))
        .join(known, join_key)
    )
    loaded = (
        src["iseq_flowcell"].select(join_key).distinct().join(known, join_key, "left")
    )
    stocked_ids = (
        src["stock_resource"].select(F.col(join_key).alias("known_sample")).distinct()
    )
    unstocked = loaded.join(stocked_ids, "known_sample", "left_anti").withColumn(
        "weight", F.lit(1)
    )
    return join_summary(
        df, stocked.unionByName(unstocked, allowMissingColumns=True), join_key
    )


def equal_share(lane_rows: Column) -> Column:
    """Return one row's share of a lane split equally among `lane_rows` rows, rounded half up."""
    return (F.lit(1).cast(SHARE_TYPE) / lane_rows).cast(SHARE_TYPE)


def with_lane_share(
    df: DataFrame, weight: Column, store: Store = materialize
) -> DataFrame:
    """Add `lane_share`, the share per billable row, and `lanes`, that share times `weight`.

    Uses an aggregate and join because a window would process a whole lane in one task. The input
    is materialized to avoid recomputing upstream joins, so pass only the required columns.
    """
    df = store(df)
    shares = df.groupBy("lane_key").agg(equal_share(F.sum(weight)).alias("lane_share"))
    return join_summary(df, shares, "lane_key").withColumn(
        "lanes", F.col("lane_share") * weight
    )


def lanes_billed() -> Column:
    """Return the exact decimal sum of a group's lane shares."""
    return F.sum("lanes").cast(LANES_TYPE)
