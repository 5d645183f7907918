"""Sequencing yield per product, in kilobases with quality Q20 or higher."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FORWARD_YIELD = "q20_yield_kb_forward_read"
REVERSE_YIELD = "q20_yield_kb_reverse_read"


def paired_yield() -> Column:
    """Sum forward and reverse yield; null if either is null, so means exclude single-end reads."""
    return F.col(FORWARD_YIELD) + F.col(REVERSE_YIELD)


def total_yield() -> Column:
    """Sum forward and reverse yield, treating nulls as 0."""
    return F.zeroifnull(FORWARD_YIELD) + F.zeroifnull(REVERSE_YIELD)
