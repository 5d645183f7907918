"""Lookups on event metadata, an array of key-value entries that may contain duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.text import equals_text


def get_metadata_values(key: str) -> Column:
    """Return all values, including nulls, whose key matches `key` after normalization."""
    entries = F.filter(
        "event_metadata", lambda entry: equals_text(entry["meta_key"], key)
    )
    return entries["meta_value"]


def min_metadata_value(key: str) -> Column:
    """Return the minimum non-null raw value for `key`, or null if there is none."""
    return F.array_min(get_metadata_values(key))


def has_metadata_value(key: str, value: str) -> Column:
    """Check whether any value for `key` matches `value` after normalization. Never returns null."""
    return F.exists(
        get_metadata_values(key), lambda x: equals_text(x, value)
    ).eqNullSafe(True)
