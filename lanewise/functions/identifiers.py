"""Identifiers used as join keys between the warehouse, the event log and laboratory systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match exactly 8-4-4-4-12 hex digits. Unlike $, \z rejects a trailing newline.
_UUID_PATTERN = r"\A[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"


def is_uuid(text: Column | str) -> Column:
    """Check whether `text` is a well-formed UUID, ignoring case. Return null for null input."""
    return F.rlike(text, F.lit(_UUID_PATTERN))


def uuid_bytes(text: Column | str) -> Column:
    """Convert a warehouse UUID string to the event log's 16-byte format, or null if malformed."""
    return F.when(is_uuid(text), F.unhex(F.replace(text, F.lit("-"))))


def uuid_hex(binary: Column | str) -> Column:
    """Format a binary UUID as 32 lowercase hex digits."""
    return F.lower(F.hex(binary))


def uuid_text(binary: Column | str) -> Column:
    """Format a binary UUID as a lowercase 8-4-4-4-12 string."""
    return F.regexp_replace(
        uuid_hex(binary), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )


def composite_sample_id() -> Column:
    """Build the composite key used by reports from a sample's source system and source id."""
    return F.concat("id_lims", F.lit("_"), "id_sample_lims")
