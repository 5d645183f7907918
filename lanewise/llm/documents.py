"""Helpers for reading corpus tables and identifying rows without shuffling their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.session import apply_runtime_defaults

_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Apply the runtime defaults and read `<name>.parquet` from `folder`."""
    apply_runtime_defaults(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0


def identity() -> Column:
    """Build a compact row key that distinguishes rows even if their ids are null or duplicated."""
    digest = F.xxhash64(F.struct("*").cast("string"))
    return F.struct("doc_id", digest.alias("digest")).alias("identity")


def fetch_documents(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the full document for each `identity` row of `selection`, plus its other columns.

    This shuffles the text, so operators call it last. Rows are deduplicated before the shuffle.
    """
    extra_columns = [name for name in selection.columns if name != "identity"]
    doc_columns = [
        f"`{name.replace('`', '``')}`" for name in docs.drop(*extra_columns).columns
    ]
    # Match the join key types exactly: even a nullability mismatch would cause an extra shuffle.
    join_key = identity().cast(selection.schema["identity"].dataType).alias("identity")
    rows = docs.select(join_key, F.struct(*doc_columns).alias("row")).dropDuplicates(
        ["identity"]
    )
    return rows.join(selection, "identity").select("row.*", *extra_columns)
