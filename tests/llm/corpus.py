"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea".split(),
    "de": "sch ein ung keit ber ü ä zu ver ach pf tz ge lich".split(),
    "ru": "ст но то на ен ов ни ра во ко ро по".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "exactly four words here",
    "12345 !!! ... 6.7",
    "ÉCOLE école İstanbul ΟΔΥΣΣΕΥΣ Straße é ǅ",
    "no break space　here\x1c\x85 ​ end ",
    "日本語のテキスト 🙂👩‍👩‍👧 \x00 � हिन्दी",
    "it's THEY'RE we'll 'd ''s <|endoftext|>x  <|startoftext|> <|ENDOFTEXT|>",
    "  leading\n\n \n spaces   and trailing \n ",
    "a" * 5000,
    "again and " * 40_000,
]


def generate_text(seed: object, num_words: int = 60, lang: str = "en") -> str:
    """Generate deterministic sentences of pseudo-words from the given language's syllables."""
    rng = random.Random(f"{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + "." * (i % 9 == 8)
        for i in range(num_words)
    )
    return " ".join(words)


def jumble(seed: int) -> str:
    """Generate fuzz text from whitespace, combining marks, special tokens and random Unicode."""
    rng = random.Random(seed)
    parts = [
        *"    \n\t\r\x1c\x85\xa0\u2028'sΣİe\u0301\u0323aA1.",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    parts += [chr(rng.randrange(0xD800)) for _ in range(8)]
    parts += [chr(rng.randrange(0xE000, 0x20000)) for _ in range(4)]
    return "".join(rng.choices(parts, k=80))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text and, optionally, language and source."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return table(spark, rows_with_length, SCHEMA)


def table(spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = (
        "size shard slot row point identity fingerprint component_id group key count score label "
        "weight target taken offset content n_tokens reference node host path coded a.b"
    )
    extra_columns = [
        F.lit(name).alias(name)
        for name in column_names.split()
        if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def find_min_reachable_nodes(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
