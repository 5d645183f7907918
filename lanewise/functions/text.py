"""String comparison that ignores case, accents and trailing spaces, like the source database.

Values are compared using a normalized key rather than a Spark collation. The key is an ordinary
string, so it hashes and sorts as bytes, which is several times faster, and can be stored in a table.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMBINING_ACCENTS = "[\u0300-\u036f]"

# Code point range covering the non-ASCII Latin, Greek and Cyrillic letters.
_ALPHABET_CODE_POINTS = range(0x80, 0x2000)

# Characters that compare equal to base letters but have no canonical Unicode decomposition.
_STROKED_LETTERS = {"ð": "d", "đ": "d", "ħ": "h", "ł": "l", "ŀ": "l", "ø": "o"}
_LIGATURES = {
    "æ": "ae",
    "ﬀ": "ff",
    "ﬁ": "fi",
    "ﬂ": "fl",
    "ĳ": "ij",
    "œ": "oe",
    "ß": "ss",
}


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented or variant lowercase letter to its base letter."""
    base_letters = {}
    for letter in map(chr, _ALPHABET_CODE_POINTS):
        base = re.sub(
            _COMBINING_ACCENTS, "", unicodedata.normalize("NFD", letter)
        ).casefold()
        base = _STROKED_LETTERS.get(base, base)
        if letter.islower() and len(base) == 1 and base != letter:
            base_letters[letter] = base
    return base_letters


_BASE_LETTER_MAP = _build_base_letter_map()

# SQL functions and their extra arguments, applied in order to normalize lowercase non-ASCII text.
_NORMALIZATION_STEPS = [
    ("translate", "".join(_BASE_LETTER_MAP), "".join(_BASE_LETTER_MAP.values())),
    ("regexp_replace", _COMBINING_ACCENTS, ""),
    *(("replace", ligature, letters) for ligature, letters in _LIGATURES.items()),
]


def fold(text: Column | str) -> Column:
    """Normalize case, accents and trailing spaces into a comparison key, preserving nulls."""
    if isinstance(text, str):
        return F.expr(fold_sql(text))
    normalized = lowercased = F.lower(F.rtrim(text))
    for func_name, *args in _NORMALIZATION_STEPS:
        normalized = F.call_function(func_name, normalized, *map(F.lit, args))
    return F.when(F.length(text) == F.octet_length(text), lowercased).otherwise(
        normalized
    )


def fold_sql(text: str) -> str:
    """Return SQL that applies `fold` to the SQL expression `text`."""
    normalized = lowercased = f"lower(rtrim({text}))"
    for func_name, old, new in _NORMALIZATION_STEPS:
        normalized = f"{func_name}({normalized}, '{old}', '{new}')"
    return f"CASE WHEN length({text}) = octet_length({text}) THEN {lowercased} ELSE {normalized} END"


def normalize_literal(value: str) -> str:
    """Apply the `fold` normalization to a literal in Python to keep query plans small."""
    letters = re.sub(_COMBINING_ACCENTS, "", value.rstrip(" ").lower())
    base_letters = (_BASE_LETTER_MAP.get(letter, letter) for letter in letters)
    return "".join(_LIGATURES.get(letter, letter) for letter in base_letters)


def equals_text(text: Column | str, value: str) -> Column:
    """Check whether `text` equals `value` after normalization. Return null for null input."""
    return fold(text) == normalize_literal(value)


def is_any_of(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether `text` equals any of `values` after normalization.

    Null input returns null, so it passes neither this filter nor its negation.
    """
    return fold(text).isin([normalize_literal(value) for value in values])


def contains_text(text: Column | str, substring: str) -> Column:
    """Check whether `text` contains the literal `substring` after normalization."""
    return fold(text).contains(normalize_literal(substring))


def recode(code: Column, labels: Mapping[str | int, str]) -> Column:
    """Map codes to labels. Unmapped codes pass through as strings."""
    text = code.cast("string")
    key = fold(text)
    cases = [
        F.when(key == normalize_literal(str(value)), label)
        for value, label in labels.items()
    ]
    return F.coalesce(*cases, text)


def distinct_texts(texts: Column | str) -> Column:
    """Deduplicate a string array by normalized key, dropping nulls.

    Keep the minimum original value for each key and sort the result, both in code point order.
    """
    keyed_entries = F.transform(
        F.array_compact(F.array_distinct(texts)),
        lambda text: F.struct(fold(text).alias("key"), text.alias("text")),
    )

    def deduplicate_by_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                F.get(entries, index - 1)["key"]
            ),
        )

    # The one-element array binds the sorted entries to a variable, so they are sorted only once.
    deduplicated = F.transform(
        F.array(F.sort_array(keyed_entries)), deduplicate_by_key
    )[0]
    return F.sort_array(deduplicated["text"])


def concat_distinct_texts(texts: Column, separator: str) -> Column:
    """Join an array's `distinct_texts` with `separator`, or return null if there are none."""
    min_text = F.array_min(texts)
    max_text = F.array_max(texts)
    concatenated = F.array_join(distinct_texts(texts), separator)
    return F.when(min_text < max_text, concatenated).otherwise(min_text)
