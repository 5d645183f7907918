"""Tests for column expressions and the reporting period."""

from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from lanewise import Period
from lanewise.functions import identifiers, text, times
from lanewise.operators.billing import equal_share
from tests.laboratory import parse_time


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on a column of values rather than literals."""

    def evaluate(expression, values, value_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {value_type}"
        )
        return [row[0] for row in df.select(expression(F.col("value"))).collect()]

    return evaluate


def test_fold_ignores_case_accents_and_trailing_spaces(apply):
    variants = ["Métagénome", "METAGENOME  ", "métagenome", "MÉTÄGÊNÖME"]
    assert set(apply(text.fold, variants)) == {"metagenome"}
    assert len(set(apply(text.fold, ["ΟΔΌΣ", "οδος", "οδοσ"]))) == 1
    assert apply(text.fold, ["ПРОБА", "İ", "検体", None]) == [
        "проба",
        "i",
        "検体",
        None,
    ]


def test_fold_matches_database_collation(spark):
    letters = [
        char for char in map(chr, range(0x180)) if char.isalpha() and char not in "ªº"
    ]
    words = "Straße strasse Søren soren Łódź lodz Œuf oeuf Æther aether ẞ ss ĳ ij ﬁn fin".split()
    df = spark.createDataFrame([(value,) for value in letters + words], "value string")

    def collect_groups(key):
        grouped_df = df.groupBy(key.alias("key")).agg(F.collect_set("value"))
        return {frozenset(variants) for _, variants in grouped_df.collect()}

    collation_groups = collect_groups(F.collate("value", "UNICODE_CI_AI_RTRIM"))
    assert (
        collect_groups(text.fold("value"))
        == collect_groups(text.fold(F.col("value")))
        == collation_groups
    )
    normalized_rows = df.select("value", text.fold("value")).collect()
    assert all(text.normalize_literal(value) == key for value, key in normalized_rows)


def test_fold_preserves_other_differences(apply):
    distinct_values = ["ab", " ab", "a b", "ab\t", "ab\n", "a-b", "", "か", "が"]
    assert apply(text.fold, distinct_values) == distinct_values


def test_is_any_of_propagates_null(apply):
    values = ["COMP PHIX ", "Comp", None]
    assert apply(lambda name: ~text.is_any_of(name, ["Comp PhiX"]), values) == [
        False,
        True,
        None,
    ]


def test_contains_text_matches_literal_substring(apply):
    recipes = ["r1_customprimer_a", "r1-CustomPrimer-a"]
    assert apply(lambda name: text.contains_text(name, "_CustomPrimer_"), recipes) == [
        True,
        False,
    ]


def test_recode_passes_through_unmapped_codes(apply):
    labels = apply(lambda code: text.recode(code, {1: "passed"}), [1, 2, None], "int")
    assert labels == ["passed", "2", None]


def test_concat_distinct_texts_keeps_min_variant_and_sorts_by_code_point(apply):
    arrays = [
        ["b", "a", "B", "á"],
        ["75", "151"],
        ["", " "],
        ["～", "😀"],
        ["x"],
        [],
        None,
    ]
    actual = apply(
        lambda texts: text.concat_distinct_texts(texts, ";"), arrays, "array<string>"
    )
    assert actual == ["B;a", "151;75", "", "～;😀", "x", None, None]


def test_uuid_conversion_preserves_byte_order_and_returns_null_if_malformed(apply):
    valid = "00112233-4455-6677-8899-aabbccddeeff"
    assert (
        apply(identifiers.uuid_bytes, [valid, valid.upper()]) == [UUID(valid).bytes] * 2
    )
    assert apply(identifiers.uuid_text, [UUID(valid).bytes, None], "binary") == [
        valid,
        None,
    ]
    malformed = [
        valid[:-1],
        valid + "\n",
        " " + valid,
        valid.replace("-", ""),
        "z" + valid[1:],
        "",
        None,
    ]
    assert set(apply(identifiers.uuid_bytes, malformed)) == {None}


def test_durations_round_down(apply):
    start = parse_time("2025-01-01")
    end_times = [
        start + timedelta(seconds=seconds)
        for seconds in (-0.5, 0.999999, 86399.9, 86400)
    ]

    def compute_durations(duration_fn):
        return apply(
            lambda end: duration_fn(times.moment(start), end),
            end_times,
            "timestamp_ntz",
        )

    assert compute_durations(times.seconds_between) == [-1, 0, 86399, 86400]
    assert compute_durations(times.whole_days_between) == [-1, 0, 0, 1]


def test_shares_round_half_up_to_ten_decimal_places(apply):
    sizes = [*range(1, 3000), 4_000_000_000, 30_000_000_000]
    expected = [
        (1 / Decimal(size)).quantize(Decimal("1e-10"), ROUND_HALF_UP) for size in sizes
    ]
    assert apply(equal_share, sizes, "bigint") == expected


@pytest.mark.parametrize(
    ("as_of", "cutoff", "first_midnight"),
    [
        ("2026-01-21 12:00", "2024-01-21 12:00", "2024-01-22"),
        ("2026-01-21 00:00", "2024-01-21 00:00", "2024-01-21"),
        ("2024-02-29 01:45", "2022-02-28 01:45", "2022-03-01"),
    ],
)
def test_lookback_window_uses_calendar_years(as_of, cutoff, first_midnight):
    period = Period(parse_time(as_of))
    assert (period.cutoff, period.first_midnight) == (
        parse_time(cutoff),
        parse_time(first_midnight),
    )


def test_period_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        Period(datetime.now(UTC))
