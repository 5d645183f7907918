import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lanewise.llm import sketches
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    }


def compute_reference_sketch(texts):
    hashes = {
        xxh64_intdigest(shingle, 42) for text in texts for shingle in shingles(text)
    }
    return sorted((value + 2**63) % 2**64 - 2**63 for value in hashes)[: sketches.K]


def collect_estimates(spark, pairs):
    pairs_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    a, b = F.col("a"), F.col("b")
    sketches_df = pairs_df.withColumns({name: sketches.sketch(name) for name in "ab"})
    estimates_df = sketches_df.select(
        "n",
        sketches.estimate_jaccard(a, b),
        sketches.estimate_containment(a, b),
        sketches.estimate_distinct_shingles(a),
    )
    return [row[1:] for row in sorted_rows(estimates_df)]


def test_sketch_contains_bottom_k_hashes_of_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 100_000)]
    docs = add_conflicting_columns(documents(spark, enumerate(texts)))

    actual = sorted_rows(docs.select("doc_id", sketches.sketch("text")))

    assert actual == [
        (n, compute_reference_sketch([text])) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("length", "error"), [(100, 1e-12), (6000, 0.15)])
def test_estimates_are_within_tolerance_of_exact_values(spark, length, error):
    words = generate_text("whole", 2 * length).split()
    spans = [(0, 1), (0, 0.5), (0.25, 1.25), (0.5, 1.5), (0.9, 1.9), (1, 2)]
    chunks = [
        " ".join(words[int(start * length) : int(end * length)]) for start, end in spans
    ]

    estimates = collect_estimates(spark, [(chunk, chunks[0]) for chunk in chunks])

    for chunk, (jaccard, containment, distinct_count) in zip(
        chunks, estimates, strict=True
    ):
        a, b = shingles(chunk), shingles(chunks[0])
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=error)
        assert containment == pytest.approx(len(a & b) / len(a), abs=error)
        assert distinct_count == pytest.approx(len(a), rel=2 * error)


def test_estimates_for_empty_texts_and_very_different_lengths(spark):
    pairs = [
        (None, ""),
        ("", "word"),
        ("word", None),
        ("a few words", generate_text(1, 50_000)),
    ]

    assert collect_estimates(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text("book", 3000).split()
    chunks = [" ".join(words[start : start + 304]) for start in range(0, 3000, 300)]
    rows = [*((1, chunk) for chunk in chunks * 2), (2, None), (None, "short")]
    sketches_df = documents(spark, rows).withColumn("sketch", sketches.sketch("text"))

    merged_df = sketches.merge_sketches_by_key(sketches_df, ["doc_id"])
    pair_sketch = sketches.merge(
        *(sketches.sketch(F.lit(chunk)) for chunk in chunks[:2])
    )

    full_sketch = compute_reference_sketch([" ".join(words)])
    assert sorted_rows(merged_df) == [
        (None, compute_reference_sketch(["short"])),
        (1, full_sketch),
        (2, []),
    ]
    assert sorted_rows(spark.range(1).select(pair_sketch)) == [
        (compute_reference_sketch(chunks[:2]),)
    ]
    assert sketches.merge_sketches_by_key(sketches_df.limit(0), ["doc_id"]).isEmpty()
