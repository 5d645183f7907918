import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lanewise.llm.hamming_trie import find_hamming_edges
from lanewise.llm.queries import simhash_groups
from lanewise.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from lanewise.sources.staging import Staging
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_min_reachable_nodes,
    generate_text,
    table,
    add_conflicting_columns,
)


def compute_reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_brute_force(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n) for n in range(40))]
    edited_words = generate_text("drift", 400).split()
    for step in range(40):
        edited_words[step * 10] = f"edit{step}"
        texts += [" ".join(edited_words)] * (1 + step % 2)
    random.Random(2).shuffle(texts)
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")

    actual = sorted_rows(simhash_groups(spark, str(tmp_path)))

    fingerprints = [compute_reference_simhash(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = find_min_reachable_nodes(ids, edges)
    assert actual == [(n, f"{fingerprints[n]:016x}", component_ids[n]) for n in ids]
    assert any(
        distance(fingerprints[n], fingerprints[component_ids[n]]) > 4 for n in ids
    ), "no chain was tested"


@pytest.mark.parametrize(
    ("max_distance", "task_rows"), [(0, 1000), (3, 1000), (4, 1000), (4, 16), (7, 64)]
)
def test_trie_join_preserves_connected_components_for_any_task_size(
    spark, max_distance, task_rows
):
    rng = random.Random(3)
    values = {0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))}
    for centre in sorted(values):
        for _ in range(120 if centre == 0 else 2):
            flipped_bits = rng.sample(range(64), max_distance + rng.randint(0, 1))
            values.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = [value - 2**63 for value in values]

    with Staging(spark) as staging:
        fingerprints_df = table(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        )
        edges = find_hamming_edges(
            fingerprints_df, max_distance, staging.store, task_rows
        ).collect()

    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(a, b) <= max_distance
    ]
    assert find_min_reachable_nodes(fingerprints, edges) == find_min_reachable_nodes(
        fingerprints, expected_edges
    )


def test_edge_count_is_linear_in_dense_component_size(spark):
    with Staging(spark) as staging:
        edges = find_hamming_edges(
            spark.range(2048).toDF("fingerprint"), 4, staging.store
        ).collect()

    assert set(find_min_reachable_nodes(range(2048), edges).values()) == {0}
    assert len(edges) < 5 * 2048


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    docs_df = documents(spark, [(1, "  École\tOF fish ")])

    [(actual, expected)] = sorted_rows(
        docs_df.select(simhash("text"), F.xxhash64(F.lit("École of fish")))
    )

    assert actual == expected


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    a, b, c = (generate_text(seed) for seed in "abc")
    rows = [
        (None, a),
        (7, a),
        (7, a),
        (9, a.upper()),
        (None, b),
        (7, c),
        (4, None),
        (3, " "),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))

    groups = sorted_rows(find_near_duplicate_groups(docs_df), "doc_id", "component_id")
    deduplicated_df = drop_near_duplicates(docs_df)

    assert groups == [
        (None, None),
        (None, 7),
        (3, 3),
        (4, 3),
        (7, 7),
        (7, 7),
        (7, 7),
        (9, 7),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, b),
        (3, " "),
        *sorted([(7, a), (7, c)]),
    ]


def test_deduplication_shuffles_texts_once(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    drop_near_duplicates(documents(spark, [(1, "a"), (2, "b")])).explain()

    plan_above_scan = capsys.readouterr().out.partition("Scan")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
