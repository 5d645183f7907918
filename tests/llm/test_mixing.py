import random
from collections import Counter, defaultdict

import pytest

from lanewise.llm.mixing import MixConfig, mix_sources
from lanewise.llm.queries import source_mix
from tests.comparison import sorted_rows
from tests.llm.corpus import documents, table, add_conflicting_columns


def make_weights_df(spark, **weights):
    return table(spark, list(weights.items()), "source string, weight double")


def compute_reference_targets(sizes, weights):
    capped_sources = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped_sources
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped_sources
        )
        targets = {
            s: (
                2 * sizes[s]
                if s in capped_sources
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped_sources |= over_cap


def test_source_totals_are_close_to_redistributed_targets(
    spark, tmp_path, several_slices
):
    rng = random.Random(4)
    sources = ["B", "a", "blank", "hot", "tiny", "é", None]
    common_sources = ["B", "a", "é", None, "hot", "hot"]
    rows = [
        (n, "word\t" * rng.randint(1, 900), "en", rng.choice(common_sources))
        for n in range(400)
    ]
    rows += [
        (400, None, None, "blank"),
        (401, " \n", None, "a"),
        (None, "a b c", None, "tiny"),
    ]
    rows += rows[:3]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    mixed_rows = source_mix(spark, str(tmp_path)).collect()

    source_by_id = {row[0]: row[3] for row in rows}
    word_counts = [(row[0], len((row[1] or "").encode().split())) for row in rows]
    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(word_counts)
    sizes = {
        s: sum(size for n, size in word_counts if source_by_id[n] == s) for s in sources
    }
    targets = compute_reference_targets(sizes, dict(zip(sources, [3, 1, 2] * 3)))
    sampled_words = Counter()
    for row in mixed_rows:
        source = source_by_id[row.doc_id]
        sampled_words[source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row.size
    assert all(abs(sampled_words[source] - targets[source]) <= 8 for source in sources)
    assert sum(row.taken % row.size > 0 for row in mixed_rows if row.size) <= 2 * len(
        sources
    )


def test_quotas_match_sequential_sainte_lague_allocation(spark, several_slices):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0}
    docs_df = documents(spark, [(n, "w " * 25, "en", "abc"[n % 3]) for n in range(120)])
    config = MixConfig(volume=0.7, block_words=100, min_blocks=1, shard_blocks=7)

    mix = mix_sources(docs_df, make_weights_df(spark, **weights), config)

    allocated_blocks, quotas = Counter(), Counter()
    for block in range(21):
        next_source = max(
            weights,
            key=lambda source: weights[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        quotas[block // 7, next_source] += 1
    assert [quotas[0, source] for source in weights] == [3, 2, 2]
    assert sorted_rows(mix.quotas()) == sorted(
        (*key, blocks) for key, blocks in quotas.items()
    )

    words_per_slot = Counter()
    word_indices_by_doc = defaultdict(list)
    for span in mix.spans().collect():
        words_per_slot[span.shard, span.slot] += span.words
        word_indices_by_doc[span.doc_id] += range(
            span.first_word, span.first_word + span.words
        )
    assert words_per_slot == {(block // 7, block % 7): 100 for block in range(21)}
    assert all(
        set(word_indices_by_doc[n]) == set(range(25)) for n in range(0, 120, 3)
    ), "a is taken over once"
    assert all(
        len(set(indices)) == len(indices)
        for n, indices in word_indices_by_doc.items()
        if n % 3
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rows = [
        (n, "w " * 10, "en", ["half", "twice", "unweighted"][n % 3]) for n in range(60)
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    weights_df = make_weights_df(spark, half=1, twice=4)

    def collect_mix(input_df, seed):
        result_df = mix_sources(
            input_df, weights_df, MixConfig(volume=2.5 / 3, seed=seed)
        ).documents(input_df)
        assert result_df.columns == docs_df.columns
        return sorted_rows(result_df, "source", "doc_id")

    baseline = collect_mix(docs_df, seed=1)

    assert Counter(source for source, _ in baseline)["twice"] == 40
    assert Counter(source for source, _ in baseline)["half"] in (10, 11)
    assert len(baseline) in (50, 51)
    assert (
        collect_mix(docs_df.repartition(5), seed=1)
        == baseline
        != collect_mix(docs_df, seed=2)
    )


def test_repeat_counts_match_plan_with_duplicate_ids_and_rows(spark):
    rng = random.Random(5)
    id_choices = [range(10_000), range(6), [None, None, 1, 2, 3], [7]]
    weights = {f"s{n}": rng.uniform(1, 8) for n in range(48)}
    rows = [
        (rng.choice(id_choices[n % 4]), "w " * rng.randint(0, 5), "en", source)
        for n, source in enumerate(weights)
        for _ in range(rng.choice([1, 20, 30, 40]))
    ]
    docs_df = documents(spark, rows)
    mix = mix_sources(
        docs_df, make_weights_df(spark, **weights), MixConfig(max_epochs=3)
    )

    actual_counts = Counter(
        sorted_rows(mix.documents(docs_df), "doc_id", "text", "source")
    )

    expected_counts = Counter()
    for row in mix.taken().where("size > 0").collect():
        repeat_count = int(row.taken / row.size + 0.5)
        expected_counts[
            row.identity.doc_id, "w " * row.size, row.source
        ] += repeat_count
    assert actual_counts == expected_counts


def test_texts_within_a_range_are_repeated_without_a_shuffle(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = documents(spark, [(n, "w w", "en", "a") for n in range(10)])

    mix_sources(docs_df, make_weights_df(spark, a=1)).documents(docs_df).explain()

    plan_above_scan = capsys.readouterr().out.partition("Scan")[0]
    assert "Generate" in plan_above_scan
    assert "Exchange" not in plan_above_scan


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a"), (2, "", None, None)]])
def test_empty_table_or_empty_texts(spark, rows):
    mix = mix_sources(documents(spark, rows), make_weights_df(spark, a=1))

    assert sorted_rows(mix.taken(), "size", "target", "taken") == [(0, 0.0, 0)] * len(
        rows
    )
