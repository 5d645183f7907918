import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lanewise.llm.queries import document_shards
from lanewise.llm.sharding import assign_shards, stored_size, write_shards
from tests.comparison import sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, add_conflicting_columns


def group_by_shard(assignments_df):
    shards = defaultdict(list)
    for row in assignments_df.collect():
        shards[row.shard].append(row)
    return shards


def test_shards_are_balanced_despite_source_skew_and_many_duplicates(
    spark, tmp_path, several_slices
):
    rng = random.Random(1)
    rows = [(n, "the same text", "en", "hot") for n in range(700)]
    rows += [
        (n, "é" * rng.randint(0, 60), rng.choice(["en", "de", None]), f"s{n % 7}")
        for n in range(700, 2000)
    ]
    rows += [(2000, None), (None, "no id"), (5, "repeated"), (5, "repeated")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    shards = group_by_shard(document_shards(spark, str(tmp_path)))

    assignments = [row for shard_rows in shards.values() for row in shard_rows]
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert sorted((row[:4] for row in assignments), key=str) == sorted(
        expected, key=str
    )
    assert sorted(shards) == list(range(40))
    mean_shard_size = sum(row.size for row in assignments) / 40
    max_row_size = max(row.size for row in assignments)
    for shard_rows in shards.values():
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_row_size
        )
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_each_node_splits_widest_dimension_at_byte_weighted_median(spark):
    # The left half is widest in y and the right half in x. The 3-byte row gets its own shard.
    left = [(0, 0, 1), (3, 1, 1), (1, 2, 1), (2, 100, 3)]
    right = [(40, 53, 1), (50, 50, 2), (90, 52, 2), (100, 51, 1)]
    points_df = table(spark, left + right, "x int, y int, bytes int")

    assignments_df = assign_shards(
        points_df, ["x"], F.col("bytes"), ["x", "y"], target_bytes=3
    )

    x_by_shard = {
        shard: {row.x for row in rows}
        for shard, rows in group_by_shard(assignments_df).items()
    }
    assert x_by_shard == {0: {0, 1, 3}, 1: {2}, 2: {40, 50}, 3: {90, 100}}


def test_write_shards_preserves_all_rows_and_extra_columns(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "another text"),
        (None, "no id"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))

    write_shards(
        docs_df, f"{tmp_path}/shards", ["n_chars", "source"], target_bytes=250_000
    )

    written_df = spark.read.parquet(f"{tmp_path}/shards")
    compared_columns = ("doc_id", "text", "size", "identity", "`a.b`")
    assert sorted_rows(written_df, *compared_columns) == sorted_rows(
        docs_df, *compared_columns
    )
    partition_dirs = sorted(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == ["shard=0", "shard=1"]


def test_empty_table(spark):
    assignments_df = assign_shards(
        documents(spark, []), ["doc_id"], stored_size(), ["lang"], shards=2
    )

    assert assignments_df.columns == ["doc_id", "size", "shard", "slot"]
    assert assignments_df.isEmpty()


@pytest.mark.parametrize(
    "sizing", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}]
)
def test_requires_exactly_one_valid_sizing_option(spark, sizing):
    with pytest.raises(ValueError, match="either"):
        assign_shards(
            documents(spark, []), ["doc_id"], stored_size(), ["lang"], **sizing
        )
