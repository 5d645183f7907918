"""Tests for stored tables, exports, staging and the run log, including interrupted runs."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewise import ReportingArea, session
from lanewise.plans.nightly import published_versions, run_refreshes
from lanewise.sources.appended import PartitionedTable
from lanewise.sources.files import Folder
from lanewise.sources.formats import DELIMITED
from lanewise.sources.keyed import DELETED_COLUMN, VERSIONS_PER_COMPACTION, KeyedTable
from lanewise.sources.snapshots import NotPublishedError, SnapshotTable
from tests.comparison import sorted_rows
from tests.laboratory import parse_time


def make_failing_df(spark):
    failing_expr = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("disk on fire")
    )
    return spark.range(8, numPartitions=8).select(failing_expr.alias("id"))


def test_readers_see_only_published_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "with space"))
    draft = table.draft(spark.range(1))
    with pytest.raises(NotPublishedError):
        table.current()

    table.publish(draft)
    table.replace(spark.range(2))
    table.draft(spark.range(3))

    assert [
        (snapshot.version, snapshot.rows.count()) for snapshot in table.history()
    ] == [(1, 1), (2, 2)]


def test_published_versions_expose_current_path_to_external_readers(spark, lab):
    env = lab.save()
    for row_count in (1, 2):
        ReportingArea(spark, env).table("counts").replace(spark.range(row_count))

    [old, new] = sorted_rows(published_versions(spark, env))

    assert (old[:3], new[:3]) == (
        ("tables/counts", 1, False),
        ("tables/counts", 2, True),
    )
    assert spark.read.parquet(new[3]).count() == 2


def test_concurrent_refreshes_get_unique_ids(spark, lab, monkeypatch):
    log = ReportingArea(spark, lab.save()).run_log()
    with monkeypatch.context() as patched:
        patched.setattr(Folder, "names", lambda folder: [])
        ids = [log.start(name) for name in ("plates", "samples")]

    assert ids == [1, 2]
    assert sorted_rows(log.read(), "id", "name") == [(1, "plates"), (2, "samples")]


def test_read_prunes_partitions_and_skips_superseded_attempts(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id long", F.floor(F.col("id") / 10))
    table.append(spark.range(-2, 12), 0)
    table.append(spark.range(15, 16), 1)
    table.append(spark.range(19, 22), 1)

    pruned_df = table.read(sections=[1, 7])

    assert sorted_rows(pruned_df) == [(10,), (11,), (19,)]
    assert all("section=1/" in file for file in pruned_df.inputFiles())
    assert sorted_rows(table.read(before=1, sections=[-1, 2])) == [(-2,), (-1,)]
    assert table.read().count() == 17


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_keyed_table_handles_upserts_deletes_retries_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int, value string", ["key"])

    def merge(version, *changes):
        df = spark.createDataFrame(
            changes, f"key int, value string, {DELETED_COLUMN} boolean"
        )
        table.merge(df, version)

    assert sorted_rows(table.read()) == []
    merge(0, (1, "a", False), (2, "b", False), (3, "c", False))
    merge(1, (1, "first attempt", False), (3, None, True))
    merge(1, (1, None, False), (2, None, True))
    assert sorted_rows(table.read()) == [(1, None), (3, "c")]
    assert sorted_rows(table.read(before=1)) == [(1, "a"), (2, "b"), (3, "c")]

    merge(VERSIONS_PER_COMPACTION + 1, (3, None, True), (4, "d", False))
    merge(None, (2, "again", False))
    assert sorted_rows(table.read()) == [(1, None), (2, "again"), (4, "d")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert sorted_rows(table.read(among=spark.range(3, 5).toDF("key"))) == [(4, "d")]


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " x ",
    "007",
    "null",
    "\\N",
    '"',
    '""',
    "a\\",
    "#a",
    "\r",
    "a\r\nb",
]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(",;\"'\\\n\r\t #é検😀x", max_size=8), min_size=40))
def test_delimited_files_round_trip_losslessly(spark, tmp_path_factory, texts):
    timestamp = parse_time("2025-03-09 02:30:00.000001")
    rows = [
        (text, i, timestamp, i / 3, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 100_000, *texts])
    ]
    schema = (
        "first string, number int, time timestamp_ntz, `v1/1.5` double, last string"
    )
    input_df = spark.createDataFrame([*rows, (None,) * 5], schema)

    export = SnapshotTable(spark, str(tmp_path_factory.mktemp("export")), DELIMITED)

    assert sorted_rows(export.replace(input_df).rows) == sorted_rows(input_df)
