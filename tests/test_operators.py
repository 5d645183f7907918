"""Compare generic operators with brute-force references, using groups that span many partitions."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lanewise.operators.graph import connected_components, find_descendants
from lanewise.operators.joins import join_summary, broadcast_if_small
from lanewise.operators.quantiles import exact_percentiles
from lanewise.operators.sessions import merge_sessions
from lanewise.operators.timeline import Timeline, as_of_join
from tests.comparison import sorted_rows
from tests.laboratory import parse_time


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def dice():
    return random.Random(5)


def generate_skewed_key(rng):
    return rng.choice([0, 0, 0, None, rng.randrange(1, 40)])


def test_timeline_matches_builtin_window_functions(spark, dice, many_partitions):
    values = [
        dice.randrange(1000) if dice.random() < 0.001 else None for _ in range(15_000)
    ]
    df = spark.createDataFrame(
        [(generate_skewed_key(dice), i, value) for i, value in enumerate(values)],
        "key int, time int, value int",
    )
    asc_window = Window.partitionBy("key").orderBy("time")
    desc_window = Window.partitionBy("key").orderBy(F.desc("time"))
    row_number = F.row_number().over(asc_window)
    expected_df = df.select(
        "*",
        row_number,
        F.last("value", True).over(
            asc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.last("value", True).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.when(row_number > 20, F.sum("time").over(asc_window.rowsBetween(-20, -1))),
        F.sum("time").over(asc_window) - F.col("time"),
    )

    timeline = Timeline.of(df, ["key"], ["time"])
    actual = (
        timeline.with_number("number")
        .with_previous("previous", "value")
        .with_next("next", "value")
        .with_trailing("trailing", F.sum("time"), 20)
        .with_total_before("total", "time")
    )

    assert timeline.sliced.where("key = 0").select("_slice").distinct().count() > 3
    assert sorted_rows(actual.rows) == sorted_rows(expected_df)


def test_as_of_join_selects_latest_row_and_breaks_ties(spark, dice, many_partitions):
    times = [None, *range(40)]
    queries = [(generate_skewed_key(dice), dice.choice(times)) for _ in range(400)]
    history = [
        (generate_skewed_key(dice), dice.choice(times), entry) for entry in range(60)
    ]

    def find_latest_match(key, time):
        candidates = [
            row[1:]
            for row in history
            if None not in (key, time, row[1]) and row[0] == key and row[1] <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        spark.createDataFrame(queries, "key int, asked int"),
        "asked",
        spark.createDataFrame(history, "key int, known int, entry long"),
        "known",
        key="key",
        tiebreak="entry",
    )

    assert sorted(map(tuple, joined_df.collect()), key=str) == sorted(
        ((*query, *find_latest_match(*query)) for query in queries), key=str
    )


def test_exact_percentiles_across_buckets(spark, dice):
    rows = [
        (generate_skewed_key(dice), dice.choice([7, dice.randrange(-50, 500)]))
        for _ in range(600)
    ]
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append(value)
    percents = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}

    df = spark.createDataFrame(rows, "key int, value long")
    actual = exact_percentiles(
        df, ["key"], "value", percents, bucket_width=16
    ).collect()

    assert len(actual) == len(groups)
    for key, count, mean, *percentiles in actual:
        values = groups[key]
        assert (count, mean) == (len(values), pytest.approx(sum(values) / len(values)))
        assert percentiles == [
            values[math.ceil(count * p / 100) - 1] for p in percents.values()
        ]


def test_sessions_split_only_when_gap_is_exceeded(spark):
    gap = timedelta(hours=4)
    start = parse_time("1969-12-31 19:00")
    second = start + gap
    third = start + 2 * gap + timedelta(microseconds=1)
    intervals = [(1, time, time, 1) for time in (start, start, second, third)]
    intervals += [(2, start, start + 9 * gap, 5), (2, third, third, 1)]
    intervals += [(2, start + 10 * gap, start + 10 * gap, 1)]
    schema = "key int, session_start timestamp_ntz, session_end timestamp_ntz, event_count long"

    sessions_df = merge_sessions(spark.createDataFrame(intervals, schema), "key", gap)

    assert sorted_rows(sessions_df) == [
        (1, start, second, 3),
        (1, third, third, 1),
        (2, start, start + 10 * gap, 7),
    ]


def test_connected_components_with_long_chain_large_group_and_random_edges(spark, dice):
    groups = [list(edge) for edge in pairwise(range(300))]
    groups += [list(range(1000, 3000)), [5000], [None, 5001]]
    groups += [dice.sample(range(2990, 3300), 2) for _ in range(150)]
    labels = {
        member: member for group in groups for member in group if member is not None
    }
    previous_labels = None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for group in groups:
            members = [member for member in group if member is not None]
            labels.update(
                dict.fromkeys(members, min(labels[member] for member in members))
            )

    memberships = [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]
    df = spark.createDataFrame(memberships * 2, "member long, pool int")

    assert sorted_rows(connected_components(df, "member", "pool")) == sorted(
        labels.items()
    )


def test_find_descendants_with_long_chain_merges_and_cycles(spark, dice):
    edges = {*pairwise(range(400)), (2, 390), (399, 395)}
    edges |= {(500, 501), (501, 500), (501, 502), (501, 399)}
    edges |= {(600, 601), (601, 602), (602, 600), (602, 601)}
    edges |= {tuple(dice.sample(range(700, 760), 2)) for _ in range(70)}
    children = defaultdict(set)
    for parent, child in edges:
        children[parent].add(child)
    expected = []
    for root in children.keys() - {child for _, child in edges}:
        visited, frontier, hops = set(), {root}, 0
        while (
            frontier := {child for node in frontier for child in children[node]}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(root, node, hops) for node in frontier]

    df = spark.createDataFrame(
        [(*edge, 1) for edge in edges], "parent int, child int, hops int"
    )

    assert sorted_rows(find_descendants(df)) == sorted(expected)


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_join_summary_splits_skewed_key_across_tasks(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 1000).alias("key")
    detail_df = spark.range(100_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    joined_df = join_summary(detail_df, detail_df.groupBy("key").count(), "key")

    assert "skew=true" in get_final_plan(
        joined_df.agg(*map(F.max, joined_df.columns)), capsys
    )


def test_only_small_tables_get_broadcast_hint(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for limit, is_broadcast in ((10_000, True), (100, False)):
        joined_df = spark.range(10).join(
            broadcast_if_small(spark.range(1000), limit), "id"
        )
        assert (
            "BroadcastHashJoin" in get_final_plan(joined_df, capsys)
        ) == is_broadcast
