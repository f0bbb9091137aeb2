"""Test the generic operators against brute-force Python implementations."""

import heapq
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bunchwatch.operators import graph, joins, quantiles, ranking, timeline
from bunchwatch.operators.inversions import count_inversions
from tests.builders import make_df


@pytest.mark.parametrize(("reach", "slot"), [(0, 1), (3, 10), (7, 4)])
def test_timeline_sums_across_slot_boundaries(spark, reach, slot):
    rng = random.Random(reach)
    rows = [
        (rng.choice("ab"), rng.randrange(-30, 30), rng.randrange(1, 4))
        for _ in range(200)
    ]
    events_df = make_df(spark, rows, "key string, at long, w long")
    slotted_df = timeline.assign_time_slots(events_df, slot, reach, reach)
    result_df = (
        slotted_df.withColumn("near", timeline.sum_within("w", ["key"], reach))
        .where(timeline.is_original_row(slot))
        .select("key", "at", "near")
    )
    expected = [
        (
            key,
            ts,
            sum(
                w
                for other_key, other_ts, w in rows
                if other_key == key and abs(other_ts - ts) <= reach
            ),
        )
        for key, ts, _ in rows
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_salted_join_emits_each_match_once(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["warm", "cold", None]
    left = [(rng.choice([*keys, "left"]), rng.randrange(3)) for _ in range(90)]
    right = [(rng.choice([*keys, "right"]), rng.randrange(3)) for _ in range(40)]
    joined_df = joins.salted_join(
        make_df(spark, left, "key string, a int"),
        make_df(spark, right, "key string, b int"),
        ["key"],
        tile_rows=8,
    )
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    skewed_df = spark.range(400).select(F.lit("hot").alias("key"))
    joined_df = joins.salted_join(skewed_df, skewed_df, ["key"], tile_rows=40)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 * 400
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_broadcasts_only_within_row_limit(spark):
    df = spark.range(10)
    assert joins.broadcast_if_small(df, max_rows=9) is df
    assert joins.broadcast_if_small(df, max_rows=10) is not df


@pytest.mark.parametrize("bin_width", [0.001, 2.5, 1e6])
def test_quantiles_are_exact_for_any_bin_width(spark, bin_width):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(-40, 40) / 4 for _ in range(size)]
        for size in (1, 2, 10, 301)
    }
    groups[0] = [1.7e308, 1.7e308, -1.7e308, 1.7e308]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    histogram_df = quantiles.histogram(
        make_df(spark, rows, "key int, v double"), ["key"], "v"
    )
    quantile_specs = {"median": quantiles.median, "p90": quantiles.percentile(90)}
    result_df = quantiles.exact_quantiles(
        histogram_df, ["key"], bin_width, quantile_specs
    )

    def compute_expected(values):
        median = statistics.median_low(values) / 2 + statistics.median_high(values) / 2
        return len(values), median, sorted(values)[math.ceil(len(values) * 9 / 10) - 1]

    assert sorted(result_df.collect()) == [
        (key, *compute_expected(groups[key])) for key in sorted(groups)
    ]


def test_ranks_are_consecutive_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aab"), row_id, rng.randrange(5)) for row_id in range(300)]
    scores_df = make_df(spark, rows, "key string, id int, score int")
    ranked_df = ranking.rank_rows(scores_df, ["key"], [F.desc("score"), "id"], "rank")
    expected = [
        (*row, rank)
        for key in "ab"
        for rank, row in enumerate(
            sorted((r for r in rows if r[0] == key), key=lambda r: -r[2]), 1
        )
    ]
    assert sorted(ranked_df.collect()) == sorted(expected)


@pytest.mark.parametrize("slot", [5, 1000])
def test_inversions_are_strict_and_counted_once(spark, slot):
    rng = random.Random(4)
    starts = [(rng.choice("aaab"), rng.randrange(-20, 40)) for _ in range(300)]
    rows = [(key, start, start + rng.randrange(1, 15)) for key, start in starts] + [
        ("alone", 0, 1)
    ]
    result_df = count_inversions(
        make_df(spark, rows, "key string, at long, until long"), ["key"], slot
    )
    inversion_counts = Counter(
        a[0] for a in rows for b in rows if a[0] == b[0] and a[1] < b[1] and a[2] > b[2]
    )
    sizes = Counter(row[0] for row in rows)
    assert sorted(result_df.collect()) == [
        (key, sizes[key], inversion_counts[key]) for key in sorted(sizes)
    ]


def find_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    labels = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def test_connected_components_on_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(5000, 6000), 1000)
    edges = [
        *[(node, node + 1) for node in range(3000)],
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *[(7999, node) for node in range(7000, 7500)],
        *[(rng.randrange(8000, 8400), rng.randrange(8000, 8400)) for _ in range(250)],
        (9000, 9000),
    ]
    result_df = graph.connected_components(make_df(spark, edges, "a int, b int"))
    assert dict(result_df.collect()) == find_connected_components(edges)


def test_splitting_high_degree_nodes_preserves_components(spark):
    edges = [(999, node) for node in range(60)] + [
        (500, node) for node in range(470, 530)
    ]
    result_df = graph.connected_components(
        make_df(spark, edges, "a int, b int"), tile_rows=4
    )
    assert dict(result_df.collect()) == find_connected_components(edges)


def test_nearest_source_finds_multi_hop_shortest_paths_and_breaks_ties(spark):
    rng = random.Random(6)
    edges = [
        (rng.randrange(40), rng.randrange(40), rng.randrange(1, 4)) for _ in range(90)
    ]
    edges += [
        (0, 100, 1),
        (1, 100, 1),
        (0, 120, 99),
        *[(n, n + 1, 1) for n in range(100, 120)],
    ]
    sources = [0, 1, 2, 500]
    expected = {}
    queue = [(0, source, source) for source in sources]
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = (node, source, distance)
            for start, target, length in edges:
                if start == node:
                    heapq.heappush(queue, (distance + length, source, target))
    result_df = graph.nearest_source(
        make_df(spark, edges, "node int, target int, length long"),
        make_df(spark, [(source,) for source in sources], "node int"),
    )
    assert sorted(result_df.collect()) == sorted(expected.values())
