"""Test the generic operators against brute-force reference implementations on adversarial inputs."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from firmatlas.operators.components import connected_components, cyclic_components
from firmatlas.operators.joins import skew_safe_join, two_sided_skew_join
from firmatlas.operators.numbering import (
    join_with_row_numbers,
    find_hot_keys,
    add_row_numbers,
)
from firmatlas.operators.paths import (
    find_nearest_seeds,
    page_rank,
    reachable,
    find_reachable_from_sources,
)
from firmatlas.operators.quantiles import exact_medians
from firmatlas.operators.similarity import find_similar_pairs
from firmatlas.sources.workspace import Workspace
from tests.comparing import assert_same_rows, arrow_to_rows

SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def distances(arcs, start) -> dict:
    successors = defaultdict(set)
    for a, b in arcs:
        successors[a].add(b)
    depths, frontier = {start: 0}, {start}
    for depth in itertools.count(1):
        frontier = {b for a in frontier for b in successors[a]} - depths.keys()
        if not frontier:
            return depths
        depths |= dict.fromkeys(frontier, depth)


def to_group_sets(rows) -> set[frozenset]:
    groups = defaultdict(set)
    for node, root in rows:
        groups[root].add(node)
    return set(map(frozenset, groups.values()))


def build_graph_edges(topology: str) -> set[tuple[str, str]]:
    rng = random.Random(5)
    arcs = {
        "random": [(rng.randrange(120), rng.randrange(120)) for _ in range(170)],
        "chain into a long circle": [
            *((n, n + 1) for n in range(400)),
            (400, 250),
            (900, 901),
            (901, 900),
            (901, 902),
        ],
        "linked circles and a hub": [
            *((n, n + 1) for n in range(24)),
            *((n + 2, n) for n in range(0, 24, 4)),
            *((100, n) for n in range(101, 160)),
            *((n, 0) for n in range(101, 110)),
        ],
    }[topology]
    return {(f"{a:04d}", f"{b:04d}") for a, b in arcs if a != b}


@pytest.fixture(
    params=["random", "chain into a long circle", "linked circles and a hub"]
)
def arcs(request) -> set[tuple[str, str]]:
    return build_graph_edges(request.param)


@pytest.fixture
def frame(spark, arcs):
    return spark.createDataFrame(sorted(arcs), "a string, b string")


@pytest.mark.parametrize("edges_at_once", [7, 1000])
def test_connected_components(frame, arcs, edges_at_once):
    undirected_edges = arcs | {(b, a) for a, b in arcs}
    actual = arrow_to_rows(connected_components(frame, edges_at_once))
    assert to_group_sets(actual) == {
        frozenset(distances(undirected_edges, a)) for a, _ in arcs
    }
    assert len(actual) == len({a for a, _ in undirected_edges})


def test_cyclic_components(frame, arcs):
    reachable_from = {node: distances(arcs, node) for arc in arcs for node in arc}
    components = {
        frozenset(
            other for other in reachable_from[node] if node in reachable_from[other]
        )
        for node in reachable_from
    }
    assert to_group_sets(arrow_to_rows(cyclic_components(frame))) == {
        scc for scc in components if len(scc) > 1
    }


def test_find_reachable_from_sources(frame, arcs):
    sources = {a for a, _ in arcs} - {b for _, b in arcs}
    expected = [
        (node, source, depth)
        for source in sources
        for node, depth in distances(arcs, source).items()
        if depth
    ]
    assert_same_rows(find_reachable_from_sources(frame), expected)


def test_reachable(spark, frame, arcs):
    seeds = sorted({a for a, _ in arcs})[:2] + ["alone"]
    actual_df = reachable(
        frame, spark.createDataFrame([(seed,) for seed in seeds * 2], "node string")
    )
    assert_same_rows(
        actual_df,
        {(node,) for seed in seeds for node in (seed, *distances(arcs, seed))},
    )


def test_reachability_writes_each_row_once_despite_multiple_paths(spark, monkeypatch):
    edges = [
        (f"{a}{level}", f"{b}{level + 1}")
        for level in range(6)
        for a in "lr"
        for b in "lr"
    ]
    written_rows = []
    original_save_measured = Workspace.save_measured

    def spy_save_measured(workspace, df, measure):
        saved_df, value = original_save_measured(workspace, df, measure)
        written_rows.extend(arrow_to_rows(saved_df) if "source" in df.columns else [])
        return saved_df, value

    monkeypatch.setattr(Workspace, "save_measured", spy_save_measured)
    assert_same_rows(
        find_reachable_from_sources(spark.createDataFrame(edges, "a string, b string")),
        written_rows,
    )
    assert len(written_rows) == 24


def test_page_rank(frame, arcs):
    nodes = {node for arc in arcs for node in arc}
    out_degree = Counter(a for a, _ in arcs)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_degree.keys()) / len(nodes)
        )
        for a, b in arcs:
            contributions[b] += scores[a] / out_degree[a]
        scores = {node: 0.2 / len(nodes) + 0.8 * contributions[node] for node in nodes}
    in_degree = Counter(b for _, b in arcs)
    assert_same_rows(
        page_rank(frame, 7, 0.8),
        [(node, scores[node], in_degree[node]) for node in nodes],
    )


def test_find_nearest_seeds(spark):
    memberships = build_graph_edges("random")
    seeds = ["0003", "0010", "0050", "alone"]
    edges = {
        (a, b)
        for a, hub in memberships
        for b, other_hub in memberships
        if hub == other_hub
    }
    seed_distances = defaultdict(list)
    for seed in seeds:
        for node, distance in distances(edges, seed).items():
            seed_distances[node].append((distance, seed))
    actual_df = find_nearest_seeds(
        spark.createDataFrame(sorted(memberships), "node string, hub string"),
        spark.createDataFrame(zip(seeds), "node string"),
        2,
    )
    assert_same_rows(
        actual_df,
        [
            (node, *min(candidates))
            for node, candidates in seed_distances.items()
            if min(candidates)[0] <= 2
        ],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_joins_match_plain_join(spark, how):
    values = [None, "", "a", "a", "b"]
    left_df = spark.createDataFrame(
        [(x, y) for x in values for y in (None, 0, 1)], "k string, n int"
    )
    right_df = spark.createDataFrame(
        [(x, y, f"{x}{y}") for x in values[:-1] for y in (None, 0)],
        "k string, n int, v string",
    )
    assert_same_rows(
        skew_safe_join(left_df, right_df, ["k", "n"], how),
        left_df.join(right_df, ["k", "n"], how),
    )
    if how == "left":
        joined_df = two_sided_skew_join(
            left_df, right_df, {"k": "k", "n": "n"}, right_df.select("k", "n")
        )
        assert_same_rows(joined_df, left_df.join(right_df, ["k", "n"], how))


@pytest.mark.parametrize("filtered_first", [False, True])
def test_skew_safe_join_splits_hot_key_when_right_side_is_aggregated(
    spark, settings, filtered_first
):
    left_df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS payload"
    )
    right_df = spark.range(90_000).groupBy(col("id").alias("k")).count()
    if filtered_first:
        left_df = skew_safe_join(left_df, right_df.select("k"), "k", "semi")
    with settings(SMALL_PARTITIONS_CONF):
        partition_sizes = Counter(
            row[0]
            for row in skew_safe_join(left_df, right_df, "k")
            .select(spark_partition_id(), "*")
            .collect()
        )
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 10_000


def test_join_with_row_numbers_matches_window_after_join(spark):
    names = ["b", "a", "a", "a", None, None, ""]
    flags = ["S", "N", "N", None]
    name_rows = [
        (key, month, name)
        for key in ("many", "one", "none", None)
        for month in (1, None)
        for name in names
    ]
    name_rows = spark.createDataFrame(
        [*name_rows, ("single", 1, "a")], "key string, month int, name string"
    )
    flag_rows = [
        (key, month, flag)
        for key in ("many", "single", "other", None)
        for month in (1, None)
        for flag in flags
    ]
    flag_rows = spark.createDataFrame(
        [*flag_rows, ("one", 1, None)], "key string, month int, flag string"
    )
    join_keys = ["key", "month"]
    for left_df, right_df in (
        (name_rows, flag_rows),
        (name_rows, flag_rows.limit(0)),
        (name_rows.limit(0), flag_rows),
    ):
        expected_df = add_row_numbers(
            skew_safe_join(left_df, right_df, join_keys), join_keys, "num"
        )
        assert_same_rows(
            join_with_row_numbers(left_df, right_df, join_keys, "num"), expected_df
        )


def test_row_numbers_for_hot_keys_match_single_window(spark):
    rows = (
        [("copies", 1, "x")] * 700
        + [(None, 1, f"{n % 300}") for n in range(600)]
        + [("copies", 1, None), ("copies", 2, "x")]
    )
    rows += [(f"k{n % 50}", 1, f"{n % 3}") for n in range(120)]
    df = spark.createDataFrame(rows, "key string, month int, value string")
    hot_keys_df = find_hot_keys(df, ["key", "month"], 200)
    assert {tuple(row.group) for row in hot_keys_df.collect()} == {
        ("copies", 1),
        (None, 1),
    }
    assert find_hot_keys(df, ["key", "month"], 20_000) is None

    actual = arrow_to_rows(
        add_row_numbers(df, ["key", "month"], "num", hot_keys_df, copies_per_task=64)
    )
    assert_same_rows(actual, add_row_numbers(df, ["key", "month"], "num"))
    sizes = Counter(row[:2] for row in rows)
    assert_same_rows(
        [(*row[:2], row[3]) for row in actual],
        [(*key, n + 1) for key, size in sizes.items() for n in range(size)],
    )


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_exact_medians(spark, accuracy):
    rng = random.Random(1)
    groups = {
        None: [rng.lognormvariate(0, 4) for _ in range(5000)],
        "odd": [rng.uniform(-1, 1) for _ in range(999)],
        "two steps": [0.0] * 500 + [10.0] * 500,
        "ties": [float(rng.randrange(3)) for _ in range(2000)],
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [("none", None)]
    medians_df = exact_medians(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x", accuracy
    )
    assert_same_rows(
        medians_df.select("group.key", "median"),
        [(key, statistics.median(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("bucket_size", [5, 100])
def test_similar_pairs_have_exact_scores_and_high_recall_in_skewed_buckets(
    spark, bucket_size
):
    rng = random.Random(2)

    def generate_word(length: int) -> str:
        return "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=length))

    texts = {f"{generate_word(7)} COMERCIO E SERVICOS LTDA" for _ in range(400)} | {
        "AAA",
        "AAAA",
    }
    texts |= {text[:-3] for text in sorted(texts)[2:150]}
    texts |= {
        f"THE SAME LONG NAME OF A FRANCHISE WITH UNIT NUMBER {number}"
        for number in range(40)
    }
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in texts
    }
    scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in itertools.combinations(sorted(texts), 2)
    }
    expected = {(*pair, score) for pair, score in scores.items() if score >= 0.8}

    actual = arrow_to_rows(
        find_similar_pairs(
            spark.createDataFrame(zip(sorted(texts)), "text string"), bucket_size
        )
    )
    assert len(set(actual)) == len(actual) >= 0.98 * len(expected) > 800
    assert set(actual) <= expected
