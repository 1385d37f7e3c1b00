"""Test the generic operators against plain Python reference results on skewed data."""

from collections import defaultdict
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from courtledger.operators import sequences
from courtledger.operators.chains import traverse_chains
from courtledger.operators.components import find_connected_components
from courtledger.operators.groups import GroupingStrategy
from courtledger.operators.neighbors import find_nearest_neighbors
from tests.comparing import assert_same_rows

_random = Random(5)
HISTORIES = {
    key: [(time, _random.choice([None, 1, 1, 1, 1, 2, -3])) for time in range(length)]
    for key, length in {"hot": 300, None: 40, "single": 1, "cold": 6}.items()
}
HISTORIES["steady"] = [(time, 7) for time in range(200)]


@pytest.fixture(scope="module")
def history(spark):
    """Return HISTORIES as a DataFrame, with AQE coalescing off to keep multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(key, *entry) for key, entries in HISTORIES.items() for entry in entries]
    Random(6).shuffle(rows)
    return session.createDataFrame(rows, "key string, time int, value bigint")


def non_null_values(entries):
    return [value for _, value in entries if value is not None]


def total(entries):
    return sum(non_null_values(entries)) if non_null_values(entries) else None


def build_expected_rows(compute_columns):
    return [
        (key, time, value, *compute_columns(entries, time, value))
        for key, entries in HISTORIES.items()
        for time, value in entries
    ]


def test_preceding_aggregates_span_partitions(history):
    def aggregate_preceding(entries, time, _):
        return (
            total(entries[:time]),
            max(non_null_values(entries[:time]), default=None),
            time + 1,
        )

    aggregates = {
        "sum": sequences.total(col("value")),
        "best": sequences.max_aggregate(col("value")),
    }
    assert_same_rows(
        sequences.with_preceding_aggregates(history, ["key"], ["time"], **aggregates),
        build_expected_rows(aggregate_preceding),
    )


def test_consecutive_runs_span_partitions(history):
    expected = []
    for key, entries in HISTORIES.items():
        prev_value = None
        for run, (value, members) in enumerate(
            groupby(entries, lambda entry: entry[1]), start=1
        ):
            times = [time for time, _ in members]
            next_time = times[-1] + 1 if times[-1] + 1 < len(entries) else None
            expected.append(
                (
                    key,
                    run,
                    value,
                    len(times),
                    prev_value,
                    times[0],
                    times[-1],
                    next_time,
                )
            )
            prev_value = value
    actual = sequences.find_consecutive_runs(
        history, ["key"], ["time"], "value"
    ).select(
        "key",
        "run",
        "value",
        "length",
        "previous_value",
        "first.time",
        "last.time",
        "next.time",
    )
    assert_same_rows(actual, expected)


def test_rolling_aggregates_span_blocks(history):
    def aggregate_window(entries, time, _):
        window = entries[max(time - 3, 0) : time + 1]
        return len(window), total(window)

    aggregates = {"rows": count("*"), "sum": F.sum("value")}
    actual = sequences.with_rolling_aggregates(
        history, ["key"], ["time"], 4, aggregates, spans_per_block=2
    )
    assert_same_rows(actual, build_expected_rows(aggregate_window))


def test_rank_counts_report_higher_and_equal_rows(history):
    expected = [
        (
            key,
            time,
            value,
            sum(v > value for v in non_null_values(entries)),
            non_null_values(entries).count(value),
        )
        for key, entries in HISTORIES.items()
        for time, value in entries
        if value is not None
    ]
    actual = sequences.with_rank_counts(
        history.dropna(subset=["value"]), ["key"], "value"
    )
    assert_same_rows(actual, expected)


def test_grouping_strategy_detects_skew(spark):
    df = spark.range(30_000).selectExpr(
        "id % 500 AS even", "if(id < 10000, NULL, id) AS skewed"
    )
    assert GroupingStrategy.measure(df, ["even"]).balanced
    assert not GroupingStrategy.measure(df, ["skewed"]).balanced
    assert GroupingStrategy.measure(df.limit(0), ["skewed"]).balanced


@pytest.mark.parametrize("balanced", [True, False])
def test_annotate_adds_group_aggregates_to_every_row(history, balanced):
    actual = GroupingStrategy(["key"], balanced).annotate(
        history, {"sum": F.sum("value")}
    )
    assert_same_rows(actual, build_expected_rows(lambda entries, *_: [total(entries)]))


@pytest.mark.parametrize("short_limit", [3, 512])
def test_chain_traversal_visits_each_reachable_node_once(spark, short_limit):
    nodes = [None, *Random(7).sample(range(1000), 33)]
    linear_chain = dict(pairwise([*nodes, None]))
    chains = [
        linear_chain,
        linear_chain | {nodes[-1]: nodes[10]},
        linear_chain | {nodes[20]: -1},
        {
            node: successor
            for node, successor in linear_chain.items()
            if node is not None
        },
        {None: 1, 1: 1},
        {None: None, 5: 6},
    ]
    expected = []
    for chain_id, links in enumerate(chains):
        node, visited = None, set()
        while node in links and node not in visited:
            expected.append((chain_id, node, links[node], len(visited)))
            visited.add(node)
            node = links[node]
    rows = [
        (chain_id, *link)
        for chain_id, links in enumerate(chains)
        for link in links.items()
    ]
    links = spark.createDataFrame(rows, "chain int, node int, next int")
    assert_same_rows(
        traverse_chains(links, "chain", "node", "next", short_limit), expected
    )


def test_connected_components_of_path_star_and_single_edge(spark):
    path = Random(8).sample(range(-50, 500), 120)
    star = list(range(1000, 1100))
    directed_edges = [
        *[(1, *pair) for pair in pairwise(path)],
        *[(1, star[-1], leaf) for leaf in star[:-1]] * 2,
        (2, path[0], star[0]),
    ]
    symmetric_edges = directed_edges + [
        (graph, neighbor, node) for graph, node, neighbor in directed_edges
    ]
    edges = spark.createDataFrame(
        symmetric_edges, "graph int, node bigint, neighbor bigint"
    )
    assert_same_rows(
        find_connected_components(edges, ["graph"]),
        [
            (graph, node, min(nodes), len(nodes))
            for graph, nodes in [(1, path), (1, star), (2, [path[0], star[0]])]
            for node in nodes
        ],
    )


@pytest.mark.parametrize("size", [3, 500])
def test_nearest_neighbors_are_exact_with_duplicates_and_outliers(spark, size):
    vectors = np.random.default_rng(9).normal(size=(size, 3)).round(1)
    vectors[: size // 3] = vectors[0]
    vectors[-1] = 1e6
    points = spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)

    actual = defaultdict(dict)
    for row in (
        find_nearest_neighbors(points, 3, count=5, cell_size=40)
        .orderBy("place")
        .collect()
    ):
        assert row.neighbor_id != row.id
        assert row.distance == pytest.approx(distances[row.id, row.neighbor_id])
        actual[row.id][row.neighbor_id] = row.distance
    for point_id in range(size):
        assert list(actual[point_id].values()) == pytest.approx(
            np.sort(distances[point_id])[1:6]
        )
