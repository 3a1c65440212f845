"""Compare the graph algorithms with brute force and check iteration counts on long chains."""

from __future__ import annotations

import random
from collections import defaultdict
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tablelens.graph import components, paths
from tablelens.plans.in_task import least_linked
from tests.support import assert_rows_equal, make_df

EDGES = "node bigint, parent bigint"
small_graphs = st.lists(
    st.tuples(st.integers(-2, 12), st.integers(-2, 12)), min_size=1
).map(
    lambda edges: [(node, parent) for node, parent in edges if node != parent]
    or [(0, 1)]
)


def shortest_path_lengths(edges):
    """Return the minimum hop count from each node to every reachable node, including itself."""
    parents = defaultdict(set)
    for node, parent in edges:
        parents[node].add(parent)
    distances = {}
    for start in {node for edge in edges for node in edge}:
        distances[start], frontier, depth = {}, {start}, 0
        while frontier:
            distances[start].update(dict.fromkeys(frontier, depth))
            frontier, depth = (
                set().union(*(parents[n] for n in frontier)) - set(distances[start]),
                depth + 1,
            )
    return distances


def find_cyclic_components(edges):
    reachable = shortest_path_lengths(edges)
    sccs = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }
    return {
        node: scc for node, scc in sccs.items() if len(scc) > 1 or (node, node) in edges
    }


def symmetrize_edges(edges):
    return [*edges, *((parent, node) for node, parent in edges)]


def to_record_batches(edges):
    table = pa.table(list(map(list, zip(*edges))), names=["node", "parent"])
    return table.to_batches(max_chunksize=3)


@pytest.fixture(scope="module")
def tangle():
    """Build a graph with chains, a hub, dense layers, a high fan-in node and connected cycles."""
    rng = random.Random(4)
    edges = {
        (n, rng.randrange(max(0, n - 4), n)) for n in range(1, 90) for _ in range(2)
    }
    edges |= {(n, 0) for n in range(100, 160)} | {(160, n) for n in range(100, 150)}
    edges |= {
        (200 + n, 200 + n // 10 * 10 - 10 + k) for n in range(10, 40) for k in range(10)
    }
    edges |= {(300 + n, 300 + n // 5 * 5 + (n + 1) % 5) for n in range(40)}
    edges |= {(300 + n, 295 + n) for n in range(5, 40, 5)} | {
        (350, 350),
        (351, 350),
        (352, 312),
    }
    return sorted(edges | {(301, 301)})


@pytest.fixture
def staged_tables(monkeypatch):
    """Record every table that the path algorithms stage during a test."""
    tables, original_stage = [], paths.stage

    def stage_spy(*args, **metrics):
        tables.append(table := original_stage(*args, **metrics))
        return table

    monkeypatch.setattr(paths, "stage", stage_spy)
    return tables


def test_ancestors_match_breadth_first_search(either, tangle):
    distances = shortest_path_lengths(tangle)
    expected = [
        (node, *pair)
        for node in distances
        for pair in distances[node].items()
        if pair[1]
    ]
    assert_rows_equal(paths.find_ancestors(make_df(either, EDGES, tangle)), expected)


def test_least_values_returns_minimum_over_ancestors(either, tangle):
    seeds = {0: 5, 40: 3, 203: 9, 300: 7, 312: 1}
    reachable_seeds = {
        node: distances.keys() & seeds.keys()
        for node, distances in shortest_path_lengths(tangle).items()
    }
    assert_rows_equal(
        paths.least_values(
            make_df(either, "node bigint, value int", seeds.items()),
            make_df(either, EDGES, tangle),
        ),
        [
            (node, min(map(seeds.get, seed_ids)))
            for node, seed_ids in reachable_seeds.items()
            if seed_ids
        ],
    )


def test_distances_per_seed_group_match_breadth_first_search(either, tangle):
    seeds = {"a": [0], "b": [40, 203], "c": [300], "d": [350]}
    seed_rows = [(name, node) for name, nodes in seeds.items() for node in nodes]
    actual_df = paths.shortest_distances(
        make_df(either, "name string, node bigint", seed_rows),
        make_df(either, EDGES, tangle),
        ["name"],
    )
    expected = [
        (name, node, min(distances[seed] for seed in nodes if seed in distances))
        for name, nodes in seeds.items()
        for node, distances in shortest_path_lengths(tangle).items()
        if distances.keys() & set(nodes)
    ]
    assert_rows_equal(actual_df, expected)


def test_finish_times_match_earliest_start_schedule(either, tangle):
    rng = random.Random(5)
    edges = [*tangle, (155, 999), (156, None)]
    costs = {node: rng.randrange(9) for node in shortest_path_lengths(tangle)} | {
        70: None,
        500: 3,
    }
    finish_times = {}
    for _ in costs:
        for node, cost in costs.items():
            parents = [parent for child, parent in edges if child == node]
            if cost is not None and all(parent in finish_times for parent in parents):
                finish_times[node] = cost + max(
                    map(finish_times.get, parents), default=0
                )
    nodes = make_df(either, "node bigint, cost int", costs.items())
    assert_rows_equal(
        paths.compute_finish_times(nodes, make_df(either, EDGES, edges)),
        finish_times.items(),
    )


def test_cycles_match_mutual_reachability(either, tangle):
    expected = [
        (node, min(scc), len(scc))
        for node, scc in find_cyclic_components(tangle).items()
    ]
    assert_rows_equal(components.find_cycles(make_df(either, EDGES, tangle)), expected)


def test_components_match_undirected_reachability(either, tangle):
    component_by_node = shortest_path_lengths(symmetrize_edges(tangle)) | {
        777: {777: 0}
    }
    nodes = make_df(either, "node bigint", zip(component_by_node))
    assert_rows_equal(
        components.connected_components(nodes, make_df(either, EDGES, tangle)),
        [
            (node, min(component), len(component))
            for node, component in component_by_node.items()
        ],
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 8])
def test_every_dag_node_has_finish_time(spark, length):
    nodes = make_df(spark, "node bigint, cost int", [(n, 2) for n in range(length)])
    chain = make_df(spark, EDGES, [(n, n - 1) for n in range(1, length)])
    assert_rows_equal(
        paths.compute_finish_times(nodes, chain),
        [(n, 2 * n + 2) for n in range(length)],
    )


def test_finish_times_on_long_chain_take_logarithmic_iterations(spark, monkeypatch):
    monkeypatch.setattr(paths, "stage", Mock(wraps=paths.stage))
    chain = spark.range(1, 2_000, numPartitions=1).selectExpr(
        "id AS node", "id - 1 AS parent"
    )
    cycle = make_df(spark, EDGES, [(-1, -2), (-2, -3), (-3, -1)])
    nodes = spark.range(-3, 2_000).selectExpr(
        "id AS node", f"if(id < 0, {2**60}, 1) AS cost"
    )
    actual_df = paths.compute_finish_times(nodes, chain.union(cycle))
    assert_rows_equal(actual_df, [(node, node + 1) for node in range(2_000)])
    tables_per_iteration = 2
    assert paths.stage.call_count <= 15 * tables_per_iteration


def test_shortest_distances_on_long_chain_take_few_iterations(spark, staged_tables):
    chain = spark.range(1, 300, numPartitions=1).selectExpr(
        "id AS node", "id - 1 AS parent"
    )
    actual_df = paths.shortest_distances(make_df(spark, "node bigint", [(0,)]), chain)
    assert_rows_equal(actual_df, [(node, node) for node in range(300)])
    assert len(staged_tables) <= 22


def test_deep_dense_graph_does_not_repeatedly_stage_finalized_rows(
    spark, staged_tables
):
    layers = [(n, n // 10 * 10 - 10 + k) for n in range(10, 300) for k in range(10)]
    edges = make_df(spark, EDGES, layers)
    nodes = spark.range(300).selectExpr("id AS node", "1 AS cost")
    assert_rows_equal(
        paths.compute_finish_times(nodes, edges), [(n, n // 10 + 1) for n in range(300)]
    )
    iteration_tables = [table for table in staged_tables if "n_open" in table.metrics]
    assert (
        sum(table.n_rows - table.metrics["n_open"] for table in iteration_tables)
        <= 3 * 300
    )

    staged_tables.clear()
    assert paths.shortest_distances(nodes.filter("node < 10"), edges).count() == 300
    assert (
        sum(table.n_rows for table in staged_tables if "n_rim" in table.metrics) == 300
    )


def test_large_finish_time_is_exact_and_bigint_overflow_raises(spark):
    def collect_finish_times(*costs):
        nodes = make_df(spark, "node bigint, cost bigint", enumerate(costs))
        return paths.compute_finish_times(
            nodes, make_df(spark, EDGES, [(1, 0)])
        ).collect()

    assert_rows_equal(
        collect_finish_times(2**62 + 5, 7), [(0, 2**62 + 5), (1, 2**62 + 12)]
    )
    with pytest.raises(PySparkException, match="does not fit a bigint"):
        collect_finish_times(2**62, 2**62)


@given(small_graphs, st.integers(1, 40))
def test_least_linked_labels_components_by_min_node_per_edge_chunk(edges, n_edges):
    chunks = [edges[start : start + n_edges] for start in range(0, len(edges), n_edges)]
    for batch, chunk in zip(
        least_linked(to_record_batches(edges), n_edges), chunks, strict=True
    ):
        expected = {
            node: min(reachable)
            for node, reachable in shortest_path_lengths(
                symmetrize_edges(chunk)
            ).items()
        }
        assert dict(zip(*batch.to_pydict().values())) == expected
