"""Test the graph operators against naive in-memory reference implementations."""

import random

import pytest

from parcelmill.operators import graphs
from tests.helpers import configured, rows


def find_root_and_depth(parents, node):
    path = [node]
    while (parent := parents[path[-1]]) is not None:
        if parent in path:
            return node, min(path[path.index(parent) :]), None
        path.append(parent)
    return node, path[-1], len(path) - 1


def find_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the DataFrames materialized by the operator under test, one per iteration."""
    materialized_dfs = []
    original = graphs.materialize_with

    def materialize_spy(df, aggregate):
        materialized_dfs.append(df)
        return original(df, aggregate)

    monkeypatch.setattr(graphs, "materialize_with", materialize_spy)
    return materialized_dfs


def test_resolve_roots_handles_long_chains_and_cycles(frame, passes):
    rng = random.Random(5)
    node_ids = iter(rng.sample(range(10_000), 2000))
    parents = {}
    for cycle_length, tail_length in [
        (0, 300),
        (1, 2),
        (2, 0),
        (3, 40),
        (64, 5),
        (101, 1),
    ]:
        path = [next(node_ids) for _ in range(tail_length + cycle_length)]
        parents |= dict(
            zip(path, [*path[1:], path[tail_length] if cycle_length else None])
        )
    for _ in range(500):
        parent = rng.choice(list(parents))
        parents[next(node_ids)] = parent
    roots = graphs.resolve_roots(frame("node int, parent int", *parents.items()))
    assert rows(roots) == [
        find_root_and_depth(parents, node) for node in sorted(parents)
    ]
    assert len(passes) <= 11


def test_connected_components_converges_quickly_on_long_path(frame, passes):
    path = random.Random(6).sample(range(400), 400)
    edges = list(zip(path, path[1:]))
    assert rows(
        graphs.connected_components(frame("a int, b int", *edges))
    ) == find_connected_components(edges)
    assert len(passes) <= 24


def test_connected_components_handles_hub_self_loops_and_duplicate_edges(spark, frame):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(100)]
    edges += [(250, node) for node in range(300, 500)] + [
        (7, 7),
        (600, 601),
        (601, 600),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        roots = graphs.connected_components(frame("a int, b int", *edges, (None, 9)))
    assert rows(roots) == find_connected_components(edges)
