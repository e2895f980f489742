"""Tests for connected components and tree traversal against plain Python on pathological graphs."""

import random
from collections import defaultdict

import pytest

from linernotes.operators import components, forests
from linernotes.session import temporary_settings
from tests.helpers import CLUSTER_LIKE_CONF, to_multiset


def count_calls(monkeypatch, module, name):
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if a != b and None not in (a, b):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_components_across_many_small_blocks(spark, monkeypatch):
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(1_500)]
    star = [(2**63 - 1, -n) for n in range(1, 900)]
    random_edges = [
        (rng.randrange(2_000, 2_900), rng.randrange(2_000, 2_900)) for _ in range(500)
    ]
    edges = [*chain, *star, *random_edges, *chain[:50], (5_000, 5_000), (5_001, None)]
    materializations = count_calls(monkeypatch, components, "materialize_measured")
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        edges_df = spark.createDataFrame(edges, "src bigint, dst bigint")
        labeled_nodes = components.connected_components(
            edges_df, block_edges=100
        ).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labeled_nodes:
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert len(labeled_nodes) == sum(map(len, nodes_by_component.values()))
    assert 2 < len(materializations) < 20


def get_ancestors(parents, node):
    """Return the node and its ancestors, nearest first and without duplicates."""
    path = {}
    while node is not None and node not in path:
        path[node] = len(path)
        node = parents[node]
    return list(path)


def make_irregular_parent_map():
    rng = random.Random(5)
    ids = rng.sample(range(-(10**12), 10**12), 600)
    parents = {}
    for start, length in [(0, 1), (1, 2), (3, 4), (7, 37)]:
        parents |= {
            ids[start + n]: ids[start + (n + 1) % length] for n in range(length)
        }
    parents |= {ids[44]: None} | {ids[n]: ids[n - 1] for n in range(45, 145)}
    for n in range(145, 600):
        parents[ids[n]] = rng.choice(
            [None, ids[44], ids[n - 1], ids[n - 1], rng.choice(ids[:n])]
        )
    return parents


GRAPH_CASES = {
    "tangle": make_irregular_parent_map(),
    "one_cycle": {n: (n + 1) % 8 for n in range(8)},
    "tail_below_a_loop": {n: min(n + 1, 9) for n in range(10)},
}


@pytest.fixture(params=GRAPH_CASES)
def parents(request):
    return GRAPH_CASES[request.param]


def create_edges_df(spark, parents):
    return spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")


def test_find_roots_matches_reference_traversal(spark, monkeypatch, parents):
    expected = []
    for node in parents:
        *path, last_node = get_ancestors(parents, node)
        expected.append(
            (node, last_node, len(path))
            if parents[last_node] is None
            else (node, None, None)
        )
    materializations = count_calls(monkeypatch, forests, "materialize_measured")
    assert to_multiset(
        forests.find_roots(create_edges_df(spark, parents))
    ) == to_multiset(expected)
    assert len(materializations) <= 9


def test_count_descendants_matches_reference_traversal(spark, monkeypatch, parents):
    distances = defaultdict(list)
    for node in parents:
        for distance, ancestor in enumerate(get_ancestors(parents, node)):
            distances[ancestor].append(distance)
    expected = [(node, d.count(1), len(d) - 1, max(d)) for node, d in distances.items()]
    monkeypatch.setattr(forests, "SEGMENT_NODES", 5)
    materializations = count_calls(monkeypatch, forests, "materialize_measured")
    assert to_multiset(
        forests.count_descendants(create_edges_df(spark, parents))
    ) == to_multiset(expected)
    assert len(materializations) <= 10
