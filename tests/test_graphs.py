import random

import pytest

from barlake.operators.graphs import connected_components, resolve_chains
from tests.compare import assert_rows


def flood_fill_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return [(node, root) for node, root in roots.items() if node != root]


def shuffled_path(num_nodes):
    nodes = random.Random(0).sample(range(num_nodes), num_nodes)
    return list(zip(nodes, nodes[1:]))


def random_edges(num_nodes):
    rng = random.Random(1)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes))
        for _ in range(num_nodes * 2 // 3)
    ]


GRAPHS = {
    "no edges": [],
    "a loop": [(1, 1)],
    "one edge twice": [(2, 1), (1, 2)],
    "a long path": shuffled_path(70),
    "random edges": random_edges(150),
    "a hub": [(99, node) for node in range(99)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_flood_fill(spark, name):
    actual = connected_components(
        spark.createDataFrame(GRAPHS[name], "one int, other int")
    )
    assert_rows(actual, flood_fill_components(GRAPHS[name]))


def test_resolve_chains_matches_sequential_traversal(spark, no_broadcasts):
    rng = random.Random(2)
    successors = {node: node + 1 for node in range(40)} | {40: None, 41: None}
    successors |= {node: rng.choice([20, 41, node - 1]) for node in range(42, 120)}

    def traverse(node):
        hops = 1
        while successors[node] is not None:
            node, hops = successors[node], hops + 1
        return node, hops

    edges = spark.createDataFrame(list(successors.items()), "node int, successor int")
    assert_rows(resolve_chains(edges), [(node, *traverse(node)) for node in successors])


def test_resolve_chains_rejects_cycles(spark):
    edges = spark.createDataFrame(
        [(1, 2), (2, 1), (3, 4), (4, None)], "node int, successor int"
    )
    with pytest.raises(ValueError, match="cycle"):
        resolve_chains(edges)
