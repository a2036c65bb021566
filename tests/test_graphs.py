"""Tests comparing hierarchy traversal and connected components with Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from martwright.operators.components import connected_components
from martwright.operators.hierarchy import resolve_hierarchy, compute_subtree_totals
from tests.support import make_df, collect_row_counts


def make_mixed_parent_map():
    """Build a parent map with a deep chain, a high fan-out node, cycles of varying length with branches, and random edges."""
    rng = random.Random(1)
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 300)},
        300: 9999,
        **dict.fromkeys(range(301, 600), 300),
    }
    for start, length in ((600, 1), (610, 2), (620, 8), (700, 67)):
        parents |= {
            start + offset: start + (offset + 1) % length for offset in range(length)
        }
    parents |= {
        node: rng.choice([*parents, *range(800, 1000)]) for node in range(800, 1000)
    }
    random_ids = dict(zip(parents, rng.sample(range(-500, 5000), len(parents))))
    return {
        random_ids[node]: random_ids.get(parent, parent)
        for node, parent in parents.items()
    }


PARENT_MAPS = {
    "tangled": make_mixed_parent_map(),
    "one ring": {node: (node + 1) % 37 for node in range(37)},
    "only tops": {1: None, 2: 99},
}


def get_ancestor_chain(node, parents):
    chain = {}
    while node in parents and node not in chain:
        chain[node] = None
        node = parents[node]
    return list(chain)


@pytest.mark.parametrize("parents", PARENT_MAPS.values(), ids=PARENT_MAPS)
def test_resolve_hierarchy_finds_roots_orphans_and_cycles(spark, parents):
    def build_expected_row(node):
        *lower_nodes, last_ancestor = get_ancestor_chain(node, parents)
        if parents[last_ancestor] in parents:
            return node, "loop", None, None
        return (
            node,
            "rooted" if parents[last_ancestor] is None else "orphaned",
            last_ancestor,
            len(lower_nodes),
        )

    hierarchy_df = resolve_hierarchy(
        make_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert collect_row_counts(hierarchy_df) == Counter(map(build_expected_row, parents))


@pytest.mark.parametrize("parents", PARENT_MAPS.values(), ids=PARENT_MAPS)
def test_subtree_totals_count_every_node_once(spark, parents):
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(get_ancestor_chain(node, parents), node**2 + 1))
    nodes = make_df(spark, "node bigint, parent bigint", parents.items()).selectExpr(
        "*", "node * node + 1 AS value"
    )
    assert collect_row_counts(
        compute_subtree_totals(nodes, ["value"]), "node", "total_value"
    ) == Counter(expected.items())


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = random.Random(2)
    path = rng.sample(range(500), 500)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 900)),
        (7, 7),
        (5000, 5000),
    ]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)]

    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert collect_row_counts(
        connected_components(make_df(spark, "a bigint, b bigint", edges), "a", "b")
    ) == Counter(expected)
