"""Connected components against a plain union-find, and groups of items sharing products."""

import random

from shelftrack.operators.components import connected_components
from shelftrack.operators.graph import product_groups


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(1000, 1060)]  # one long chain
    edges += [(5000, i) for i in range(5001, 5100)]  # one node with many links
    edges += [(7000, 7000), (None, 3), (8000, 8001), (8001, 8000)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == union_find(edges)
    assert len(got) == len({r.node for r in got})


def test_no_edges_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_items_sharing_products(spark):
    cards = [("b", "p1"), ("a", "p1"), ("b", "p2"), ("c", "p2"), ("d", "p3"), ("d", "p3"), (None, "p3"), ("e", "")]
    got = product_groups(spark.createDataFrame(cards, "item_id string, product_id string")).collect()
    assert sorted(map(tuple, got)) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
