"""Connected components against a plain union-find."""

import random

from palimpsest.operators.components import component_labels


def _expected(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_long_chain_and_random_graph(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1500)]
    shuffled = list(range(2000, 2600))
    rng.shuffle(shuffled)
    edges = chain + list(zip(shuffled, shuffled[1:]))
    edges += [(rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(250)]
    edges += [(9000, 9000), (9001, None), (7, 7)] + [(8000, i) for i in range(8001, 8300)]
    found = component_labels(spark.createDataFrame(edges, "a long, b long"))
    assert {r["vertex"]: r["component"] for r in found.collect()} == _expected(edges)


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "a string, b string")).count() == 0
