"""Components against a brute-force closure, on chains, stars and random graphs."""

import random

from workforce.operators.components import connected_components


def closure(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def check(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    assert {r.node: r.component for r in connected_components(df).collect()} == closure(edges)


def test_long_chain_in_mixed_order(spark):
    ids = list(range(1_000))
    random.Random(3).shuffle(ids)
    check(spark, list(zip(ids, ids[1:])))


def test_random_graph_with_repeats_loops_and_nulls(spark):
    rnd = random.Random(5)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(220)]
    check(spark, edges + edges[:20] + [(900, 900), (None, 4), (7, None)] + [(500, i) for i in range(501, 560)])


def test_no_edges(spark):
    check(spark, [])
