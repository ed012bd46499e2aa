"""Connected components against a brute force over hand-made and random links."""

import random

from folio.functions.components import connected_components


def brute(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def found(spark, pairs):
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_chain_loops_and_odd_links(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (9, 8), (8, 9), (9, 9), (None, 3), (4, None)]
    assert found(spark, pairs) == brute(pairs)
    assert found(spark, []) == {}


def test_random_links(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    assert found(spark, pairs) == brute(pairs)
