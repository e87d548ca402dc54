"""Connected components against union-find, on shapes that converge slowly."""

import random

import pytest

from lograft.operators.graph import connected_components


def smallest_reachable(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def chain(order):
    return list(zip(order[:-1], order[1:], strict=True))


RANDOM = random.Random(5).sample(range(1000), 1000)


@pytest.mark.parametrize("edges", [
    chain(RANDOM),
    [(0, i) for i in range(1, 50)] + [(7, 7), (60, 60), (70, 71), (71, 70)],
], ids=["shuffled chain", "hub and loops"])
def test_components_equal_union_find(spark, edges):
    df = spark.createDataFrame([*edges, (None, 3), (4, None)], "src long, dst long").coalesce(1)
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == smallest_reachable(edges)
