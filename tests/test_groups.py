"""Near points and connected groups against plain-Python versions."""

import decimal
import random

from reusekit.operators import groups


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_of_long_chains_and_scattered_links(spark):
    rng = random.Random(7)
    nodes = list(range(1, 701))
    chain = [(n, n + 1) for n in range(1, 400)]           # one path of 400 nodes
    scattered = [(rng.randint(401, 700), rng.randint(401, 700)) for _ in range(150)]
    links = chain + scattered
    both = links + [(b, a) for a, b in links]
    got = groups.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node bigint"),
        spark.createDataFrame(both, "src bigint, dst bigint"),
    )
    assert {r.node: r.label for r in got.collect()} == _components(nodes, links)


def test_point_pairs_are_exact(spark):
    rng = random.Random(11)
    rows = [(n, *sorted(decimal.Decimal(rng.randint(0, 60)) / 2 for _ in range(3))) for n in range(160)]
    points = spark.createDataFrame(rows, "point bigint, a decimal(38,6), b decimal(38,6), c decimal(38,6)")
    expected = {
        (p[0], q[0]) for p in rows for q in rows
        if p is not q and sum((u - v) ** 2 for u, v in zip(p[1:], q[1:])) < 25
    }
    assert {(r.p1, r.p2) for r in groups.point_pairs(points, 5).collect()} == expected != set()
