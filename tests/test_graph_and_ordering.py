"""Connected components and global ordinals against brute force."""

from __future__ import annotations

import random

import numpy as np
from lodgelink.operators.graph import connected_components
from lodgelink.operators.ordering import with_ordinal
from lodgelink.operators.profile import exact_median


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(300, 340)]  # a long chain
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _components(edges)


def test_ordinals_are_gap_free_over_many_partitions(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["b", "a", "c", "hot", "hot", "hot"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(7)
    got = sorted((r.idx, r.k, r.v) for r in with_ordinal(df, ["k", "v"], "idx").collect())
    want = sorted(rows)
    assert [g[0] for g in got] == list(range(len(rows)))
    assert [(g[1], g[2]) for g in got] == want


def test_exact_median(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["x", "y", "z"]), float(rnd.randrange(1000))) for _ in range(999)] + [("w", 1.0), ("w", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.median for r in exact_median(df, "g", "v").collect()}
    for g in got:
        assert got[g] == float(np.median([v for k, v in rows if k == g]))
    assert got["w"] == 2.5
