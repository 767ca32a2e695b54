"""Graph jobs against brute-force versions on small made-up graphs."""

from __future__ import annotations

import numpy as np

from rxledger.plans.graph import connected_components, pagerank


def test_connected_components(spark):
    edges = [("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"), ("y", "x"), ("q", "p"), ("p", "o")]
    nodes = sorted({n for e in edges for n in e} | {"lonely"})
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    got = dict(
        connected_components(
            spark.createDataFrame([(n,) for n in nodes], "name string"),
            spark.createDataFrame(edges, "src string, dst string"),
        ).collect()
    )
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("a", "c", 1.0), ("c", "d", 3.0), ("x", "y", 1.0)]
    names = sorted({n for a, b, _ in edges for n in (a, b)})
    idx = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    transition = w / w.sum(axis=0, keepdims=True)
    r = np.full(len(names), 1 / len(names))
    for _ in range(500):
        r = 0.15 / len(names) + 0.85 * transition @ r
    got = dict(pagerank(spark.createDataFrame(edges, "a string, b string, w double")).collect())
    for n in names:
        assert abs(got[n] - r[idx[n]]) / r[idx[n]] < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-6
