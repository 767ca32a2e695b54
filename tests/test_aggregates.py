"""Order-aware aggregates and pair generation against brute-force versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rxledger.functions.aggregates import first_distinct, first_distinct_texts, first_non_null
from rxledger.operators.pairs import shared_group_pairs


def _brute_first_distinct(rows, cap, sep, empty):
    out = {}
    for key, _, value in sorted(rows, key=lambda r: r[1]):
        seen = out.setdefault(key, [])
        if value is not None and value not in seen:
            seen.append(value)
    return {k: (sep.join(v[:cap]) if v else empty) for k, v in out.items()}


def _random_rows(n, keys, values, seed):
    rng = random.Random(seed)
    ords = list(range(n))
    rng.shuffle(ords)
    return [(rng.choice(keys), o, rng.choice(values)) for o in ords]


def test_first_distinct_matches_brute_force(spark):
    # Includes a key holding most rows, a key with only nulls and repeated values.
    rows = _random_rows(600, ["hot"] * 8 + ["a", "b", "c"], ["x", "y", "z", "w", None, "v", "u"], 7)
    rows += [("nulls", 10_000 + i, None) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, _ord long, v string").repartition(5)
    got = dict(first_distinct(df, ["k"], [("v", "out", 3, "; ")]).collect())
    assert got == _brute_first_distinct(rows, 3, "; ", "")
    got_null = dict(first_distinct(df, ["k"], [("v", "out", 3, "; ")], empty=None).collect())
    assert got_null == _brute_first_distinct(rows, 3, "; ", None)


def test_first_distinct_several_fields(spark):
    rows = [(k, o, v, w) for (k, o, v), w in zip(_random_rows(200, ["a", "b"], ["p", "q", "r", None], 3),
                                                  ["m", "n", None, "o"] * 50)]
    df = spark.createDataFrame(rows, "k string, _ord long, v string, w string")
    got = {r.k: (r.first_v, r.first_w) for r in first_distinct(
        df, ["k"], [("v", "first_v", 2, "|"), ("w", "first_w", 5, ", ")]).collect()}
    bv = _brute_first_distinct([(k, o, v) for k, o, v, _ in rows], 2, "|", "")
    bw = _brute_first_distinct([(k, o, w) for k, o, _, w in rows], 5, ", ", "")
    assert got == {k: (bv[k], bw[k]) for k in bv}


def test_first_non_null(spark):
    df = spark.createDataFrame(
        [("a", 3, "late"), ("a", 1, None), ("a", 2, "first"), ("b", 1, None)], "k string, _ord long, v string"
    )
    assert dict(df.groupBy("k").agg(first_non_null("v")).collect()) == {"a": "first", "b": None}


def test_shared_group_pairs_slices_large_groups(spark):
    rng = random.Random(5)
    members = {("big", f"d{i:03d}") for i in range(40)}
    members |= {(f"s{j}", f"d{rng.randrange(60):03d}") for j in range(30) for _ in range(4)}
    df = spark.createDataFrame(sorted(members), "g string, item string")
    got = sorted(tuple(r) for r in shared_group_pairs(df, "g", "item", slice_size=7).collect())
    by_group = {}
    for g, item in members:
        by_group.setdefault(g, set()).add(item)
    want = sorted((g, a, b) for g, items in by_group.items() for a in items for b in items if a < b)
    assert got == want


def test_results_do_not_depend_on_partitioning(spark):
    rows = _random_rows(300, ["a", "b", "c", "d"], ["x", "y", None, "z"], 11)
    base = spark.createDataFrame(rows, "k string, _ord long, v string")
    one = dict(first_distinct(base.coalesce(1), ["k"], [("v", "o", 2, ";")]).collect())
    many = dict(first_distinct(base.repartition(13, F.rand(3)), ["k"], [("v", "o", 2, ";")]).collect())
    assert one == many


def test_first_texts_equal_the_single_step_form(spark):
    draw = random.Random(7)
    pick = lambda n: draw.choice([None, *(f"v{k}" for k in range(n))])
    rows = [(pick(4) if k % 9 else None, k * 7 % 500, pick(3), pick(40), None) for k in range(500)]
    df = spark.createDataFrame(rows, "key string, _ord long, a string, b string, c string").filter("key is not null")
    fields = [("a", "a", 2, "; "), ("b", "first_b", 5, "|"), ("c", "c", 3, "; ")]
    found, want = (sorted((*r,) for r in x.collect()) for x in (first_distinct_texts(df, "key", fields), first_distinct(df, ["key"], fields, empty=None)))
    assert found == want and len(found) == 4
