"""Text and number primitives agree with the Python behaviour they reproduce."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxledger.functions.text import one_decimal, plain_number, round_half_even, shortest_decimal, strip_ws, title_case

WORDS = [
    "5-fluorouracil", "n/a", "PLACEBO tablet", "amivivir β-3c", "crohn's disease", "  x  ", "", "a1b2c",
    "ÉCOLE élève", "mRNA-1273", "o'neil-smith", "don't\tstop", "a_b", "x\xa0y", "nausea; vomiting", "ΑΒΓ δεζ",
]


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_title_case_matches_python(spark):
    assert _apply(spark, WORDS, title_case) == [w.title() for w in WORDS]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ -'/1é\t", max_size=12), min_size=1, max_size=20))
def test_title_case_random_latin(spark, values):
    assert _apply(spark, values, title_case) == [v.title() for v in values]


def test_strip_matches_python(spark):
    values = ["  a ", "\ta\t", "\xa0b　", "\x1cc\x1f", "d", "", "  ", "e f"]
    assert _apply(spark, values, strip_ws) == [v.strip() for v in values]


def test_plain_number(spark):
    values = ["3", "3.0", "-2.5", "+4", "1,200", "approx. 200", "", "3d", "NaN", " 5", "1e3", None]
    assert _apply(spark, values, plain_number) == [3.0, 3.0, -2.5, 4.0, None, None, None, None, None, None, None, None]


def test_round_half_even_like_numpy(spark):
    values = [1 / 32 * 100, 1 / 3 * 100, 1.015, 2.675, 12 / 10 * 100]
    got = _apply(spark, values, lambda c: round_half_even(c, 2), "double")
    assert got == [3.12, 33.33, 1.01, 2.68, 120.0]


def test_one_decimal(spark):
    values = [0.25, 0.35, 5.0, 200.0, 1e7, 12345678.25, -5.0]
    got = _apply(spark, values, one_decimal, "double")
    assert got == ["%.1f" % v for v in values]


def test_shortest_decimal_like_repr(spark):
    values = [200.0, 0.25, 2.5, 1e7, 12345678.5, 0.0005, 0.00015, 75.0, 0.1, 1000.0, 1e15]
    got = _apply(spark, values, shortest_decimal, "double")
    assert got == [repr(v) for v in values]
