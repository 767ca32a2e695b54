"""Order-aware aggregates.

Several results depend on row order ("first non-null value", "first N distinct
values"). Every table carries an explicit ``_ord`` column for that purpose, and
these helpers never rely on the physical order of rows.

``first_distinct`` is the bounded form of "first N distinct values in row
order": it first reduces to one row per (key, value) with the smallest order
(a partial, map-side combined aggregate), then keeps the N earliest values per
key with a ranking window that Spark turns into a per-partition group limit
before the shuffle. No group is ever buffered whole, so a key holding a large
share of all rows costs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.text import _col


def first_non_null(value: Column | str, order: Column | str = "_ord") -> Column:
    """First non-null value in ``order``; null when every value is null."""
    v = _col(value)
    return F.min_by(v, F.when(v.isNotNull(), _col(order)))


def most_frequent(values: Column | str) -> Column:
    """Most frequent element of a short array, ties to the one that comes first; null
    when the array is empty."""
    v = _col(values)
    # The fewer elements are left without it, the more frequent it is.
    ranked = F.transform(F.array_distinct(v), lambda x: F.struct(F.size(F.array_remove(v, x)), F.array_position(v, x), x.alias("value")))
    return F.array_min(ranked)["value"]


def first_distinct_texts(df: DataFrame, key: str, fields: Sequence[tuple[str, str, int, str]], order: str = "_ord") -> DataFrame:
    """Like ``first_distinct`` with ``empty=None``, for many long texts per row.

    Which rows hold the first values is decided on hashes of the texts. Only then are
    the texts read, and only from rows that won a place: at most the sum of all caps
    per key. Rows with an equal ``order`` must be copies, and ``df`` cheap to read twice.
    A text is told from others of its key by 128 bits.
    """
    marks = [
        F.struct(F.lit(i).alias("f"), F.col(src).isNull().alias("gap"), F.xxhash64(src).alias("a"), F.xxhash64(F.lit(i), src).alias("b"))
        for i, (src, _, _, _) in enumerate(fields)
    ]
    stacked = df.select(key, F.col(order).alias("_o"), F.explode(F.array(*marks)).alias("_m")).select(key, "_o", "_m.*")
    firsts = stacked.groupBy(key, "f", "gap", "a", "b").agg(F.min("_o").alias("_o"))
    caps = [cap for _, _, cap, _ in fields]
    place = F.row_number().over(Window.partitionBy(key, "f").orderBy("gap", "_o"))
    # The literal bound lets Spark limit groups below the shuffle.
    ranked = firsts.withColumn("_r", place).filter((F.col("_r") <= max(caps)) & (F.col("_r") <= F.element_at(F.array(*map(F.lit, caps)), F.col("f") + 1)))
    won = ranked.groupBy("_o").agg(F.collect_set("f").alias("_won"))
    rows = df.select(key, F.col(order).alias("_o"), *dict.fromkeys(src for src, _, _, _ in fields)).join(won, "_o")
    lists = []
    for i, (src, out, _, sep) in enumerate(fields):
        value = F.when(F.array_contains("_won", i) & F.col(src).isNotNull(), F.struct("_o", F.col(src).cast("string").alias("v")))
        values = F.transform(F.array_sort(F.collect_set(value)), lambda x: x["v"])
        lists.append(F.when(F.size(values) > 0, F.array_join(values, sep)).alias(out))
    return rows.groupBy(key).agg(*lists)


def first_distinct(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[tuple[str, str, int, str]],
    order: str = "_ord",
    empty: str | None = "",
) -> DataFrame:
    """First ``cap`` distinct non-null values of each field per key, in order of
    first appearance, joined with a separator.

    ``fields`` holds ``(source column, output name, cap, separator)``. A key
    whose rows all hold null in a field gets ``empty`` for it (``''`` by
    default, as for a joined empty list, or null). Returns one row per key that
    has at least one input row.
    """
    keys = list(keys)
    names = [out for _, out, _, _ in fields]
    stacked = df.select(
        *keys,
        F.col(order).alias("_o"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("f"), F.col(src).cast("string").alias("v"))
                    for i, (src, _, _, _) in enumerate(fields)
                ]
            )
        ).alias("_fv"),
    ).select(*keys, "_o", F.col("_fv.f").alias("_f"), F.col("_fv.v").alias("_v"))
    firsts = stacked.groupBy(*keys, "_f", "_v").agg(F.min("_o").alias("_o"))
    rank_w = Window.partitionBy(*keys, "_f").orderBy(F.col("_v").isNull(), F.col("_o"))
    caps = [c for _, _, c, _ in fields]
    cap_of_field = F.element_at(F.array(*[F.lit(c) for c in caps]), F.col("_f") + 1)
    # The literal bound lets Spark push a group limit below the shuffle; the
    # per-field bound then trims each field to its own cap.
    kept = (
        firsts.withColumn("_r", F.row_number().over(rank_w))
        .filter((F.col("_r") <= F.lit(max(caps))) & (F.col("_r") <= cap_of_field))
    )
    per_field = kept.groupBy(*keys, "_f").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("_v").isNotNull(), F.struct(F.col("_o"), F.col("_v").alias("value"))))
        ).alias("_vals")
    )
    values = F.transform(F.col("_vals"), lambda e: e["value"])
    if empty is None:
        values = F.when(F.size(values) > 0, values)
    joined_expr = None
    for i, (_, _, _, sep) in enumerate(fields):
        joined_expr = (
            F.when(F.col("_f") == i, F.array_join(values, sep))
            if joined_expr is None
            else joined_expr.when(F.col("_f") == i, F.array_join(values, sep))
        )
    joined = per_field.select(*keys, "_f", joined_expr.alias("_j"))
    if len(fields) == 1:
        return joined.select(*keys, F.col("_j").alias(names[0]))
    return joined.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_f") == i, F.col("_j"))).alias(n) for i, n in enumerate(names)]
    )
