"""Pairs of values that share a group, without concentrating a hot group.

Listing every drug of a study beside every event of it is a join on the study
id. A study with many drugs and many events makes their whole product, and a
plain join would produce it in one task. ``group_products`` cuts the rows of
large groups on either side into slices and spreads the pairs of slices over
the tasks. Small groups have a single slice and cost the same as a plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.session import stage_table

SLICE_SIZE = 256


def _slices(df: DataFrame, group: str, name: str, slice_size: int) -> DataFrame:
    """Number of slices of each group with more than ``slice_size`` rows."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > slice_size)
    return sizes.select(group, F.ceil(F.col("_rows") / slice_size).cast("int").alias(name))


def group_products(left: DataFrame, right: DataFrame, group: str, slice_size: int = SLICE_SIZE) -> DataFrame:
    """Every row of ``left`` beside every row of ``right`` with the same ``group``.

    Both are read twice, once to find the large groups, so pass tables that are
    cheap to read again.
    """
    large = stage_table(_slices(left, group, "_m", slice_size).join(_slices(right, group, "_n", slice_size), group, "full"))

    def placed(df: DataFrame, own: str, other: str, own_slices: str, other_slices: str) -> DataFrame:
        columns = [c for c in df.columns if c != group]
        count = lambda name: F.coalesce(name, F.lit(1))
        return df.join(large, group, "left").select(
            group,
            *columns,
            F.pmod(F.xxhash64(*columns), count(own_slices)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), count(other_slices) - 1)).alias(other),
        )

    return placed(left, "_a", "_b", "_m", "_n").join(placed(right, "_b", "_a", "_n", "_m"), [group, "_a", "_b"]).drop("_a", "_b")


def shared_group_pairs(members: DataFrame, group: str, item: str, slice_size: int = SLICE_SIZE) -> DataFrame:
    """Unordered pairs ``(item_a, item_b)`` with ``item_a < item_b`` of distinct
    items in the same group, one row per (group, pair).

    ``members`` must hold each (group, item) once.
    """
    left, right = (members.select(group, F.col(item).alias(name)) for name in ("item_a", "item_b"))
    return group_products(left, right, group, slice_size).filter(F.col("item_a") < F.col("item_b"))
