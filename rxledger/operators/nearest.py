"""The most similar items by the cosine of their weighted features.

Comparing every item with every other is wasted work where items have little in
common. Items are therefore placed in *cells*, each around one of a few pivot items.
An item first looks for neighbours near itself; the worst of those sets a bar. The
largest weight that any member of a cell gives each feature bounds how similar the
item can be to all of them, and only cells that can clear the bar are compared in
full. The bounds never drop a pair that belongs in a list: the result is exact up to
rounding.

Cells are cut into blocks of bounded size, and one task compares two blocks at a time
as matrices, so neither a crowded cell nor a popular item gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.session import ship_package, stage_table

BLOCK_ROWS = 512
MOST_PIVOTS = 128
#: Features are counted in this many columns when cells are bounded. Those that share
#: one only raise its largest weight, so the bound stays one.
BOUND_COLUMNS = 1 << 14
#: Keeps rounding from hiding a pair that sits right on a bound.
SLACK = 1e-7

PROFILE = "features array<long>, weights array<double>"


def _matrix(features: pa.ListArray, weights: pa.ListArray, columns: np.ndarray) -> np.ndarray:
    """One row per item and one column per feature of ``columns`` (sorted);
    features that are not among them are left out."""
    rows = np.repeat(np.arange(len(features)), pc.list_value_length(features).to_numpy())
    found = features.flatten().to_numpy()
    at = np.minimum(np.searchsorted(columns, found), len(columns) - 1)
    known = columns[at] == found
    out = np.zeros((len(features), len(columns)))
    out[rows[known], at[known]] = weights.flatten().to_numpy()[known]
    return out


def _columns(*features: pa.ListArray) -> np.ndarray:
    return np.unique(np.concatenate([each.flatten().to_numpy() for each in features]))


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)


class Pivots(NamedTuple):
    """Items that cells are built around: at most ``MOST_PIVOTS``."""

    columns: np.ndarray
    matrix: np.ndarray

    def nearest(self, features: pa.ListArray, weights: pa.ListArray) -> np.ndarray:
        return (_matrix(features, weights, self.columns) @ self.matrix.T).argmax(axis=1)


def _profiles(weights: DataFrame) -> DataFrame:
    """``item, features, weights`` with the weights of each item scaled to length 1.
    A profile holds each feature once, so it is no longer than the list of features."""
    length = F.sqrt(F.aggregate("own", F.lit(0.0), lambda done, x: done + x["w"] * x["w"]))
    entry = F.struct(F.xxhash64("feature").alias("f"), F.col("weight").cast("double").alias("w"))
    rows = weights.filter("weight > 0 and item is not null").groupBy("item").agg(F.collect_list(entry).alias("own"))
    return rows.select("item", F.transform("own", lambda x: x["f"]).alias("features"), F.transform("own", lambda x: x["w"] / length).alias("weights"))


def _choose_pivots(profiles: DataFrame, block_rows: int) -> Pivots:
    wanted = max(1, min(MOST_PIVOTS, 2 * profiles.count() // block_rows))
    rows = profiles.orderBy(F.xxhash64("item"), "item").limit(wanted).toArrow()
    features, weights = _whole(rows.column("features")), _whole(rows.column("weights"))
    columns = _columns(features)
    return Pivots(columns, _matrix(features, weights, columns))


def _best(similarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the ``k`` largest values of each row, in falling order, and the values."""
    order = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    return order, np.take_along_axis(similarity, order, axis=1)


def _near_rows(largest: np.ndarray, blocks: np.ndarray, k: int) -> Callable[[pa.Table], pa.Table]:
    """Compare the items of one block with each other, and find the cells that may
    still hold a better neighbour."""

    def compare(table: pa.Table) -> pa.Table:
        items, features, weights = (_whole(table.column(name)) for name in ("item", "features", "weights"))
        columns = _columns(features)
        own = _matrix(features, weights, columns)
        similarity = own @ own.T
        np.fill_diagonal(similarity, -1)
        order, values = _best(similarity, k)
        bar = np.maximum(values[:, -1], 0) if len(items) > k else np.zeros(len(items))
        reach = own @ largest[:, columns % BOUND_COLUMNS].T
        useful = (reach > bar[:, None] - SLACK) & (blocks > 0)
        if blocks[table.column("cell")[0].as_py()] == 1:
            useful[:, table.column("cell")[0].as_py()] = False
        near = [[{"item": items[int(j)].as_py(), "similarity": float(x)} for j, x in zip(*pair) if x > 0] for pair in zip(order, values)]
        found = [pa.array(near, pa.list_(pa.struct([("item", pa.string()), ("similarity", pa.float64())]))), pa.array(bar), pa.array([np.flatnonzero(row) for row in useful], pa.list_(pa.int32()))]
        return pa.table([items, *(_whole(table.column(name)) for name in ("cell", "slice", "features", "weights")), *found], ["item", "cell", "slice", "features", "weights", "near", "bar", "cells"])

    return compare


def _far_rows(k: int) -> Callable[[pa.Table], pa.Table]:
    """Compare the items of one block that look further with those of another block."""

    def compare(table: pa.Table) -> pa.Table:
        seeking, others = table.filter(pc.field("bar") >= 0), table.filter(pc.field("bar") < 0)
        sides = [[_whole(side.column(name)) for name in ("item", "features", "weights")] for side in (seeking, others)]
        columns = _columns(sides[0][1], sides[1][1])
        similarity = _matrix(*sides[0][1:], columns) @ _matrix(*sides[1][1:], columns).T
        order, values = _best(similarity, k)
        rows, at = np.nonzero((values > 0) & (values > seeking.column("bar").to_numpy()[:, None] - SLACK))
        return pa.table([sides[0][0].take(pa.array(rows)), sides[1][0].take(pa.array(order[rows, at])), pa.array(values[rows, at])], ["item", "neighbour", "similarity"])

    return compare


def most_similar(weights: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``item, rank, neighbour, similarity`` of the ``k`` items most similar to each.

    ``weights`` holds ``item, feature, weight``, each pair once and no weight below 0.
    Items without a weight above 0 are left out, and so are neighbours that share no
    feature. Equally similar neighbours are ranked by name.
    """
    ship_package(weights.sparkSession)
    profiles = stage_table(_profiles(weights))
    if profiles.isEmpty():
        return profiles.select("item", F.lit(0).alias("rank"), F.col("item").alias("neighbour"), F.lit(0.0).alias("similarity"))
    pivots = _choose_pivots(profiles, block_rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = pivots.nearest(batch.column(1), batch.column(2))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], ["item", "features", "weights", "cell"])

    placed = stage_table(profiles.mapInArrow(place, f"item string, {PROFILE}, cell int"))
    count = len(pivots.matrix)
    blocks = np.zeros(count, np.int64)
    # One row per pivot.
    for row in placed.groupBy("cell").count().collect():
        blocks[row.cell] = -(-row["count"] // block_rows)
    entries = placed.select("cell", F.explode(F.arrays_zip("features", "weights")).alias("own"))
    column = F.pmod("own.features", F.lit(BOUND_COLUMNS)).alias("column")
    # At most one row per pivot and column.
    found = entries.groupBy("cell", column).agg(F.max("own.weights").alias("largest")).toArrow()
    largest = np.zeros((count, BOUND_COLUMNS))
    largest[found.column("cell").to_numpy(), found.column("column").to_numpy()] = found.column("largest").to_numpy()

    block_count = F.element_at(F.array(*map(F.lit, blocks.tolist())), F.col("cell") + 1)
    members = placed.select("item", "features", "weights", "cell", F.pmod(F.xxhash64("item"), block_count).cast("int").alias("slice"))
    near = stage_table(
        members.groupBy("cell", "slice").applyInArrow(
            _near_rows(largest, blocks, k),
            f"item string, cell int, slice int, {PROFILE}, near array<struct<item:string,similarity:double>>, bar double, cells array<int>",
        )
    )

    pair = ["cell", "slice", "other_cell", "other_slice"]
    other_slices = F.sequence(F.lit(0), F.element_at(F.array(*map(F.lit, blocks.tolist())), F.col("other_cell") + 1).cast("int") - 1)
    seeking = near.select("item", "features", "weights", "bar", "cell", "slice", F.explode("cells").alias("other_cell")).withColumn("other_slice", F.explode(other_slices))
    seeking = seeking.filter("cell != other_cell or slice != other_slice")
    others = near.select("item", "features", "weights", F.lit(-1.0).alias("bar"), F.col("cell").alias("other_cell"), F.col("slice").alias("other_slice"))
    asked = others.join(seeking.select(*pair).distinct(), ["other_cell", "other_slice"])
    far = seeking.unionByName(asked).groupBy(*pair).applyInArrow(_far_rows(k), "item string, neighbour string, similarity double")

    found = near.select("item", F.inline("near").alias("neighbour", "similarity")).unionByName(far)
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "neighbour")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item", "rank", "neighbour", "similarity")
