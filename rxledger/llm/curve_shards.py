"""Sharding along a Hilbert curve over several metadata dimensions.

Each dimension is quantised into steps that hold similar numbers of rows. The
steps span a grid whose cells a Hilbert curve visits so that neighbours on the
curve are neighbours in every dimension. Rows sorted by curve index and cut into
runs give files with narrow ranges of all dimensions at once, so a filter on any
of them lets Parquet skip most files.

The order is total: ties on the curve follow the ``ties`` columns. Null values
take the first step of their dimension; repeated rows each get a slot of their
own; an empty table gives no rows. Input columns named like the added ones
(``curve``, ``shard``, ``slot``) are replaced.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.llm.tables import read
from rxledger.session import stage_table

SHARDS = 40
BITS = 5


def curve_index(steps: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of the cell with these step numbers, each
    from 0 to ``2 ** bits - 1``."""
    last = len(steps) - 1
    highs = [1 << bit for bit in range(bits - 1, 0, -1)]
    turns = F.array(*[F.struct(F.lit(high).alias("high"), F.lit(i).alias("i")) for high in highs for i in range(last + 1)])
    places = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(i).alias("i")) for bit in range(bits - 1, -1, -1) for i in range(last + 1)])

    def turn(cell: Column, step: Column) -> Column:
        """Undo the rotation or reflection that a coarser level of the curve
        applied to dimension ``i``."""
        low = step["high"] - 1
        swap = cell[0].bitwiseXOR(cell[step["i"]]).bitwiseAND(low)
        inverted = F.transform(cell, lambda v, j: F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))
        exchanged = F.transform(cell, lambda v, j: F.when((j == 0) | (j == step["i"]), v.bitwiseXOR(swap)).otherwise(v))
        return F.when(cell[step["i"]].bitwiseAND(step["high"]) != 0, inverted).otherwise(exchanged)

    def gray(cell: Column) -> Column:
        return F.transform(cell, lambda _, j: F.aggregate(F.slice(cell, F.lit(1), j + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b)))

    def level(cell: Column) -> Column:
        flips = F.aggregate(
            F.array(*map(F.lit, highs)) if highs else F.array().cast("array<int>"),
            F.lit(0),
            lambda t, high: F.when(cell[last].bitwiseAND(high) != 0, t.bitwiseXOR(high - 1)).otherwise(t),
        )
        return F.transform(cell, lambda v: v.bitwiseXOR(flips))

    cell = F.array(*[step.cast("int") for step in steps])
    # One-element arrays name each intermediate cell, so that it is computed once.
    cells = F.transform(F.array(F.aggregate(turns, cell, turn) if highs else cell), gray)
    return F.transform(
        F.transform(cells, level),
        lambda c: F.aggregate(places, F.lit(0).cast("long"), lambda at, p: at * 2 + F.get(c, p["i"]).bitwiseAND(F.pow(F.lit(2), p["bit"]).cast("int")).cast("boolean").cast("long")),
    )[0]


def _sortable(df: DataFrame, names: list[str]) -> dict[str, Column]:
    """A number per dimension that orders its values. Texts are ordered by the
    seven bytes after the prefix that all of them share."""
    texts = [name for name, kind in df.dtypes if name in names and kind == "string"]
    ends = df.agg(F.count(F.lit(1)), *[f(name) for name in texts for f in (F.min, F.max)]).first()[1:]
    out = {name: F.col(name).cast("double") for name in names}
    for k, name in enumerate(texts):
        shared = len(commonprefix([(x or "").encode() for x in ends[2 * k : 2 * k + 2]]))
        out[name] = F.conv(F.rpad(F.hex(F.substring(F.encode(F.col(name), "UTF-8"), shared + 1, 7)), 14, "0"), 16, 10).cast("double")
    return out


def quantised(df: DataFrame, names: list[str], bits: int = BITS) -> list[Column]:
    """Step number of each dimension; the step borders are approximate quantiles
    over all rows."""
    values = _sortable(df, names)
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    borders = df.agg(*[F.percentile_approx(values[name], shares, 1000).alias(f"b{k}") for k, name in enumerate(names)]).first()
    return [
        F.coalesce(F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut < values[name])), F.lit(0)) if cuts else F.lit(0)
        for name, cuts in zip(names, borders)
    ]


def curve_shards(df: DataFrame, dimensions: list[str], ties: list[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """``df`` with ``curve``, ``shard`` and ``slot``. Shards are consecutive runs of
    the curve whose row counts differ by at most one; slots number a shard's rows
    from 0."""
    order = ["curve", *ties]
    placed = df.drop("shard", "slot").withColumn("curve", curve_index(quantised(df, dimensions, bits), bits))
    # The high bits of this id are the range partition and the low 33 the row in it.
    ranked = stage_table(placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    # One row per partition, so this window stays small however many rows there are.
    runs = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    position = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    shard = F.floor(position * shards / F.col("_total")).cast("int")
    first = F.ceil(F.col("_shard") * F.col("_total") / shards)
    return (
        ranked.withColumn("_part", part)
        .join(F.broadcast(runs), "_part")
        .withColumns({"_position": position, "_shard": shard})
        .withColumns({"shard": F.col("_shard"), "slot": (F.col("_position") - first).cast("long")})
        .drop("_at", "_part", "_before", "_total", "_position", "_shard")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` to one folder per shard, in curve order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot along language, source and length. A size
    is the text's UTF-8 bytes plus 16 for its record header."""
    docs = read(spark, root, "documents").select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    return curve_shards(docs, ["lang", "source", "n_chars"], ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )
