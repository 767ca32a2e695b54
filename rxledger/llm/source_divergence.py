"""How far the sources of a language differ in the words they use.

Terms are runs of ASCII letters and non-ASCII characters, with A-Z read as a-z. A
language keeps the terms that enough of its documents hold. Every source gives each
kept term a share of its text, smoothed so that no share is zero, and two sources
differ in a term by ``(p - q)^2 / (p + q)``, in integers throughout.

A term matters only through its counts. So terms are grouped into *cells* of equal
counts, and each difference is worked out once per cell, not once per term. (Large
tables are read in batches of terms; a cell then counts once per batch.)
To rank a source's terms, cells are ordered by value until enough terms are covered;
only the terms of those cells are looked up again.

Null text, language and source count as empty. Repeated rows count as documents of
their own. A source whose texts hold no kept term still has a share of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.llm.tables import read
from rxledger.llm.textblocks import Block, blocks, byte_classes, gather, hashed_words
from rxledger.session import stage_table

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: The terms of a language are dealt over this many parts, each merged as a whole.
PARTS = 1024
#: Pairs of sources are counted in runs of about this many.
PAIRS = 1 << 21

_LETTERS = byte_classes(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)))


def terms(block: Block) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of a block in text order, and the row that each one stands in."""
    mapped = _LETTERS[block.data]
    inside = mapped != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.append(np.flatnonzero(begins[inside]), inside.sum()).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(mapped[inside])])
    row_starts = np.searchsorted(np.flatnonzero(begins), block.offsets)
    return found.dictionary_encode(), np.repeat(np.arange(len(block.offsets) - 1), np.diff(row_starts))


def _packed_counts(block: Block, lang: pa.DictionaryArray, source: pa.DictionaryArray) -> pa.RecordBatch:
    """Counts of the terms of a block, one row per language and part of the terms."""
    found, rows = terms(block)
    size, width = max(1, len(found.dictionary)), len(source.dictionary)
    group = lang.indices.to_numpy().astype(np.int64) * width + source.indices.to_numpy()
    in_row, times = np.unique(rows * size + found.indices.to_numpy(), return_counts=True)
    entries, own, held = np.unique(group[in_row // size] * size + in_row % size, return_inverse=True, return_counts=True)
    n = np.bincount(own, times, len(entries))

    group, term = np.divmod(entries, size)
    _, offsets, data = found.dictionary.buffers()
    distinct = Block(0, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), np.frombuffer(offsets, np.int32)[: len(found.dictionary) + 1])
    part = (hashed_words(distinct, _LETTERS).hashes % np.uint64(PARTS)).astype(np.int64)
    row = group // width * PARTS + part[term]
    # Within a row the entries of a source stay together, so each source is named once.
    order = np.argsort(row, kind="stable")
    row, group = row[order], group[order]
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    runs = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
    by_entry = pa.array(np.append(starts, len(row)).astype(np.int32))
    by_run = pa.array(np.append(np.searchsorted(runs, starts), len(runs)).astype(np.int32))
    listed = lambda offsets, values: pa.ListArray.from_arrays(offsets, values)
    columns = {
        "lang": lang.dictionary.take(pa.array(row[starts] // PARTS)),
        "part": pa.array((row[starts] % PARTS).astype(np.int32)),
        "terms": pc.binary_join(listed(by_entry, found.dictionary.take(pa.array(term[order]))), " "),
        "n": listed(by_entry, pa.array(n[order].astype(np.int32))),
        "docs": listed(by_entry, pa.array(held[order].astype(np.int32))),
        "sources": listed(by_run, source.dictionary.take(pa.array(group[runs] % width))),
        "sizes": listed(by_run, pa.array(np.diff(runs, append=len(row)).astype(np.int32))),
    }
    return pa.RecordBatch.from_pydict(columns)


def _merged_counts(packed: pa.Table, least_documents: int) -> pa.Table:
    """The terms of one language and part that enough documents hold."""
    flat = lambda name: packed[name].combine_chunks().flatten()
    found, _ = terms(next(blocks(packed["terms"].combine_chunks(), 1 << 62)))
    term, size = found.indices.to_numpy(), len(found.dictionary)
    enough = np.bincount(term, flat("docs").to_numpy(), size) >= least_documents

    source = flat("sources").dictionary_encode()
    in_order = pc.sort_indices(source.dictionary).to_numpy()
    place = np.argsort(in_order)[source.indices.to_numpy()]
    kept = enough[term]
    key = term[kept].astype(np.int64) * len(in_order) + np.repeat(place, flat("sizes").to_numpy())[kept]
    entries, own = np.unique(key, return_inverse=True)
    n = np.bincount(own, flat("n").to_numpy()[kept], len(entries)).astype(np.int64)
    term, starts = np.unique(entries // len(in_order), return_index=True)
    sources = pa.StructArray.from_arrays([source.dictionary.take(pa.array(in_order[entries % len(in_order)])), pa.array(n)], ["source", "n"])
    columns = {
        "lang": pa.repeat(packed["lang"][0], len(term)),
        "term": found.dictionary.take(pa.array(term)),
        "lang_n": pa.array(np.add.reduceat(n, starts) if len(n) else n),
        "sources": pa.ListArray.from_arrays(pa.array(np.append(starts, len(n)).astype(np.int32)), sources),
    }
    return pa.table(columns)


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """``lang, term, lang_n`` (occurrences) and ``sources`` (``source, n`` in UTF-8
    order) of each term that at least ``least_documents`` rows of its language hold.

    Most terms are rare. They are shuffled packed, many to a row, and dropped where
    their counts meet, so only kept terms become rows of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
            for block in blocks(batch.column(2)):
                rows = slice(block.first, block.first + len(block.offsets) - 1)
                yield _packed_counts(block, lang[rows], source[rows])

    packed = docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, part int, terms string, n array<int>, docs array<int>, sources array<string>, sizes array<int>"
    )
    return packed.groupBy("lang", "part").applyInArrow(
        lambda table: _merged_counts(table, least_documents), "lang string, term string, lang_n long, sources array<struct<source: string, n: long>>"
    )


def _share(count: Column, size: Column) -> Column:
    """Smoothed share of a term in parts of ``SCALE``, by long division in two steps:
    exact in 64 bits for up to 9 * 10^13 occurrences in a language."""
    high, low = 100_000, SCALE // 100_000
    first = (count + 2) * high
    return 1 + F.call_function("div", first, size) * low + F.call_function("div", first % size * low, size)


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _ranked(rows: DataFrame, part: str, top: int | None = None) -> DataFrame:
    """Number the items of each source by falling value, then in UTF-8 order."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    ranked = ranked if top is None else ranked.filter(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def _pair_cells(kept: DataFrame) -> DataFrame:
    """``lang, source, item`` and their ``cells``: how many ``terms`` the two sources use
    ``n`` and ``item_n`` times. A pair may come in several rows, to be added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, sizes = batch.column(0).dictionary_encode(), batch.column(1).value_lengths().to_numpy()
            entries = batch.column(1).flatten()
            source, n = entries.field("source").dictionary_encode(), entries.field("n").to_numpy()
            counts, count = np.unique(n, return_inverse=True)
            group = np.repeat(lang.indices.to_numpy().astype(np.int64), sizes) * len(source.dictionary) + source.indices.to_numpy()
            own, first, cell = np.unique(group * len(counts) + count, return_index=True, return_inverse=True)
            row = np.repeat(np.arange(len(sizes)), sizes)
            # Each source of a term meets those listed after it.
            later = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(n)) - 1
            edges = np.flatnonzero(np.diff(np.cumsum(later) // PAIRS, prepend=-1))
            for start, stop in zip(edges, np.append(edges[1:], len(n))):
                at = np.arange(start, stop)
                met = np.repeat(cell[at], later[at]) * len(own) + cell[gather(at + 1, later[at])]
                cells, held = np.unique(met, return_counts=True)
                x, y = first[cells // len(own)], first[cells % len(own)]
                order = np.lexsort((group[y], group[x]))
                x, y, held = x[order], y[order], held[order]
                starts = np.flatnonzero((np.diff(group[x], prepend=-1) != 0) | (np.diff(group[y], prepend=-1) != 0))
                counted = pa.StructArray.from_arrays([pa.array(n[x]), pa.array(n[y]), pa.array(held)], ["n", "item_n", "terms"])
                names = entries.field("source")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row[x[starts]])),
                        names.take(pa.array(x[starts])),
                        names.take(pa.array(y[starts])),
                        pa.ListArray.from_arrays(pa.array(np.append(starts, len(x)).astype(np.int32)), counted),
                    ],
                    ["lang", "source", "item", "cells"],
                )

    return kept.select("lang", "sources").mapInArrow(
        run, "lang string, source string, item string, cells array<struct<n: long, item_n: long, terms: long>>"
    )


def _source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each pair of sources of a language.

    The sum over all kept terms starts as if the two sources shared none. Terms that
    both use then replace what each of them alone has added.

    Cells grow with the texts, sources do not. So cells meet the table of sources, one
    side at a time, and are never the smaller side of a join.
    """
    a, b = groups.alias("a"), groups.alias("b")
    p0, q0 = F.col("a.unused"), F.col("b.unused")
    pairs = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") < F.col("b.source")))
    neither = (F.col("a.kept") - F.col("a.used") - F.col("b.used")) * _difference(p0, q0)
    name = [F.col("a.lang").alias("lang"), F.col("a.source").alias("source"), F.col("b.source").alias("item")]
    base = pairs.select(*name, neither.alias("value"))

    entry = kept.select("lang", F.explode("sources").alias("own"))
    alone = entry.groupBy("lang", "own.source", "own.n").agg(F.count(F.lit(1)).alias("terms")).alias("c")
    single = []
    for own, other in (("a", "b"), ("b", "a")):
        cell = alone.join(groups.alias(own), (F.col("c.lang") == F.col(f"{own}.lang")) & (F.col("c.source") == F.col(f"{own}.source")))
        cell = cell.join(groups.alias(other), (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") < F.col("b.source")))
        single.append(cell.select(*name, (F.col("c.terms") * _difference(_share(F.col("c.n"), F.col(f"{own}.size")), F.col(f"{other}.unused"))).alias("value")))

    met = _pair_cells(kept).alias("c").join(a, (F.col("c.lang") == F.col("a.lang")) & (F.col("c.source") == F.col("a.source")))
    met = met.join(b, (F.col("c.lang") == F.col("b.lang")) & (F.col("c.item") == F.col("b.source")))
    met = met.select(*name, F.col("a.size").alias("size"), F.col("b.size").alias("item_size"), p0.alias("p0"), q0.alias("q0"), F.explode("c.cells").alias("cell"))
    p, q = _share(F.col("cell.n"), F.col("size")), _share(F.col("cell.item_n"), F.col("item_size"))
    met = met.select("lang", "source", "item", "cell.terms", p.alias("p"), q.alias("q"), "p0", "q0")
    change = _difference(F.col("p"), F.col("q")) - _difference(F.col("p"), F.col("q0")) - _difference(F.col("p0"), F.col("q")) + _difference(F.col("p0"), F.col("q0"))
    parts = [base, *single, met.select("lang", "source", "item", (F.col("terms") * change).alias("value"))]

    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    summed = rows.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    swapped = summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return summed.unionByName(swapped)


def _leading_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """``lang, source, item, value`` of at least the ``top`` terms that each source
    uses more than its language does."""
    cell = ["lang", "source", "n", "lang_n"]
    entry = kept.select("lang", "term", "lang_n", F.explode("sources").alias("own")).select("lang", "own.source", "own.n", "lang_n", "term")
    p, q = _share(F.col("n"), F.col("size")), _share(F.col("lang_n"), F.col("lang_size"))
    cells = entry.groupBy(*cell).agg(F.count(F.lit(1)).alias("terms")).join(groups, ["lang", "source"])
    cells = cells.select(*cell, "terms", p.alias("p"), q.alias("q")).filter("p > q").select(*cell, "terms", _difference(F.col("p"), F.col("q")).alias("value"))

    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    # Every value stands for one term or more, so no more than ``top`` values are needed.
    first = values.withColumn("at", F.row_number().over(falling)).filter(F.col("at") <= top)
    before = F.sum("terms").over(falling.rowsBetween(Window.unboundedPreceding, -1))
    needed = first.withColumn("before", F.coalesce(before, F.lit(0))).filter(F.col("before") < top).select("lang", "source", "value")
    return entry.join(cells.join(needed, ["lang", "source", "value"]).select(*cell, "value"), cell).select("lang", "source", F.col("term").alias("item"), "value")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` ranks all other sources by how far they differ; part ``term`` ranks
    the ``top`` terms that a source uses more than its language does.
    """
    docs = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    kept = stage_table(kept_terms(docs, least_documents))

    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    used = kept.select("lang", F.explode("sources").alias("own")).groupBy("lang", "own.source").agg(F.count(F.lit(1)).alias("used"), F.sum("own.n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(languages, "lang", "left").join(used, ["lang", "source"], "left")
    groups = groups.na.fill(0, ["kept", "lang_total", "used", "total"])
    # A share is a count of this size; without kept terms none is ever taken.
    size = lambda total: F.greatest(F.col(total) + 2 * F.col("kept"), F.lit(1).cast("long"))
    groups = groups.select("lang", "source", "kept", "used", size("total").alias("size"), size("lang_total").alias("lang_size"))
    groups = stage_table(groups.withColumn("unused", _share(F.lit(0).cast("long"), F.col("size"))))
    return _ranked(_source_pairs(kept, groups), "pair").unionByName(_ranked(_leading_terms(kept, groups, top), "term", top))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of ``documents`` differ, language by language."""
    return source_divergence(read(spark, root, "documents", "lang", "source", "text"))
