"""Near-duplicate documents by SimHash, with an exact search for close fingerprints.

Each run of four words has a 64-bit hash; a bit of the fingerprint is set where more
than half of the hashes have it. Two documents are linked when their fingerprints
differ in at most four bits, and a group holds all documents reachable over links.

Two such fingerprints always have a value in common that is within two bits of
both. So every fingerprint stands for its *ball*, all values within two bits of it,
and balls that meet give the links. Only the leading bits of those values are sent
over the network: one row per way to flip up to two of them. Values that agree there
meet in one cell, where the flips that are left are tried on the other bits. Cells
that hold too many fingerprints are cut further by the bits that follow.

Words are runs of anything but ASCII white space, with A-Z read as a-z; shorter texts
are one run. Null, empty and blank texts have no runs and the fingerprint 0, which
links like any other. Rows without an id are left out of all groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import documents
from rxledger.plans.graph import connected_components
from rxledger.session import stage_table

WORDS = 4
SEED = 42
BITS = 64
RADIUS = 2
HASHES = 1 << 14
#: Fingerprints of an average cell, and values that one cell is expanded to at once.
CELL = 1 << 10
VALUES = 1 << 20


def fingerprint(text: str | None) -> int:
    """SimHash of a text's runs of words, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[: max(0, len(words) - WORDS)].tolist()]
    stops = (ends[min(len(words), WORDS) - 1 :] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(stops), HASHES):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[k : k + HASHES], stops[k : k + HASHES])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int((np.uint64(1) << np.flatnonzero(2 * ones > len(stops)).astype(np.uint64)).sum(dtype=np.uint64))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


@lru_cache(None)
def flips(low: int, high: int, count: int) -> np.ndarray:
    """Masks that flip ``count`` of the bits ``low`` to ``high`` (exclusive)."""
    return np.array([sum(1 << bit for bit in chosen) for chosen in combinations(range(low, high), count)], np.uint64)


def _balls(prints: np.ndarray, left: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """All ways to flip up to ``left`` of the bits ``low`` to ``high`` of each value:
    the flipped values, and which value each comes from."""
    values, own = [], []
    for count in range(RADIUS + 1):
        able = np.flatnonzero(left >= count)
        masks = flips(low, high, count)
        values.append((prints[able, None] ^ masks).reshape(-1))
        own.append(np.repeat(able, len(masks)))
    return np.concatenate(values), np.concatenate(own)


def _roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest of ``count`` members that each one reaches over the links a-b."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        if (low == np.maximum(root[a], root[b])).all():
            break
        for side in (root[a], root[b], a, b):
            np.minimum.at(root, side, low)
        root = root[root]
    return root


def links(prints: np.ndarray, left: np.ndarray, high: int) -> Iterator[np.ndarray]:
    """Pairs that connect all fingerprints whose balls meet.

    ``prints`` are distinct and in order; their bits from ``high`` up have been
    compared, and ``left`` flips remain for the others. Each member is paired with
    the smallest one it reaches, so a dense group gives as many pairs as members.
    """
    if len(prints) < 2:
        return
    sizes = np.array([sum(len(flips(0, high, count)) for count in range(flipped + 1)) for flipped in range(RADIUS + 1)])
    if high > 4 and sizes[left].sum() > VALUES:
        low = high - 4
        values, own = _balls(prints, left, low, high)
        cell = (values >> np.uint64(low)) & np.uint64(15)
        spent = np.bitwise_count(values ^ prints[own])
        for k in range(16):
            members = np.sort(own[cell == k])
            rest = np.zeros(len(prints), np.int64)
            rest[own[cell == k]] = left[own[cell == k]] - spent[cell == k]
            yield from links(prints[members], rest[members], low)
        return
    values, own = _balls(prints & np.uint64((1 << high) - 1), left, 0, high)
    ordered = np.sort(values)
    met = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(met):
        return
    at = np.searchsorted(met, values)
    shared = np.flatnonzero(met[np.minimum(at, len(met) - 1)] == values)
    at, own = at[shared], own[shared]
    lowest = np.full(len(met), len(prints))
    np.minimum.at(lowest, at, own)
    first = lowest[at]
    pairs = np.unique(own[own != first] * len(prints) + first[own != first])
    a, b = pairs // len(prints), pairs % len(prints)
    close = np.bitwise_count(prints[a] ^ prints[b]) <= 2 * RADIUS
    root = _roots(a[close], b[close], len(prints))
    moved = np.flatnonzero(root != np.arange(len(prints)))
    if len(moved):
        yield np.stack([prints[moved], prints[root[moved]]]).view(np.int64)


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``src, dst`` that connect all values of ``fingerprint`` (distinct, not
    null) that differ in at most four bits."""
    # Only the number of rows in a cell depends on this, not what is found.
    lead = min(32, max(4, (max(1, prints.count()) * 64 // CELL).bit_length()))
    low = BITS - lead

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for k in range(0, len(own), HASHES):
                part = own[k : k + HASHES]
                values, source = _balls(part, np.full(len(part), RADIUS), low, BITS)
                cells = (values >> np.uint64(low)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(part[source].view(np.int64))], ["cell", "fingerprint"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, own in _whole_cells(batches):
            edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                members = np.sort(own[start:end])
                spent = np.bitwise_count((members >> np.uint64(low)) ^ np.uint64(cells[start]))
                for found in links(members, RADIUS - spent.astype(np.int64), low):
                    yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["src", "dst"])

    rows = prints.select("fingerprint").mapInArrow(spread, "cell long, fingerprint long")
    met = rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(meet, "src long, dst long")
    return met.distinct()


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join batches of rows sorted by cell so that no cell is cut in two."""
    cells, own = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        cells = np.concatenate([cells, batch.column(0).to_numpy()])
        own = np.concatenate([own, batch.column(1).to_numpy().view(np.uint64)])
        if len(cells) and cells[0] != cells[-1]:
            end = int(np.searchsorted(cells, cells[-1]))
            yield cells[:end], own[:end]
            cells, own = cells[end:], own[end:]
    if len(cells):
        yield cells, own


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed number) and ``component_id``, the
    smallest id of the group, of every row of ``docs``."""
    prints = stage_table(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, fingerprint long"))
    distinct = stage_table(prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    pairs = close_fingerprints(distinct)
    ids = distinct.select("fingerprint", "id")
    named = stage_table(pairs.join(ids.toDF("src", "a"), "src").join(ids.toDF("dst", "b"), "dst").select(F.col("a").alias("src"), F.col("b").alias("dst")))
    labels = connected_components(named.select(F.explode(F.array("src", "dst")).alias("name")).distinct(), named)
    group = distinct.join(labels.toDF("id", "label"), "id", "left").select("fingerprint", F.coalesce("label", "id").alias("component_id"))
    return prints.join(group, "fingerprint", "left").select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = simhash_groups(documents(spark, root))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
