"""Near-duplicate documents by one-permutation MinHash.

Words are runs of anything but ASCII white space, with A-Z read as a-z. A
document's set holds its distinct runs of five words; a shorter text is one run.
Two documents are linked when their sets overlap by at least three quarters of
their union, and a group holds all documents reachable over links.

One hash per run fills all bins of a signature; empty bins copy a filled one that
each bin ranks in an order of its own (optimal densification). Bands of four bins
give buckets. Documents with equal sets are one entry from there on, so copies
cost nothing further. In each bucket every entry is compared with the smallest
id only (a star). Entries of buckets that then still span several groups are also
matched across those groups by the rarest parts of their sets, an exact filter, so
that no link is lost to the star. Every link is confirmed on the full sets.

Null, empty and blank texts have an empty set and stay by themselves. Rows that
share an id count as one document. Rows without an id join no group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import documents
from rxledger.llm.textblocks import SPACED, blocks, hashed_words, mix
from rxledger.plans.graph import connected_components
from rxledger.session import stage_table

WORDS = 5
LINKED_PERCENT = 75
BINS = 128
BAND = 4
CELL_BITS = 18

_FACTORS = mix(np.arange(1, 1 + max(WORDS, BAND), dtype=np.uint64)) | np.uint64(1)
_CHOICE = mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The set of each text as sorted distinct 64-bit hashes."""
    for block in blocks(texts):
        words, starts = hashed_words(block, SPACED)
        count = max(0, len(words) - WORDS + 1)
        runs = mix(sum((words[k : k + count] * _FACTORS[k] for k in range(WORDS)), np.zeros(count, np.uint64)))
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if end - start >= WORDS:
                yield np.unique(runs[start : end - WORDS + 1])
            else:
                short = (words[start:end] * _FACTORS[: end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
                yield mix(np.array([short][: end - start], np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash in each bin of a sorted, non-empty set."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    lead = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    filled = bins[lead]
    source = filled[_CHOICE[:, filled].argmin(axis=1)]
    source[filled] = filled
    values = np.zeros(BINS, np.uint64)
    values[filled] = shingles[lead]
    return values[source]


def buckets(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of the signature."""
    bands = signature(shingles).reshape(-1, BAND)
    return mix((bands * _FACTORS[:BAND]).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, contents, keys = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            contents.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            keys.append(buckets(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "content", "buckets"],
        )


def _overlap_enough(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(shingle_sets(left), shingle_sets(right)):
        shared = len(np.intersect1d(a, b, assume_unique=True))
        out.append(100 * shared >= LINKED_PERCENT * (len(a) + len(b) - shared) and shared > 0)
    return pa.array(out, pa.bool_())


def _sizes_allow(a: Column, b: Column) -> Column:
    return (100 * a >= LINKED_PERCENT * b) & (100 * b >= LINKED_PERCENT * a)


def rarest_shingles(entries: DataFrame) -> DataFrame:
    """For each row of ``doc_id, text, group`` the part of its set that any linked
    set must touch: ``id, group, n, shingle``.

    With all sets in one global order, two sets that overlap enough share one of
    their first elements. Rare elements come first, so texts that only have a
    common stock of passages do not meet. Frequencies are counted in a table of
    fixed size; elements that share a cell still have a place in the order.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0)):
                totals[_cells(shingles)] += 1
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["cell", "n"])

    found = entries.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << CELL_BITS, np.int64)
    frequency[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    shared = entries.sparkSession.sparkContext.broadcast(frequency)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, shingles in enumerate(shingle_sets(batch.column(2))):
                order = np.lexsort((shingles, shared.value[_cells(shingles)]))
                size = len(shingles) - -(-LINKED_PERCENT * len(shingles) // 100) + 1
                picked = shingles[order[:size]].view(np.int64)
                own = pa.array(np.full(len(picked), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(np.full(len(picked), len(shingles))), pa.array(np.arange(len(picked))), pa.array(picked)], ["id", "group", "n", "at", "shingle"]
                )

    return entries.select("doc_id", "group", "text").mapInArrow(first, "id long, group long, n long, at long, shingle long")


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``src, dst`` whose full sets overlap enough."""
    linked = F.arrow_udf(_overlap_enough, "boolean")
    return (
        pairs.join(texts.toDF("src", "src_text"), "src")
        .join(texts.toDF("dst", "dst_text"), "dst")
        .filter(linked("src_text", "dst_text"))
        .select("src", "dst")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` (the smallest id of the group) and
    ``kept`` (whether the document is that one) of every row of ``docs``."""
    texts = docs.select("doc_id", "text")
    sketches = stage_table(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, content binary, buckets array<long>"))
    filled = sketches.filter("n_shingles > 0 and doc_id is not null")
    entries = filled.groupBy("content").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.min_by("buckets", "doc_id").alias("buckets"))
    placed = entries.select("id", "n", F.explode("buckets").alias("bucket"))
    stars = placed.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("hub"), F.max("id").alias("last")).filter("hub.id < last").drop("last")
    shared = stage_table(placed.join(stars, "bucket"))
    candidates = stage_table(texts.join(shared.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"))

    to_hub = shared.filter((F.col("id") != F.col("hub.id")) & _sizes_allow(F.col("n"), F.col("hub.n")))
    tried = to_hub.select(F.col("hub.id").alias("src"), F.col("id").alias("dst")).distinct()
    links = stage_table(_confirmed(tried, candidates))

    groups = _groups(links)
    member = shared.join(groups.toDF("id", "group"), "id", "left").select("bucket", "id", "n", F.coalesce("group", "id").alias("group"))
    split = member.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("bucket")
    unsettled = stage_table(candidates.join(member.join(split, "bucket").select(F.col("id").alias("doc_id"), "group").distinct(), "doc_id"))
    rare = rarest_shingles(unsettled)
    left, right = rare.alias("a"), rare.alias("b")
    # The first element that linked sets share has enough elements after it in both.
    rest = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    enough_left = (100 + LINKED_PERCENT) * rest >= LINKED_PERCENT * (F.col("a.n") + F.col("b.n"))
    across = left.join(right, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.group") != F.col("b.group")) & enough_left)
    untried = across.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).distinct().join(tried, ["src", "dst"], "left_anti")
    links = stage_table(links.unionByName(_confirmed(untried, candidates)))

    labels = _groups(links).toDF("id", "group")
    by_content = entries.select("content", "id").join(labels, "id", "left").select("content", F.coalesce("group", "id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce(own, F.col("doc_id")))
    return sketches.select("doc_id", "n_shingles", "content").join(by_content, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _groups(links: DataFrame) -> DataFrame:
    nodes = links.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    return connected_components(nodes, links)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, root))
