"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with
A-Z read as a-z. Every run of 13 words of a benchmark item is a pattern; an item
of fewer words is one pattern. A document word inside any occurrence counts as hit.

Null and empty texts have no words. An item without words finds nothing. Words
found through an item without an id count as hit but add no id. Items that share
an id count as one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import documents, read

WINDOW_WORDS = 13
BLOCK_BYTES = 1 << 20
#: Patterns are searched in groups, each with its own tables, so that a few
#: short ones do not shorten the jumps of the long ones.
GROUP_BYTES = (1, 8, 32)

_WORD = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_NORMAL = bytes(x + 32 if 65 <= x <= 90 else x if x in _WORD else 0x20 for x in range(256))
_FOUND = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.int64()))]
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


class _Group:
    """Wu-Manber tables of patterns of at least ``reach`` bytes."""

    def __init__(self, patterns: list[bytes]):
        self.reach = min(map(len, patterns))
        self.width = max(1, min(8, self.reach // 2))
        self.jump = self.reach - self.width + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for k in range(self.jump):
                block = pattern[k : k + self.width]
                self.shifts[block] = min(self.shifts.get(block, self.jump), self.jump - 1 - k)
            self.buckets[pattern[self.jump - 1 : self.reach]].append(pattern)

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Start and pattern of every occurrence, overlapping ones too."""
        at, end, width, jump = self.jump - 1, len(text) - self.width, self.width, self.jump
        shift = self.shifts.get
        while at <= end:
            step = shift(text[at : at + width], jump)
            if step:
                at += step
                continue
            start = at - jump + 1
            for pattern in self.buckets[text[at : at + width]]:
                if text.startswith(pattern, start):
                    yield start, pattern
            at += 1


class Passages:
    """The windows of some benchmark items, ready to be searched for."""

    def __init__(self, items: tuple[tuple[int | None, str | None], ...], window: int = WINDOW_WORDS):
        self.items: dict[bytes, set[int]] = defaultdict(set)
        for item, text in items:
            own = words(text)
            for k in range(max(1, len(own) - window + 1) if own else 0):
                self.items[b" " + b" ".join(own[k : k + window]) + b" "] |= set() if item is None else {item}
        edges = [*GROUP_BYTES, 1 << 62]
        groups = ([p for p in self.items if low <= len(p) < high] for low, high in pairwise(edges))
        self._groups = [_Group(patterns) for patterns in groups if patterns]

    def search(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word ranges covered by occurrences, and the items they come from."""
        text = b" " + b" ".join(found) + b" "
        matches = [match for group in self._groups for match in group.search(text)]
        if not matches:
            return [], set()
        gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
        starts = np.searchsorted(gaps, [start for start, _ in matches])
        ranges = sorted((int(k), int(k) + pattern.count(b" ") - 1) for k, (_, pattern) in zip(starts, matches))
        return ranges, set().union(*(self.items[pattern] for _, pattern in matches))


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


@lru_cache(1)
def _passages(items: tuple) -> Passages:
    return Passages(items)


def _item_blocks(benchmark: DataFrame, size: int) -> Iterator[tuple]:
    """Benchmark items in blocks of about ``size`` bytes of text."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text or "") + 64
        if held >= size:
            yield tuple(block)
            block, held = [], 0
    yield tuple(block)


def passage_finder(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Callable[[Column], Column]:
    """A function of a text column that gives ``struct<n_words, spans, items>``:
    the number of words, the word ranges found in the benchmark (ends exclusive,
    joined where they touch) and the ids of the items found.

    The benchmark is a query set that every task needs whole. It is sent in
    blocks, and a task holds the search tables of one block at a time.
    """
    context = benchmark.sparkSession.sparkContext
    shared = [context.broadcast(block) for block in _item_blocks(benchmark, block_bytes)]

    def find(texts: pa.Array) -> pa.Array:
        ranges, items = defaultdict(list), defaultdict(set)
        for block in shared:
            passages = _passages(block.value)
            counts = []
            for row, text in enumerate(texts):
                own = words(text.as_py())
                counts.append(len(own))
                found, names = passages.search(own)
                if found:
                    ranges[row] += found
                    items[row] |= names
        spans = [_joined(ranges[row]) if row in ranges else [] for row in range(len(texts))]
        lists = [sorted(items[row]) if row in items else [] for row in range(len(texts))]
        columns = [pa.array(values, field.type) for values, field in zip((counts, spans, lists), _FOUND)]
        return pa.StructArray.from_arrays(columns, fields=list(_FOUND))

    return F.arrow_udf(find, "n_words long, spans array<struct<start: long, end: long>>, items array<long>")


def hit_words(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def is_contaminated(found: Column) -> Column:
    """At least one word in twenty lies in benchmark passages."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= found["n_words"])


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    find = passage_finder(read(spark, root, "benchmark", "item_id", "text"))
    found = F.col("found")
    return documents(spark, root).select("doc_id", find("text").alias("found")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(found["items"].cast("array<string>")), ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )
