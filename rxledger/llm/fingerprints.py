"""Document fingerprints by order MinHash.

Texts are seen as runs of two words, numbered by occurrence so that repeats stay
distinct. Each component of a fingerprint draws the two runs that come first in
its own random order, puts them back into text order and hashes the pair. Unlike
a plain MinHash this notices when passages trade places, as edit distance does.

Words are runs of anything but ASCII white space, with A-Z read as a-z; a text of
one word is one run. Null and empty texts share the fingerprint of no words, and
are fully like each other. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.llm.tables import documents
from rxledger.llm.textblocks import SPACED, blocks, hashed_words, mix
from rxledger.session import stage_table

RUN = 2
DRAWN = 2
COMPONENTS = 64
#: Run-by-component values held at once while drawing.
CELLS = 1 << 20

_SEEDS = mix(np.arange(1, 1 + COMPONENTS, dtype=np.uint64)) | np.uint64(1)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _components(runs: np.ndarray) -> np.ndarray:
    if not len(runs):
        return np.zeros(COMPONENTS, np.uint16)
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    leads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = np.arange(len(runs)) - np.repeat(leads, np.diff(np.append(leads, len(runs))))
    numbered = mix(runs + occurrence * _FACTOR)
    out = np.empty(COMPONENTS, np.uint64)
    step = max(1, CELLS // len(runs))
    for k in range(0, COMPONENTS, step):
        seeds = _SEEDS[k : k + step]
        # The high half of the product depends on all bits below it.
        ranks = (numbered * seeds[:, None]) >> np.uint64(16)
        rows = np.arange(len(seeds))
        first = ranks.argmin(axis=1)
        ranks[rows, first] = np.uint64(0xFFFFFFFFFFFFFFFF)
        second = ranks.argmin(axis=1)
        early, late = np.minimum(first, second), np.maximum(first, second)
        out[k : k + step] = mix(runs[early] * _FACTOR + runs[late])
    return (out >> np.uint64(48)).astype(np.uint16)


def fingerprints(texts: pa.Array) -> Iterator[np.ndarray]:
    """The components of each text's fingerprint."""
    for block in blocks(texts):
        words, starts = hashed_words(block, SPACED)
        runs = mix(words[:-1] * _FACTOR + words[1:])
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield _components(runs[start : end - 1] if end - start >= RUN else words[start:end])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1: an estimate of the share of runs, in order, that both texts
    have. A component agrees when all the runs it draws are shared."""
    return float((a == b).mean() ** (1 / DRAWN))


_SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    """Fingerprints of all texts but the last, each compared with the text after
    it and with a copy whose second half is overwritten by the start of that text."""
    halves = [len(text) // 2 for text in texts]
    edited = [text[: len(text) - half] + after[:half] for text, after, half in zip(texts, texts[1:], halves)]
    own, changed = list(fingerprints(pa.array(texts, pa.large_string()))), list(fingerprints(pa.array(edited, pa.large_string())))
    columns = [
        ids,
        pa.array([len(text) for text in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        pa.array([x.tobytes().hex() for x in own[:-1]], pa.string()),
        pa.array([x.tobytes().hex() for x in changed], pa.string()),
        pa.array([likeness(a, b) for a, b in zip(own, changed)], pa.float64()),
        pa.array([likeness(a, b) for a, b in zip(own, own[1:])], pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _SCHEMA.split(", ")])


def _partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of a sorted partition. Its first and last text are passed
    on in ``edge``, since the last one's successor lies in another partition."""
    ids, texts, opened = pa.array([], pa.int64()), [], False

    def marked(batch: pa.RecordBatch, edge: list[str | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(edge, pa.string())], [*batch.schema.names, "edge"])

    for batch in batches:
        if not len(batch):
            continue
        ids = pa.concat_arrays([ids, batch.column(0)])
        texts += [text or "" for text in batch.column(1).to_pylist()]
        if len(texts) > 1:
            yield marked(_compared(ids[:-1], texts), [None if opened else texts[0], *[None] * (len(texts) - 2)])
            opened = True
        ids, texts = ids[-1:], texts[-1:]
    if texts:
        empty = _compared(ids, [texts[0], ""])
        columns = [empty.column(0), *[pa.nulls(1, column.type) for column in empty.columns[1:]]]
        yield marked(pa.RecordBatch.from_arrays(columns, empty.schema.names), texts)


def _successor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, (text, after) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
            yield _compared(batch.column(0).slice(k, 1), [text, after])


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the text after it by ascending id, and the text with
    its second half replaced by the start of that next text. The last document is
    followed by the first. Rows with equal ids are ordered by text, rows without an
    id come first. The texts are shuffled once."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = stage_table(ordered.mapInArrow(_partition, f"{_SCHEMA}, edge string"))
    # Two rows per partition, so this window stays small however many texts there are.
    line = Window.orderBy("doc_id", F.col("n_chars").isNull(), "edge")
    edges = rows.filter("edge is not null").select(
        "doc_id", "n_chars", "edge", F.coalesce(F.lead("edge").over(line), F.first("edge").over(line)).alias("after")
    )
    last = edges.filter("n_chars is null").select("doc_id", "edge", "after").mapInArrow(_successor, _SCHEMA)
    return rows.filter("n_chars is not null").drop("edge").unionByName(last)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, with how they react to an edit of half the
    text and to an unrelated text."""
    return compare_with_next(documents(spark, root))
