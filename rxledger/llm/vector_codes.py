"""Short codes for vectors: each part of a vector becomes the index of its nearest
codebook entry.

Components are turned into integers, so that every sum is exact and runs repeat to
the last digit. Vectors are cut into equal parts, and each part position learns a
codebook by k-means, starting from the vectors with the smallest ids.

Equal parts are one entry with a weight. Sorted parts are the leaves of a trie over
their components, in depth-first order. Going down the trie, a node adds its
component to its parent's distances to all entries, so parts with a common start
share that work. Leaves take the nearest entry and add their weighted components to it.

Null vectors and vectors with null or non-finite components have no code and are left
out. With fewer vectors than entries the codebooks are smaller. All vectors must have
one length that the parts divide, and components below ``LARGEST / 4096``; others
raise an error, since their codes would be wrong.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import read
from rxledger.session import stage_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
STEPS_PER_UNIT = 4096
LARGEST = 1 << 27
#: Leaves handled together; bounds the memory of the distances.
LEAVES = 1 << 14


def _nearest_leaves(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.zeros((1, len(codebook)), np.int64)
    above = np.zeros(len(parts), np.int64)
    fresh = np.zeros(len(parts), bool)
    fresh[:1] = True
    for k in range(parts.shape[1]):
        fresh[1:] |= parts[1:, k] != parts[:-1, k]
        nodes = np.flatnonzero(fresh)
        distances = distances[above[nodes]] + (parts[nodes, k, None] - codebook[:, k]) ** 2
        above = np.cumsum(fresh) - 1
    return distances.argmin(axis=1)[above], distances.min(axis=1)[above]


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of ``codebook`` (the lowest of equals) and the
    squared distance to it, for rows of ``parts`` in lexicographic order."""
    runs = [_nearest_leaves(parts[k : k + LEAVES], codebook) for k in range(0, len(parts), LEAVES)]
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate([empty, *found]) for found in zip(*runs)) if runs else (empty, empty)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def _entry_sums(parts: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Weighted sums of the parts nearest to each codebook entry; the last column
    holds their number. ``parts`` has rows of ``position, part, n`` in order."""
    count, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, entries, width + 1), np.int64)
        for batch in batches:
            positions, rows, weights = batch.column(0).to_numpy(), _matrix(batch.column(1)), batch.column(2).to_numpy()
            for position in np.unique(positions):
                own = positions == position
                entry, _ = nearest(rows[own], codebooks[position])
                weighted = np.column_stack([rows[own], np.ones(own.sum(), np.int64)]) * weights[own, None]
                np.add.at(sums[position], entry, weighted)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.reshape(-1)[cells])], ["cell", "total"])

    # One row per number of the codebooks.
    found = parts.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(count * entries * (width + 1), np.int64)
    sums[found.column("cell").to_numpy()] = found.column("total").to_numpy()
    return sums.reshape(count, entries, width + 1)


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part position, entry, component) for rows of ``vec_id, vector``
    with integer vectors."""
    # The first few vectors by id.
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = np.array([row.vector for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    width = codebooks.shape[2]
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda k: F.slice("vector", k * width + 1, F.lit(width)))
    distinct = vectors.select(F.posexplode(cut).alias("position", "part")).groupBy("position", "part").agg(F.count(F.lit(1)).alias("n"))
    leaves = stage_table(distinct.repartitionByRange("position", "part").sortWithinPartitions("position", "part"))
    for _ in range(rounds):
        sums = _entry_sums(leaves, codebooks)
        used = sums[..., -1] > 0
        codebooks[used] = sums[used][:, :-1] // sums[used][:, -1:]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` for rows of ``vec_id, label, vector``."""
    count, _, width = codebooks.shape
    label = vectors.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(2)).reshape(len(batch), -1)
            codes, errors = np.zeros((len(rows), count), np.uint8), np.zeros(len(rows), np.int64)
            for position in range(count if len(rows) else 0):
                own = rows[:, position * width : (position + 1) * width]
                order = np.lexsort(own.T[::-1])
                entry, distance = nearest(own[order], codebooks[position])
                codes[order, position] = entry
                errors[order] += distance
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(run, f"vec_id long, label {label}, code string, error long")


def whole_vectors(embeddings: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vec_id, label, vector`` of the rows that can be coded, with components as
    integers; raises an error where they break the limits named above."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT))
    usable = stage_table(embeddings.filter(F.coalesce(finite, F.lit(False))).select("vec_id", "label", vector.alias("vector")))
    largest = F.greatest(F.max(F.array_max("vector")), -F.min(F.array_min("vector")))
    found = usable.agg(F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most"), largest.alias("largest")).first()
    if found.most is not None and (found.least != found.most or found.most % parts or not found.most):
        raise ValueError(f"vectors have {found.least} to {found.most} components; all need one length that {parts} parts divide")
    if (found.largest or 0) > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST // STEPS_PER_UNIT}")
    return usable


def vector_codes(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all rows of ``vec_id, embedding, label``, and the codebooks."""
    vectors = whole_vectors(embeddings, parts)
    codebooks = np.zeros((parts, 0, 1), np.int64) if vectors.isEmpty() else train_codebooks(vectors, parts, entries, rounds)
    return encode(vectors, codebooks), codebooks


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the
    codebooks."""
    codes, codebooks = vector_codes(read(spark, root, "embeddings", "vec_id", "embedding", "label"))
    codes = stage_table(codes)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
