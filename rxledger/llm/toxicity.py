"""Toxicity from two class-conditional Kneser-Ney word models.

One model is fitted on toxic and one on ordinary labelled texts. Each predicts a word
from the one before it and, where a class has rarely seen the two together, from the
word's own count in that class. What a class has rarely seen falls back on counts that
both classes share, taken from all documents. So only expressions that a class really
prefers tell the two apart. A count says after how many different words an expression
stands, not how often: text that was copied many times counts once.

A text is as toxic as its most toxic passage of ``PASSAGE`` words: there the
log-likelihoods under both models, per word, are compared. A few insults in a long
text thus weigh as much as in a short one.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z
read as a-z. Words that follow no more than ``DISCOUNT`` different words in either class
count as one unknown word. Null and empty texts have no evidence and are taken for
ordinary, and so is every text when there are no labels. Labels without a document, or
without a value, are ignored; repeated rows and rows without an id are scored like any
other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import documents, read
from rxledger.llm.textblocks import ALPHANUMERIC, blocks, hashed_words
from rxledger.session import stage_table

#: The class models are fitted on at most about this many labelled texts, drawn by a
#: hash of their id. The shared counts cover all documents.
TRAINING_ROWS = 24_000
#: Taken off every count of a class and handed to the shorter context.
DISCOUNT = 6
PASSAGE = 2
SHARPNESS = 2.0
BLOCK_BYTES = 1 << 20
#: Word pairs that a task remembers before it passes them on.
PAIRS_AT_ONCE = 1 << 21


def _rows_of_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts the hashes of its words and the row of each word."""
    for block in blocks(texts, BLOCK_BYTES):
        words = hashed_words(block, ALPHANUMERIC)
        yield words.hashes, np.repeat(np.arange(len(words.row_starts) - 1) + block.first, np.diff(words.row_starts))


class Vocabulary:
    """Known words as numbers from 1 in the order of their hashes. 0 is any other
    word, and stands before the first word of a text too."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = np.sort(hashes)
        self.size = len(hashes) + 1

    def pairs(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """``before * size + word`` for every word."""
        at = np.searchsorted(self._hashes, hashes)
        known = at < len(self._hashes)
        known[known] = self._hashes[at[known]] == hashes[known]
        word = np.where(known, at + 1, 0)
        before = np.zeros_like(word)
        before[1:] = np.where(rows[1:] == rows[:-1], word[:-1], 0)
        return before * self.size + word


def _settings(labelled: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, only: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms of ``size`` words in rows of ``text, label``, the class, and how many
    different words stand before the term there; of ``only`` one term, if given. The
    result is bounded by the labelled sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int32)
            for hashes, rows in _rows_of_words(batch.column(0)):
                before = np.zeros(len(hashes), np.uint64)
                before[size:] = np.where(rows[size:] == rows[:-size], hashes[:-size], 0)
                found = terms(hashes, rows).astype(np.int64)
                kept = slice(None) if only is None else found == only
                yield pa.RecordBatch.from_arrays([pa.array(found[kept]), pa.array(before.view(np.int64)[kept]), pa.array(labels[rows[kept]])], ["term", "before", "label"])

    found = labelled.select("text", F.col("label").cast("int")).mapInArrow(run, "term long, before long, label int").distinct()
    counted = found.groupBy("term", "label").count().toArrow()
    return tuple(counted.column(name).to_numpy() for name in ("term", "label", "count"))


def _following(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """For each word of the vocabulary, how many different words it follows in ``docs``."""
    # A pair is shuffled as its cell and its place there. A task sends each cell once, with
    # all places as 32-bit numbers, which takes less room than a row per pair.
    cells = max(1 << 12, (vocabulary.size**2 >> 31) + 1)

    def packed(pairs: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(pairs % cells, kind="stable")
        cell, first = np.unique(pairs[order] % cells, return_index=True)
        offsets = np.append(first, len(pairs)).astype(np.int32)
        places = pa.ListArray.from_arrays(pa.array(offsets), pa.array((pairs[order] // cells).astype(np.int32)))
        return pa.RecordBatch.from_arrays([pa.array(cell), places], ["cell", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        fresh, size = [], 0
        for batch in batches:
            for words in _rows_of_words(batch.column(0)):
                fresh.append(np.unique(vocabulary.pairs(*words)))
                size += len(fresh[-1])
                if size >= PAIRS_AT_ONCE:
                    seen, fresh, size = np.unique(np.concatenate([seen, *fresh])), [], 0
                    if len(seen) >= PAIRS_AT_ONCE:
                        yield packed(seen)
                        seen = seen[:0]
        yield packed(np.unique(np.concatenate([seen, *fresh])))

    sent = docs.select("text").mapInArrow(run, "cell long, places array<int>").repartition("cell")
    pairs = sent.select("cell", F.explode("places").alias("place")).distinct()
    # One row per word of the vocabulary.
    found = pairs.groupBy(((F.col("place").cast("long") * cells + F.col("cell")) % vocabulary.size).alias("word")).count().toArrow()
    out = np.zeros(vocabulary.size)
    out[found.column("word").to_numpy()] = found.column("count").to_numpy()
    return out


class Model(NamedTuple):
    """Toxic minus ordinary log-probability: of each word by itself, what the word
    before it adds, and of the pairs that a class knows well."""

    vocabulary: Vocabulary
    word: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray

    def passages(self, texts: pa.Array) -> np.ndarray:
        """The largest mean difference over a passage of each text; 0 without words."""
        best = np.zeros(len(texts))
        for hashes, rows in _rows_of_words(texts):
            if not len(rows):
                continue
            pairs = self.vocabulary.pairs(hashes, rows)
            found = self.word[pairs % self.vocabulary.size] + self.before[pairs // self.vocabulary.size]
            if len(self.pairs):
                at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
                found = np.where(self.pairs[at] == pairs, self.pair[at], found)
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            ends = np.append(starts[1:], len(rows))
            lengths = np.minimum(ends - starts, PASSAGE)
            sums = np.concatenate([[0.0], np.cumsum(found)])
            length = np.repeat(lengths, ends - starts)
            stop = np.arange(len(rows)) + length
            whole = stop <= np.repeat(ends, ends - starts)
            means = np.where(whole, (sums[np.minimum(stop, len(rows))] - sums[:-1]) / length, -np.inf)
            best[rows[starts]] = np.maximum.reduceat(means, starts)
        return best


def fit(labelled: DataFrame, docs: DataFrame) -> Model:
    """Fit both class models on rows of ``text`` and ``label`` (0 or 1), and the
    counts they share on the texts of all ``docs``."""
    terms, classes, counts = _settings(labelled, lambda hashes, rows: hashes, 1)
    vocabulary = Vocabulary(np.unique(terms[counts > DISCOUNT]).view(np.uint64))
    size = vocabulary.size
    shared = _following(docs, vocabulary) + 1
    shared /= shared.sum()

    # Known words are counted already; all others together are one more.
    numbers = vocabulary.pairs(terms.view(np.uint64), np.arange(len(terms))) % size
    others = _settings(labelled, lambda hashes, rows: vocabulary.pairs(hashes, rows) % size, 1, only=0)
    words = [np.concatenate([own[numbers > 0], other]) for own, other in zip((numbers, classes, counts), others)]
    pairs = _settings(labelled, vocabulary.pairs, 2)
    known = np.unique(pairs[0][pairs[2] > DISCOUNT])
    by_word, handed_on, by_pair = [], [], []
    for label in (0, 1):
        own, counts = (column[words[1] == label] for column in (words[0], words[2]))
        kept = np.zeros(size)
        kept[own] = np.maximum(counts - DISCOUNT, 0)
        total = max(counts.sum(), 1)
        by_word.append(kept / total + (1 - kept.sum() / total) * shared)

        own, counts = (column[pairs[1] == label] for column in (pairs[0], pairs[2]))
        total = np.maximum(np.bincount(own // size, counts, size), 1)
        rest = np.maximum(counts - DISCOUNT, 0)
        handed_on.append(1 - np.bincount(own // size, rest, size) / total)
        kept = np.zeros(len(known))
        held = rest > 0
        kept[np.searchsorted(known, own[held])] = rest[held]
        by_pair.append(kept / total[known // size] + handed_on[-1][known // size] * by_word[-1][known % size])
    # A context whose pairs are all well known to a class hands on nothing; the floors keep the logarithms finite.
    handed_on = [np.maximum(share, 1e-3) for share in handed_on]
    by_pair = [np.maximum(share, 1e-12) for share in by_pair]
    difference = lambda both: np.log(both[1]) - np.log(both[0])
    return Model(vocabulary, difference(by_word), difference(handed_on), known, difference(by_pair))


def border(found: np.ndarray, labels: np.ndarray) -> float:
    """The value that parts ``labels`` 0 (below) and 1 with the fewest errors."""
    order = np.argsort(-found, kind="stable")
    found, labels = found[order], labels[order]
    errors = np.cumsum(1 - 2 * labels)
    last = np.append(found[1:] != found[:-1], True) if len(found) else np.zeros(0, bool)
    if not last.any() or errors[last].min() >= 0:
        return float(found.max(initial=0.0)) + 1
    best = int(np.flatnonzero(last)[errors[last].argmin()])
    return float(found[best] + found[min(best + 1, len(found) - 1)]) / 2


def scorer(labelled: DataFrame, docs: DataFrame) -> Callable[[Column], Column]:
    """Fit on rows of ``text`` and ``label`` (0 or 1) and the texts of ``docs``; gives a
    function of a text column whose value is 0.5 or more for texts on the toxic side.
    A quarter of the labelled texts is kept from the models to find the border."""
    aside = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    shared = labelled.sparkSession.sparkContext.broadcast(fit(labelled.filter(~aside), docs))
    measure = F.arrow_udf(lambda texts: pa.array(shared.value.passages(texts)), "double")
    # At most a quarter of the sample.
    tried = labelled.filter(aside).select("label", measure("text").alias("found")).toArrow()
    middle = border(tried.column("found").to_numpy(), tried.column("label").to_numpy().astype(np.int64))
    return lambda text: 1 / (1 + F.exp(SHARPNESS * (middle - measure(text))))


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from training to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, and whether it was kept from training."""
    labels = read(spark, root, "labels", "doc_id", F.col("toxic").alias("label")).filter("label is not null and doc_id is not null")
    usable = labels.filter(~held_out(F.col("doc_id")))
    share = min(1.0, TRAINING_ROWS / max(1, usable.count()))
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    docs = documents(spark, root)
    sample = stage_table(docs.join(F.broadcast(drawn), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label"))
    score = scorer(sample, docs)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
