"""Tokenized corpora in compact files.

Texts are encoded with a ``tokenizers`` vocabulary and an end id is added to each
document. Ids are stored with one canonical Huffman code built from their counts
over the whole corpus. The files are Parquet tables, so any store that Spark
reaches can hold them:

* ``blocks``: runs of documents by ascending id, with their token counts, the ids
  before them in the same file, the packed bits and bit-offset checkpoints; each
  row can be decoded by itself;
* ``code``: the code word length of each token id.

The plain ids wait in a working table until all of them are counted. Null texts count as empty and hold
only the end id. Rows with equal ids follow each other by text, rows without an
id come first. Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.llm.huffman import Code, code_lengths
from rxledger.llm.tables import documents
from rxledger.llm.textblocks import Block, PieceIds, blocks
from rxledger.session import checkpoint_root

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
#: A word that the tokenizer never splits into several, with the space before it.
PLAIN_WORD = re.compile(r"[ \n]?[a-z\xe0-\xf6\xf8-\xff]+").fullmatch
JOINED = 1024
#: Text tokenized at a time, and pieces remembered; both bound a task's memory.
BLOCK_BYTES = 1 << 20
PIECES = 250_000


@lru_cache(1)
def _tokenizer(path: str) -> PieceIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    closing = np.zeros(tokenizer.get_vocab_size(), bool)
    closing[[number for token, number in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def ids_of(texts: list[str]) -> Iterator[list[int]]:
        return (x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def encode(pieces: list[bytes]) -> Iterator[list[int]]:
        """Plain words go to the tokenizer many at a time, since each call costs
        more than a word; the token that closes a word tells them apart."""
        texts = [piece.decode() for piece in pieces]
        plain = [PLAIN_WORD(text) is not None for text in texts]
        words = [text for text, one in zip(texts, plain) if one]
        joined = list(chain.from_iterable(ids_of([" ".join(words[k : k + JOINED]) for k in range(0, len(words), JOINED)])))
        ends = (np.flatnonzero(closing[joined]) + 1).tolist() if joined else []
        of_words = (joined[start:end] for start, end in zip([0, *ends], ends))
        others = ids_of([text for text, one in zip(texts, plain) if not one])
        return (next(of_words) if one else next(others) for one in plain)

    # The vocabulary holds lower case only, so A-Z can be lowered before looking for repeats.
    return PieceIds(encode, lower=True, limit=PIECES)


def _ended_ids(path: str, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block with the end id after each row, and the rows' lengths."""
    ids, starts = _tokenizer(path)(block)
    return np.insert(ids, starts[1:], END_ID), starts[1:] - starts[:-1] + 1


def vocabulary_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


_PLAIN = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("ids", pa.binary())])


def _plain_ids(row: dict) -> np.ndarray:
    """Ids are kept in two bytes each where they all fit, else in four."""
    return np.frombuffer(row["ids"], "<u2" if len(row["ids"]) == 2 * sum(row["n_tokens"]) else "<u4")


def tokenized(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Plain token ids of runs of documents by ascending id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in blocks(batch.column(1), BLOCK_BYTES):
                ids, sizes = _ended_ids(vocabulary or vocabulary_file(), block)
                kept = ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
                row = {"part": part, "before": before, "doc_ids": batch.column(0).slice(block.first, len(sizes)).to_pylist(), "n_tokens": sizes.tolist(), "ids": kept.tobytes()}
                yield pa.RecordBatch.from_pylist([row], _PLAIN)
                before += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "part int, before long, doc_ids array<long>, n_tokens array<long>, ids binary")


def token_counts(plain: DataFrame) -> DataFrame:
    """``token_id`` and ``n``: how often each id occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                found = np.bincount(_plain_ids(row), minlength=len(totals))
                found[: len(totals)] += totals
                totals = found
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["token_id", "n"])

    return plain.select("n_tokens", "ids").mapInArrow(run, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Tokenize ``docs`` into the files under ``path``, which must not exist yet."""
    spark = docs.sparkSession
    tokenized(docs, vocabulary).write.option("compression", "zstd").parquet(f"{path}/plain")
    plain = spark.read.parquet(f"{path}/plain")
    # One row per vocabulary entry at most.
    rows = token_counts(plain).collect()
    counts = np.zeros(1 + max((row.token_id for row in rows), default=0), np.int64)
    for row in rows:
        counts[row.token_id] = row.n
    lengths = code_lengths(counts)
    spark.createDataFrame([(int(k), int(lengths[k])) for k in np.flatnonzero(lengths)], "token_id long, bits int").coalesce(1).write.parquet(f"{path}/code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                bits, checkpoints = code.encode(_plain_ids(row))
                del row["ids"]
                yield pa.RecordBatch.from_pylist([row | {"checkpoints": checkpoints.tolist(), "bits": bits}], _BLOCKS)

    plain.mapInArrow(run, "part int, before long, doc_ids array<long>, n_tokens array<long>, checkpoints array<long>, bits binary").write.parquet(f"{path}/blocks")


_BLOCKS = pa.schema(
    [("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())), ("bits", pa.binary())]
)


def _code(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(1 + max((row.token_id for row in rows), default=0), np.uint8)
    for row in rows:
        lengths[row.token_id] = row.bits
    return lengths


def _decoded(batches: Iterator[pa.RecordBatch], code: Code) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            yield row, code.decode(row["bits"], np.array(row["checkpoints"], np.int64), sum(row["n_tokens"]))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document in the files under ``path``."""
    lengths = _code(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in _decoded(batches, Code(lengths)):
            starts = np.concatenate([[0], np.cumsum(row["n_tokens"])])
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), lists], ["doc_id", "token_ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(run, "doc_id long, token_ids array<int>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the corpus read as one sequence of ids:
    ``doc_id, start, n_tokens`` and ``ids_crc32``, the checksum of its ids as
    little-endian 32-bit integers, all taken from the files."""
    lengths = _code(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in _decoded(batches, Code(lengths)):
            ends = np.cumsum(row["n_tokens"])
            starts = ends - row["n_tokens"]
            raw = ids.astype("<u4").tobytes()
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["part_before"] + row["before"]), pa.array(row["n_tokens"], pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    stored = spark.read.parquet(f"{path}/blocks")
    # One row per written file, so this table stays small however many ids there are.
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_before"))
    return stored.join(F.broadcast(parts), "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize all documents into new files in the shared folder and index them."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(documents(spark, root), path)
    return token_index(spark, path)
