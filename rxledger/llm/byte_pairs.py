"""Byte-level BPE encoding and decoding of documents.

Texts are cut by the tokenizer's split pattern and each match is encoded by a
lazily determinised transducer (:mod:`rxledger.llm.transducer`). A task meets the
same words again and again, so each distinct word is encoded once per process.

A null text counts as empty and has no tokens. Repeated rows and rows without an
id are encoded like any others. Strings that look like special tokens are
ordinary text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from rxledger.llm.tables import documents
from rxledger.llm.textblocks import Block, PieceIds, blocks
from rxledger.llm.transducer import StreamDecoder, Transducer, read_ranks

#: The pattern the vocabulary was trained with: contractions, words, numbers,
#: marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
DECODE_IDS = 1 << 16


class Codec:
    """Encoder and decoder of one rank file, shared by a process's tasks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._transducer = Transducer(read_ranks(file.read()))
        self._match = regex.compile(SPLIT).findall
        self._ids = PieceIds(self._encode)
        self.tokens = self._transducer.tokens

    def _encode(self, texts: list[bytes]) -> Iterator[list[int]]:
        for text in texts:
            yield [x for match in self._match(text.decode()) for x in self._transducer.encode(match.encode())]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        return self._ids(block)

    def forget(self) -> None:
        """Give back the memory of pieces and states. Idle workers outlive their task,
        and later stages need the room."""
        self._ids.forget()
        self._transducer.forget()

    def decode(self, ids: list[int]) -> Iterator[str]:
        """The text of ``ids`` in parts of bounded size."""
        stream = StreamDecoder(self.tokens)
        for start in range(0, len(ids), DECODE_IDS):
            yield stream.feed(ids[start : start + DECODE_IDS])
        yield stream.close()


@lru_cache(2)
def codec(path: str) -> Codec:
    return Codec(path)


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every row of ``docs``.

    ``ranks`` is the path of a rank file that every executor can read. Other
    columns are ignored, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(ranks or rank_file())
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, starts = encoder.encode(block)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(lists)), lists], ["doc_id", "token_ids"])
        encoder.forget()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode_texts(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents; null ids give empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec(ranks or rank_file())
        for batch in batches:
            for k in range(len(batch)):
                text = "".join(decoder.decode(batch.column(1)[k].as_py() or []))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, 1), pa.array([text])], ["doc_id", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode and decode every text in one pass and return digests of both ways:
    ``doc_id, n_tokens, ids_sha256`` (decimal ids joined by spaces) and
    ``decoded_sha256`` (the decoded bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = codec(ranks or rank_file())
        decimal = {x: str(x) for x in both.tokens}
        for batch in batches:
            for block in blocks(batch.column(1)):
                flat, starts = both.encode(block)
                encoded, decoded = [], []
                for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    ids = flat[start:end].tolist()
                    encoded.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                    text = hashlib.sha256()
                    for part in both.decode(ids):
                        text.update(part.encode())
                    decoded.append(text.hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(encoded)), pa.array(np.diff(starts)), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document through the encoder and back, to show that no text is
    changed by tokenization."""
    return round_trip_digests(documents(spark, root))
