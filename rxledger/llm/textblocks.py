"""Vectorised views of Arrow text columns, used inside Spark tasks.

A *block* is a run of whole rows whose texts lie in one byte buffer. Working on
blocks of a few megabytes keeps a task's memory bounded however large the Arrow
batches are; only a single text longer than the block size makes a larger block.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


class Block(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` (exclusive) of a batch;
    row ``i`` is ``data[offsets[i]:offsets[i + 1]]`` in UTF-8."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; a null text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        start = offsets[first]
        yield Block(first, data[start : offsets[last]], offsets[first : last + 1] - start)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


class Words(NamedTuple):
    """Words of a block: a 64-bit hash of each, and for each row the index of
    its first word (one more entry closes the last row)."""

    hashes: np.ndarray
    row_starts: np.ndarray


def hashed_words(block: Block, byte_map: np.ndarray) -> Words:
    """Find maximal runs of word bytes and hash them.

    ``byte_map`` maps each byte to the byte to compare by, and separators to 0.
    Equal words get equal hashes in every block and on every machine.
    """
    mapped = byte_map[block.data]
    inside = mapped != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[row_edges] = inside[row_edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    row_ends = block.offsets[1:][np.diff(block.offsets) > 0] - 1
    ends[row_ends] = inside[row_ends]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(mapped) + 1, np.uint64)
    np.cumsum(mapped * _powers(_MULTIPLIER, len(mapped)), out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * _powers(_INVERSE, len(mapped) + 1)[starts]
    hashes = mix(hashes + (stops - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, block.offsets))


def byte_classes(word_bytes: bytes | range, lower: bool = True) -> np.ndarray:
    """A byte map for :func:`hashed_words` that keeps ``word_bytes`` and reads
    A-Z as a-z when ``lower`` is set."""
    table = np.zeros(256, np.uint8)
    for value in word_bytes:
        table[value] = value + 32 if lower and 65 <= value <= 90 else value
    return table


#: Words are runs of anything but a space, tab or line break.
SPACED = byte_classes(bytes(set(range(256)) - {0x20, *range(0x09, 0x0E)}))
SPACED[0x00] = 0x20  # a zero byte is part of a word; 0x20 is free to stand for it
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_classes(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)))


class Pieces(NamedTuple):
    """Texts cut into pieces: the distinct pieces, and each row's pieces as
    indexes into them (``codes[row_starts[i]:row_starts[i + 1]]``)."""

    distinct: pa.Array
    codes: np.ndarray
    row_starts: np.ndarray


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, bool)
_MARK[[x for x in range(0x21, 0x7F) if not _LETTER[x] and x != 0x27]] = True


def pieces(block: Block, lower: bool = False) -> Pieces:
    """Cut texts where no tokenizer with a word-level split pattern joins
    characters: before white space that follows a visible character, and between
    an ASCII letter or digit and an ASCII mark other than the apostrophe.

    White space stays with what follows it, so joining a row's pieces gives back
    its text. Texts repeat their words, so work done once per distinct piece is a
    small part of the work per word. With ``lower``, A-Z is read as a-z.
    """
    data = block.data
    if lower:
        upper = (data >= 65) & (data <= 90)
        data = data + (upper.astype(np.uint8) << 5)
    space, letter, mark = _SPACE[data], _LETTER[data], _MARK[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
    cut[block.offsets] = True
    edges = np.flatnonzero(cut)
    if len(data) == 0:
        return Pieces(pa.array([], pa.binary()), np.zeros(0, np.int64), np.zeros(len(block.offsets), np.int64))
    words = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    encoded = words.dictionary_encode()
    return Pieces(encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(edges, block.offsets))


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the concatenated ranges ``starts[i] .. starts[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class PieceIds:
    """Token ids of whole texts, with the tokenizer called once per distinct piece.

    ``encode`` takes a list of pieces and returns the ids of each. Pieces already
    seen by this process are remembered, up to ``limit`` and those of one block.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[list[int]]], lower: bool = False, limit: int = 400_000):
        self._encode, self._lower, self._limit = encode, lower, limit
        self._known: dict[bytes, bytes] = {}

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the block's texts, one text after the other, and the position
        at which each row starts (one more entry closes the last row)."""
        found = pieces(block, self._lower)
        distinct = found.distinct.to_pylist()
        if len(self._known) >= self._limit:
            # Pieces of the texts at hand are the likeliest to come again.
            self._known = {piece: self._known[piece] for piece in distinct if piece in self._known}
        known = self._known
        fresh = [piece for piece in distinct if piece not in known]
        known.update((piece, array("i", ids).tobytes()) for piece, ids in zip(fresh, self._encode(fresh)))
        packed = [known[piece] for piece in distinct]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        pool = np.frombuffer(b"".join(packed), np.int32)
        lengths = sizes[found.codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return pool[gather((np.cumsum(sizes) - sizes)[found.codes], lengths)], ends[found.row_starts]

    def forget(self) -> None:
        self._known = {}
