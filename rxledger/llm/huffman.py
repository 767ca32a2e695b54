"""Canonical Huffman codes of limited length over token ids.

A code is fully described by the length of each id's code word. Bits are packed
from the high end of 32-bit words. Every ``STRIDE`` ids the encoder notes the bit
offset, so a decoder can start at any checkpoint; here all stretches between
checkpoints are decoded side by side with one table lookup per id.
"""

from __future__ import annotations

import heapq

import numpy as np

LIMIT = 18
STRIDE = 256


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Code word length per id, 0 for ids that never occur. Counts are flattened
    step by step until no code word is longer than ``limit``."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    lengths = np.zeros(len(counts), np.uint8)
    weights = counts[used].astype(object)
    while len(used):
        found = _tree_depths(weights.tolist())
        if max(found) <= limit:
            lengths[used] = found
            break
        weights = weights // 2 + 1
    return lengths


def _tree_depths(weights: list[int]) -> list[int]:
    if len(weights) == 1:
        return [1]
    heap = [(weight, k) for k, weight in enumerate(weights)]
    heapq.heapify(heap)
    parents = [0] * (2 * len(weights) - 1)
    for node in range(len(weights), len(parents)):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parents[left] = parents[right] = node
        heapq.heappush(heap, (a + b, node))
    depths = [0] * len(parents)
    for node in range(len(parents) - 2, -1, -1):
        depths[node] = depths[parents[node]] + 1
    return depths[: len(weights)]


class Code:
    """Encoder and decoder for given code word lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        spans = np.left_shift(1, LIMIT - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.words = np.zeros(len(lengths), np.uint64)
        self.words[order] = starts >> (LIMIT - self.lengths[order])
        self.table = np.zeros(1 << LIMIT, np.int32)
        self.table[: int(spans.sum())] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits, and the bit offset of every ``STRIDE``-th id."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        offsets = ends - lengths
        size = (int(ends[-1]) >> 5) + 2 if len(ids) else 0
        placed = self.words[ids] << (64 - (offsets & 31) - lengths).astype(np.uint64)
        at = offsets >> 5
        # Code words never share a bit, so adding them up is the same as joining them.
        packed = np.bincount(at, (placed >> np.uint64(32)).astype(np.float64), size) + np.bincount(at + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return packed.astype(np.uint32).astype(">u4").tobytes(), offsets[::STRIDE]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids in ``bits``."""
        words = np.append(np.frombuffer(bits, ">u4").astype(np.uint64), np.uint64(0))
        out = np.zeros((STRIDE, len(checkpoints)), np.int32)
        at = checkpoints.astype(np.int64)
        for step in range(min(STRIDE, count)):
            if step == count - STRIDE * (len(checkpoints) - 1):
                at = at[:-1]
            word = at >> 5
            window = (words[word] << np.uint64(32)) | words[word + 1]
            ids = self.table[(window >> (64 - LIMIT - (at & 31)).astype(np.uint64)) & np.uint64((1 << LIMIT) - 1)]
            out[step, : len(at)] = ids
            at = at + self.lengths[ids]
        return out.T.reshape(-1)[:count]
