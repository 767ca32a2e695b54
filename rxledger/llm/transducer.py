"""Byte pair encoding as a finite-state transducer that is determinised lazily.

A merge table fixes one encoding for every byte string, and each prefix of a
string ends in exactly one token of its own encoding. While reading, the
transducer therefore follows a small set of *paths*: one per position from which
a longer vocabulary token may still reach beyond the bytes read so far. Tokens
that all live paths share are settled and emitted at once; the lookahead is
bounded by the longest vocabulary token. Each set of paths is a state, built the
first time some text leads to it and reused from then on.
"""

from __future__ import annotations

import base64
import codecs
from functools import lru_cache
from os.path import commonprefix

MAX_STATES = 200_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Vocabulary from a rank file: a base64 token and its rank on each line."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class _State:
    __slots__ = ("edges", "final", "paths")

    def __init__(self, paths: tuple):
        self.paths = paths
        self.edges: dict[int, tuple[_State, tuple[int, ...]]] = {}
        self.final = next(pending for prefix, _, pending in paths if not prefix)


class Transducer:
    """Encodes byte strings by ``ranks``; states are dropped and rebuilt when
    more than ``max_states`` have been made, so memory stays bounded."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        missing = [x for x in range(256) if bytes([x]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks single bytes: {missing[:5]}")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.max_states = max_states
        self._open = {token[:k] for token in ranks for k in range(1, len(token))}
        self._edges_of = lru_cache(None)(self._edge_parts)
        self._adjacent = lru_cache(1 << 18)(self._stay_apart)
        self._reset()

    def _reset(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._start = self._state(((b"", None, ()),))

    def forget(self) -> None:
        """Drop all states and what was worked out for them."""
        self._reset()
        self._edges_of.cache_clear()
        self._adjacent.cache_clear()

    def _state(self, paths: tuple) -> _State:
        state = self._states.get(paths)
        if state is None:
            state = self._states[paths] = _State(paths)
        return state

    def _edge_parts(self, token: bytes) -> tuple[list, list] | None:
        """How the first and the last part of ``token`` grow while it is merged
        from single bytes: (part, rank of the merge that absorbs it) each. None
        if merging does not lead to the token."""
        never = 1 << 60
        parts = [token[k : k + 1] for k in range(len(token))]
        first, last = [parts[0]], [parts[-1]]
        while len(parts) > 1:
            best, at = min((self.ranks.get(a + b, never), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == never:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if parts[0] != first[-1]:
                first.append(parts[0])
            if parts[-1] != last[-1]:
                last.append(parts[-1])
        return tuple([(part, self.ranks[after] if after else never) for part, after in zip(side, [*side[1:], None])] for side in (first, last))

    def _stay_apart(self, left: bytes | None, right: bytes) -> bool:
        """Whether encoding the two tokens' bytes together gives these two
        tokens, that is, no merge across their border comes up before the parts
        beside it have been absorbed."""
        of_right = self._edges_of(right)
        if of_right is None:
            return False
        if left is None:
            return True
        before, after = self._edges_of(left)[1], of_right[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == 1 << 60:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _step(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        paths, settled = [], None
        for prefix, before, pending in state.paths:
            grown = prefix + bytes([byte])
            if settled is None and grown in self.ranks and self._adjacent(before, grown):
                settled = (b"", grown, (*pending, self.ranks[grown]))
            if grown in self._open:
                paths.append((grown, before, pending))
        paths.append(settled)
        shared = len(commonprefix([pending for _, _, pending in paths]))
        out = settled[2][:shared]
        if len(self._states) >= self.max_states:
            self._reset()
        target = self._state(tuple((prefix, before, p[shared:]) for prefix, before, p in paths))
        state.edges[byte] = target, out
        return target, out

    def encode(self, text: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        whole = self.ranks.get(text)
        if whole is not None:
            return [whole]
        state, ids = self._start, []
        for byte in text:
            edge = state.edges.get(byte)
            if edge is None:
                edge = self._step(state, byte)
            state, out = edge
            if out:
                ids += out
        ids += state.final
        return ids


class StreamDecoder:
    """Turns a stream of token ids back into text, holding back the bytes of a
    character until all of them have arrived."""

    def __init__(self, tokens: dict[int, bytes]):
        self._tokens = tokens
        self._characters = codecs.getincrementaldecoder("utf-8")("strict")

    def feed(self, ids: list[int]) -> str:
        return self._characters.decode(b"".join(map(self._tokens.__getitem__, ids)))

    def close(self) -> str:
        """End the stream; bytes of an unfinished character raise an error."""
        return self._characters.decode(b"", final=True)
