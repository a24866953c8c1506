"""Re-Pair grammar compression of token-id sequences, and its binary shard format.

Frequent pairs of neighbouring symbols are replaced by new symbols, over and
over, until no pair is frequent. A shard stores the rules, the length each
new symbol expands to, and the shortened sequence of every document; no
symbol reaches across documents, so each document can be decoded alone.

Shard layout, little-endian: the header ``magic, documents, rules, symbols,
first new symbol, end id, bytes per id``; then the documents' starts in the
sequence and their token counts (int64), the rules' left and right symbols,
the rules' expansion lengths (uint32), and the sequence.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_HEADER = struct.Struct("<4sqqqqqq")
_MAGIC = b"RPG1"


@dataclass
class Shard:
    """Compressed id sequences of several documents, each closed by ``end_id``."""

    starts: np.ndarray
    n_tokens: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    first_new: int
    end_id: int

    def to_bytes(self) -> bytes:
        wide = np.uint16 if self.first_new + len(self.left) <= 1 << 16 else np.uint32
        head = _HEADER.pack(_MAGIC, len(self.n_tokens), len(self.left), len(self.symbols), self.first_new, self.end_id, wide().itemsize)
        parts = [self.starts.astype("<i8"), self.n_tokens.astype("<i8"), self.left.astype("<u4"), self.right.astype("<u4"), self.lengths.astype("<u4"), self.symbols.astype(wide)]
        return head + b"".join(p.tobytes() for p in parts)

    @staticmethod
    def from_bytes(data: bytes) -> Shard:
        magic, docs, rules, symbols, first_new, end_id, width = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        at, parts = _HEADER.size, []
        for kind, n in (("<i8", docs + 1), ("<i8", docs), ("<u4", rules), ("<u4", rules), ("<u4", rules), (f"<u{width}", symbols)):
            parts.append(np.frombuffer(data, kind, n, at))
            at += parts[-1].nbytes
        return Shard(*parts, first_new, end_id)

    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids every symbol stands for, in one array, and where each symbol's begin."""
        sizes = np.concatenate([np.ones(self.first_new, np.int64), self.lengths.astype(np.int64)])
        at = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.zeros(at[-1], dtype=np.uint32)
        flat[: self.first_new] = np.arange(self.first_new)
        for i, (a, b) in enumerate(zip(self.left.tolist(), self.right.tolist()), self.first_new):
            middle = at[i] + sizes[a]
            flat[at[i] : middle] = flat[at[a] : at[a + 1]]
            flat[middle : at[i + 1]] = flat[at[b] : at[b + 1]]
        return flat, at

    def decode(self, document: int, table: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """All ids of one document, its end id included, without decoding the others."""
        flat, at = table or self.expansions()
        symbols = self.symbols[self.starts[document] : self.starts[document + 1]]
        begin = at[symbols]
        count = at[symbols.astype(np.int64) + 1] - begin
        out = np.concatenate([[0], np.cumsum(count)])
        ids = flat[np.repeat(begin - out[:-1], count) + np.arange(out[-1])]
        return np.append(ids, np.uint32(self.end_id)).astype("<u4")


def _pair_positions(chosen: np.ndarray) -> np.ndarray:
    """Positions to replace, left to right, so that no symbol is used twice."""
    at = np.flatnonzero(chosen)
    if not len(at):
        return at
    fresh = np.diff(at, prepend=at[0] - 2) > 1
    run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - run_start) % 2 == 0]


def compress(ids: np.ndarray, starts: np.ndarray, vocabulary: int, end_id: int, least: int = 32) -> Shard:
    """Build a shard from documents' ids (document i has ids[starts[i]:starts[i+1]], without end id).

    Each round counts all pairs of neighbours and replaces those that occur at
    least ``least`` times and a 64th as often as the most frequent one. It ends
    when no pair occurs that often.
    """
    symbols, bounds = ids.astype(np.int32), starts.astype(np.int64)
    left, right = np.zeros(0, np.int64), np.zeros(0, np.int64)
    lengths = np.ones(vocabulary, dtype=np.int64)
    while len(symbols) > 1:
        # Only symbols that are frequent themselves can form a frequent pair; these are numbered anew.
        counts = np.bincount(symbols, minlength=len(lengths))
        frequent = np.flatnonzero(counts >= least)
        rank = np.full(len(lengths), -1, dtype=np.int32 if len(frequent) < 1 << 15 else np.int64)
        rank[frequent] = np.arange(len(frequent))
        ranks = rank[symbols]
        inside = (ranks[:-1] >= 0) & (ranks[1:] >= 0)
        last = bounds[1:-1] - 1
        inside[last[(last >= 0) & (last < len(inside))]] = False  # a pair across two documents
        places = np.flatnonzero(inside)
        pairs = ranks[places] * ranks.dtype.type(len(frequent)) + ranks[places + 1]
        distinct, often = np.unique(pairs, return_counts=True)
        chosen = often >= max(least, often.max(initial=0) // 64)
        best = distinct[chosen]
        if not len(best):
            break
        # Most pairs are not chosen; their last bits tell nearly all of these apart without a search.
        alike = np.zeros(1 << 16, dtype=bool)
        alike[best & 0xFFFF] = True
        maybe = np.flatnonzero(alike[pairs & 0xFFFF])
        places, pairs = places[maybe], pairs[maybe]
        entry = np.minimum(np.searchsorted(best, pairs), len(best) - 1)
        new_symbol = np.full(len(symbols), -1, dtype=np.int32)
        hit = best[entry] == pairs
        new_symbol[places[hit]] = len(lengths) + entry[hit]
        at = _pair_positions(new_symbol >= 0)
        symbols[at] = new_symbol[at]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        bounds = bounds - np.searchsorted(at + 1, bounds)
        a, b = frequent[best // len(frequent)], frequent[best % len(frequent)]
        left, right = np.concatenate([left, a]), np.concatenate([right, b])
        lengths = np.concatenate([lengths, lengths[a] + lengths[b]])
    return Shard(bounds, np.diff(starts) + 1, left, right, lengths[vocabulary:], symbols, vocabulary, end_id)
