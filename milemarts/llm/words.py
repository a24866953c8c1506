"""Words, word hashes and shingles of whole Arrow text columns, computed with numpy.

A text column of an Arrow batch is one contiguous byte buffer, so words of
all its documents are found and hashed with a few passes over the bytes, not
with a Python loop. Every function treats a null text as an empty one and
never lets a word or shingle cross from one document to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a longer text is worked on alone.
SLICE_BYTES = 1 << 20


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over the 256 bytes that is true inside the given closed ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but blanks, tabs, line feeds and the other ASCII white space.
NOT_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Lower-case letters, digits and every byte of a non-ASCII character; read after lower-casing.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]  # A-Z hash as a-z
_PLACE = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that each input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; kept, and grown when a longer text comes."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:n]


@dataclass
class Texts:
    """The UTF-8 bytes of several documents; document i has data[offsets[i]:offsets[i+1]]."""

    data: np.ndarray
    offsets: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column, without copying them; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[at[0] : at[-1]], at - at[0])


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each piece has at most ``most`` bytes of text, or one document."""
    for batch in batches:
        at = texts_of(batch.column(batch.schema.get_field_index(column))).offsets
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(at, at[start] + most, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of several documents; document i has words first[i] to first[i+1]-1."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: Texts, inside: np.ndarray) -> Words:
    """Maximal runs of bytes for which the table ``inside`` is true."""
    flags = np.zeros(len(texts.data) + 1, dtype=np.int8)
    flags[:-1] = inside[texts.data]
    change = np.diff(flags, prepend=np.int8(0))
    starts, ends = change == 1, change == -1
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(texts.data))]
    cuts = cuts[(flags[cuts] == 1) & (flags[cuts - 1] == 1)]  # two texts meet without a separator
    starts[cuts] = True
    ends[cuts] = True
    s, e = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(s, e, np.searchsorted(s, texts.offsets))


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word that reads A-Z as a-z."""
    n = len(texts.data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[texts.data] * _powers_of(_BASE, n), out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * _powers_of(_BASE_INVERSE, n + 1)[words.starts])


def hash_shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``width`` words, and where each document's begin.

    A document with fewer words, but at least one, has a single shingle: all its words.
    """
    n = len(hashes)
    counts = np.diff(first)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(width, n)):
        total[: n - k] += hashes[k:] * _PLACE[k]
    per_doc = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(per_doc)])
    take = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], per_doc)
    out = total[take]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = hashes[first[i] : first[i + 1]]
        out[at[i]] = (own * _PLACE[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), at
