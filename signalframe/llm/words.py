"""Words and their fingerprints, computed for whole Arrow batches at once.

A word is a run of characters other than space and the ASCII controls tab to
carriage return. Fingerprints are polynomials modulo 2**64 over the words'
bytes, so the fingerprint of any run of words follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once: bounds the working memory of a task to some tens of MB.
CHUNK_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection for each seed)."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``values[i] * base**i`` with a leading zero, for ``run_hash``."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=out[1:])
    return out


def run_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the runs ``[start, end)``; equal runs agree wherever they stand."""
    return (sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start]


@dataclass
class Words:
    """The words of some consecutive documents of a batch."""

    first: int  #: index of the first document in the batch
    offsets: np.ndarray  #: words of document ``i`` are ``offsets[i]:offsets[i + 1]``
    hashes: np.ndarray  #: one 64-bit fingerprint for each word
    starts: np.ndarray  #: first byte of each word in ``data``
    ends: np.ndarray  #: byte after each word in ``data``
    data: np.ndarray  #: UTF-8 bytes of the documents

    @property
    def documents(self) -> np.ndarray:
        """Index (within these documents) of each word's document."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return at, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of at most ``limit`` bytes, or of one document."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def split_words(texts: pa.Array) -> Iterator[Words]:
    """The words of every document of ``texts``, some documents at a time."""
    offsets, data = utf8(texts)
    for first, last in chunks(offsets):
        at = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        inside = ~_SPACE[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[at] = True  # a word never reaches into the next document
        before = np.concatenate(([False], inside[:-1])) if len(part) else inside
        after = np.concatenate((inside[1:], [False])) if len(part) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        hashes = mix(run_hash(prefix_sums(_BYTE[part]), starts, ends))
        yield Words(first, np.searchsorted(starts, at), hashes, starts, ends, part)
