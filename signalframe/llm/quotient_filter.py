"""Counting quotient filters: mergeable multisets of fingerprints.

The upper bits of a fingerprint, its quotient, say where it belongs; only the
remainders are stored, sorted within the run of their quotient, each with its
count. Filters of the same shape merge by merging the sorted remainders of
equal quotients, and lose nothing: the result is the filter of all inputs.

A filter is kept as blocks of ``BLOCK`` quotients, so that filters built on
different partitions are merged block by block, each block by another task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Quotients in a block; with about one fingerprint a quotient, also its expected load.
BLOCK = 1 << 15

SCHEMA = "block long, quotients binary, runs binary, remainders binary, counts binary"
_ARROW = pa.schema([("block", pa.int64())] + [(c, pa.binary()) for c in ("quotients", "runs", "remainders", "counts")])


def quotient_bits(items: int) -> int:
    """Quotient bits for about one fingerprint a quotient, and at least one block."""
    return min(48, max(BLOCK.bit_length() - 1, int(items).bit_length()))


def summed(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints and the sums of their counts."""
    if not len(fingerprints):
        return fingerprints, counts
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], fingerprints[1:] != fingerprints[:-1])))
    return fingerprints[first], np.add.reduceat(counts, first)


def encode(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """The blocks of the filter that holds ``fingerprints`` (uint64) ``counts`` times."""
    fingerprints, counts = summed(fingerprints, counts)
    shift = np.uint64(64 - bits)
    quotients, remainders = fingerprints >> shift, fingerprints & ((np.uint64(1) << shift) - np.uint64(1))
    blocks = (quotients // np.uint64(BLOCK)).astype(np.int64)
    edges = np.concatenate((np.flatnonzero(np.diff(blocks, prepend=-1)), [len(blocks)]))
    rows = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        held, runs = np.unique((quotients[lo:hi] % np.uint64(BLOCK)).astype(np.uint16), return_counts=True)
        rows.append((int(blocks[lo]), held.tobytes(), runs.astype(np.uint32).tobytes(), remainders[lo:hi].tobytes(), counts[lo:hi].astype(np.int64).tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, _ARROW.types)], schema=_ARROW)


def decode(blocks: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts of some blocks, merged: equal fingerprints are counted together."""
    fingerprints, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    shift = np.uint64(64 - bits)
    for row in blocks.to_pylist():
        held = np.repeat(np.frombuffer(row["quotients"], np.uint16), np.frombuffer(row["runs"], np.uint32))
        quotients = held.astype(np.uint64) + np.uint64(row["block"] * BLOCK)
        fingerprints.append((quotients << shift) | np.frombuffer(row["remainders"], np.uint64))
        counts.append(np.frombuffer(row["counts"], np.int64))
    return summed(np.concatenate(fingerprints), np.concatenate(counts))
