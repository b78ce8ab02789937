"""Bounded filters that tell which 64-bit hashes may occur more than once in a table.

Two Bloom filters are filled: the first with hashes seen once, the second with
hashes that the first already holds. Tasks fill filters over their own rows and
Spark merges them slice by slice. A hash that occurs twice is always in the
second filter; a few others are too, so what it lets through is only suspected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 64
PROBES = 2


def filter_bits(expected: int, bits_each: int = 16, most: int = 29) -> int:
    """log2 of a filter's size for this many hashes; at most 2**29 bits, 64 MB.

    Beyond about 34 million hashes the filters fill up and more is suspected;
    results do not change.
    """
    return min(most, max(16, int(expected * bits_each).bit_length()))


def _positions(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    width, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    return [((hashes >> (width * np.uint64(k))) & mask).astype(np.int64) for k in range(PROBES)]


def holds(seen: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Which hashes a packed filter holds."""
    held = np.ones(len(hashes), bool)
    for at in _positions(hashes, bits):
        held &= (seen[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return held


def add(seen: np.ndarray, hashes: np.ndarray, bits: int) -> None:
    for at in _positions(hashes, bits):
        np.bitwise_or.at(seen, at >> 3, (1 << (at & 7)).astype(np.uint8))


def fill(parts: Iterable[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """A task's two filters for its arrays of hashes, in compressed slices; empty slices are left out."""
    once, twice = np.zeros(1 << (bits - 3), np.uint8), np.zeros(1 << (bits - 3), np.uint8)
    for hashes in parts:
        distinct, counts = np.unique(hashes, return_counts=True)
        add(twice, distinct[(counts > 1) | holds(once, distinct, bits)], bits)
        add(once, distinct, bits)
    rows = [{"slice": k, "once": zlib.compress(a, 1), "twice": zlib.compress(b, 1)}
            for k, (a, b) in enumerate(zip(np.split(once, SLICES), np.split(twice, SLICES))) if a.any()]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("slice", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())]))


FILTERS = "slice int, once binary, twice binary"


def merged(filters: DataFrame, bits: int) -> np.ndarray:
    """The filter of hashes seen at least twice, from the tasks' own filters.

    Merging sets a bit of the second filter where two tasks both set it in the
    first, so every hash that occurs in two tasks is held.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (1 << (bits - 3)) // SLICES
        once, twice, number = np.zeros(size, np.uint8), np.zeros(size, np.uint8), None
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(zlib.decompress(row["once"]), np.uint8)
                twice |= (once & own) | np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
                once |= own
                number = row["slice"]
        yield pa.RecordBatch.from_pylist([{"slice": number, "twice": zlib.compress(twice, 1)}],
                                         schema=pa.schema([("slice", pa.int32()), ("twice", pa.binary())]))

    seen = np.zeros((SLICES, (1 << (bits - 3)) // SLICES), np.uint8)
    for row in filters.groupBy("slice").applyInArrow(merge, "slice int, twice binary").toLocalIterator():
        seen[row["slice"]] = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
    return seen.reshape(-1)
