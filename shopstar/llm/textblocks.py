"""Texts of Arrow batches as flat byte arrays, and their words as hashed arrays.

A block holds the UTF-8 bytes of many texts end to end, so numpy finds and
hashes all their words at once instead of looping over texts in Python. Blocks
are bounded in bytes: memory does not depend on how long or how many the texts
of a batch are (one text longer than the bound makes a block of its own).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Digits, letters and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Two primes below 2**31, each with a base: two hashes of 31 bits make one of 62.
FIELDS = [(2**31 - 1, 1_288_473_911), (2**31 - 19, 1_730_592_647)]
_powers = [np.ones(1, np.uint32) for _ in range(4)]


@dataclass
class Block:
    """``rows`` of a batch with their texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[Block]:
    """Cuts batches into blocks of at most ``limit`` bytes of text; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column)
        if text.null_count:
            text = text.fill_null("")
        text = text.cast(pa.large_string())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            last = min(last, len(text))
            yield Block(batch.slice(first, last - first), data[offsets[first] : offsets[last]],
                        offsets[first : last + 1] - offsets[first])
            first = last


@dataclass
class Words:
    """All words of a block in order: their byte spans and the text each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def per_text(self, texts: int) -> np.ndarray:
        return np.bincount(self.text, minlength=texts)


def find_words(block: Block, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``is_word`` holds, never across two texts."""
    inside = is_word[block.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = block.offsets[:-1][np.diff(block.offsets) > 0]
    first[filled] = inside[filled]
    ending = block.offsets[1:][np.diff(block.offsets) > 0] - 1
    last[ending] = inside[ending]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(block.offsets, starts, "right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers 0 to n of each base and of its inverse, modulo its prime; kept for later blocks."""
    steps = [(prime, base) for prime, own in FIELDS for base in (own, pow(own, -1, prime))]
    for k, (prime, base) in enumerate(steps):
        while (size := len(_powers[k])) <= n:
            more = _powers[k][: n + 1 - size] * np.uint64(pow(base, size, prime)) % np.uint64(prime)
            _powers[k] = np.concatenate([_powers[k], more.astype(np.uint32)])
    return _powers


def hash_words(block: Block, words: Words) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased; equal words have equal hashes anywhere."""
    size, powers, parts = len(block.data), _powers_to(len(block.data)), []
    digits = LOWER[block.data].astype(np.uint64) + np.uint64(1)
    for k, (prime, _) in enumerate(FIELDS):
        terms = digits * powers[2 * k][:size]
        if size > 1 << 24:  # only then could the sums pass 64 bits
            terms %= np.uint64(prime)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        part = (sums[words.ends] - sums[words.starts]) % np.uint64(prime)
        parts.append(part * powers[2 * k + 1][words.starts] % np.uint64(prime))
    return mix(parts[0] << np.uint64(32) | parts[1])


def count_up(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... anew for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def same_words(data: np.ndarray, words: Words, these: np.ndarray, other: np.ndarray, others: Words,
               those: np.ndarray) -> np.ndarray:
    """Whether each of ``these`` words equals its partner among ``those``, byte by byte with A-Z lower-cased."""
    sizes = words.ends[these] - words.starts[these]
    same = sizes == others.ends[those] - others.starts[those]
    sizes = sizes[same]
    if len(sizes):
        along = count_up(sizes)
        equal = (LOWER[data[np.repeat(words.starts[these[same]], sizes) + along]]
                 == LOWER[other[np.repeat(others.starts[those[same]], sizes) + along]])
        same[same] = np.logical_and.reduceat(equal, np.cumsum(sizes) - sizes)
    return same


def with_fields(schema, fields: dict):
    """A Spark schema with these fields added; one of the same name is replaced."""
    from pyspark.sql.types import StructField, StructType

    kept = [f for f in schema.fields if f.name not in fields]
    return StructType(kept + [StructField(name, kind) for name, kind in fields.items()])


def with_arrays(rows: pa.RecordBatch, arrays: dict) -> pa.RecordBatch:
    """The batch that ``with_fields`` describes."""
    kept = {name: rows.column(name) for name in rows.schema.names if name not in arrays}
    return pa.RecordBatch.from_pydict(kept | arrays)
