"""Finds passages of benchmark items in training documents.

All windows of an item's words are searched at once with the Wu-Manber method:
a table gives, for the last two words under the search position, how far the
search may jump because no window can end sooner. Where the jump is zero, the
windows with that ending are compared word by word. Each text is searched in
stretches that advance side by side, as numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shopstar.llm.scratch import Scratch
from shopstar.llm.textblocks import (ALPHANUMERIC, Words, count_up, find_words, hash_words, mix, same_words, text_blocks,
                                     with_arrays, with_fields)

STRETCH = 256  # search positions that one lane takes
TABLE_BITS = 20
NO_ITEMS = pa.RecordBatch.from_pydict({"item_id": pa.array([0]), "text": pa.array([""])})
FOUND = {"n_words": T.LongType(), "n_hit": T.LongType(), "hits": T.BinaryType(), "items": T.ArrayType(T.LongType())}


@dataclass
class Items:
    """The texts of benchmark items end to end, with their words, the words' hashes and each word's item."""

    data: np.ndarray
    words: Words
    hashes: np.ndarray
    items: np.ndarray


class Windows:
    """Search tables for windows that all have the same number of words, given by their first words."""

    def __init__(self, items: Items, first: np.ndarray, length: int):
        self.length = length
        self.block = min(2, length)
        ends = self._ending(items.hashes, first + length)
        order = np.argsort(ends, kind="stable")
        self.first, self.ends = first[order].astype(np.int32), ends[order]
        farthest = length - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, farthest, np.int64)
        for end in range(self.block, length + 1):  # later blocks overwrite with shorter jumps
            self.shift[self._slot(self._ending(items.hashes, first + end))] = length - end

    def _ending(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        last = hashes[ends - 1]
        return last if self.block == 1 else mix(hashes[ends - 2]) + last

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (mix(blocks) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, items: Items, data: np.ndarray, words: Words, hashes: np.ndarray,
               edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of the position after an occurrence and the first word of its window."""
        blocks = hashes.copy()
        if self.block == 2:
            blocks[1:] += mix(hashes[:-1])
        lanes, stops = [], []
        for text in np.flatnonzero(np.diff(edges) >= self.length):
            first = np.arange(edges[text] + self.length, edges[text + 1] + 1, STRETCH)
            lanes.append(first)
            stops.append(np.minimum(first + STRETCH, edges[text + 1] + 1))
        if not lanes:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, stop, reached = np.concatenate(lanes), np.concatenate(stops), []
        slots = self._slot(blocks)
        while len(at):
            jump = self.shift[slots[at - 1]]
            reached.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(reached)
        low, high = (np.searchsorted(self.ends, blocks[ends - 1], side) for side in ("left", "right"))
        first = self.first[np.repeat(low, high - low) + count_up(high - low)]
        ends = np.repeat(ends, high - low)
        for k in range(self.length):  # hashes rule out most, then the words themselves decide
            same = hashes[ends - self.length + k] == items.hashes[first + k]
            ends, first = ends[same], first[same]
        for k in range(self.length):
            same = same_words(data, words, ends - self.length + k, items.data, items.words, first + k)
            ends, first = ends[same], first[same]
        return ends, first


def build_windows(batch: pa.RecordBatch, length: int) -> tuple[Items, list[Windows]]:
    """Windows of ``length`` words, and items with fewer words whole, by their number of words."""
    parts, firsts, bytes_before, words_before = [], {}, 0, 0
    for block in text_blocks([batch]):
        words = find_words(block, ALPHANUMERIC)
        counts = words.per_text(len(block))
        items = np.repeat(block.rows.column("item_id").to_numpy(), counts)
        parts.append((block.data, words.starts + bytes_before, words.ends + bytes_before, hash_words(block, words), items))
        for count, end in zip(counts.tolist(), (words_before + np.cumsum(counts)).tolist()):
            if count:
                size = min(length, count)
                firsts.setdefault(size, []).append(np.arange(end - count, end - size + 1))
        bytes_before, words_before = bytes_before + len(block.data), words_before + len(words.starts)
    data, starts, ends, hashes, items = map(np.concatenate, zip(*parts))
    found = Items(data, Words(starts, ends, items), hashes, items)
    return found, [Windows(found, np.concatenate(first), size) for size, first in sorted(firsts.items())]


def benchmark_blocks(benchmark: DataFrame, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The items in batches of a bounded size, however many there are."""
    rows, size = [], 0
    for row in benchmark.select("item_id", "text").dropna().toLocalIterator():
        if rows and size + len(row.text) > most_bytes:
            yield pa.RecordBatch.from_pylist(rows)
            rows, size = [], 0
        rows.append(row.asDict())
        size += len(row.text)
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10,
                            most_bytes: int = 16 << 20) -> DataFrame:
    """All columns of ``docs`` with ``n_words``, ``n_hit``, ``hits`` and ``items``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. ``hits`` has a bit for each word, set if the word lies in an
    occurrence of a window, and ``n_hit`` counts them; ``items`` are the distinct ids of items with such
    windows, ascending. A null text has no words; items with a null id or text
    take no part; items that repeat an id count as one.

    The search tables of at most ``most_bytes`` of benchmark text are broadcast
    at a time. A larger benchmark is searched in as many passes, each written before the next one.
    """
    searched = docs.drop(*FOUND)
    schema = with_fields(searched.schema, FOUND)
    sc, scratch = docs.sparkSession.sparkContext, Scratch(docs.sparkSession)

    def search_for(batch: pa.RecordBatch) -> DataFrame:
        shared = sc.broadcast(build_windows(batch, length))
        return searched.mapInArrow(lambda batches: _search(batches, *shared.value), schema)

    for done, batch in enumerate(benchmark_blocks(benchmark, most_bytes)):
        if done:
            searched = scratch.write(searched, f"pass{done}")
        searched = search_for(batch)
    return searched if "hits" in searched.columns else search_for(NO_ITEMS)


def _search(batches: Iterable[pa.RecordBatch], known: Items, tables: list[Windows]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = find_words(block, ALPHANUMERIC)
        hashes, edges = hash_words(block, words), np.searchsorted(words.text, np.arange(len(block) + 1))
        covered, pairs = np.zeros(len(hashes) + 1, np.int64), []
        for table in tables:
            ends, first = table.search(known, block.data, words, hashes, edges)
            np.add.at(covered, ends - table.length, 1)
            np.add.at(covered, ends, -1)
            pairs.append(np.stack([words.text[ends - 1], known.items[first]], 1))
        hit = np.cumsum(covered)[:-1] > 0
        items: list[set] = [set() for _ in range(len(block))]
        for text, item in np.unique(np.concatenate(pairs), axis=0).tolist() if pairs else []:
            items[text].add(item)
        bits = [hit[a:b] for a, b in zip(edges[:-1], edges[1:])]
        if "hits" in block.rows.schema.names:  # an earlier pass searched for other items
            bits = [b | np.unpackbits(np.frombuffer(old, np.uint8), count=len(b)).astype(bool)
                    for b, old in zip(bits, block.rows.column("hits").to_pylist())]
            items = [own | set(old) for own, old in zip(items, block.rows.column("items").to_pylist())]
        yield with_arrays(block.rows, {
            "n_words": pa.array(np.diff(edges)), "n_hit": pa.array([int(b.sum()) for b in bits], pa.int64()),
            "hits": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary()),
            "items": pa.array([sorted(x) for x in items], pa.list_(pa.int64()))})
