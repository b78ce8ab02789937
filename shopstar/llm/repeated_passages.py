"""Cuts passages that an earlier document already holds, by parsing each text into factors of earlier text.

A relative Lempel-Ziv parse writes a text as factors, each a stretch of some
reference. Here the reference is all text in documents with smaller ids. It is
indexed in blocks: every window of ``length`` words picks the least hash among its
runs of words as its anchor, and the neighbouring windows with one anchor form a
block. Equal windows always pick the same anchor, so a text needs to be compared
only with the blocks of its own anchors, wherever they are stored.

Blocks that an earlier document holds in full are factors; side by side they make
long ones. At the boundaries, where a text leaves its reference in the middle of a
block, single windows are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.llm.repeats import FILTERS, fill, filter_bits, holds, merged
from shopstar.llm.scratch import Scratch
from shopstar.llm.textblocks import SPACE, Block, find_words, hash_words, mix, text_blocks, with_arrays, with_fields

BLOCKS_EACH = 32  # blocks expected per document, for the size of the filters
COUNTS = {"text": T.StringType(), "n_words": T.LongType(), "n_removed": T.LongType()}


class WordTexts:
    """The words of a block's texts with one space between them, so that spacing does not count."""

    def __init__(self, block: Block):
        self.words = find_words(block, ~SPACE)
        self.hashes = hash_words(block, self.words)  # without regard to case: only anchors use them
        inner = self.words.ends[:-1][self.words.text[:-1] == self.words.text[1:]]
        kept = ~SPACE[block.data]
        kept[inner] = True
        place = np.concatenate([[0], np.cumsum(kept)])
        self.data = np.where(SPACE[block.data], 32, block.data)[kept].astype(np.uint8).tobytes()
        self.starts, self.ends = place[self.words.starts], place[self.words.ends]
        self.first = np.searchsorted(self.words.text, np.arange(len(block) + 1))  # a text's first word

    def digest(self, start: int, end: int) -> bytes:
        """Of the words from ``start`` up to ``end``."""
        return hashlib.blake2b(self.data[self.starts[start] : self.ends[end - 1]], digest_size=16).digest()


@dataclass
class Blocks:
    """Neighbouring windows with one anchor: their first word, how many there are, and the anchor's hash."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words, put together from runs of 1, 2, 4 ... words."""
    total, done, power, width = None, 0, hashes, 1
    while width <= size:
        if size & width:
            part = power[done:]
            total = part if total is None else mix(total[: len(part)]) + part[: len(total)]
            done += width
        power = mix(power[:-width] + np.uint64(width)) + power[width:] if len(power) > width else power[:0]
        width *= 2
    return mix(total)


def find_blocks(texts: WordTexts, length: int) -> Blocks:
    size = (length + 1) // 2
    if len(texts.hashes) < length:
        return Blocks(*(np.zeros(0, np.int64),) * 2, np.zeros(0, np.uint64))
    runs, text = _runs(texts.hashes, size), texts.words.text
    choices = np.lib.stride_tricks.sliding_window_view(runs, length - size + 1)
    anchor = np.concatenate([choices[i : i + 65536].argmin(1) for i in range(0, len(choices), 65536)])
    anchor = anchor + np.arange(len(anchor))
    whole = np.flatnonzero(text[: len(anchor)] == text[length - 1 :])  # windows within one text
    new = np.ones(len(whole), bool)
    new[1:] = (np.diff(anchor[whole]) != 0) | (np.diff(whole) != 1)
    begins = np.flatnonzero(new)
    return Blocks(whole[begins], np.diff(np.append(begins, len(whole))), runs[anchor[whole[begins]]])


def _unused(name: str, columns: list[str]) -> str:
    while name in columns:
        name += "_"
    return name


def drop_repeated_passages(docs: DataFrame, scratch: Scratch, length: int = 50) -> DataFrame:
    """All rows and columns of ``docs``; ``text`` keeps the words that no repeated window of ``length`` words covers.

    A window is repeated if a smaller ``doc_id`` holds the same words, case included. Windows are judged on the texts
    as they come in. ``text`` becomes the kept words with one space between them; ``n_words`` (before) and
    ``n_removed`` are added or replaced. A null text has no words. Rows that share a ``doc_id`` are one document, so
    they don't repeat each other; a row without one keeps all its words. Passages are told apart by 128-bit hashes.
    """
    bits = filter_bits(docs.count() * BLOCKS_EACH)
    key = docs.schema["doc_id"]
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("row"), "text")

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fill((find_blocks(WordTexts(block), length).anchors for block in text_blocks(batches)), bits)

    twice = docs.sparkSession.sparkContext.broadcast(merged(texts.select("text").mapInArrow(anchors, FILTERS), bits))

    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = WordTexts(block)
            blocks = find_blocks(words, length)
            held = np.flatnonzero(holds(twice.value, blocks.anchors, bits))
            starts, windows = blocks.starts[held], blocks.windows[held]
            of = words.words.text[starts] if len(held) else starts
            rows = block.rows.select(["doc_id", "row"]).take(pa.array(of))
            yield with_arrays(rows, {
                "anchor": pa.array(blocks.anchors[held].view(np.int64)), "start": pa.array(starts - words.first[of]),
                "windows": pa.array(windows),
                "words": pa.array([words.digest(a, a + n + length - 1) for a, n in zip(starts, windows)], pa.binary())})

    place = T.StructType([key, T.StructField("row", T.LongType())])
    number, digest = T.LongType(), T.BinaryType()
    blocks = scratch.write(texts.mapInArrow(shared, with_fields(
        place, {"anchor": number, "start": number, "windows": number, "words": digest})), "blocks")

    # the index: each different block once, with the first document that holds it
    index = scratch.write(blocks.groupBy("anchor", "words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "index")
    split = index.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("anchor", F.lit(True).alias("split"))
    index = index.join(split, "anchor", "left").filter("split OR first < last")
    found = scratch.write(blocks.join(index, ["anchor", "words"]).filter("doc_id > first OR split"), "found")
    factors = found.filter("doc_id > first").select("doc_id", "row", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    def boundary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = WordTexts(block)
            for i, spans in enumerate(block.rows.column("spans").to_pylist()):
                at = np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in spans])
                rows = block.rows.select(["doc_id", "row"]).take(pa.array(np.full(len(at), i)))
                yield with_arrays(rows, {"start": pa.array(at), "words": pa.array(
                    [words.digest(a, a + length) for a in at + words.first[i]], pa.binary())})

    single = found.filter("doc_id = first").groupBy("doc_id", "row").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    single = scratch.write(single, "boundary-blocks")
    windows = scratch.write(texts.join(single, ["doc_id", "row"]).mapInArrow(
        boundary, with_fields(place, {"start": number, "words": digest})), "windows")
    firsts = windows.groupBy("words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    singles = windows.join(firsts, "words").filter("doc_id > first").select("doc_id", "row", "start", (F.col("start") + length).alias("end"))

    row, spans = _unused("row", docs.columns), _unused("spans", docs.columns)
    cuts = factors.unionByName(singles).groupBy("doc_id", F.col("row").alias(row)).agg(
        F.collect_list(F.struct("start", "end")).alias(spans))
    cuts = scratch.write(cuts, "cuts")  # once written its size is known: while it is small no text is shuffled

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, kept, gone = WordTexts(block), [], np.zeros(len(block), np.int64)
            counts = np.diff(words.first)
            for i, found in enumerate(block.rows.column(spans).to_pylist()):
                first, edges = words.first[i], np.zeros(counts[i] + 1, np.int64)
                for span in found or ():
                    edges[span["start"]] += 1
                    edges[span["end"]] -= 1
                stay = np.cumsum(edges[:-1]) == 0
                turns = np.flatnonzero(np.diff(np.concatenate([[0], stay, [0]]))) + first
                gone[i] = counts[i] - stay.sum()
                kept.append(b" ".join(words.data[words.starts[a] : words.ends[b - 1]] for a, b in zip(turns[::2], turns[1::2])))
            rows = block.rows.drop_columns([row, spans])
            yield with_arrays(rows, {"text": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(counts),
                                     "n_removed": pa.array(gone)})

    keyed = docs.withColumn(row, F.xxhash64("text"))
    return keyed.join(cuts, ["doc_id", row], "left").mapInArrow(cut, with_fields(docs.schema, COUNTS))
