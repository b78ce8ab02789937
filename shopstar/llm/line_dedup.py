"""Removes lines that many documents share, keeping each in one document.

Most lines of a corpus are unique, so they should not be shuffled. A first pass
fills two Bloom filters with line hashes; a second lets only lines that may
repeat go on. Those are grouped exactly, the smallest ``doc_id`` keeps the line
and every other document drops it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.llm.repeats import FILTERS, fill, filter_bits, holds, merged
from shopstar.llm.scratch import Scratch
from shopstar.llm.textblocks import LOWER, SPACE, Block, Words, hash_words, text_blocks, with_arrays, with_fields

FREQUENT = 100_000  # lines that are broadcast at most
LINES_EACH = 16  # lines expected per document, for the size of the filters
COUNTS = {"text": T.StringType(), "n_lines": T.LongType(), "n_dropped": T.LongType()}


def line_keys(block: Block, shortest: int) -> Words:
    """Lines without white space at their ends, of at least ``shortest`` characters."""
    breaks = np.flatnonzero(block.data == 10)
    begins = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, block.offsets[1:]]))
    solid = np.flatnonzero(~SPACE[block.data])
    first, last = np.searchsorted(solid, begins), np.searchsorted(solid, ends)
    filled = last > first
    starts, ends = solid[first[filled]], solid[last[filled] - 1] + 1
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    long = characters[ends] - characters[starts] >= shortest
    starts, ends = starts[long], ends[long]
    return Words(starts, ends, np.searchsorted(block.offsets, starts, "right") - 1)


def _digest(data: np.ndarray, start: int, end: int) -> bytes:
    return hashlib.blake2b(LOWER[data[start:end]], digest_size=16).digest()


def drop_repeated_lines(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """All rows and columns of ``docs``; ``text`` loses repeated lines, ``n_lines`` and ``n_dropped`` are added.

    Lines compare without white space at their ends and with A-Z lower-cased;
    those of under ``shortest`` characters always stay. A line that at least two
    documents hold stays in the smallest ``doc_id`` only, there as often as it
    occurs. Null text counts as one empty line. Rows that share a ``doc_id`` are
    one document; a row without one is left as it is. Lines are told apart by
    128-bit hashes. Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    scratch = Scratch(docs.sparkSession)
    bits = filter_bits(docs.count() * LINES_EACH)
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fill((hash_words(block, line_keys(block, shortest)) for block in text_blocks(batches)), bits)

    twice = docs.sparkSession.sparkContext.broadcast(merged(texts.mapInArrow(hashes, FILTERS), bits))

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            lines = line_keys(block, shortest)
            held = holds(twice.value, hash_words(block, lines), bits)
            keys = [_digest(block.data, a, b) for a, b in zip(lines.starts[held], lines.ends[held])]
            ids = block.rows.column("doc_id").take(pa.array(lines.text[held]))
            yield pa.RecordBatch.from_pydict({"line": pa.array(keys, pa.binary()), "doc_id": ids})

    suspected = scratch.write(texts.mapInArrow(suspects, T.StructType([T.StructField("line", T.BinaryType()),
                                                                       texts.schema["doc_id"]])), "suspected")
    repeated = suspected.groupBy("line").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"),
                                             F.count("*").alias("times")).filter("keeper < last").drop("last")
    repeated = scratch.write(repeated, "repeated")
    # All holders of a very frequent line would meet in one task. At most FREQUENT lines can be that frequent, so
    # these are broadcast, and only the others shuffle.
    often = F.col("times") > max(10_000, suspected.count() // FREQUENT)
    marked = suspected.join(F.broadcast(repeated.filter(often).drop("times")), "line", "left")
    others = marked.filter("keeper IS NULL").drop("keeper").join(repeated.filter(~often).drop("times"), "line")
    lines = max(docs.columns, key=len) + "_lines"  # longer than any column, so it clashes with none
    dropped = marked.filter("keeper IS NOT NULL").unionByName(others).filter("doc_id > keeper")
    dropped = dropped.groupBy("doc_id").agg(F.collect_set("line").alias(lines))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            starts = np.zeros(len(block), np.int64)
            np.add.at(starts, np.searchsorted(block.offsets, np.flatnonzero(block.data == 10), "right") - 1, 1)
            counts, texts, gone = starts + 1, [], np.zeros(len(block), np.int64)
            for i, drop in enumerate(block.rows.column(lines).to_pylist()):
                text = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes()
                if drop:
                    kept = [x for x in text.split(b"\n") if _key(x) not in drop]
                    gone[i], text = counts[i] - len(kept), b"\n".join(kept)
                texts.append(text)
            rows = block.rows.drop_columns([lines])
            yield with_arrays(rows, {"text": pa.array(texts, pa.binary()).cast(pa.string()),
                                     "n_lines": pa.array(counts), "n_dropped": pa.array(gone)})

    return docs.join(dropped, "doc_id", "left").mapInArrow(clean, with_fields(docs.schema, COUNTS))


def _key(line: bytes) -> bytes:
    line = np.frombuffer(line.strip(b" \t\n\v\f\r"), np.uint8)
    return _digest(line, 0, len(line))
