"""Packs tokenized documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into pieces; the pieces are placed by
the sum-of-squares rule: each goes where the squared counts of open sequences
per size of gap come out smallest. That keeps the gaps varied, so later pieces
find one that fits. Longest pieces go first. Sequences that still have room at
the end give up their pieces, which then go where the least room is left.

Only a piece's id, position and length are shuffled, not its tokens. Each Spark
partition packs its own pieces, a fixed number at a time; with thousands of
pieces the space lost is about a thousandth.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.textblocks import text_blocks
from shopstar.llm.tokens import encode_block, load_tokenizer, with_end

#: Pieces packed together; more lose less room, at about 300 bytes of memory each.
TOGETHER = 500_000
#: Sequences with more than this share of them empty are filled anew.
ROOMY = 1 / 32
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                  keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, one row each.

    Every text is encoded whole and closed with ``end_id``; a null or empty text
    is that one token. Only the first piece of a longer document may be short.
    ``keep_ids`` adds the column ``ids``, the tokens as little-endian 32-bit
    integers. Repeated rows are documents of their own.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for block in text_blocks(batches, limit=4 << 20):
            ids, edges = with_end(*encode_block(tokenizer, block), end_id)
            sizes = np.diff(edges)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(block)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            # counted from the document's end, all pieces but the first are full
            stop = sizes[row] - (pieces[row] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            raw = memoryview(ids.astype("<u4").tobytes())
            spans = [raw[4 * a : 4 * b] for a, b in zip(edges[row] + start, edges[row] + stop)]
            out = {"doc_id": block.rows.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                   "start": pa.array(start), "length": pa.array(stop - start),
                   "ids_crc32": pa.array([zlib.crc32(s) for s in spans], pa.int64())}
            if keep_ids:
                out["ids"] = pa.array([bytes(s) for s in spans], pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids binary" * keep_ids)


def place(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """The sequence number and offset of each piece, in the order given.

    ``weight[g]`` is what one more sequence with a gap of g adds to the sum of
    squares; a full sequence adds nothing. Ties go to the smallest gap.
    """
    count = np.zeros(capacity + 1, np.int64)
    weight = np.ones(capacity + 1, np.int64)
    weight[0] = 0
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences = 0
    for size in lengths:
        gap = capacity  # a new sequence
        if size < capacity:
            change = np.where(count[size:capacity] > 0, weight[: capacity - size] - weight[size:capacity] + 2,
                              np.iinfo(np.int64).max)
            best = int(change.argmin())
            if change[best] <= weight[capacity - size]:
                gap = size + best
        if gap < capacity:
            sequence = open_by_gap[gap].pop()
            count[gap] -= 1
            weight[gap] -= 2
        else:
            sequence, sequences = sequences, sequences + 1
        if gap > size:
            open_by_gap[gap - size].append(sequence)
            count[gap - size] += 1
            weight[gap - size] += 2
        yield sequence, capacity - gap


def place_tightly(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """The same by best fit: each piece goes where the least room is left that it fits in."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set if a sequence has a gap of g
    sequences = 0
    for size in lengths:
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            sequence = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, sequence, sequences = capacity, sequences, sequences + 1
        if gap > size:
            open_by_gap[gap - size].append(sequence)
            gaps |= 1 << (gap - size)
        yield sequence, capacity - gap


def arrange(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest first; roomy sequences are filled anew if that saves any."""
    sequence, offset = np.array(list(place(lengths.tolist(), capacity)), np.int64).reshape(-1, 2).T
    roomy = np.bincount(sequence, lengths) < capacity * (1 - ROOMY)
    again = np.flatnonzero(roomy[sequence])
    if len(again):
        anew = np.array(list(place_tightly(lengths[again].tolist(), capacity)), np.int64)
        if anew[:, 0].max() + 1 < roomy.sum():
            sequence[again], offset[again] = anew[:, 0] + len(roomy), anew[:, 1]
    return sequence, offset


def _groups(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``size`` rows; the last one may be smaller."""
    held, rows = [], 0
    for batch in batches:
        while rows + batch.num_rows >= size:
            yield pa.Table.from_batches([*held, batch.slice(0, size - rows)])
            batch, held, rows = batch.slice(size - rows), [], 0
        if batch.num_rows:
            held, rows = [*held, batch], rows + batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def pack(pieces: DataFrame, capacity: int = 1024, together: int = TOGETHER) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the piece's place in that sequence, to rows with a ``length``.

    At most ``together`` pieces are packed at a time, whatever the size of a partition.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for table in _groups(batches, together):
            table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
            sequence, offset = arrange(table["length"].to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(sequence + first))
            yield from table.append_column("offset", pa.array(offset)).to_batches()
            first += int(sequence.max()) + 1

    # in the order of a hash, groups hold pieces of all lengths, and a task that runs again packs alike
    spread = pieces.repartition("doc_id", "piece", "length", "ids_crc32")
    spread = spread.sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece", "length", "ids_crc32")
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return spread.mapInArrow(pack_partition, f"{names}, sequence_id bigint, offset bigint")
