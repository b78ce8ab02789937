"""Token ids in compressed files that answer queries without being unpacked.

A shard of documents in ascending ``doc_id`` order is stored as one wavelet
matrix: a plane of bits for each bit of an id, each plane sorted by the bits
above it, with counts of set bits at regular steps. One file gives the token at
a position, how often a token occurs up to a position, and where its k-th
occurrence is, each in as many steps as an id has bits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.textblocks import text_blocks
from shopstar.llm.tokens import BLOCK_BYTES, encode_block, load_tokenizer, with_end

STEP = 4096  # bits between two stored counts
SHARD = ("part int, shard bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
         "zeros array<bigint>, planes array<binary>, counts array<binary>")


@dataclass
class WaveletMatrix:
    """``planes[l]`` holds bit ``len(planes) - 1 - l`` of every id, packed; zeros first in the next plane."""

    size: int
    zeros: list[int]
    planes: list[bytes]
    counts: list[bytes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        matrix = cls(len(ids), [], [], [])
        for level in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            bits = (ids >> np.uint32(level)) & np.uint32(1) == 1
            sums = np.add.reduceat(bits, np.arange(0, len(bits), STEP), dtype=np.int64) if len(bits) else bits
            matrix.planes.append(np.packbits(bits).tobytes())
            matrix.counts.append((np.cumsum(sums) - sums).astype("<u4").tobytes())
            matrix.zeros.append(int(len(bits) - bits.sum()))
            ids = np.concatenate([ids[np.flatnonzero(~bits)], ids[np.flatnonzero(bits)]])
        return matrix

    def _bits(self, level: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Bits from ``first``, a multiple of 8, up to ``last``."""
        last = self.size if last is None else last
        raw = np.frombuffer(self.planes[level], np.uint8)[first // 8 : -(-last // 8)]
        return np.unpackbits(raw, count=last - first).astype(bool)

    def _ones(self, level: int, position: int) -> int:
        """Set bits before ``position``."""
        block = min(position // STEP, len(self.counts[level]) // 4 - 1)
        if block < 0:
            return 0
        before = int(np.frombuffer(self.counts[level], "<u4")[block])
        return before + int(self._bits(level, block * STEP, position).sum())

    def ids(self) -> np.ndarray:
        """All ids in their order."""
        ids = np.zeros(self.size, np.uint32)
        for level in reversed(range(len(self.planes))):
            bits, above = self._bits(level), np.empty_like(ids)
            above[np.flatnonzero(~bits)] = ids[: self.zeros[level]]
            above[np.flatnonzero(bits)] = ids[self.zeros[level] :] | np.uint32(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids

    def token(self, position: int) -> int:
        """The id at a position."""
        found = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, position)
            bit = bool(self._bits(level, position // 8 * 8, position + 1)[-1])
            position = self.zeros[level] + ones if bit else position - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, position: int) -> tuple[int, int]:
        first, last = 0, position
        for level in range(len(self.planes)):
            a, b = self._ones(level, first), self._ones(level, last)
            if token >> (len(self.planes) - 1 - level) & 1:
                first, last = self.zeros[level] + a, self.zeros[level] + b
            else:
                first, last = first - a, last - b
        return first, last

    def count(self, token: int, position: int | None = None) -> int:
        """How often a token occurs before ``position``, or at all."""
        if token >> len(self.planes):
            return 0
        first, last = self._range(token, self.size if position is None else position)
        return last - first

    def occurrence(self, token: int, k: int) -> int:
        """The position of the k-th occurrence, from 0; -1 if there are fewer."""
        if not 0 <= k < self.count(token):
            return -1
        position = self._range(token, self.size)[0] + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            position = self._select(level, bit, position - self.zeros[level] * bit)
        return position

    def _select(self, level: int, bit: int, k: int) -> int:
        """Where the k-th bit of this value lies."""
        before = np.frombuffer(self.counts[level], "<u4").astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * STEP - before
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = self._bits(level, block * STEP, min(self.size, (block + 1) * STEP))
        return block * STEP + int(np.flatnonzero(bits == bool(bit))[k - before[block]])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Writes all texts, each closed with ``end_id``, as one file per shard, in ascending ``doc_id`` order.

    A null text counts as empty. Rows without a ``doc_id`` come first; rows that
    share one keep together. A shard takes the documents of about 12 MB of text.
    """

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = load_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        for k, block in enumerate(text_blocks(batches, limit=BLOCK_BYTES)):
            ids, edges = with_end(*encode_block(tokenizer, block), end_id)
            matrix = WaveletMatrix.build(ids)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "shard": k, "n_tokens": len(ids), "doc_ids": block.rows.column("doc_id").to_pylist(),
                "lengths": np.diff(edges).tolist(), "zeros": matrix.zeros, "planes": matrix.planes,
                "counts": matrix.counts}], schema=_arrow_schema())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(build, SHARD).write.option("compression", "zstd").option("maxRecordsPerFile", 1)
    files.parquet(path)


def _arrow_schema() -> pa.Schema:
    many = {"doc_ids": pa.int64(), "lengths": pa.int64(), "zeros": pa.int64(), "planes": pa.binary(),
            "counts": pa.binary()}
    return pa.schema([("part", pa.int32()), ("shard", pa.int64()), ("n_tokens", pa.int64())]
                     + [(name, pa.list_(kind)) for name, kind in many.items()])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``start`` (ids before it in all files), ``n_tokens`` and ``ids_crc32``."""
    shards = spark.read.schema(SHARD).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("shard_start"))
    starts = starts.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("at"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                raw = memoryview(WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["counts"]).ids()
                                 .astype("<u4").tobytes())
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "shard": pa.array([row["shard"]] * len(ends), pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(ends - lengths),
                    "n_tokens": pa.array(lengths), "ids_crc32": pa.array(crcs, pa.int64())})

    documents = shards.mapInArrow(
        read, "part int, shard bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return documents.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
