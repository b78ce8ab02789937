"""Splits a corpus into shards of nearly equal size that never part equal texts.

Texts are hashed into an ordered row of groups; a shard is a run of groups. The
smallest capacity that suffices is found by binary search: a capacity is
feasible if filling one shard after the other needs no more shards than asked
for. Only the groups' sizes, at most 65,536 numbers, reach the Spark driver.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.scratch import Scratch

GROUPS = 1 << 16


def shards_needed(ends: Sequence[int], capacity: int, first: int = 0) -> int:
    """Shards that hold the groups from ``first`` on, filled one after the other; ``ends`` are running totals."""
    shards = 0
    while first < len(ends):
        first = bisect_right(ends, (ends[first - 1] if first else 0) + capacity)
        shards += 1
    return shards


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least size of the largest shard over all ways to cut the sizes into ``shards`` runs."""
    ends = list(accumulate(sizes))
    low, high = max(sizes, default=0), ends[-1] if ends else 0
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut(sizes: Sequence[int], shards: int) -> list[int]:
    """Where each shard after the first starts.

    No shard exceeds the smallest capacity. Within it, each takes as near to an
    even share of what is left as lets the later shards hold the rest.
    """
    ends, capacity, starts, first = list(accumulate(sizes)), smallest_capacity(sizes, shards), [], 0
    for left in range(shards, 1, -1):
        done = ends[first - 1] if first else 0
        most = bisect_right(ends, done + capacity)
        even = bisect_right(ends, done + (ends[-1] - done) / left) if ends else 0
        near = [k for k in (even, even + 1) if first <= k <= most and shards_needed(ends, capacity, k) <= left - 1]
        share = done + ((ends[-1] - done) / left if ends else 0)
        first = min(near, key=lambda k: abs((ends[k - 1] if k else 0) - share), default=most)
        starts.append(first)
    return starts


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    A row's size is the UTF-8 length of its text plus 1; a null text is taken as
    empty. Slots number the rows of a shard from 0 without gaps. With fewer
    distinct texts than shards, some shards stay empty.
    """
    scratch = Scratch(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = scratch.write(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
        F.spark_partition_id().alias("part")), "sizes")

    sizes = [0] * GROUPS
    for group, size in rows.groupBy("group").agg(F.sum("size")).toLocalIterator():
        sizes[group] = size
    starts = F.array(*map(F.lit, cut(sizes, shards)))
    placed = rows.withColumn("shard", F.size(F.filter(starts, lambda start: start <= F.col("group"))))

    # rows are numbered within the parts in which they were read, so no shard is sorted as a whole
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    numbered = placed.withColumn("slot", F.row_number().over(within) - 1)
    return numbered.join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("offset")).alias("slot"))
