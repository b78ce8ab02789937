"""Dense, repeatable surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead rows are
range-partitioned on the ordering columns and sorted within each partition;
``monotonically_increasing_id`` then encodes (partition index, position),
and a table with one count per partition (bounded by the partition count,
so safe to broadcast) turns positions into global offsets.

The counts and the numbering must see the same partitions. A range
exchange samples its bounds each time it runs, so the numbered rows are
persisted (memory, spilling to disk) and both branches read that one
materialisation. A lost cached block is recomputed from the same shuffle
output, whose partitioner is fixed, so recovery keeps the numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.session import shuffle_partitions

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def dense_index(df: DataFrame, order_cols: Sequence[str | Column], out_col: str,
                start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start``, ``start+1``, ... in the order of ``order_cols``.

    The ordering must be unique (no ties), which makes the numbering
    independent of input order and partitioning. ``start`` may be a literal
    or a column expression constant over the frame. The explicit partition
    count keeps AQE from coalescing the range partitions, so partition
    indexes stay in key order.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_dense_row", F.monotonically_increasing_id())
        .withColumn("_dense_part", F.shiftright(F.col("_dense_row"), _POSITION_BITS))
        .withColumn("_dense_pos", F.col("_dense_row").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = ranged.groupBy("_dense_part").agg(F.count(F.lit(1)).alias("_dense_n"))
    before = Window.orderBy("_dense_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_dense_part", F.coalesce(F.sum("_dense_n").over(before), F.lit(0)).alias("_dense_off")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_dense_part")
        .withColumn(out_col, (F.col("_dense_off") + F.col("_dense_pos") + start_col).cast("bigint"))
        .drop("_dense_row", "_dense_part", "_dense_pos", "_dense_off")
    )
