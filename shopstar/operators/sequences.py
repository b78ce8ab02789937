"""Numbering and previous-row lookups within groups of any size.

A window ``partitionBy(group)`` puts a whole group into one task; with one
customer placing a tenth of all carts that task would sort a tenth of the
data. Here rows are numbered globally in (group, order) order with
``dense_index`` (range partitioned, so a hot group spans many tasks); a
row's sequence within its group is its global position minus the group's
first position, and its predecessor is the row at position - 1. Both
lookups are joins on unique or group-sized keys, never a large window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators.keys import dense_index


def sequence_within(df: DataFrame, group_col: str, order_cols: Sequence[str], seq_col: str,
                    previous: Sequence[str] = ()) -> DataFrame:
    """Add ``seq_col`` (1, 2, ... within each group, in ``order_cols`` order)
    and ``prev_<c>`` for each column in ``previous`` (NULL for a group's
    first row). (group, order_cols) must be unique."""
    numbered = dense_index(df, [group_col, *order_cols], "_gpos")
    firsts = numbered.groupBy(group_col).agg(F.min("_gpos").alias("_gfirst"))
    out = numbered.join(firsts, group_col, "inner").withColumn(
        seq_col, (F.col("_gpos") - F.col("_gfirst") + 1).cast("int"))
    if previous:
        prev = numbered.select(
            (F.col("_gpos") + 1).alias("_gpos"),
            F.col(group_col).alias("_prev_group"),
            *[F.col(c).alias(f"_prev_{c}") for c in previous],
        )
        out = out.join(prev, "_gpos", "left")
        same = F.col("_prev_group") == F.col(group_col)
        for c in previous:
            out = out.withColumn(f"prev_{c}", F.when(same, F.col(f"_prev_{c}")))
        out = out.drop("_prev_group", *[f"_prev_{c}" for c in previous])
    return out.drop("_gpos", "_gfirst")
