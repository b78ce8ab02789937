"""How the filters of a cleaning step work together: what each removes in every order they could run in.

Documents are read as a stream of files. Each gets a mask with a bit for every
filter that it fails, and only counts of masks are kept, so all orders follow from
one reading. One filter rejects repeats: all but the first document of a text. Which
one is first may change while files arrive, so a keyed state holds the first
document of every text so far. When an earlier one comes, the old one's mask is
taken out of the counts and entered again as a repeat.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopstar.llm.scratch import Scratch

FIRST = ["doc_id", "part", "mask", "good", "toxic"]
COUNTED = ["part", "mask", "good", "toxic"]
SEEN = "bucket int, text binary, doc_id bigint, part string, mask int, good int, toxic int, n bigint"
CHANGES = "part string, mask int, good int, toxic int, n bigint"
NO_ID = (1 << 63) - 1  # documents without an id come after all others
TEXTS_EACH = 256       # texts that share a key of the state


def _by_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies of a text within a batch as one row, so a frequent text sends few rows to its key."""
    for rows in batches:
        keys = ["bucket", "text", "part", "mask", "good", "toxic"]
        yield rows.groupby(keys, as_index=False).agg(doc_id=("doc_id", "min"), n=("doc_id", "size"))[
            [c.split()[0] for c in SEEN.split(", ")]]


def changed_counts(held: pd.DataFrame | None, new: pd.DataFrame, repeat: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The first document of each text after ``new`` arrived, and what that changes in the counts of masks."""
    held = new[["text", *FIRST]].head(0) if held is None else held
    ranked = pd.concat([held.assign(old=1), new[["text", *FIRST]].assign(old=0)]).sort_values(
        [*FIRST, "old"], ascending=[True] * len(FIRST) + [False])
    first = ranked.drop_duplicates("text")
    came = first[first.old == 0]
    left = held[held.text.isin(came.text)]
    again = lambda rows: rows.assign(mask=rows["mask"] | repeat)
    changes = pd.concat([again(new), came.assign(n=1), again(came).assign(n=-1), left.assign(n=-1), again(left).assign(n=1)])
    return first[["text", *FIRST]], changes.groupby(COUNTED, as_index=False)["n"].sum()


def _update(repeat: int):
    def update(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
        for new in batches:
            held, changes = changed_counts(held, new, repeat)
            yield changes
        sink = pa.BufferOutputStream()
        table = pa.Table.from_pandas(held, preserve_index=False)
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        state.update((sink.getvalue().to_pybytes(),))

    return update


def count_masks(docs: DataFrame, labels: DataFrame, part: str, filters: dict[str, Column], scratch: Scratch,
                expected: int) -> DataFrame:
    """Documents by ``part``, ``mask`` and label, read from the stream ``docs`` until all its files are done.

    Bit i of a mask tells that the i-th filter rejects the document; the bit after the last one marks a repeated
    text. Copies of a text rank by ``doc_id``, then by part and labels; a null text counts as empty and a null part
    as "". Of several labels of a document the larger counts. ``expected`` is roughly how many texts will come: it
    sets how many keys the state has. A stopped run can be started again on the same folder: the state and the
    counts of a micro-batch are committed once. The state holds about 80 bytes a text; where that outgrows the
    executors' memory, choose the RocksDB state store in the session.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.coalesce(fails, F.lit(False)).cast("int") * (1 << i) for i, fails in enumerate(filters.values())), F.lit(0))
    digest = F.unhex(F.sha2(text, 256))
    seen = docs.withColumn("text", text).select(
        F.col("doc_id").alias("_doc"), F.coalesce(F.col(part), F.lit("")).alias("part"), mask.alias("mask"), digest.alias("text"))
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    buckets = max(1, expected // TEXTS_EACH)
    seen = seen.join(known, F.col("_doc") == F.col("doc_id"), "left").select(
        F.pmod(F.xxhash64("text"), F.lit(buckets)).cast("int").alias("bucket"), "text",
        F.coalesce("_doc", F.lit(NO_ID)).alias("doc_id"), "part", "mask",
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    changes = seen.mapInPandas(_by_text, SEEN).groupBy("bucket").applyInPandasWithState(
        _update(1 << len(filters)), CHANGES, "held binary", "update", GroupStateTimeout.NoTimeout)

    counts = f"{scratch.path}/mask-counts"

    def keep(batch: DataFrame, number: int) -> None:
        batch.groupBy(*COUNTED).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{counts}/batch={number}")

    spark = scratch.spark
    query = (changes.writeStream.foreachBatch(keep).outputMode("update").trigger(availableNow=True)
             .option("checkpointLocation", f"{scratch.path}/mask-stream").start())
    query.awaitTermination()
    if not query.lastProgress:  # no files, so no batch either
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(counts).groupBy(*COUNTED).agg(F.sum("n").alias("n"))


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """Per part, order of the filters and step, what the step removes; ``letters`` name the bits of the masks.

    ``redundant`` documents fail the step's filter but were gone before, ``unique_fails`` fail no other filter, and
    ``shapley`` is what the filter removes over all orders together.
    """
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    steps = [("".join(order), i + 1, bits[order[i]], sum(bits[c] for c in order[:i]))
             for order in itertools.permutations(letters) for i in range(len(letters))]
    # what a step does depends on its filter and on the set of filters before it, not on their order
    cases = sorted({(bit, before) for _, _, bit, before in steps})
    rank = F.explode(F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(p).alias("before")) for b, p in cases])).alias("case")
    m, bit, before, n = F.col("mask"), F.col("case.bit"), F.col("case.before"), F.col("n")
    fails, gone = m.bitwiseAND(bit) != 0, m.bitwiseAND(before) != 0
    total = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("bigint")
    done = counts.select("*", rank).groupBy("part", bit.alias("bit"), before.alias("before")).agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(m == bit).alias("unique_fails"), total(fails & ~gone & (F.col("good") == 1)).alias("good_lost"),
        total(fails & ~gone & (F.col("toxic") == 1)).alias("toxic_lost"))
    size = F.bit_count("before")
    orders = F.element_at(F.array(*[F.lit(math.factorial(k) * math.factorial(len(letters) - 1 - k)) for k in range(len(letters))]),
                          size + 1)
    value = done.groupBy("part", "bit").agg(F.sum(F.col("removed") * orders).cast("bigint").alias("shapley"))
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, bit int, before int")
    return done.join(value, ["part", "bit"]).join(F.broadcast(steps), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
