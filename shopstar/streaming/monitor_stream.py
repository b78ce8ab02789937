"""Quality counts per extraction run of the cart stream, with alerts.

For each run: rows, repeats (rows of a cart id seen in an earlier run, plus
all but one of equal rows within the run), rows without a valid user, empty
carts and lines with a NULL, zero or negative quantity. Cart ids already
seen are kept in an epoch-logged table, so the counts survive restarts and
a replayed micro-batch is not counted twice. A run with any non-zero count
raises an alert through the ``alert`` callback, which logs a warning by
default. It is called before the counts are stored: after a stop an alert may
come twice, but none is lost.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstar.streaming.sinks import EpochTable

MONITOR_SCHEMA = ("batch_id BIGINT, rows BIGINT, repeat_rows BIGINT, no_user BIGINT, empty_carts BIGINT, "
                  "bad_quantity_lines BIGINT")
FIRST_SEEN_SCHEMA = "id BIGINT, first_batch_id BIGINT"
LOG = logging.getLogger(__name__)
COUNTS = ["repeat_rows", "no_user", "empty_carts", "bad_quantity_lines"]


def log_alert(counts: dict) -> None:
    LOG.warning("cart run %s: %s", counts["batch_id"], {name: counts[name] for name in COUNTS if counts[name]})


def run_counts(carts: DataFrame, first_seen: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Per run counts of a set of cart rows, given ids first seen in earlier micro-batches."""
    per_row = carts.join(user_ids.select(F.col("id").alias("userId"), F.lit(True).alias("_known")),
                         "userId", "left").select(
        "id", "batch_id",
        (F.col("userId").isNull() | F.col("_known").isNull()).alias("_no_user"),
        (F.coalesce(F.size("products"), F.lit(0)) <= 0).alias("_empty"),
        F.coalesce(F.size(F.filter("products", lambda e: F.coalesce(e["quantity"], F.lit(0)) <= 0)),
                   F.lit(0)).alias("_bad_lines"),
    )
    earliest_here = carts.groupBy("id").agg(F.min("batch_id").alias("_here"))
    firsts = earliest_here.join(first_seen, "id", "left").select(
        "id", F.least(F.coalesce("first_batch_id", "_here"), "_here").alias("_first"))
    per_id_run = per_row.groupBy("id", "batch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_no_user").alias("_no_user"),
        F.count_if("_empty").alias("_empty"), F.sum("_bad_lines").alias("_bad"))
    tagged = per_id_run.join(firsts, "id").withColumn(
        "_repeats", F.when(F.col("batch_id") == F.col("_first"), F.col("_n") - 1).otherwise(F.col("_n")))
    return tagged.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum("_repeats").cast("bigint").alias("repeat_rows"),
        F.sum("_no_user").cast("bigint").alias("no_user"),
        F.sum("_empty").cast("bigint").alias("empty_carts"),
        F.sum("_bad").cast("bigint").alias("bad_quantity_lines"),
    )


class QualityMonitor:
    def __init__(self, sink_dir: str, user_ids: DataFrame, alert: Callable[[dict], None] = log_alert):
        spark = user_ids.sparkSession
        self.counts = EpochTable(spark, f"{sink_dir}/runs", MONITOR_SCHEMA)
        self.first_seen = EpochTable(spark, f"{sink_dir}/first_seen", FIRST_SEEN_SCHEMA)
        self.user_ids = user_ids.select("id").distinct()
        self.alert = alert

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        counts_done, seen_done = self.counts.committed(epoch), self.first_seen.committed(epoch)
        if counts_done and seen_done:
            return
        carts = batch.select("id", "userId", "products", "batch_id").persist()
        seen = self.first_seen.read().select("id", "first_batch_id")
        if not counts_done:
            counts = run_counts(carts, seen, self.user_ids).persist()
            for row in counts.collect():  # one row per extraction run of the micro-batch
                if any(row[c] for c in COUNTS):
                    self.alert(row.asDict())
            self.counts.write(counts, epoch)
            counts.unpersist()
        new_ids = carts.groupBy("id").agg(F.min("batch_id").alias("first_batch_id")).join(seen, "id", "left_anti")
        self.first_seen.write(new_ids, epoch)
        carts.unpersist()

    def read(self) -> DataFrame:
        return self.counts.read()


def start_quality_monitor(carts_stream: DataFrame, user_ids: DataFrame, sink_dir: str, checkpoint: str,
                          alert: Callable[[dict], None] = log_alert,
                          available_now: bool = True) -> tuple[StreamingQuery, QualityMonitor]:
    monitor = QualityMonitor(sink_dir, user_ids, alert)
    writer = carts_stream.writeStream.foreachBatch(monitor).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), monitor
