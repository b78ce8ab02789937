"""Append order lines from the cart stream, each cart exactly once.

A streaming aggregation by cart id keeps each cart's first-arriving copy,
with the times of the first and the latest micro-batch that brought the id.
Of the ids that a micro-batch carries, those whose two times are equal are new
and the rest are repeats. The state is partitioned by cart id across
executors, held in RocksDB so that it may outgrow their memory, and
checkpointed with the source offsets. Each micro-batch therefore only touches
the ids it carries, however long the stream has run, and a restart neither
loses nor repeats a cart. The new carts become lines by the batch rules (``fact_lines``) in ``foreachBatch``, numbered
after the largest line id stored so far, and written through an
epoch-logged sink, so a replayed micro-batch adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstar.operators.carts import FACT_COLUMNS, fact_lines
from shopstar.operators.keys import dense_index
from shopstar.streaming.sinks import EpochTable

LINE_SCHEMA = (
    "order_line_id BIGINT, order_id BIGINT, line_no INT, date_key INT, user_key BIGINT, product_key BIGINT, order_date DATE, "
    "quantity SMALLINT, unit_price DECIMAL(10,2), discount_pct DECIMAL(5,2), discount_amt DECIMAL(10,2), "
    "net_price DECIMAL(10,2), revenue DECIMAL(12,2)"
)
CART_LINES = "array<struct<productId: bigint, quantity: int>>"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_carts(carts_stream: DataFrame) -> DataFrame:
    """The stream of carts at their first arrival: one row per cart id, ever."""
    arrival = F.struct(F.col("extracted_at").isNull(), "extracted_at")  # copies without a time come last
    micro_batch = F.current_timestamp()  # one value for a whole micro-batch, and the same when it is replayed
    ids = carts_stream.withColumn("_ran", micro_batch).groupBy("id").agg(
        F.min_by(F.struct("userId", "date", "products", "batch_id", "extracted_at"), arrival).alias("cart"),
        F.min("_ran").alias("first_ran"), F.max("_ran").alias("last_ran"))
    return ids.where(F.col("first_ran") == F.col("last_ran")).select(
        "id", "cart.userId", "cart.date", F.to_json("cart.products").alias("products_json"), "cart.batch_id",
        "cart.extracted_at")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's own choice holds again afterwards."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


class FactAppender:
    """The ``foreachBatch`` handler turning new carts into fact lines."""

    def __init__(self, sink_dir: str, dim_user: DataFrame, dim_product: DataFrame):
        spark = dim_user.sparkSession
        self.lines = EpochTable(spark, f"{sink_dir}/lines", LINE_SCHEMA)
        self.dim_user = dim_user
        self.dim_product = dim_product

    def __call__(self, arrivals: DataFrame, epoch: int) -> None:
        """Turn one micro-batch of first arrivals into lines; a committed epoch is skipped."""
        if self.lines.committed(epoch):
            return
        carts = arrivals.select("id", "userId", "date", F.from_json("products_json", CART_LINES).alias("products"),
                                "batch_id").persist(StorageLevel.MEMORY_AND_DISK)
        # lines read the carts twice, and numbering the lines; kept, they pass through the state store once
        lines = fact_lines(carts, self.dim_user, self.dim_product).persist(StorageLevel.MEMORY_AND_DISK)
        numbered = dense_index(lines, ["order_id", "line_no"], "order_line_id", start=self.lines.last_id() + 1)
        self.lines.write(numbered.select(*FACT_COLUMNS), epoch, numbered="order_line_id")
        lines.unpersist()
        carts.unpersist()

    def read(self) -> DataFrame:
        """All appended lines."""
        return self.lines.read()


def start_fact_append(carts_stream: DataFrame, dim_user: DataFrame, dim_product: DataFrame, sink_dir: str,
                      checkpoint: str, available_now: bool = True) -> tuple[StreamingQuery, FactAppender]:
    """Start the stream; the checkpoint holds source progress across restarts."""
    appender = FactAppender(sink_dir, dim_user, dim_product)
    writer = new_carts(carts_stream).writeStream.outputMode("update").foreachBatch(appender)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(carts_stream.sparkSession):
        return writer.start(), appender
