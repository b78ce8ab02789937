"""Order lines that wait for their user or product, kept between runs until both have arrived.

A daily load meets carts of users and products that the feeds haven't delivered
yet. Their lines stay in the table ``waiting_lines`` and are handed over by the run
that brings what they lack, so no sale is lost and none is loaded twice. The first
run of every id seen is kept in side tables; so each call reads only the new runs of
the feeds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.sources.feeds import Feeds
from shopstar.storage.warehouse import WarehouseStore

WAITING = "waiting_lines"
HANDED_OVER = "handed_over_lines"
RUNS = "waiting_runs"
SEEN = "id BIGINT, run BIGINT"
LINE = ("order_id BIGINT, line_no INT, arrived_batch_id BIGINT, user_id BIGINT, product_id BIGINT, user_run BIGINT, "
        "product_run BIGINT, loaded_batch_id BIGINT")


def _first_seen(store: WarehouseStore, name: str, rows: DataFrame, *fields: str) -> tuple[DataFrame, DataFrame]:
    """The ids that these runs bring for the first time, with ``fields`` of their first copy, and all ids so far."""
    first = F.min_by(F.struct("batch_id", *fields), "batch_id")
    came = rows.groupBy("id").agg(first.alias("first")).select("id", F.col("first.batch_id").alias("run"),
                                                             *[f"first.{field}" for field in fields])
    known = store.read_rows(f"seen_{name}", SEEN)
    came = store.stage(f"seen_{name}", came.join(known, "id", "left_anti"))
    return came, known.unionByName(came.select("id", "run"))


def _load_runs(store: WarehouseStore, feeds: Feeds, runs: list[int], hand_over: Callable[[DataFrame], None]) -> None:
    new = feeds.where_batch(F.col("batch_id").between(runs[0], runs[-1]))
    new_users, users = _first_seen(store, "users", new.users)
    new_products, products = _first_seen(store, "products", new.products)
    new_carts, _ = _first_seen(store, "carts", new.carts, "userId", "products")

    none = F.lit(None).cast("bigint")
    lines = new_carts.select("id", "run", "userId", F.posexplode("products").alias("place", "item")).select(
        F.col("id").alias("order_id"), (F.col("place") + 1).alias("line_no"), F.col("run").alias("arrived_batch_id"),
        F.col("userId").alias("user_id"), F.col("item.productId").alias("product_id"), none.alias("user_run"),
        none.alias("product_run"), none.alias("loaded_batch_id"))
    if store.exists(WAITING):
        lines = lines.unionByName(store.read(WAITING))
    lines = (lines.join(users.select(F.col("id").alias("user_id"), F.col("run").alias("_user")), "user_id", "left")
             .join(products.select(F.col("id").alias("product_id"), F.col("run").alias("_product")), "product_id", "left")
             .withColumns({"user_run": F.coalesce("user_run", "_user"), "product_run": F.coalesce("product_run", "_product")}))
    ready = F.when(F.col("user_run").isNotNull() & F.col("product_run").isNotNull(),
                   F.greatest("arrived_batch_id", "user_run", "product_run"))
    lines = store.stage(WAITING, lines.withColumn("loaded_batch_id", ready), LINE)

    with store.together():
        for name, came in (("users", new_users), ("products", new_products), ("carts", new_carts)):
            store.append_rows(f"seen_{name}", came.select("id", "run"))
        loaded = lines.where("loaded_batch_id IS NOT NULL")
        store.append_rows(HANDED_OVER, loaded)
        hand_over(loaded)
        store.publish(WAITING, lines.where("loaded_batch_id IS NULL"))
        store.record_batches(RUNS, runs)


def load_waiting_lines(store: WarehouseStore, feeds: Feeds, runs_at_once: int = 1000,
                       hand_over: Callable[[DataFrame], None] = lambda lines: None) -> DataFrame:
    """Apply all runs of the feeds that aren't committed yet, oldest first; every line with the run that loads it.

    ``hand_over`` gets the lines that became complete, each exactly once; what it writes to the store is committed with
    them. Up to ``runs_at_once`` runs are applied by one set of joins, which gives the same as one after the other. A
    cart counts with its first copy. An id that is null never arrives.
    """
    done = store.recorded_batches(RUNS)
    runs = feeds.carts.select("batch_id").union(feeds.users.select("batch_id")).union(feeds.products.select("batch_id"))
    pending = sorted(r[0] for r in runs.distinct().join(done, "batch_id", "left_anti").collect())  # one row a day
    for at in range(0, len(pending), runs_at_once):
        _load_runs(store, feeds, pending[at : at + runs_at_once], hand_over)
    lines = store.read_rows(HANDED_OVER, LINE)
    if store.exists(WAITING):
        lines = lines.unionByName(store.read(WAITING))
    no_user, no_product = F.col("user_run").isNull(), F.col("product_run").isNull()
    missing = F.when(no_user & no_product, "both").when(no_user, "user").when(no_product, "product")
    return lines.select("order_id", "line_no", "arrived_batch_id", "loaded_batch_id", missing.alias("missing"))
