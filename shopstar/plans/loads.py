"""Loading the warehouse: upserts, appends, staged publishes and the batch load.

Each job writes into a ``WarehouseStore`` and returns what it reads back, so
the result reflects the stored tables, not the plan that produced them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.money import narrow
from shopstar.operators import quality
from shopstar.operators.carts import FACT_COLUMNS, LINE_FIELDS, dedupe_carts, fact_lines, with_line_ids
from shopstar.operators.dimensions import (
    CALENDAR_END, CALENDAR_START, DIM_PRODUCT_COLUMNS, DIM_USER_COLUMNS, build_dim_date, build_dim_product,
    build_dim_user, product_keys, product_rows_wide, user_keys, user_rows_wide,
)
from shopstar.session import checkpoint_dir
from shopstar.sources.api import logged_feeds
from shopstar.sources.feeds import Feeds
from shopstar.storage.warehouse import TABLE_DDL, WarehouseStore, order_month, upsert

USER_UPDATES = ["email", "city", "phone"]
PRODUCT_UPDATES = ["price", "rating", "rating_count"]
TABLES = ["dim_date", "dim_user", "dim_product", "fact_orders"]


def fresh_store(spark: SparkSession, name: str) -> WarehouseStore:
    """A new, empty warehouse folder under the session's shared checkpoint folder."""
    return WarehouseStore(spark, f"{checkpoint_dir(spark)}/shopstar-{name}-{uuid.uuid4().hex[:12]}")


def _merge_dimension(store: WarehouseStore, table: str, batch_rows: DataFrame, key: str, surrogate: str,
                     updates: list[str], columns: list[str]) -> DataFrame:
    staged = store.stage(table, batch_rows)
    target = store.read(table)
    merged = upsert(target, staged, key, surrogate, updates, ["first_batch_id", key])
    log = store.stage(f"{table}_merge", merged)
    store.publish(table, log.select(*columns))
    return store.read(table).join(log.select(key, "action"), key, "inner").select(*columns, "action")


def upsert_dim_user(store: WarehouseStore, users: DataFrame, cutoff: int) -> DataFrame:
    """Publish the dimension of users before ``cutoff``, then merge the later batch into it."""
    store.publish("dim_user", build_dim_user(users.where(F.col("batch_id") < cutoff)))
    batch = user_rows_wide(users.where(F.col("batch_id") >= cutoff))
    return _merge_dimension(store, "dim_user", batch, "user_id", "user_key", USER_UPDATES, DIM_USER_COLUMNS)


def upsert_dim_product(store: WarehouseStore, products: DataFrame, cutoff: int) -> DataFrame:
    """Publish the dimension of products before ``cutoff``, then merge the later batch into it."""
    store.publish("dim_product", build_dim_product(products.where(F.col("batch_id") < cutoff)))
    batch = product_rows_wide(products.where(F.col("batch_id") >= cutoff))
    return _merge_dimension(store, "dim_product", batch, "product_id", "product_key", PRODUCT_UPDATES,
                            DIM_PRODUCT_COLUMNS)


def append_fact_orders(store: WarehouseStore, feeds: Feeds, cutoff: int) -> DataFrame:
    """Append the lines of carts kept before ``cutoff``, then the later ones under batch ``cutoff``."""
    kept_carts = dedupe_carts(feeds.carts, fields=LINE_FIELDS)
    lines = fact_lines(kept_carts, user_keys(feeds.users), product_keys(feeds.products), cart_cols=["batch_id"])
    lines = store.stage("lines", lines.drop("product_id"))  # read by both appends
    store.create_missing()
    target = store.append_fact(lines.where(F.col("batch_id") < cutoff))
    n = target.count()
    store.append_fact(lines.where(F.col("batch_id") >= cutoff), batch_id=cutoff)
    return store.read("fact_orders").select(
        "order_line_id", "order_id", "line_no",
        F.when(F.col("order_line_id") <= n, "target").otherwise("appended").alias("origin"))


def fact_layout(store: WarehouseStore, lines: DataFrame) -> DataFrame:
    """Write the fact partitioned by order month and report each partition written."""
    store.create_missing()
    store.append_fact(lines)
    stored = store.read("fact_orders").withColumn("order_month", order_month(F.col("order_date")))
    return stored.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    ).orderBy(F.asc_nulls_first("order_month"))


SET_ASIDE = "load_set_aside"


@dataclass
class StagedLoad:
    """A load prepared in staging: what to publish, with the target types, and what was set aside."""

    tables: dict[str, DataFrame]  # as they are to be published; of the fact, the lines to append
    set_aside: DataFrame          # table_name, id, line_no, rule
    lines: DataFrame              # all lines, with unbounded values
    staged_rows: dict[str, int]


def _stage_dimension(store: WarehouseStore, table: str, rows: DataFrame, key: str, surrogate: str,
                     updates: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A batch merged with the stored dimension: all its rows with their keys, the rows to publish, the batch.

    Rows that break a rule carry it in ``rule``. They are not published; a stored row that one of them would
    have updated stays as it is.
    """
    target = store.read(table)
    batch = store.stage(table, rows.withColumn("rule", quality.broken_rule(rows, table)))
    merged = upsert(target, batch.drop("rule"), key, surrogate, updates, ["first_batch_id", key])
    merged = store.stage(f"{table}_merge", merged.join(batch.select(key, "rule"), key, "left"))
    untouched = target.join(merged.where("rule IS NOT NULL"), key, "left_semi")
    kept = merged.where("rule IS NULL").select(*target.columns).unionByName(untouched)
    return merged, store.stage(f"{table}_typed", kept, TABLE_DDL[table]), batch


def stage_load(store: WarehouseStore, feeds: Feeds) -> StagedLoad:
    """Merge the dimensions in staging, resolve the lines against them, and part off rows that break a rule."""
    stored_days, days = store.read("dim_date"), build_dim_date(store.spark)
    dim_date = store.stage("dim_date", stored_days.unionByName(days.join(stored_days, "date_key", "left_anti")),
                           TABLE_DDL["dim_date"])
    users, dim_user, user_batch = _stage_dimension(
        store, "dim_user", user_rows_wide(feeds.users), "user_id", "user_key", USER_UPDATES)
    products, dim_product, product_batch = _stage_dimension(
        store, "dim_product", product_rows_wide(feeds.products), "product_id", "product_key", PRODUCT_UPDATES)

    lines = fact_lines(dedupe_carts(feeds.carts), users.withColumnRenamed("rule", "user_rule"),
                       products.withColumn("price", narrow(F.col("price"), 10, 2)).withColumnRenamed("rule", "product_rule"),
                       user_cols=["user_rule"], product_cols=["product_rule"], wide=True)
    dated_outside = ~F.col("order_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    rule = F.coalesce(F.when(F.col("user_rule").isNotNull(), "set_aside_user"),
                      F.when(F.col("product_rule").isNotNull(), "set_aside_product"),
                      F.when(dated_outside, "foreign_key date_key"), quality.broken_rule(lines, "fact_orders"))
    numbered = with_line_ids(lines.withColumn("rule", rule), start=store.last_line_id() + 1)
    lines = store.stage("fact_orders", numbered.select(*FACT_COLUMNS, "rule"))
    fact = store.stage("fact_orders_typed", lines.where("rule IS NULL"), TABLE_DDL["fact_orders"])

    no_line = F.lit(None).cast("int").alias("line_no")
    parts = [(user_batch, "dim_user", F.col("user_id"), no_line), (product_batch, "dim_product", F.col("product_id"), no_line),
             (lines, "fact_orders", F.col("order_id"), F.col("line_no"))]
    set_aside = [df.where("rule IS NOT NULL").select(F.lit(table).alias("table_name"), row_id.alias("id"), line_no, "rule")
                 for df, table, row_id, line_no in parts]
    return StagedLoad(
        {"dim_date": dim_date, "dim_user": dim_user, "dim_product": dim_product, "fact_orders": fact},
        set_aside[0].unionByName(set_aside[1]).unionByName(set_aside[2]), lines.drop("rule"),
        {"dim_date": days.count(), "dim_user": user_batch.count(), "dim_product": product_batch.count(),
         "fact_orders": lines.count()})


def warehouse_batch_load(store: WarehouseStore, feeds: Feeds, report=print) -> DataFrame:
    """Create missing tables, stage everything, report quality, set bad rows aside, check the rest, publish.

    Rows that break a rule of ``constraint_violations`` are set aside with the rule, and so are the lines of users
    and products set aside. The rest is published by one commit, unless ``constraint_violations`` still finds
    something in it; then every table stays as it was. The quality report is advisory.
    """
    store.create_missing()
    staged = stage_load(store, feeds)
    checks = quality.quality_checks(staged.lines).collect()  # five rows
    report("\n".join(f"{r['check']}: {r['violations']} {r['status']}" for r in checks))
    clean = quality.constraint_violations(*(staged.tables[t] for t in TABLES)).limit(1).count() == 0
    with store.together():
        store.append_rows(SET_ASIDE, staged.set_aside)
        if clean:
            for table in TABLES[:3]:
                store.publish(table, staged.tables[table])
            store.append_fact(staged.tables["fact_orders"], numbered=True)
    rejected = {r["table_name"]: r["count"] for r in staged.set_aside.groupBy("table_name").count().collect()}
    rows = [(t, staged.staged_rows[t], rejected.get(t, 0), clean) for t in TABLES]
    return store.spark.createDataFrame(rows, "table_name STRING, staged_rows BIGINT, rejected_rows BIGINT, published BOOLEAN")


QUARANTINE = "quarantined_bodies"


def load_responses(store: WarehouseStore, responses: DataFrame, report=print) -> None:
    """Build the dimensions and order lines from logged API responses and publish them by one commit.

    Bodies that are no valid JSON array and elements without an id go to the table ``quarantined_bodies`` with their
    endpoint, request and reason. The quality report comes before the commit and is advisory.
    """
    store.create_missing()
    feeds, quarantine = logged_feeds(responses)
    users = store.stage("dim_user", build_dim_user(feeds.users))
    products = store.stage("dim_product", build_dim_product(feeds.products))
    lines = store.stage("fact_orders", fact_lines(dedupe_carts(feeds.carts, fields=LINE_FIELDS), users, products))
    report("\n".join(f"{r['check']}: {r['violations']} {r['status']}" for r in quality.quality_checks(lines).collect()))
    with store.together():
        store.append_rows(QUARANTINE, quarantine)
        store.publish("dim_date", build_dim_date(store.spark))
        store.publish("dim_user", users)
        store.publish("dim_product", products)
        store.append_fact(lines)


def staged_publish(store: WarehouseStore, feeds: Feeds) -> DataFrame:
    """The batch load, reported per table with the version readers now see."""
    result = warehouse_batch_load(store, feeds)
    latest = store.commits().groupBy("table_name").agg(
        F.max("version").alias("version"), F.max_by("rows", "version").alias("committed_rows"))
    return result.join(latest, "table_name", "left").select(
        "table_name", "staged_rows", "rejected_rows", "published", "version", "committed_rows")


def register_views(w_tables: dict[str, DataFrame]) -> None:
    """Expose warehouse tables to SQL under their table names."""
    for name, df in w_tables.items():
        df.createOrReplaceTempView(name)


DEFAULT_WAREHOUSE_SQL = """
SELECT d.year, d.month, COUNT(DISTINCT f.order_id) AS orders, SUM(f.revenue) AS revenue
FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month ORDER BY d.year, d.month
"""
