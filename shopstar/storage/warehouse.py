"""Parquet warehouse tables with versioned publishes, upserts and appends.

Layout under a warehouse root folder:

* ``{table}/v{n}-{token}/``  one immutable version of a dimension table
* ``fact_orders/load_id={id}/order_month={yyyy-MM}/`` the fact: one folder per
                             append, with a folder per month inside
* ``{log}/load_id={id}/``     rows appended to a side table, such as set-aside rows
* ``_staging/{table}/{token}/`` a batch written with the target types
* ``_commits/``              append-only commit log (Parquet, written by Spark)

A publish writes the new version completely, then appends one commit row.
Readers resolve a table through the commit log, so they see the old or the
new version, never a mix; an append is visible once its ``load_id`` is
committed. Rows of an append that failed before its commit stay invisible.
Changes made inside ``together()`` are committed by one write, all or none.
One writer at a time is assumed, as for any single-writer warehouse job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators.keys import dense_index

COMMIT_SCHEMA = ("table_name STRING, version BIGINT, path STRING, load_id STRING, batch_id BIGINT, "
                 "rows BIGINT, last_line_id BIGINT, committed_at TIMESTAMP_NTZ")

DIM_DATE_DDL = (
    "date_key INT, full_date DATE, year SMALLINT, quarter SMALLINT, month SMALLINT, month_name STRING, "
    "week_of_year SMALLINT, day_of_week SMALLINT, day_name STRING, is_weekend BOOLEAN, "
    "is_month_start BOOLEAN, is_month_end BOOLEAN, is_quarter_end BOOLEAN"
)
DIM_USER_DDL = (
    "user_key BIGINT, user_id BIGINT, username STRING, email STRING, first_name STRING, last_name STRING, "
    "phone STRING, city STRING, street STRING, zipcode STRING, lat DECIMAL(10,6), lng DECIMAL(10,6)"
)
DIM_PRODUCT_DDL = (
    "product_key BIGINT, product_id BIGINT, title STRING, price DECIMAL(10,2), category STRING, "
    "description STRING, image_url STRING, rating DECIMAL(3,1), rating_count INT"
)
ORDER_LINE_DDL = (
    "order_id BIGINT, line_no INT, date_key INT, user_key BIGINT, product_key BIGINT, "
    "order_date DATE, quantity SMALLINT, unit_price DECIMAL(10,2), discount_pct DECIMAL(5,2), "
    "discount_amt DECIMAL(10,2), net_price DECIMAL(10,2), revenue DECIMAL(12,2)"
)
FACT_ORDERS_DDL = f"order_line_id BIGINT, {ORDER_LINE_DDL}"
TABLE_DDL = {"dim_date": DIM_DATE_DDL, "dim_user": DIM_USER_DDL, "dim_product": DIM_PRODUCT_DDL,
             "fact_orders": FACT_ORDERS_DDL}
FACT_STORAGE_DDL = FACT_ORDERS_DDL + ", load_id STRING, order_month STRING"
# Filters over customers and products let a reader skip files that hold none of those it looks for; their size
# adapts to the number of different keys. Order ids need none, since files are sorted by them.
FACT_FILTERS = {"parquet.bloom.filter.adaptive.enabled": "true", "parquet.bloom.filter.enabled#user_key": "true",
                "parquet.bloom.filter.enabled#product_key": "true"}


def _columns(ddl: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in _split_ddl(ddl)]


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, current = [], 0, ""
    for ch in ddl:
        if ch == "," and depth == 0:
            parts.append(current)
            current = ""
            continue
        depth += ch == "(" or ch == "<"
        depth -= ch == ")" or ch == ">"
        current += ch
    parts.append(current)
    return parts


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the table's columns cast to its declared types (values that do
    not fit become NULL; constraint checks run before this)."""
    out = []
    for part in _split_ddl(ddl):
        name, type_name = part.strip().split(" ", 1)
        out.append(F.col(name).try_cast(type_name).alias(name))
    return df.select(*out)


def order_month(order_date: Column) -> Column:
    """yyyy-MM of the order date; NULL dates give a NULL partition."""
    return F.date_format(order_date, "yyyy-MM")


def read_if_written(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass
class WarehouseStore:
    """A warehouse root folder and the session that reads and writes it."""

    spark: SparkSession
    root: str
    _newest: dict[str, dict] | None = None
    _pending: list[tuple] | None = None

    # -- commit log ----------------------------------------------------------------

    @property
    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        return read_if_written(self.spark, COMMIT_SCHEMA, self._commits_path)

    def _latest(self, table: str) -> dict | None:
        """The newest commit of a table. One row per table is read once and then kept up to date."""
        if self._newest is None:
            newest = self.commits().groupBy("table_name").agg(
                F.max_by(F.struct("version", "path"), "version").alias("c"),
                F.max("last_line_id").alias("last_line_id")).select("table_name", "c.*", "last_line_id")
            self._newest = {r["table_name"]: r.asDict() for r in newest.collect()}
        return self._newest.get(table)

    def _next_version(self, table: str) -> int:
        latest = self._latest(table)
        return latest["version"] + 1 if latest else 1

    def _entry(self, table: str, path: str = "", load_id: str | None = None, batch_id: int | None = None, rows: int = -1,
               last_line_id: int | None = None) -> tuple:
        """The next commit row of a table."""
        return (table, self._next_version(table), path, load_id, batch_id, rows, last_line_id, dt.datetime.now())

    def _commit(self, rows: list[tuple]) -> None:
        """Commit now, or at the end of the surrounding ``together()``. One task writes one file, so all or none."""
        for table, version, path, *_, last_line_id, _ in rows:
            before = self._latest(table) or {"last_line_id": None}
            self._newest[table] = {"version": version, "path": path,
                                   "last_line_id": max(last_line_id or 0, before["last_line_id"] or 0)}
        if self._pending is not None:
            self._pending.extend(rows)
        elif rows:
            self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
                self._commits_path)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Changes made inside become visible at once when the block ends, and never if it fails."""
        self._pending = []
        try:
            yield
            rows, self._pending = self._pending, None
            self._commit(rows)
        except BaseException:
            self._pending = self._newest = None
            raise

    def record_batches(self, table: str, batch_ids: list[int]) -> None:
        """Record extraction runs applied to ``table``, one commit row each."""
        self._commit([self._entry(table, batch_id=int(b), rows=0) for b in batch_ids])

    def recorded_batches(self, table: str) -> DataFrame:
        """Batch ids already committed to ``table``."""
        mine = self.commits().where((F.col("table_name") == table) & F.col("batch_id").isNotNull())
        return mine.select("batch_id").distinct()

    def _committed(self, rows: DataFrame, table: str) -> DataFrame:
        loads = self.commits().where(F.col("table_name") == table).select("load_id")
        return rows.join(loads, "load_id", "left_semi")

    # -- tables --------------------------------------------------------------------

    def exists(self, table: str) -> bool:
        return self._latest(table) is not None

    def create_missing(self) -> list[str]:
        """Create every warehouse table that has no committed version yet, empty and typed."""
        created = []
        for table, ddl in TABLE_DDL.items():
            if not self.exists(table):
                if table == "fact_orders":
                    self._commit([self._entry(table, f"{self.root}/{table}")])
                else:
                    self.publish(table, self.spark.createDataFrame([], ddl))
                created.append(table)
        return created

    def read(self, table: str) -> DataFrame:
        """The committed contents of ``table``."""
        if table == "fact_orders":
            return self.read_fact()
        latest = self._latest(table)
        if latest is None:
            raise KeyError(f"table {table} has no committed version")
        reader = self.spark.read.schema(TABLE_DDL[table]) if table in TABLE_DDL else self.spark.read
        return reader.parquet(latest["path"])

    def read_fact(self, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
        """The committed order lines, of a date range (both ends included) if given; other months stay unread."""
        lines = self._stored_fact()
        for day, after in ((date_from, True), (date_to, False)):
            if day is not None:
                month, date = F.col("order_month"), F.col("order_date")
                lines = lines.where((month >= f"{day:%Y-%m}") & (date >= day) if after
                                    else (month <= f"{day:%Y-%m}") & (date <= day))
        return self._committed(lines, "fact_orders").select(*_columns(FACT_ORDERS_DDL))

    def _stored_fact(self) -> DataFrame:
        return read_if_written(self.spark, FACT_STORAGE_DDL, f"{self.root}/fact_orders")

    def append_rows(self, name: str, df: DataFrame) -> None:
        """Append to a side table, such as a report or rows set aside."""
        load_id = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/{name}/load_id={load_id}")
        self._commit([self._entry(name, f"{self.root}/{name}", load_id)])

    def written(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a side table and return these rows as stored."""
        self.append_rows(name, df)
        return self.read_rows(name, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema))

    def read_rows(self, name: str, schema: str) -> DataFrame:
        """The committed rows of a side table."""
        rows = read_if_written(self.spark, f"{schema}, load_id STRING", f"{self.root}/{name}")
        return self._committed(rows, name).drop("load_id")

    def stage(self, name: str, df: DataFrame, ddl: str | None = None) -> DataFrame:
        """Write a batch to its own staging folder and read it back.

        With ``ddl`` the batch is first cast to those declared types. Reading
        the written copy cuts the batch's lineage, so later steps never
        recompute (or re-fetch) it.
        """
        path = f"{self.root}/_staging/{name}/{uuid.uuid4().hex}"
        (conform(df, ddl) if ddl else df).write.parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, table: str, df: DataFrame, batch_id: int | None = None) -> str:
        """Write ``df`` as the next version of a dimension or report table, then commit it."""
        version = self._next_version(table)
        path = f"{self.root}/{table}/v{version}-{uuid.uuid4().hex[:8]}"
        (conform(df, TABLE_DDL[table]) if table in TABLE_DDL else df).write.parquet(path)
        rows = self.spark.read.parquet(path).count()
        self._commit([self._entry(table, path, batch_id=batch_id, rows=rows)])
        return path

    def _write_fact(self, lines: DataFrame, batch_id: int | None) -> DataFrame:
        """Write the lines as a load of their own and commit it with their number and largest id."""
        load_id = uuid.uuid4().hex
        path = f"{self.root}/fact_orders/load_id={load_id}"
        stored = conform(lines, FACT_ORDERS_DDL).withColumn("order_month", order_month(F.col("order_date")))
        # each month gets few files; a month too large for one task is split over several
        (stored.hint("rebalance", "order_month").sortWithinPartitions("order_id", "line_no")
         .write.options(**FACT_FILTERS).partitionBy("order_month").parquet(path))
        written = self.spark.read.schema(f"{FACT_ORDERS_DDL}, order_month STRING").parquet(path).drop("order_month")
        rows, last = written.agg(F.count(F.lit(1)), F.max("order_line_id")).first()
        self._commit([self._entry("fact_orders", f"{self.root}/fact_orders", load_id, batch_id, rows, last)])
        return written

    def last_line_id(self) -> int:
        """The largest committed line id, from the commit log alone."""
        latest = self._latest("fact_orders")
        return (latest and latest["last_line_id"]) or 0

    def append_fact(self, lines: DataFrame, batch_id: int | None = None, numbered: bool = False) -> DataFrame:
        """Append lines numbered after the current maximum ``order_line_id``.

        Lines are numbered in (order_id, line_no) order, unless they come ``numbered``. Under a batch id
        already recorded nothing is appended; without a batch id every call
        appends. Returns the appended lines as stored.
        """
        if batch_id is not None:
            seen = self.recorded_batches("fact_orders").where(F.col("batch_id") == batch_id).count()
            if seen:
                return self.spark.createDataFrame([], FACT_ORDERS_DDL)
        if not numbered:
            # numbering sorts all columns it is given, so it gets those of the table alone
            lines = dense_index(conform(lines, ORDER_LINE_DDL), ["order_id", "line_no"], "order_line_id",
                                start=self.last_line_id() + 1)
        return self._write_fact(lines, batch_id)


def upsert(target: DataFrame, batch: DataFrame, key: str, surrogate: str, update_cols: list[str],
           order_cols: list[str]) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key``.

    A matched row keeps its surrogate key and every column except
    ``update_cols``, which take the batch's values even when empty or NULL
    (so this is not a coalesce). New keys are numbered after the target's
    largest surrogate key, in ``order_cols`` order. ``action`` tells which
    case applied: matched, inserted or unchanged.
    """
    cols = list(target.columns)
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns])
    merged = t.join(b, F.col(f"t_{key}") == F.col(f"b_{key}"), "full_outer")
    in_t, in_b = F.col(f"t_{key}").isNotNull(), F.col(f"b_{key}").isNotNull()
    action = F.when(in_t & in_b, "matched").when(in_t, "unchanged").otherwise("inserted")
    merged = merged.withColumn("action", action)

    matched_updates = merged.where(F.col("action") == "matched").select(
        *[(F.col(f"b_{c}") if c in update_cols else F.col(f"t_{c}")).alias(c) for c in cols], "action")
    unchanged = merged.where(F.col("action") == "unchanged").select(
        *[F.col(f"t_{c}").alias(c) for c in cols], "action")
    max_key = target.agg(F.coalesce(F.max(surrogate), F.lit(0)).alias("_max_key"))  # one row
    inserted = merged.where(F.col("action") == "inserted").select(
        *[F.col(f"b_{c}").alias(c) for c in batch.columns], "action").join(F.broadcast(max_key), how="cross")
    inserted = dense_index(inserted.drop(surrogate), order_cols, surrogate,
                           start=F.col("_max_key") + F.lit(1)).drop("_max_key")
    return matched_updates.unionByName(unchanged).unionByName(inserted.select(*cols, "action"))
