"""Run a SQL text in DuckDB over landed tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("products", "users", "carts", "api_responses", "page_requests", "server_replies")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", value.normalize() if value == value else value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", round(value, 6))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", Decimal(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None))
    if hasattr(value, "asDict"):
        return ("d", tuple(sorted((k, _norm(v)) for k, v in value.asDict().items())))
    if isinstance(value, dict):
        return ("d", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("v", value)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_cols, spark_rows, sql_cols, sql_rows, ordered: bool = False, limit: int = 5) -> str:
    """Empty string when both results hold the same rows (as multisets unless ordered)."""
    if list(spark_cols) != list(sql_cols):
        return f"columns differ: {spark_cols} vs {sql_cols}"
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in sql_rows]
    if ordered:
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"row {i} differs: {spark_rows[i]} vs {sql_rows[i]}"
        if len(a) != len(b):
            return f"row counts differ: {len(a)} vs {len(b)}"
        return ""
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return ""
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; only in sql: {only_b}"
