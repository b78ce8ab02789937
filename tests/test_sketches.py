"""Sketch answers stay within their stated error bounds on the landed tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstar.operators import sketches
from shopstar.plans.warehouse import Warehouse


def test_distinct_customers_within_five_percent_and_mergeable(spark, data_dir):
    lines = Warehouse.from_root(spark, f"{data_dir}/sf0.01").lines()
    dated = lines.where(F.col("order_date").isNotNull())
    exact = {r.m: r.n for r in dated.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.count_distinct("user_id").alias("n")).collect()}
    sk = sketches.monthly_customer_sketches(lines).cache()
    for r in sketches.estimate(sk).collect():
        assert abs(r.est_customers - exact[r.month_start]) <= 0.05 * exact[r.month_start]
    total = dated.select("user_id").distinct().count()
    merged = sketches.estimate_union(sk).collect()[0].est_customers
    assert abs(merged - total) <= 0.05 * total


def test_order_value_quantiles_within_rank_bound(spark, data_dir):
    lines = Warehouse.from_root(spark, f"{data_dir}/sf0.01").lines()
    values = sorted(float(r.v) for r in lines.groupBy("order_id").agg(F.sum("revenue").alias("v")).collect())
    n = len(values)
    for r in sketches.approx_order_value_quantiles(lines).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n


def test_heavy_hitters_bounds(spark, data_dir):
    lines = Warehouse.from_root(spark, f"{data_dir}/sf0.01").lines()
    units = {r.product_id: r.u for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.product_id: r.est_units for r in sketches.approx_top_products(sketches.unit_sketch(lines)).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[p] >= 0.009 * total and abs(e - units[p]) <= 0.001 * total for p, e in got.items())


def test_heavy_hitters_bear_returns_and_large_ids(spark):
    rows = [(i % 3000, 2) for i in range(30000)] + [(i % 3000, -1) for i in range(30000)]  # 10 units a product
    rows += [(2**62 + 5, 900), (7, -5000), (8, 400)]
    got = {r.product_id: r.est_units for r in sketches.approx_top_products(sketches.unit_sketch(
        spark.createDataFrame(rows, "product_id bigint, quantity int"))).collect()}
    total = sum(q for _, q in rows)
    assert set(got) == {2**62 + 5, 8}
    assert abs(got[2**62 + 5] - 900) <= 0.001 * total and abs(got[8] - 410) <= 0.001 * total
