"""Physical plans: column pruning at the scan, no Python in report plans, top-k."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.plans.warehouse import Warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_dimensions(spark):
    """Joins are planned as for users and products too many to broadcast."""
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")
    yield
    spark.conf.set(size, before)


def test_reports_run_without_python_workers(spark, small_root):
    for name in ["revenue_by_month", "product_revenue", "customer_ltv", "kpis", "frequently_bought_together"]:
        text = plan(getattr(jobs, name)(spark, small_root))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_scans_read_only_needed_columns(spark, small_root):
    df = jobs.discount_impact(spark, small_root)
    text = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    carts = [s for s in schemas if "productId" in s]
    assert carts and all("extracted_at" not in s for s in carts)
    users = [s for s in schemas if "geolocation" in s]
    assert all("description" not in s for s in users)


def test_recent_orders_is_a_top_k(spark, small_root):
    text = jobs.recent_orders(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit 200" in text or "Limit 200" in text


def test_tasks_take_little_input_unless_the_caller_chose_a_size(spark, small_root):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        for chosen, expected in ((None, "16m"), ("48m", "48m")):
            spark.conf.set(size, chosen) if chosen else spark.conf.unset(size)
            jobs.kpis(spark, small_root)
            assert spark.conf.get(size) == expected
    finally:
        spark.conf.set(size, before)


def test_keying_lines_sorts_no_other_attributes(spark, small_root):
    text = plan(Warehouse.from_root(spark, small_root).lines(keyed=True))
    assert "Exchange rangepartitioning" in text and "description" not in text and "username" not in text


def test_carts_travel_to_users_without_their_products(spark, small_root, large_dimensions):
    nodes = plan(Warehouse.from_root(spark, small_root).lines()).splitlines()
    by_user = [i for i, node in enumerate(nodes) if "Exchange hashpartitioning(userId" in node]
    assert by_user
    for i in by_user:
        assert "products" not in next(node for node in nodes[i:] if "Project" in node)


def test_baskets_are_not_joined_with_themselves(spark, small_root, large_dimensions):
    assert "SortMergeJoin [order_id" not in plan(jobs.frequently_bought_together(spark, small_root))
