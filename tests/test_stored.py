"""Lookups and dashboard datasets over the published warehouse."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from feeds import cart, make_feeds, product, user
from shopstar.plans import loads

DAYS = [dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 29), dt.datetime(2024, 5, 5), None]


@pytest.fixture(scope="module")
def feeds(spark):
    products = [product(i, title=f"T{i % 3}", price=f"{i}.50", category="ab"[i % 2]) for i in range(1, 8)]
    carts = [cart(i, i % 4 + 1, [(i % 7 + 1, 2), ((i + 3) % 7 + 1, 1)], date=DAYS[i % 5]) for i in range(1, 41)]
    return make_feeds(spark, products, [user(i) for i in range(1, 5)], carts)


@pytest.fixture(scope="module")
def store(spark, feeds):
    store = loads.fresh_store(spark, "stored-test")
    loads.warehouse_batch_load(store, feeds, report=lambda text: None)
    return store


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_appends_take_line_ids_from_the_commit_log(store):
    again = loads.WarehouseStore(store.spark, store.root)
    assert again.last_line_id() == store.read("fact_orders").agg(F.max("order_line_id")).first()[0] == 80
