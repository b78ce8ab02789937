"""Publishing, upserts and appends on a fresh warehouse folder."""

from __future__ import annotations

import glob
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feeds import cart, make_feeds, product, user
from shopstar.operators.carts import dedupe_carts, fact_lines
from shopstar.operators.dimensions import build_dim_user, user_rows_wide
from shopstar.plans import loads
from shopstar.session import checkpoint_dir
from shopstar.storage.warehouse import WarehouseStore, upsert


def store(spark) -> WarehouseStore:
    return WarehouseStore(spark, f"{checkpoint_dir(spark)}/test-store-{uuid.uuid4().hex[:8]}")


def small_feeds(spark):
    products = [product(1, price="109.95"), product(2, price="20.00"), product(7, price="9.99", rating=None)]
    users = [user(5, city="lyon"), user(3), user(8)]
    carts = [cart(100, 5, [(1, 2), (2, 1)]), cart(101, 3, [(7, None), (2, 0)]), cart(102, 8, [(2, 3)])]
    return make_feeds(spark, products, users, carts)


def test_upsert_updates_only_contact_columns_and_keeps_keys(spark):
    old = [user(5, city="lyon", street="1 Main"), user(3), user(8)]
    new = [user(5, city="paris", street="9 Other", email="new@x.test", batch=20240301),
           user(12, batch=20240301)]
    feeds = make_feeds(spark, [], old + new, [])
    target = build_dim_user(feeds.users.where(F.col("batch_id") < 20240301))
    batch = user_rows_wide(feeds.users.where(F.col("batch_id") >= 20240301))
    merged = {r.user_id: r for r in upsert(target, batch, "user_id", "user_key", loads.USER_UPDATES,
                                           ["first_batch_id", "user_id"]).collect()}
    assert merged[5].city == "paris" and merged[5].email == "new@x.test" and merged[5].street == "1 Main"
    assert merged[5].user_key == 2 and merged[5].action == "matched"
    assert merged[12].user_key == 4 and merged[12].action == "inserted"
    assert merged[3].action == "unchanged"


def test_applying_the_same_batch_twice_changes_nothing(spark):
    feeds = make_feeds(spark, [], [user(5), user(3), user(5, city="paris", batch=20240301)], [])
    target = build_dim_user(feeds.users.where(F.col("batch_id") < 20240301))
    batch = user_rows_wide(feeds.users.where(F.col("batch_id") >= 20240301))
    once = upsert(target, batch, "user_id", "user_key", loads.USER_UPDATES, ["first_batch_id", "user_id"])
    cols = target.columns
    twice = upsert(once.select(*cols), batch, "user_id", "user_key", loads.USER_UPDATES,
                   ["first_batch_id", "user_id"])
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0


def test_append_numbers_after_the_maximum_and_honours_batch_ids(spark):
    s = store(spark)
    s.create_missing()
    feeds = small_feeds(spark)
    lines = fact_lines(dedupe_carts(feeds.carts), build_dim_user(feeds.users),
                       loads.build_dim_product(feeds.products))
    s.append_fact(lines)
    s.append_fact(lines, batch_id=7)
    s.append_fact(lines, batch_id=7)
    fact = s.read("fact_orders")
    ids = sorted(r.order_line_id for r in fact.collect())
    assert ids == list(range(1, 11))
    s.append_fact(lines)
    assert s.read("fact_orders").count() == 15


def test_an_append_computes_its_lines_once(spark):
    s = store(spark)
    loads.append_fact_orders(s, small_feeds(spark), 20240301)
    assert len(glob.glob(f"{s.root.removeprefix('file:')}/_staging/lines/*")) == 1


def test_batch_load_publishes_clean_input_and_doubles_the_fact_when_repeated(spark):
    s = store(spark)
    feeds = small_feeds(spark)
    assert quiet_load(s, feeds) == {"dim_date": (1169, 0, True), "dim_user": (3, 0, True), "dim_product": (3, 0, True),
                                    "fact_orders": (5, 0, True)}
    quiet_load(s, feeds)
    assert s.read("dim_user").count() == 3 and s.read("dim_date").count() == 1169
    assert s.read("fact_orders").count() == 10


def quiet_load(s, feeds):
    return {r.table_name: tuple(r)[1:] for r in loads.warehouse_batch_load(s, feeds, report=lambda t: None).collect()}


def test_rows_that_break_a_rule_are_set_aside_with_their_lines(spark):
    s = store(spark)
    quiet_load(s, small_feeds(spark))
    bad = make_feeds(spark, [product(1, title="x" * 201, price="1.00"), product(2, price="3.00")], [user(5)],
                     [cart(300, 5, [(1, 1), (2, 1)])])
    assert quiet_load(s, bad) == {"dim_date": (1169, 0, True), "dim_user": (1, 0, True), "dim_product": (2, 1, True),
                                  "fact_orders": (2, 1, True)}
    prices = {r.product_id: r.price for r in s.read("dim_product").collect()}
    assert prices == {1: Decimal("109.95"), 2: Decimal("3.00"), 7: Decimal("9.99")}
    assert [r.line_no for r in s.read("fact_orders").where("order_id = 300").collect()] == [2]
    aside = s.read_rows(loads.SET_ASIDE, "table_name STRING, id BIGINT, line_no INT, rule STRING").collect()
    assert sorted(tuple(r) for r in aside if r.id != 300) == [("dim_product", 1, None, "max_length title")]
    assert [tuple(r) for r in aside if r.id == 300] == [("fact_orders", 300, 1, "set_aside_product")]


def test_nothing_is_published_while_a_constraint_is_broken(spark, monkeypatch):
    s = store(spark)
    found = spark.createDataFrame([("dim_user",)], "table_name STRING")
    monkeypatch.setattr(loads.quality, "constraint_violations", lambda *tables: found)
    assert not any(published for _, _, published in quiet_load(s, small_feeds(spark)).values())
    assert all(s.read(table).count() == 0 for table in loads.TABLES)


def test_lines_of_a_later_load_carry_the_stored_keys(spark):
    s = store(spark)
    quiet_load(s, small_feeds(spark))
    keys = {r.user_id: r.user_key for r in s.read("dim_user").collect()}
    quiet_load(s, make_feeds(spark, [product(4), product(7)], [user(1), user(8)],
                             [cart(400, 8, [(7, 1)]), cart(401, 1, [(4, 1)]), cart(402, 3, [(2, 1)])]))
    users = {r.user_key: r.user_id for r in s.read("dim_user").collect()}
    products = {r.product_key: r.product_id for r in s.read("dim_product").collect()}
    new = s.read("fact_orders").where("order_id >= 400").collect()
    assert {(r.order_id, users[r.user_key], products[r.product_key]) for r in new} == {(400, 8, 7), (401, 1, 4), (402, 3, 2)}
    assert all(users[key] == user_id for user_id, key in keys.items())
