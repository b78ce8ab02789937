"""Cleaning, pricing and keying rules on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feeds import cart, make_feeds, product, user
from shopstar.functions.money import discount_pct_for, discount_tier_index
from shopstar.functions.text import clean_email, title_case_letter_runs
from shopstar.operators.carts import line_prices
from shopstar.operators.dimensions import build_dim_date, parse_coordinate, parse_price
from shopstar.operators.keys import dense_index
from shopstar.operators.sequences import sequence_within
from shopstar.plans.reports import per_product
from shopstar.plans.warehouse import Warehouse


def one_col(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_calendar_matches_the_reference_range(spark):
    cal = build_dim_date(spark)
    stats = cal.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_weekend").alias("weekend"),
                    F.count_if("is_month_end").alias("month_ends"),
                    F.count_if("is_quarter_end").alias("quarter_ends")).collect()[0]
    assert (stats.n, stats.weekend, stats.month_ends, stats.quarter_ends) == (1169, 334, 38, 12)
    first = cal.orderBy("date_key").first()
    assert (first.date_key, first.week_of_year, first.day_of_week, first.day_name, first.month_name) == (
        20230101, 52, 6, "Sunday", "January")


def test_title_case_breaks_runs_at_non_letters(spark):
    got = one_col(spark, ["men's clothing", "4k tvs", "kitchen ", "café & bar", "HOME-GARDEN", "", None],
                  title_case_letter_runs)
    assert got == ["Men'S Clothing", "4K Tvs", "Kitchen ", "Café & Bar", "Home-Garden", "", None]


def test_email_is_lowered_and_stripped_of_any_white_space(spark):
    got = one_col(spark, [" Ana@Example.COM\t", "\xa0bo@x.test\n", "a b@x.test", None], clean_email)
    assert got == ["ana@example.com", "bo@x.test", "a b@x.test", None]


def test_price_text_rules(spark):
    got = one_col(spark, [" 5.43\t", "7.748", "0.005", "", "N/A", "1,299.00", "-3", None, "20"], parse_price)
    assert got == [Decimal("5.43"), Decimal("7.75"), Decimal("0.01"), None, None, None, Decimal("-3.00"),
                   Decimal("0.00"), Decimal("20.00")]


def test_coordinate_text_rules(spark):
    got = one_col(spark, ["45.7612345", " 4.83 ", "", None, "n/a", "95.0"], parse_coordinate)
    assert got == [Decimal("45.761235"), Decimal("4.830000"), Decimal("0"), Decimal("0"), None, Decimal("95.000000")]


def test_discount_is_exact_and_half_up_per_unit(spark):
    df = spark.createDataFrame([(Decimal("109.95"), Decimal("10.00"), 2), (Decimal("20.00"), Decimal("15.00"), 3),
                                (Decimal("9.99"), Decimal("5.00"), 0)],
                               "p decimal(10,2), pct decimal(5,2), q int")
    money = line_prices(F.col("p"), F.col("pct"), F.col("q"))
    rows = df.select(money["discount_amt"], money["net_price"], money["revenue"]).collect()
    assert [tuple(r) for r in rows] == [
        (Decimal("11.00"), Decimal("98.95"), Decimal("197.90")),
        (Decimal("3.00"), Decimal("17.00"), Decimal("51.00")),
        (Decimal("0.50"), Decimal("9.49"), Decimal("0.00")),
    ]


def test_discount_tier_is_the_md5_rule(spark):
    ids = [1, 2, 3, 10, 999, 123456789, 2**40]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = df.select(discount_tier_index(F.col("id")).alias("t"),
                    discount_pct_for(discount_tier_index(F.col("id"))).alias("p")).collect()
    tiers = [0, 0, 0, 5, 10, 15, 20]
    for i, row in zip(ids, got):
        expected = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 7
        assert row.t == expected and row.p == Decimal(tiers[expected])


def test_dense_index_ignores_partitioning_and_input_order(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    a = dense_index(df, ["g", "k"], "n", partitions=3).select("g", "k", "n")
    b = dense_index(df.repartition(11).orderBy(F.rand(3)), ["g", "k"], "n", partitions=7).select("g", "k", "n")
    ref = df.select("g", "k", F.row_number().over(Window.orderBy("g", "k")).cast("bigint").alias("n"))
    assert a.exceptAll(ref).count() == 0 and b.exceptAll(ref).count() == 0


def test_sequence_within_a_hot_group_matches_a_window(spark):
    # one group holds most rows, as the guest account does
    df = spark.range(3000).select(F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 17).alias("u"),
                                  (F.col("id") % 97).alias("d"), F.col("id").alias("o"))
    got = sequence_within(df, "u", ["d", "o"], "seq", previous=["d"]).select("u", "o", "seq", "prev_d")
    w = Window.partitionBy("u").orderBy("d", "o")
    ref = df.select("u", "o", F.row_number().over(w).cast("int").alias("seq"), F.lag("d").over(w).alias("prev_d"))
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


@pytest.fixture
def shop(spark):
    products = [
        product(1, title="Canvas Pack", price="109.95", category="men's clothing", rating=(3.9, 120)),
        product(2, title="USB Hub", price="20", category="electronics", rating=(4.5, 10)),
        product(7, title="Plain Ring", price="9.99", category="home-garden", rating=None),
        product(9, title=None, price=None, category=None, rating=None),
        product(11, title="No Price", price="N/A"),
        # a later run changes product 2's price and drops its rating; its title change is ignored
        product(2, title="USB Hub Pro", price="25.00", category="electronics", rating=None, batch=20240201),
    ]
    users = [
        user(5, email=" Ana@Example.COM\t", first="ana", last="ruiz", city="lyon"),
        user(3, email=None, first="bo", last="li", city=None, lat="95.0", lng=""),
        user(8, first=None, last=None, address=False),
        # a later run moves user 5: the city changes, street and coordinates stay
        user(5, email="ana@new.test", first="ana", last="ruiz", city="paris", lat="1.0", lng="2.0",
             street="9 Other", batch=20240301),
    ]
    carts = [
        cart(100, 5, [(1, 2), (2, 1)]),
        cart(101, 99, [(1, 1)]),
        cart(102, 3, [(404, 1)]),
        cart(103, 3, [(7, None), (2, 0), (11, 1), (None, 4), (2, -1)]),
        cart(104, 8, None),
        cart(105, None, [(1, 1)]),
        # the same cart twice: the later run's copy is kept
        cart(106, 8, [(2, 3)], batch=20240305),
        cart(106, 8, [(2, 4)], batch=20240310),
    ]
    return make_feeds(spark, products, users, carts)


def test_dimensions_take_earliest_and_latest_versions(shop):
    w = Warehouse(shop)
    users = {r.user_id: r for r in w.dim_user.collect()}
    assert users[5].email == "ana@new.test" and users[5].city == "paris"
    assert users[5].street == "1 Main" and users[5].lat == Decimal("45.760000")
    assert users[3].email == "" and users[3].city == "" and users[3].lng == Decimal("0")
    assert users[8].first_name == "" and users[8].city == "" and users[8].lat == Decimal("0")
    assert sorted((r.user_key, r.user_id) for r in users.values()) == [(1, 3), (2, 5), (3, 8)]
    products = {r.product_id: r for r in w.dim_product.collect()}
    assert products[1].category == "Men'S Clothing" and products[1].rating == Decimal("3.9")
    assert products[2].title == "USB Hub" and products[2].price == Decimal("25.00") and products[2].rating is None
    assert products[9].price == Decimal("0.00") and products[9].title == "" and products[9].category == ""
    assert products[11].price is None


def test_fact_lines_follow_the_cart_rules(shop):
    w = Warehouse(shop)
    lines = {(r.order_id, r.line_no): r for r in w.lines().collect()}
    assert set(lines) == {(100, 1), (100, 2), (103, 1), (103, 2), (103, 5), (106, 1)}
    assert lines[(103, 1)].quantity == 1 and lines[(103, 2)].quantity == 0 and lines[(103, 5)].quantity == -1
    assert lines[(106, 1)].quantity == 4
    assert lines[(100, 1)].unit_price == Decimal("109.95")


def test_counted_sales_sum_up_like_the_lines(spark):
    """A best seller in many orders comes down to a few rows before it meets the products."""
    orders = [cart(i, 1, [(1, q), (2, 2), (3, 1)]) for i, q in zip(range(1, 301), [1, None, 2, -3, 0, 40_000] * 50)]
    w = Warehouse(make_feeds(spark, [product(1, price="19.99"), product(2, price="0.05"), product(3, price="none")],
                             [user(1)], [*orders, cart(301, 99, [(1, 7)]), cart(302, 1, None)]))
    sold = w.product_sales().collect()
    assert len([r for r in sold if r["product_id"] == 1]) <= 7 * 6 and sum(r["lines"] for r in sold) == 600
    lines = w.lines().collect()
    for found in per_product(w).collect():
        own = [r for r in lines if r["product_id"] == found["product_id"]]
        assert found["_units"] == sum(r["quantity"] or 0 for r in own)
        assert found["_revenue"] == sum(r["revenue"] or 0 for r in own)
        assert (found["_disc_sum"], found["_disc_n"]) == (sum(r["discount_pct"] for r in own), 300)


def test_lines_without_a_calendar_day_drop_out_of_calendar_reports(spark, shop):
    from shopstar.plans import reports
    old = cart(200, 5, [(1, 1)], date=dt.datetime(2022, 12, 30, 9, 0), batch=20230102)
    feeds = make_feeds(spark, [], [], [])
    feeds = type(shop)(products=shop.products, users=shop.users,
                       carts=shop.carts.unionByName(feeds.carts.sparkSession.createDataFrame([old], shop.carts.schema)))
    w = Warehouse(feeds)
    months = reports.revenue_by_month(w).collect()
    assert [(m.year, m.month) for m in months] == [(2024, 3)]
    assert reports.kpis(w).collect()[0].total_orders == 4


def test_backfill_spreads_repeats_and_never_reaches_the_end(spark):
    from shopstar.operators.carts import dedupe_carts, order_backfill

    feeds = make_feeds(spark, [], [], [cart(i, 5, [(1, 1)]) for i in range(1, 21)])
    rows = order_backfill(dedupe_carts(feeds.carts), cycles=100).collect()
    assert len(rows) == 2000
    dates = sorted(r.order_date for r in rows)
    assert dates[0] == dt.date(2023, 1, 1) and dates[-1] == dt.date(2026, 3, 13)
    slots = sorted(r.slot for r in rows)
    assert slots == list(range(2000))
    assert order_backfill(dedupe_carts(feeds.carts), cycles=0).count() == 0
