"""Lines that wait for their user or product, and accounts joined into persons."""

from __future__ import annotations

from decimal import Decimal

import pytest

from feeds import cart, make_feeds, product, user
from shopstar.operators.identities import customer_identities
from shopstar.plans import loads, waiting


def test_lines_load_once_when_both_have_arrived_also_after_a_stop(spark):
    feeds = make_feeds(
        spark, [product(1, batch=1 + 20240100), product(2, batch=20240104), product(2, batch=20240105)],
        [user(1, batch=20240102), user(2, batch=20240105)],
        [cart(1, 1, [(1, 1), (2, 1), (9, 1), (None, 1)], batch=20240101), cart(1, 2, [(1, 1)], batch=20240103),
         cart(2, 2, [(1, 1)], batch=20240103), cart(3, 8, [(8, 1), (1, 1)], batch=20240105), cart(4, None, None, batch=20240101),
         cart(4, 1, [(1, 1)], batch=20240102)])
    expected = sorted([
        (1, 1, 20240101, 20240102, None), (1, 2, 20240101, 20240104, None), (1, 3, 20240101, None, "product"),
        (1, 4, 20240101, None, "product"), (2, 1, 20240103, 20240105, None), (3, 1, 20240105, None, "both"),
        (3, 2, 20240105, None, "user")])
    store, handed = loads.fresh_store(spark, "waiting-test"), []

    def hand_over(lines):
        rows = [(r.order_id, r.line_no) for r in lines.collect()]
        if (1, 2) in rows and "stopped" not in handed:
            handed.append("stopped")
            raise RuntimeError("stopped for the test")
        handed.extend(rows)

    with pytest.raises(RuntimeError):
        waiting.load_waiting_lines(store, feeds, runs_at_once=2, hand_over=hand_over)
    again = loads.WarehouseStore(spark, store.root)
    for _ in range(2):  # the second call finds nothing new
        lines = waiting.load_waiting_lines(again, feeds, runs_at_once=2, hand_over=hand_over)
        assert sorted(map(tuple, lines.collect()), key=lambda r: r[:2]) == expected
    assert sorted(r for r in handed if r != "stopped") == [(1, 1), (1, 2), (2, 1)]


def test_chains_and_shared_addresses_make_one_person(spark):
    chain = [(1000 - i * 37 % 1000, f"c{i + k}@x.test") for i in range(60) for k in (0, 1)]
    shared = [(2000 + i, f" Office@X.test \n" if i % 2 else "office@x.test") for i in range(300)]
    alone = [(5000, None), (5001, ""), (5002, " \t"), (5003, "one@x.test"), (5003, "two@x.test")]
    rows = chain + shared + alone + shared[:9]
    users = spark.createDataFrame(rows, "id bigint, email string").repartition(5)
    lines = spark.createDataFrame([(1, 2000, Decimal("1.50")), (1, 2000, Decimal("2.00")), (2, 2299, Decimal("4.00")), (3, 5003, Decimal("-1.00"))],
                                  "order_id bigint, user_id bigint, revenue decimal(12,2)")
    store = loads.fresh_store(spark, "identities-test")
    found = {r.user_id: tuple(r)[1:] for r in customer_identities(users, lines, lambda df: store.stage("links", df)).collect()}
    zero, first = Decimal("0.00"), min(i for i, _ in chain)
    expected = {i: (first, 60, 0, zero) for i, _ in chain} | {i: (2000, 300, 2, Decimal("7.50")) for i, _ in shared}
    expected |= {i: (i, 1, 0, zero) for i in (5000, 5001, 5002)} | {5003: (5003, 1, 1, Decimal("-1.00"))}
    assert found == expected
