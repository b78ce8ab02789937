"""Small made-up feed tables for rule tests, in the landed tables' schemas."""

from __future__ import annotations

import datetime as dt

from shopstar.sources.feeds import Feeds

PRODUCTS = ("id BIGINT, title STRING, price STRING, description STRING, category STRING, image STRING, "
            "rating STRUCT<rate: DOUBLE, count: INT>, batch_id BIGINT, extracted_at TIMESTAMP_NTZ")
USERS = ("id BIGINT, email STRING, username STRING, phone STRING, name STRUCT<firstname: STRING, lastname: STRING>, "
         "address STRUCT<city: STRING, street: STRING, number: INT, zipcode: STRING, "
         "geolocation: STRUCT<lat: STRING, long: STRING>>, batch_id BIGINT, extracted_at TIMESTAMP_NTZ")
CARTS = ("id BIGINT, userId BIGINT, date TIMESTAMP_NTZ, products ARRAY<STRUCT<productId: BIGINT, quantity: INT>>, "
         "batch_id BIGINT, extracted_at TIMESTAMP_NTZ")


def at(batch: int) -> dt.datetime:
    """The extraction time of a run: noon of its day."""
    return dt.datetime.strptime(str(batch), "%Y%m%d").replace(hour=12)


def product(id_, title="Thing", price="10.00", category="kitchen", rating=(4.0, 10), batch=20240101,
            description="plain", image="img.png"):
    rate = None if rating is None else {"rate": rating[0], "count": rating[1]}
    return (id_, title, price, description, category, image, rate, batch, at(batch))


def user(id_, email="a@example.test", first="ana", last="ruiz", city="lyon", lat="45.76", lng="4.83",
         batch=20240101, username=None, phone="555-1", street="1 Main", zipcode="69000", address=True):
    geo = {"lat": lat, "long": lng}
    addr = {"city": city, "street": street, "number": 1, "zipcode": zipcode, "geolocation": geo} if address else None
    return (id_, email, username or f"user{id_}", phone, {"firstname": first, "lastname": last}, addr, batch,
            at(batch))


def cart(id_, user_id, items, date=dt.datetime(2024, 3, 5, 10, 0), batch=20240305, extracted=None):
    lines = None if items is None else [{"productId": p, "quantity": q} for p, q in items]
    return (id_, user_id, date, lines, batch, extracted or at(batch))


def make_feeds(spark, products, users, carts) -> Feeds:
    return Feeds(products=spark.createDataFrame(products, PRODUCTS),
                 users=spark.createDataFrame(users, USERS),
                 carts=spark.createDataFrame(carts, CARTS))
