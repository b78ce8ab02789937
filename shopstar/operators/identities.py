"""Accounts of one person, joined through the email addresses that they share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.text import clean_email


def connected(links: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest ``node`` that each linked node reaches, as ``(node, first)``, over chains of any length.

    ``links`` has pairs ``(node, first)``. Every round points all neighbours of a node at the smallest of them, first
    the larger ones and then the smaller ones (Kiveris et al., Connected Components in MapReduce and Beyond, 2014), so
    the number of rounds grows with the logarithm of the longest chain. Only a minimum per node is grouped: a node with
    many links never lands in one task as a list. ``stage`` writes a table and reads it back, once a round.
    """
    pair = lambda df, node, first: df.select(F.col(node).alias("node"), F.col(first).alias("first"))
    links = stage(links.where("node != first").select(F.greatest("node", "first").alias("node"),
                                                      F.least("node", "first").alias("first")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "first").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
        both = links.unionByName(pair(links, "first", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("first")).alias("least"))
        larger = pair(both.join(least, "node").where("first > node"), "first", "least").distinct()
        least = larger.groupBy("node").agg(F.min("first").alias("least"))
        smaller = pair(larger.join(least, "node").where("first > least"), "first", "least")
        links = stage(smaller.unionByName(pair(least, "node", "least")).distinct())


def customer_identities(users: DataFrame, lines: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each account with its person (the smallest id), the person's accounts, orders and revenue.

    Accounts are linked if any versions of theirs have one email, without regard to case and surrounding space. A
    shared address links its accounts to the smallest of them, not to each other.
    """
    emails = users.select(F.col("id").alias("node"), clean_email(F.col("email")).alias("email")).where("email != ''").distinct()
    shared = emails.groupBy("email").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    persons = connected(emails.join(shared, "email").select("node", "first"), stage)
    accounts = users.select(F.col("id").alias("user_id")).distinct().join(
        persons.withColumnRenamed("node", "user_id"), "user_id", "left")
    accounts = accounts.select("user_id", F.coalesce("first", "user_id").alias("person_id"))
    # an order has one account, so a person's orders are the sum over accounts
    sales = lines.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("revenue"))
    totals = accounts.join(sales, "user_id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("person_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("person_revenue"))
    return accounts.join(totals, "person_id").select("user_id", "person_id", "accounts", "person_orders", "person_revenue")
