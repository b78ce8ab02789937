"""Readers of the landed feeds.

Each feed is one Parquet table under a root folder: ``products``, ``users``,
``carts`` (order baskets) and ``api_responses`` (the REST fetch log). Readers
are lazy; Catalyst prunes unread columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_NAMES = ("products", "users", "carts", "api_responses")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The raw feeds of one store, as lazy DataFrames."""

    products: DataFrame
    users: DataFrame
    carts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(
            products=read_table(spark, root, "products"),
            users=read_table(spark, root, "users"),
            carts=read_table(spark, root, "carts"),
        )

    def where_batch(self, condition) -> "Feeds":
        """The same feeds restricted to extraction runs matching ``condition``."""
        return Feeds(
            products=self.products.where(condition),
            users=self.users.where(condition),
            carts=self.carts.where(condition),
        )
