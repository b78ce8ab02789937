"""Version history of the feeds: user validity intervals, price changes and
as-of pricing of order lines.

An entity has at most one version per extraction run, so windows over one
id's versions are bounded by the number of runs, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.money import narrow
from shopstar.functions.text import clean_email, or_empty
from shopstar.operators.dimensions import parse_price


def user_change_history(users: DataFrame) -> DataFrame:
    """One row per (user, run) version with its validity interval."""
    versions = users.groupBy("id", "batch_id").agg(F.any_value(F.struct(
        "email", F.col("address.city").alias("city"), "phone", "extracted_at")).alias("v"))
    by_id = Window.partitionBy("id").orderBy("batch_id")
    return versions.select(
        F.col("id").alias("user_id"), "batch_id",
        F.row_number().over(by_id).cast("int").alias("version"),
        or_empty(clean_email(F.col("v.email"))).alias("email"),
        or_empty(F.col("v.city")).alias("city"),
        or_empty(F.col("v.phone")).alias("phone"),
        F.col("v.extracted_at").alias("valid_from"),
        F.lead("v.extracted_at").over(by_id).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def product_versions(products: DataFrame) -> DataFrame:
    """One row per (product, run) with the price read as the dimension reads it."""
    versions = products.groupBy("id", "batch_id").agg(
        F.any_value(F.struct("price", "extracted_at")).alias("v"))
    return versions.select(
        F.col("id").alias("product_id"), "batch_id",
        narrow(parse_price(F.col("v.price")), 10, 2).alias("price"),
        F.col("v.extracted_at").alias("extracted_at"),
    )


def product_price_changes(products: DataFrame) -> DataFrame:
    """Every version whose price differs from the previous version (NULL-safe)."""
    by_id = Window.partitionBy("product_id").orderBy("batch_id")
    v = product_versions(products).select(
        "*",
        F.lag("price").over(by_id).alias("old_price"),
        F.row_number().over(by_id).alias("_n"),
    )
    return v.where((F.col("_n") > 1) & ~F.col("price").eqNullSafe(F.col("old_price"))).select(
        "product_id", "batch_id", "old_price", F.col("price").alias("new_price"),
        F.col("extracted_at").alias("changed_at"))


def as_of_prices(keys: DataFrame, products: DataFrame) -> DataFrame:
    """For distinct (product_id, batch_id) keys, the price of the product's
    latest version at or before that batch (NULL when none yet).

    Lookups run on distinct keys, whose count per product is bounded by the
    number of runs, so a best-selling product does not skew the window.
    """
    versions = product_versions(products).select(
        "product_id", "batch_id", F.lit(0).alias("_kind"), F.struct("price").alias("_version"))
    lookups = keys.select("product_id", "batch_id", F.lit(1).alias("_kind"),
                          F.lit(None).cast("struct<price:decimal(10,2)>").alias("_version"))
    upto = (Window.partitionBy("product_id").orderBy("batch_id", "_kind")
            .rowsBetween(Window.unboundedPreceding, 0))
    events = versions.unionByName(lookups).withColumn(
        "_in_force", F.last("_version", ignorenulls=True).over(upto))
    return events.where(F.col("_kind") == 1).select(
        "product_id", "batch_id", F.col("_in_force.price").alias("as_of_price"))


def as_of_line_prices(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each line priced as of its cart's extraction run, beside today's price.

    ``lines`` carries ``batch_id`` (of the cart's kept copy) and the dimension
    price as ``unit_price``.
    """
    keys = lines.select("product_id", "batch_id").distinct()
    priced = as_of_prices(keys, products)
    return lines.join(priced, ["product_id", "batch_id"], "left").select(
        "order_id", "line_no", "product_id",
        F.col("unit_price").alias("current_price"),
        "as_of_price",
        (~F.col("unit_price").eqNullSafe(F.col("as_of_price"))).alias("price_changed"),
    )
