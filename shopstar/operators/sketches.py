"""Approximate answers from small, mergeable summaries.

* distinct customers per month: HyperLogLog sketches (``hll_sketch_agg``),
  kept as binary columns so any union of months is estimated by merging
  (``hll_union_agg``) without rescanning the lines;
* order-value quantiles: Greenwald-Khanna summaries (``percentile_approx``),
  combined map-side, so no full sort of the orders happens;
* heavy-hitter products: a count sketch of fixed size, which bears returns
  (negative quantities) and from which the frequent ids are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: about 0.8% relative standard error, 16 KiB per sketch.
HLL_LG_K = 14
QUANTILES = [0.5, 0.9, 0.99]
# percentile_approx keeps rank error within 1/accuracy of n.
QUANTILE_ACCURACY = 10_000
# The count sketch of units: rows, cells a row, and bits of a product id.
DEPTH, WIDTH, ID_BITS = 5, 1 << 15, 63


def monthly_customer_sketches(lines: DataFrame) -> DataFrame:
    """One HLL sketch of buying customers per month (first day of the month)."""
    return (lines.where(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("month_start"))
            .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch")))


def estimate(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers per month from its sketch."""
    return sketches.select("month_start", F.hll_sketch_estimate("sketch").cast("double").alias("est_customers"))


def estimate_union(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers over all the given months, by merging sketches."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("est_customers"))


def approx_distinct_customers_by_month(lines: DataFrame) -> DataFrame:
    return estimate(monthly_customer_sketches(lines)).orderBy("month_start")


def approx_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of order value (exact revenue sum per order)."""
    order_values = lines.groupBy("order_id").agg(F.sum("revenue").alias("value"))
    q = order_values.agg(F.percentile_approx(F.col("value").cast("double"), QUANTILES, QUANTILE_ACCURACY)
                         .alias("values"))
    return q.select(F.posexplode("values").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"))


def unit_sketch(lines: DataFrame) -> DataFrame:
    """A count sketch of units per product: at most ``DEPTH * WIDTH`` cells, however many products there are.

    Each line adds its quantity to one cell per row of the sketch, with a sign that depends on the product, so other
    products of a cell cancel out on average and returns may be negative. ``bits`` sums the same for the products whose
    id has a certain bit, which spells out the id of a product that dominates its cell. Sketches merge by adding cells.
    """
    placed = _cells(lines.where("product_id IS NOT NULL").select("product_id", "quantity")).withColumn(
        "signed", F.col("quantity") * F.col("sign"))
    bits = [F.sum(F.col("signed") * F.shiftright("product_id", b).bitwiseAND(1)) for b in range(ID_BITS)]
    return placed.groupBy("row", "place").agg(
        F.sum("quantity").alias("units"), F.sum("signed").alias("signed"), F.array(*bits).alias("bits"))


def _cells(products: DataFrame) -> DataFrame:
    """The product's place and sign in each row of the sketch."""
    hashes = F.array(*[F.xxhash64("product_id", F.lit(row)) for row in range(DEPTH)])
    return products.select("*", F.posexplode(hashes).alias("row", "hash")).select(
        *products.columns, "row", F.pmod("hash", F.lit(WIDTH)).alias("place"),
        (1 - 2 * F.shiftrightunsigned("hash", 63)).alias("sign"))


def approx_top_products(sketch: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with about ``share`` of all units or more, with their estimated units, from a stored ``unit_sketch``.

    The ids of frequent products are read from the sketch, and a product's estimate is the median of its cells. With ``WIDTH`` cells a row the estimate is off by about 0.02 % of all units where the best
    sellers hold a sixth of them. A product just below the share may come along.
    """
    total = sketch.where("row = 0").agg(F.sum("units")).first()[0] or 0
    has = lambda b: F.abs(F.col("bits")[b]) > F.abs(F.col("signed") - F.col("bits")[b])
    spelled = sum((F.shiftleft(has(b).cast("bigint"), b) for b in range(ID_BITS)), F.lit(0).cast("bigint"))
    # at most a few hundred cells hold that many units
    frequent = sketch.where(F.abs("signed") >= 0.9 * share * total).select(spelled.alias("product_id")).distinct()
    units = _cells(frequent).join(sketch, ["row", "place"]).groupBy("product_id").agg(
        F.median(F.col("signed") * F.col("sign")).alias("est_units"))
    return units.where(F.col("est_units") >= 0.95 * share * total)
