"""Growth, cohort, customer and basket analytics over the warehouse.

Windows here run only over small aggregated tables (months, tiers, one
category's candidates) or over groups bounded by the calendar; per-customer
sequences use ``sequence_within``, which splits a hot customer across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.carts import dedupe_carts
from shopstar.operators.sequences import sequence_within
from shopstar.plans import reports
from shopstar.plans.warehouse import Warehouse

DAY_MICROS = 86_400_000_000


def revenue_running_total(monthly: DataFrame) -> DataFrame:
    """Cumulative revenue and orders in (year, month) order.

    ``monthly`` is the revenue_by_month result: one row per calendar month,
    so the window spans at most the calendar's months.
    """
    upto = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year", "month", "total_revenue", "total_orders",
        F.sum("total_revenue").over(upto).cast("decimal(22,2)").alias("cumulative_revenue"),
        F.sum("total_orders").over(upto).cast("bigint").alias("cumulative_orders"),
    ).orderBy("year", "month")


def revenue_yoy_growth(monthly: DataFrame) -> DataFrame:
    """Each month's revenue against the same month a year earlier."""
    prior = monthly.select((F.col("year") + 1).cast("smallint").alias("year"), "month",
                           F.col("total_revenue").alias("prior_year_revenue"))
    joined = monthly.join(prior, ["year", "month"], "left")
    growth = F.when(F.col("prior_year_revenue").isNull() | (F.col("prior_year_revenue") == 0), F.lit(None)
                    ).otherwise((F.col("total_revenue") - F.col("prior_year_revenue")).cast("double")
                                / F.col("prior_year_revenue").cast("double") * 100)
    return joined.select("year", "month", F.col("total_revenue").alias("revenue"),
                         "prior_year_revenue", growth.alias("growth_pct")).orderBy("year", "month")


def _month_start(col: str = "order_date") -> F.Column:
    return F.trunc(F.col(col), "month")


def cohort_retention(w: Warehouse) -> DataFrame:
    """Customers of each first-order-month cohort active in each later month."""
    activity = (w.lines().where(F.col("order_date").isNotNull())
                .select("user_id", _month_start().alias("month")).distinct())
    cohorts = activity.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month")).cast("int")
    active = activity.join(cohorts, "user_id").groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    ).orderBy("cohort_month", "month_offset")


def new_vs_returning_customers(w: Warehouse) -> DataFrame:
    """Per month: first-time versus returning customers and their revenue."""
    user_month = (w.lines().where(F.col("order_date").isNotNull())
                  .groupBy("user_id", _month_start().alias("month_start"))
                  .agg(F.sum("revenue").alias("revenue")))
    firsts = user_month.groupBy("user_id").agg(F.min("month_start").alias("first_month"))
    flagged = user_month.join(firsts, "user_id").withColumn(
        "is_new", F.col("month_start") == F.col("first_month"))
    zero = F.lit(0).cast("decimal(22,2)")
    return flagged.groupBy("month_start").agg(
        F.count_if("is_new").alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), zero).cast("decimal(22,2)").alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), zero).cast("decimal(22,2)")
        .alias("returning_revenue"),
    ).orderBy("month_start")


def top_products_per_category(w: Warehouse, k: int = 5) -> DataFrame:
    """The k products with the most revenue in each category (ties by product id).

    The rank filter lets Spark insert a partial per-task top-k
    (WindowGroupLimit) before the shuffle, so a large category never
    ships all its products to one task.
    """
    per_product = w.product_sales(["category", "title"]).groupBy("product_id", "category", "title").agg(
        reports.sold_revenue().alias("revenue"), reports.sold_units().alias("units"))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id"))
    return per_product.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "category", "rank", "product_id", "title", "revenue", "units").orderBy("category", "rank")


def revenue_by_city(w: Warehouse) -> DataFrame:
    """Customers, orders, units and revenue per stored customer city."""
    return w.lines(user_cols=["city"]).groupBy("city").agg(
        F.count_distinct("user_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    ).orderBy(F.desc("revenue"), "city")


def revenue_by_weekday(w: Warehouse) -> DataFrame:
    """Orders, lines and revenue per day of the week (Monday 0)."""
    return w.dated_lines(["day_of_week", "day_name", "is_weekend"]).groupBy(
        "day_of_week", "day_name", "is_weekend").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    ).orderBy("day_of_week")


def duplicate_user_emails(dim_user: DataFrame) -> DataFrame:
    """Accounts sharing one normalised, non-empty email."""
    users = dim_user.where(F.col("email") != "").select("email", "user_id")
    shared = users.groupBy("email").agg(F.count_distinct("user_id").alias("users_sharing")).where(
        F.col("users_sharing") >= 2)
    return users.join(shared, "email").select("email", "user_id", "users_sharing")


def discount_mix_by_month(w: Warehouse) -> DataFrame:
    """Per month and tier: orders, revenue and the tier's share of the month's orders.

    Each order has one tier, so a month's distinct orders is the sum of its
    tiers' counts; the window runs over the aggregated (month, tier) rows.
    """
    mix = w.dated_lines(["year", "month"]).groupBy("year", "month", "discount_pct").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    month = Window.partitionBy("year", "month")
    return mix.withColumn("order_share", (F.col("orders") / F.sum("orders").over(month)).cast("double")
                          ).orderBy("year", "month", "discount_pct")


def late_cart_arrivals(carts: DataFrame, hours: int = 48) -> DataFrame:
    """Carts first delivered more than ``hours`` after they were placed."""
    kept = dedupe_carts(carts, with_arrival=True).where(F.col("date").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("date"), F.col("first_extracted_at"))
    return kept.where(delay > F.lit(hours * 3_600_000_000)).select(
        F.col("id").alias("cart_id"), F.col("date").alias("order_ts"), "first_extracted_at",
        "first_batch_id", F.floor(delay / F.lit(DAY_MICROS)).cast("int").alias("delay_days"))


def monthly_revenue_restatement(w: Warehouse) -> DataFrame:
    """Per month: revenue known at month close versus after late carts arrived."""
    arrivals = dedupe_carts(w.feeds.carts, with_arrival=True).select(
        F.col("id").alias("order_id"), "first_extracted_at")
    lines = w.dated_lines(["year", "month", "full_date"]).join(arrivals, "order_id", "inner")
    close = F.add_months(F.trunc("full_date", "month"), 1).cast("timestamp_ntz")
    on_time = F.col("first_extracted_at") < close
    zero = F.lit(0).cast("decimal(22,2)")
    out = lines.groupBy("year", "month").agg(
        F.coalesce(F.sum(F.when(on_time, F.col("revenue"))), zero).cast("decimal(22,2)").alias("reported_revenue"),
        F.sum("revenue").cast("decimal(22,2)").alias("final_revenue"),
        F.count_if(~on_time).alias("late_lines"))
    return out.select("year", "month", "reported_revenue", "final_revenue",
                      (F.col("final_revenue") - F.col("reported_revenue")).cast("decimal(22,2)").alias("late_revenue"),
                      "late_lines").orderBy("year", "month")


def customer_order_intervals(w: Warehouse) -> DataFrame:
    """Days between each customer's consecutive orders."""
    orders = (w.lines().where(F.col("order_date").isNotNull())
              .select("user_id", "order_id", "order_date").distinct())
    seq = sequence_within(orders, "user_id", ["order_date", "order_id"], "order_seq",
                          previous=["order_date"])
    return seq.select("user_id", "order_id", "order_date", "order_seq",
                      F.datediff("order_date", "prev_order_date").cast("int").alias("days_since_previous"))


def frequently_bought_together(w: Warehouse, min_orders: int = 3) -> DataFrame:
    """Product pairs bought in the same order, with support, confidence and lift.

    A pair can only reach ``min_orders`` baskets if both products do, so
    rarer products are pruned before pairs are formed (A-priori). Pairs come
    from each order's own list of products, bounded by the lines per cart, so
    baskets are never sorted and joined with themselves.
    """
    baskets = w.lines().select("order_id", "product_id").distinct()
    n_baskets = baskets.agg(F.count_distinct("order_id").alias("B"))  # one row
    product_orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = product_orders.where(F.col("orders") >= min_orders).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi").groupBy("order_id").agg(
        F.collect_set("product_id").alias("products"))
    pairs = kept.select(F.explode("products").alias("product_a"), "products").select(
        "product_a", F.explode("products").alias("product_b")).where(F.col("product_a") < F.col("product_b")).groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders")).where(
        F.col("pair_orders") >= min_orders)
    oa = product_orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    ob = product_orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    out = pairs.join(oa, "product_a").join(ob, "product_b").join(F.broadcast(n_baskets), how="cross")
    support = F.col("pair_orders") / F.col("B")
    return out.select(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b",
        support.cast("double").alias("support"),
        (F.col("pair_orders") / F.col("orders_a")).cast("double").alias("confidence"),
        (support / ((F.col("orders_a") / F.col("B")) * (F.col("orders_b") / F.col("B")))).cast("double").alias("lift"),
    )


def price_sensitivity(w: Warehouse) -> DataFrame:
    """Per category: products, mean units and the price-units correlation."""
    per_product = w.product_sales(["category", "price"]).groupBy("product_id", "category", "price").agg(
        reports.sold_units().alias("units"))
    x, y = F.col("price").cast("double"), F.col("units").cast("double")
    stats = per_product.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(y).alias("avg_units"),
        F.corr(x, y).alias("_corr"),
        F.min("price").alias("_pmin"), F.max("price").alias("_pmax"),
        F.min("units").alias("_umin"), F.max("units").alias("_umax"),
        F.count("price").alias("_priced"),
    )
    defined = ((F.col("_priced") >= 2) & (F.col("_pmin") != F.col("_pmax")) & (F.col("_umin") != F.col("_umax")))
    return stats.select("category", "products", "avg_units",
                        F.when(defined, F.col("_corr")).alias("corr_price_units"))


def monthly(w: Warehouse) -> DataFrame:
    """The revenue_by_month report, the input of growth curves."""
    return reports.revenue_by_month(w)
