"""Revenue, product, customer and discount reports over the warehouse.

Every report is a function of a ``Warehouse`` returning a lazy DataFrame.
Shared measures: ``orders`` is the distinct count of order ids, ``units``
the exact sum of quantities, revenue sums are exact decimals, and averages
are exact decimal means rounded half up. Group-bys run as partial plus final
hash aggregates, so a hot group (the guest account, a best seller) is
combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.money import exact_mean
from shopstar.functions.text import full_name
from shopstar.plans.warehouse import Warehouse

RECENT_LINES = 200
ALL = "All"


# -- shared measures ---------------------------------------------------------

def orders() -> Column:
    return F.count_distinct("order_id")


def units() -> Column:
    return F.sum("quantity").cast("bigint")


def revenue_sum(col: str = "revenue") -> Column:
    return F.sum(col).cast("decimal(22,2)")


def mean(col: str, scale: int = 2, out_type: str = "decimal(22,2)") -> Column:
    return exact_mean(F.sum(col), F.count(col), scale).cast(out_type)


# -- analysis queries ------------------------------------------------------------

def revenue_by_month(w: Warehouse) -> DataFrame:
    """Orders, units, revenue and mean line revenue per calendar month."""
    return (
        w.dated_lines(["year", "month", "month_name"])
        .groupBy("year", "month", "month_name")
        .agg(orders().alias("total_orders"), units().alias("units_sold"),
             revenue_sum().alias("total_revenue"), mean("revenue").alias("avg_line_revenue"))
        .orderBy("year", "month")
    )


def revenue_by_category(w: Warehouse) -> DataFrame:
    """Per stored category: orders, units, revenue, line-weighted mean price and rating."""
    return (
        w.lines(product_cols=["category", "rating"])
        .groupBy("category")
        .agg(orders().alias("orders"), units().alias("units_sold"),
             revenue_sum().alias("total_revenue"),
             mean("unit_price").alias("avg_price"),
             mean("rating", 2, "decimal(5,2)").alias("avg_rating"))
        .orderBy(F.desc("total_revenue"), "category")
    )


def sold_units() -> Column:
    """Units over rows of counted sales."""
    return F.sum(F.col("quantity") * F.col("lines"))


def sold_revenue() -> Column:
    """Exact revenue over rows of counted sales."""
    return F.sum(F.col("revenue") * F.col("lines").cast("decimal(20,0)")).cast("decimal(22,2)")


def per_product(w: Warehouse) -> DataFrame:
    """Line measures per product id: units, revenue, discount sum and count.

    Aggregating on the narrow id first keeps catalogue text out of the
    line-level shuffle; attributes join onto one row per product after.
    """
    lines = F.col("lines")
    # the discount sum stays narrow, so that its mean keeps enough digits to round exactly
    discounts = F.sum(F.col("discount_pct") * lines.cast("decimal(20,0)")).cast("decimal(15,2)")
    return w.product_sales().groupBy("product_id").agg(
        sold_units().alias("_units"), sold_revenue().alias("_revenue"), discounts.alias("_disc_sum"),
        F.sum(F.when(F.col("discount_pct").isNotNull(), lines)).alias("_disc_n"))


def _with_product_attrs(w: Warehouse, cols: list[str]) -> DataFrame:
    return per_product(w).join(w.product_rows.select("product_id", *cols), "product_id", "inner")


def product_revenue(w: Warehouse) -> DataFrame:
    """Per product with its catalogue attributes: units, revenue, mean discount."""
    attrs = ["title", "category", "price", "rating", "rating_count"]
    return (
        _with_product_attrs(w, attrs)
        .select("product_id", *attrs, F.col("_units").cast("bigint").alias("units_sold"),
                F.col("_revenue").cast("decimal(22,2)").alias("total_revenue"),
                exact_mean(F.col("_disc_sum"), F.col("_disc_n"), 1).cast("decimal(5,1)").alias("avg_discount_pct"))
        .orderBy(F.desc("total_revenue"), "product_id")
    )


def _per_attribute_set(w: Warehouse, keys: list[str]) -> DataFrame:
    """Products merged by an attribute set (NULL equal to NULL), from per-product sums."""
    return _with_product_attrs(w, keys).groupBy(*keys).agg(
        F.sum("_units").cast("bigint").alias("units_sold"),
        F.sum("_revenue").cast("decimal(22,2)").alias("revenue"),
        exact_mean(F.sum("_disc_sum"), F.sum("_disc_n"), 1).cast("decimal(5,1)").alias("avg_discount"))


def per_customer(w: Warehouse) -> DataFrame:
    """Line measures per user id; names and contact details join on afterwards."""
    return w.lines().groupBy("user_id").agg(
        orders().alias("total_orders"), units().alias("_units"), revenue_sum().alias("lifetime_value"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))


def _customer_attrs(w: Warehouse, cols: list[str]) -> DataFrame:
    return w.user_rows.select("user_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
                              *cols)


def customer_summary(w: Warehouse) -> DataFrame:
    """Per customer: orders, units, lifetime value, first and last order date."""
    return (
        per_customer(w).join(_customer_attrs(w, ["email", "city"]), "user_id", "inner")
        .select("user_id", "customer_name", "email", "city", "total_orders",
                F.col("_units").alias("units_bought"), "lifetime_value", "first_order", "last_order")
        .orderBy(F.desc("lifetime_value"), "user_id")
    )


def discount_impact(w: Warehouse) -> DataFrame:
    """Per discount tier: orders, units, per-unit discount total and net revenue."""
    return (
        w.lines()
        .groupBy("discount_pct")
        .agg(orders().alias("orders"), units().alias("units_sold"),
             revenue_sum("discount_amt").alias("total_discount_given"),
             revenue_sum().alias("net_revenue"))
        .orderBy("discount_pct")
    )


def best_rated_products(w: Warehouse) -> DataFrame:
    """Units and revenue per (title, category, rating, review count), best rated first."""
    keys = ["title", "category", "rating", "rating_count"]
    return (
        _per_attribute_set(w, keys).select(*keys, "units_sold", F.col("revenue").alias("total_revenue"))
        .orderBy(F.desc_nulls_first("rating"), F.desc("total_revenue"), "title", "category")
    )


def revenue_by_year(w: Warehouse) -> DataFrame:
    """Revenue, orders and mean line revenue per calendar year."""
    return (
        w.dated_lines(["year"])
        .groupBy("year")
        .agg(revenue_sum().alias("total_revenue"), orders().alias("total_orders"),
             mean("revenue").alias("avg_order_revenue"))
        .orderBy("year")
    )


def warehouse_row_counts(w: Warehouse) -> DataFrame:
    """Row counts of the four warehouse tables, in schema order."""
    def counted(position: int, name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(position).alias("_pos"), F.lit(name).alias("table_name"), "rows")

    parts = [
        counted(0, "dim_date", w.dim_date.select("date_key")),
        counted(1, "dim_user", w.dim_user.select("user_id")),
        counted(2, "dim_product", w.dim_product.select("product_id")),
        counted(3, "fact_orders", w.lines().select("order_id")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("_pos").drop("_pos")


# -- dashboard datasets ----------------------------------------------------------

def kpis(w: Warehouse) -> DataFrame:
    """Headline figures over all lines."""
    return w.lines().agg(
        orders().alias("total_orders"),
        F.count(F.lit(1)).alias("total_line_items"),
        revenue_sum().alias("total_revenue"),
        mean("revenue").alias("avg_line_revenue"),
        revenue_sum("discount_amt").alias("total_discounts"),
    )


def monthly_trend(w: Warehouse) -> DataFrame:
    """Monthly revenue and orders with a YYYY-MM label."""
    period = F.concat_ws("-", F.lpad(F.col("year").cast("string"), 4, "0"),
                         F.lpad(F.col("month").cast("string"), 2, "0"))
    return (
        w.dated_lines(["year", "month", "month_name"])
        .groupBy("year", "month", "month_name")
        .agg(revenue_sum().alias("revenue"), orders().alias("orders"))
        .select("year", "month", "month_name", period.alias("period"), "revenue", "orders")
        .orderBy("year", "month")
    )


def category_performance(w: Warehouse) -> DataFrame:
    """Per category: orders, units, revenue and line-weighted mean rating."""
    return (
        w.lines(product_cols=["category", "rating"])
        .groupBy("category")
        .agg(orders().alias("orders"), units().alias("units_sold"),
             revenue_sum().alias("revenue"),
             mean("rating", 2, "decimal(5,2)").alias("avg_rating"))
        .orderBy(F.desc("revenue"), "category")
    )


PRODUCT_RANKING_KEYS = ["title", "category", "price", "rating", "rating_count"]


def product_ranking(w: Warehouse) -> DataFrame:
    """Units, revenue and mean discount per product attribute set, best sellers first."""
    return (
        _per_attribute_set(w, PRODUCT_RANKING_KEYS)
        .orderBy(F.desc("revenue"), *[F.asc_nulls_first(c) for c in PRODUCT_RANKING_KEYS])
    )


def customer_ltv(w: Warehouse) -> DataFrame:
    """Per customer: orders, units, lifetime value, last order and coordinates."""
    return (
        per_customer(w).join(_customer_attrs(w, ["email", "city", "lat", "lng"]), "user_id", "inner")
        .select("user_id", "customer_name", "email", "city", "lat", "lng", "total_orders",
                F.col("_units").alias("units_bought"), "lifetime_value", "last_order")
        .orderBy(F.desc("lifetime_value"), "user_id")
    )


def recent_order() -> list[Column]:
    """Newest first (NULL dates first), then order id descending, line ascending."""
    return [F.desc_nulls_first("order_date"), F.desc("order_id"), F.asc("line_no")]


def recent_orders(w: Warehouse, limit: int = RECENT_LINES) -> DataFrame:
    """The latest ``limit`` lines with customer and product names.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each
    task keeps only its best ``limit`` rows, so nothing large is sorted.
    """
    lines = w.lines(user_cols=["first_name", "last_name"], product_cols=["title", "category"])
    return (
        lines.orderBy(*recent_order()).limit(limit)
        .select("order_id", "line_no", "order_date",
                full_name(F.col("first_name"), F.col("last_name")).alias("customer"),
                F.col("title").alias("product"), "category", "quantity", "unit_price",
                "discount_pct", "revenue")
    )


def discount_analysis(w: Warehouse) -> DataFrame:
    """discount_impact with the discount total named for the charts."""
    return discount_impact(w).withColumnRenamed("total_discount_given", "total_discounts")


def rating_vs_revenue(w: Warehouse) -> DataFrame:
    """Units and revenue per (title, category, rating, price) for the scatter plot."""
    keys = ["title", "category", "rating", "price"]
    return _per_attribute_set(w, keys).select(*keys, "units_sold", "revenue")


# -- page computations -------------------------------------------------------------

def top_n_products(ranking: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` (5 to 20) rows of the product ranking, ranked from 1."""
    if not 5 <= n <= 20:
        raise ValueError("n must lie between 5 and 20")
    order = [F.desc("revenue"), *[F.asc_nulls_first(c) for c in PRODUCT_RANKING_KEYS]]
    top = ranking.orderBy(*order).limit(n)
    # a window over at most n rows
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *PRODUCT_RANKING_KEYS, "units_sold", "revenue", "avg_discount").orderBy("rank")


def customer_kpis(ltv: DataFrame) -> DataFrame:
    """Customers with orders, top and mean lifetime value."""
    return ltv.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.max("lifetime_value").cast("decimal(22,2)").alias("top_customer_ltv"),
        mean("lifetime_value").alias("avg_customer_ltv"),
    )


def customer_locations(ltv: DataFrame) -> DataFrame:
    """Map points: customers whose coordinates lie within the valid range."""
    return ltv.where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull()
        & F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    ).select(F.col("lat").alias("latitude"), F.col("lng").alias("longitude"),
             "customer_name", "lifetime_value")


def order_filter_options(recent: DataFrame) -> DataFrame:
    """'All' then the sorted distinct categories and customers of the recent lines."""
    facets = recent.select(F.lit("category").alias("facet"), F.col("category").alias("value")).unionByName(
        recent.select(F.lit("customer").alias("facet"), F.col("customer").alias("value"))
    ).where(F.col("value").isNotNull()).distinct()
    # windows over at most 400 values
    numbered = facets.withColumn(
        "position", F.row_number().over(Window.partitionBy("facet").orderBy("value")).cast("int"))
    spark = recent.sparkSession
    heads = spark.createDataFrame([("category", 0, ALL), ("customer", 0, ALL)],
                                  "facet string, position int, value string")
    return heads.unionByName(numbered.select("facet", "position", "value")).orderBy("facet", "position")


def filtered_recent_orders(recent: DataFrame, category: str = ALL, customer: str = ALL) -> DataFrame:
    """Recent lines filtered by exact category and customer, after the 200-line cut."""
    out = recent
    if category != ALL:
        out = out.where(F.col("category") == F.lit(category))
    if customer != ALL:
        out = out.where(F.col("customer") == F.lit(customer))
    return out.orderBy(*recent_order())


def category_revenue_share(performance: DataFrame) -> DataFrame:
    """Each category's share of total revenue; NULL when the total is 0."""
    total = performance.agg(F.sum("revenue").alias("_total"))  # one row
    return performance.join(F.broadcast(total), how="cross").select(
        "category", "revenue",
        F.when(F.col("_total") == 0, F.lit(None))
        .otherwise(F.col("revenue") / F.col("_total")).cast("double").alias("share"),
    )
