"""From carts to priced order lines (the fact table).

Steps, each a DataFrame function:

* ``dedupe_carts``       one row per cart id, the latest delivery kept
* ``resolve_orders``     carts of known users, numbered densely
* ``assign_discounts``   one repeatable md5-derived discount tier per order
* ``explode_cart_lines`` one row per cart element with a known, priced product
* ``price_lines``        exact half-up per-unit discount, net price, revenue
* ``fact_lines``         all of the above as the fact's columns
* ``build_fact_orders``  fact lines with a dense ``order_line_id``

Joins to the dimensions are plain equi-joins: AQE broadcasts a dimension only
once its measured size is under the threshold and otherwise runs a
sort-merge join whose skewed partitions (the guest account, best sellers)
it splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions.money import discount_pct_for, discount_tier_index, narrow
from shopstar.operators.dimensions import date_key
from shopstar.operators.keys import dense_index

FACT_COLUMNS = [
    "order_line_id", "order_id", "line_no", "date_key", "user_key", "product_key", "order_date",
    "quantity", "unit_price", "discount_pct", "discount_amt", "net_price", "revenue",
]

_KEPT_FIELDS = ["userId", "date", "products", "batch_id", "extracted_at"]
# What the fact needs of a kept cart.
LINE_FIELDS = ("userId", "date", "products", "batch_id")


def dedupe_carts(carts: DataFrame, with_arrival: bool = False,
                 fields: Sequence[str] = tuple(_KEPT_FIELDS)) -> DataFrame:
    """One row per cart id: the copy with the greatest batch_id, plus delivery counts.

    ``copies`` counts every input row of the id, ``first_batch_id`` is its
    smallest batch. With ``with_arrival`` the smallest ``extracted_at`` of
    the id is added as ``first_extracted_at``. ``fields`` names the columns
    of the kept copy to carry; the scan reads only those, since column
    pruning cannot look inside the picked struct.
    """
    kept = F.max_by(F.struct(*[F.col(c) for c in fields]), "batch_id")
    aggs = [
        kept.alias("kept"),
        F.count(F.lit(1)).alias("copies"),
        F.min("batch_id").alias("first_batch_id"),
    ]
    if with_arrival:
        aggs.append(F.min("extracted_at").alias("first_extracted_at"))
    out = carts.groupBy("id").agg(*aggs)
    cols = ["id"] + [F.col(f"kept.{c}").alias(c) for c in fields] + ["copies", "first_batch_id"]
    if with_arrival:
        cols.append("first_extracted_at")
    return out.select(*cols)


def _keys(dim: DataFrame, key: str) -> list[str]:
    """The surrogate key column of a dimension, when it carries one."""
    return [key] if key in dim.columns else []


def _known_user_carts(kept_carts: DataFrame, dim_user: DataFrame,
                      user_cols: Sequence[str] = ()) -> DataFrame:
    """Carts of known users, with the user's key and the named attributes.

    Only cart and user ids travel to the users. The carts themselves stay
    where they were grouped by id, so those of the guest account, a tenth of
    all, never meet in one task.
    """
    users = dim_user.select(F.col("user_id").alias("userId"), *_keys(dim_user, "user_key"), *user_cols)
    known = kept_carts.select("id", "userId").join(users, "userId", "inner").drop("userId")
    return kept_carts.join(known, "id", "inner")


def resolve_orders(kept_carts: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Carts of known users with ``order_seq`` 1..k in ascending cart id."""
    kept = _known_user_carts(kept_carts.select("id", "userId"), dim_user)
    return dense_index(kept.select(F.col("id").alias("cart_id"), "user_key"), ["cart_id"], "order_seq")


def assign_discounts(kept_carts: DataFrame) -> DataFrame:
    """One discount tier per cart, a pure function of the cart id."""
    tier = discount_tier_index(F.col("id"))
    return kept_carts.select(
        F.col("id").alias("cart_id"),
        tier.alias("tier_index"),
        discount_pct_for(tier).alias("discount_pct"),
    )


def _exploded(carts_with_users: DataFrame, carry: Sequence[str]) -> DataFrame:
    """One row per element of ``products``; ``line_no`` counts every element from 1."""
    return carts_with_users.select(
        *carry,
        F.posexplode("products").alias("_pos", "_item"),
    ).select(
        *carry,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_item.productId").alias("product_id"),
        F.col("_item.quantity").alias("raw_quantity"),
    )


def _priced_products(dim_product: DataFrame, product_cols: Sequence[str] = ()) -> DataFrame:
    return dim_product.where(F.col("price").isNotNull()).select(
        "product_id", *_keys(dim_product, "product_key"), F.col("price").alias("unit_price"), *product_cols
    )


def explode_cart_lines(kept_carts: DataFrame, dim_user: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per cart element whose product is known and priced."""
    carts = _known_user_carts(kept_carts, dim_user).withColumnRenamed("id", "cart_id")
    lines = _exploded(carts, ["cart_id"]).where(F.col("product_id").isNotNull())
    return lines.join(_priced_products(dim_product), "product_id", "inner").select(
        "cart_id", "line_no", "product_id", "product_key",
        F.coalesce(F.col("raw_quantity"), F.lit(1)).cast("int").alias("quantity"),
        "unit_price",
    )


def line_prices(unit_price: Column, discount_pct: Column, quantity: Column) -> dict[str, Column]:
    """Exact per-unit discount, net unit price and line revenue, half up at each step.

    Results stay wide (38 digits); callers narrow them to the declared types.
    """
    discount_amt = F.round(unit_price * discount_pct / F.lit(100), 2).cast("decimal(38,2)")
    net_price = F.round(unit_price - discount_amt, 2).cast("decimal(38,2)")
    revenue = F.round(net_price * quantity, 2).cast("decimal(38,2)")
    return {"discount_amt": discount_amt, "net_price": net_price, "revenue": revenue}


def price_lines(cart_lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Price exploded lines with their cart's discount tier."""
    joined = cart_lines.join(discounts.select("cart_id", "discount_pct"), "cart_id", "inner")
    money = line_prices(F.col("unit_price"), F.col("discount_pct"), F.col("quantity"))
    return joined.select(
        "cart_id", "line_no", "unit_price", "discount_pct",
        narrow(money["discount_amt"], 10, 2).alias("discount_amt"),
        narrow(money["net_price"], 10, 2).alias("net_price"),
        narrow(money["revenue"], 12, 2).alias("revenue"),
    )


def fact_lines(kept_carts: DataFrame, dim_user: DataFrame, dim_product: DataFrame,
               user_cols: Sequence[str] = (), product_cols: Sequence[str] = (),
               cart_cols: Sequence[str] = (), wide: bool = False) -> DataFrame:
    """Priced order lines of kept carts, without ``order_line_id``.

    The discount tier is computed in place from the cart id (no join), and
    extra dimension attributes named in ``user_cols``/``product_cols`` ride
    along the joins that resolve the keys, so reports need no second join.
    Dimensions without surrogate keys (joined on their natural ids) give
    lines without ``user_key``/``product_key``, which saves the keying work
    for reports that never show a key.
    ``cart_cols`` carries columns of the kept cart (such as its batch).
    With ``wide`` the quantity and money keep their unbounded values, for
    constraint checks; otherwise they take the fact's declared types.
    """
    carts = _known_user_carts(kept_carts, dim_user, user_cols)
    tier = discount_tier_index(F.col("id"))
    ukey, pkey = _keys(dim_user, "user_key"), _keys(dim_product, "product_key")
    carts = carts.select(
        F.col("id").alias("order_id"),
        *ukey,
        *user_cols,
        *cart_cols,
        F.to_date("date").alias("order_date"),
        discount_pct_for(tier).alias("discount_pct"),
        "products",
    )
    carry = ["order_id", *ukey, *user_cols, *cart_cols, "order_date", "discount_pct"]
    lines = _exploded(carts, carry).where(F.col("product_id").isNotNull())
    lines = lines.join(_priced_products(dim_product, product_cols), "product_id", "inner")
    quantity = F.coalesce(F.col("raw_quantity"), F.lit(1)).cast("int")
    money = line_prices(F.col("unit_price"), F.col("discount_pct"), quantity)
    if wide:
        typed = {
            "quantity": quantity,
            "discount_amt": money["discount_amt"],
            "net_price": money["net_price"],
            "revenue": money["revenue"],
        }
    else:
        typed = {
            "quantity": quantity.try_cast("smallint"),
            "discount_amt": narrow(money["discount_amt"], 10, 2),
            "net_price": narrow(money["net_price"], 10, 2),
            "revenue": narrow(money["revenue"], 12, 2),
        }
    return lines.select(
        "order_id", "line_no",
        date_key(F.col("order_date")).alias("date_key"),
        *ukey, *pkey, "order_date",
        typed["quantity"].alias("quantity"),
        "unit_price", "discount_pct",
        typed["discount_amt"].alias("discount_amt"),
        typed["net_price"].alias("net_price"),
        typed["revenue"].alias("revenue"),
        "product_id",
        *user_cols, *product_cols, *cart_cols,
    )


def product_sales(kept_carts: DataFrame, dim_user: DataFrame, dim_product: DataFrame,
                  product_cols: Sequence[str] = ()) -> DataFrame:
    """Order lines counted by product, discount and quantity: each row stands for ``lines`` equal ones.

    What a line earns follows from these and the price, so lines are counted
    before they meet the products. A best seller then brings a few rows to the
    join and to sums per product, however often it was ordered.
    """
    carts = _known_user_carts(kept_carts, dim_user).select(
        discount_pct_for(discount_tier_index(F.col("id"))).alias("discount_pct"), "products")
    counted = (
        _exploded(carts, ["discount_pct"]).where(F.col("product_id").isNotNull())
        .groupBy("product_id", "discount_pct", "raw_quantity").agg(F.count(F.lit(1)).alias("lines"))
    )
    quantity = F.coalesce(F.col("raw_quantity"), F.lit(1)).cast("int")
    revenue = line_prices(F.col("unit_price"), F.col("discount_pct"), quantity)["revenue"]
    return counted.join(_priced_products(dim_product, product_cols), "product_id", "inner").select(
        "product_id", "discount_pct", quantity.try_cast("smallint").alias("quantity"),
        narrow(revenue, 12, 2).alias("revenue"), "lines", *product_cols,
    )


def with_line_ids(lines: DataFrame, start: int | Column = 1) -> DataFrame:
    """Dense ``order_line_id`` from ``start`` in order of (order_id, line_no)."""
    return dense_index(lines, ["order_id", "line_no"], "order_line_id", start=start)


def build_fact_orders(kept_carts: DataFrame, dim_user: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The fact table: priced lines keyed to the dimensions, numbered densely."""
    return with_line_ids(fact_lines(kept_carts, dim_user, dim_product)).select(*FACT_COLUMNS)


def order_backfill(kept_carts: DataFrame, cycles: int = 100, start: str = "2023-01-01",
                   end: str = "2026-03-14") -> DataFrame:
    """Repeat the carts ``cycles`` times and spread the repeats over [start, end).

    ``pos`` is a cart's dense position by id (0-based). The day offset is
    ``floor(slot / (cycles * N) * days)`` in double precision, in exactly
    that order, so ``end`` itself is never reached. Cycles are generated per
    cart with ``explode(sequence(...))``; only the one-row count N is joined.
    """
    positioned = dense_index(kept_carts.select(F.col("id").alias("cart_id")), ["cart_id"], "pos", start=0)
    total = positioned.agg(F.count(F.lit(1)).alias("n"))  # one row: the number of carts N
    days = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date"))
    # sequence(0, -1) would count down, so zero cycles is an empty array
    cycle_ids = F.sequence(F.lit(0), F.lit(cycles - 1)) if cycles > 0 else F.array().cast("array<int>")
    grid = positioned.join(F.broadcast(total), how="cross").select(
        "cart_id", "pos", "n", F.explode(cycle_ids).alias("cycle")
    )
    slot = F.col("cycle").cast("bigint") * F.col("n") + F.col("pos")
    offset = F.floor(slot.cast("double") / (F.lit(cycles).cast("double") * F.col("n").cast("double"))
                     * days.cast("double"))
    return grid.select(
        F.col("cycle").cast("int").alias("cycle"), "cart_id", slot.alias("slot"),
        F.date_add(F.lit(start).cast("date"), offset.cast("int")).alias("order_date"),
    )
