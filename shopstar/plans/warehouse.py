"""The star schema built from the feeds, as lazy DataFrames.

``Warehouse`` composes the dimension and fact builders once per set of
feeds. Nothing is computed until a report runs an action, and each report
only pays for the parts it reads: column pruning drops unused dimension
attributes, and a report that needs no calendar never builds it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators.carts import FACT_COLUMNS, LINE_FIELDS, dedupe_carts, fact_lines, product_sales, with_line_ids
from shopstar.operators.dimensions import (
    build_dim_date, build_dim_product, build_dim_user, conform_dim_product, conform_dim_user, product_keys,
    product_rows, user_keys, user_rows,
)
from shopstar.sources.feeds import Feeds


@dataclass
class Warehouse:
    """Dimensions and fact lines derived from one set of feeds."""

    feeds: Feeds
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "Warehouse":
        return cls(Feeds.read(spark, root))

    @property
    def spark(self) -> SparkSession:
        return self.feeds.carts.sparkSession

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.spark)

    @cached_property
    def dim_user_wide(self) -> DataFrame:
        """The user dimension before narrowing coordinates to DECIMAL(10,6)."""
        return build_dim_user(self.feeds.users, wide=True)

    @cached_property
    def dim_product_wide(self) -> DataFrame:
        """The product dimension before narrowing price and rating."""
        return build_dim_product(self.feeds.products, wide=True)

    @cached_property
    def dim_user(self) -> DataFrame:
        return conform_dim_user(self.dim_user_wide)

    @cached_property
    def dim_product(self) -> DataFrame:
        return conform_dim_product(self.dim_product_wide)

    @cached_property
    def user_rows(self) -> DataFrame:
        """Dimension rows without surrogate keys, for reports joined on natural ids."""
        return user_rows(self.feeds.users)

    @cached_property
    def product_rows(self) -> DataFrame:
        return product_rows(self.feeds.products)

    @cached_property
    def kept_carts(self) -> DataFrame:
        """One row per cart id, its latest delivery."""
        return dedupe_carts(self.feeds.carts, fields=LINE_FIELDS)

    def lines(self, user_cols: Sequence[str] = (), product_cols: Sequence[str] = (),
              cart_cols: Sequence[str] = (), keyed: bool = False) -> DataFrame:
        """Fact lines (no line id) with extra dimension attributes carried along.

        With ``keyed`` the lines carry ``user_key`` and ``product_key``;
        otherwise they join on natural ids only.
        """
        users, products = self.user_rows, self.product_rows
        if keyed:
            users, products = user_keys(self.feeds.users, user_cols), product_keys(self.feeds.products, product_cols)
        return fact_lines(self.kept_carts, users, products,
                          user_cols=("user_id", *user_cols), product_cols=product_cols,
                          cart_cols=cart_cols)

    def product_sales(self, product_cols: Sequence[str] = ()) -> DataFrame:
        """Fact lines counted by product, discount and quantity, for sums per product."""
        return product_sales(self.kept_carts, self.user_rows, self.product_rows, product_cols)

    def dated_lines(self, calendar_cols: Sequence[str], user_cols: Sequence[str] = (),
                    product_cols: Sequence[str] = ()) -> DataFrame:
        """Fact lines joined to the calendar; lines without a calendar day drop out.

        The calendar is a fixed date range (1,169 rows), so it is broadcast.
        """
        calendar = self.dim_date.select("date_key", *calendar_cols)
        return self.lines(user_cols, product_cols).join(F.broadcast(calendar), "date_key", "inner")

    @cached_property
    def fact_orders(self) -> DataFrame:
        """The fact table with a dense ``order_line_id`` in (order_id, line_no) order."""
        return self.numbered_lines().select(*FACT_COLUMNS)

    def numbered_lines(self, wide: bool = False, cart_cols: Sequence[str] = ()) -> DataFrame:
        """Fact lines with ``order_line_id``; ``wide`` keeps unbounded money for checks."""
        lines = fact_lines(self.kept_carts, self.dim_user, self.dim_product,
                           user_cols=("user_id",), cart_cols=cart_cols, wide=wide)
        return with_line_ids(lines)
