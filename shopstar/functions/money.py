"""Exact decimal money and the other numeric expressions of the warehouse.

Money is never a binary float. Text is read as a wide DECIMAL, rounded half
up, and only then narrowed to the column's declared precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar.functions.text import strip_space

# Wide type used while reading text, before the declared precision applies.
WIDE_SCALE = 18
WIDE_DECIMAL = f"decimal(38,{WIDE_SCALE})"

# Discount tiers of the simulated order history, in tier-index order:
# 0% three times out of seven, then 5%, 10%, 15% and 20% once each.
DISCOUNT_TIERS = [0, 0, 0, 5, 10, 15, 20]
# Seed text placed before the cart id when hashing it to a tier.
DISCOUNT_SEED = "42"


def parse_decimal(text: Column) -> Column:
    """Read text as a decimal after stripping surrounding white space.

    Empty or non-numeric text (``N/A``, ``1,299.00``) gives NULL.
    """
    return strip_space(text).try_cast(WIDE_DECIMAL)


def round_half_up(col: Column, scale: int) -> Column:
    """Round a decimal half away from zero and keep it wide."""
    return F.round(col, scale).cast(f"decimal(38,{scale})")


def narrow(col: Column, precision: int, scale: int) -> Column:
    """Cast to the declared DECIMAL(p,s); a value that does not fit gives NULL.

    Constraint checks run on the wide value first, so nothing that does not
    fit is ever published silently.
    """
    return col.try_cast(f"decimal({precision},{scale})")


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """True when a non-NULL value fits DECIMAL(p,s) without loss of range."""
    return col.isNull() | col.try_cast(f"decimal({precision},{scale})").isNotNull()


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """sum / count, computed in decimals and rounded half up; NULL for count 0.

    ``total`` is the exact decimal sum; dividing it by a DECIMAL(20,0) count
    keeps 18 or more fraction digits, so the final half-up rounding is exact.
    """
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), scale)


def discount_tier_index(cart_id: Column) -> Column:
    """Tier index 0..6 from the first 8 hex digits of md5('42:' || cart id)."""
    digest = F.md5(F.concat(F.lit(DISCOUNT_SEED + ":"), cart_id.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(7)).cast("int")


def discount_pct_for(tier_index: Column) -> Column:
    """Discount percent of a tier index, as DECIMAL(5,2)."""
    tiers = F.array(*[F.lit(t) for t in DISCOUNT_TIERS])
    return F.element_at(tiers, tier_index + F.lit(1)).cast("decimal(5,2)")
