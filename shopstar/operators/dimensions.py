"""Calendar, user and product dimensions.

Feeds deliver an entity again whenever it changes, so every dimension first
folds an id's rows into its earliest and latest versions. That fold is one
``groupBy(id)`` with ``min_by``/``max_by`` aggregates, which combine on the
map side: an id with many versions never lands in one task as a list.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.money import narrow, parse_decimal, round_half_up
from shopstar.functions.text import clean_email, or_empty, strip_space, title_case_letter_runs
from shopstar.operators.keys import dense_index

# The calendar the warehouse covers, both ends included (1,169 days).
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2026, 3, 14)

DIM_DATE_COLUMNS = [
    "date_key", "full_date", "year", "quarter", "month", "month_name", "week_of_year",
    "day_of_week", "day_name", "is_weekend", "is_month_start", "is_month_end", "is_quarter_end",
]
DIM_USER_COLUMNS = [
    "user_key", "user_id", "username", "email", "first_name", "last_name", "phone", "city",
    "street", "zipcode", "lat", "lng",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "title", "price", "category", "description", "image_url",
    "rating", "rating_count",
]


def date_key(day: Column) -> Column:
    """yyyymmdd integer key of a date (NULL stays NULL)."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included."""
    days = max((end - start).days + 1, 0)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(day.alias("full_date"))
    d = F.col("full_date")
    month_end = d == F.last_day(d)
    return base.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.weekday(d).cast("smallint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        month_end.alias("is_month_end"),
        (month_end & (F.month(d) % 3 == 0)).alias("is_quarter_end"),
    )


def _fold_versions(feed: DataFrame, early: dict[str, Column], late: dict[str, Column],
                   keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per id: first batch, fields of the earliest and of the latest version.

    Rows equal in (id, batch_id) are copies, so the picks are unique. With
    ``keys=("id", "batch_id")`` every version is cleaned on its own.
    """
    early_struct = F.struct(*[c.alias(n) for n, c in early.items()])
    late_struct = F.struct(*[c.alias(n) for n, c in late.items()])
    return feed.groupBy(*keys).agg(
        F.min("batch_id").alias("first_batch_id"),
        F.min_by(early_struct, "batch_id").alias("early"),
        F.max_by(late_struct, "batch_id").alias("late"),
    )


def parse_coordinate(text: Column) -> Column:
    """Coordinate text as a decimal rounded half up to 6 places, kept wide.

    NULL, missing or blank text gives 0; other non-numeric text gives NULL.
    """
    trimmed = strip_space(text)
    return (
        F.when(text.isNull() | (trimmed == ""), F.lit(0).cast("decimal(38,6)"))
        .otherwise(round_half_up(parse_decimal(text), 6))
    )


def parse_price(text: Column) -> Column:
    """Price text as a decimal rounded half up to 2 places, kept wide.

    NULL gives 0.00; blank or non-numeric text gives NULL; negatives stay.
    """
    return F.when(text.isNull(), F.lit(0).cast("decimal(38,2)")).otherwise(
        round_half_up(parse_decimal(text), 2)
    )


def user_rows_wide(users: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Cleaned user rows, one per id, before keys and declared precision."""
    folded = _fold_versions(
        users,
        early={
            "username": F.col("username"),
            "first_name": F.col("name.firstname"),
            "last_name": F.col("name.lastname"),
            "street": F.col("address.street"),
            "zipcode": F.col("address.zipcode"),
            "lat": F.col("address.geolocation.lat"),
            "lng": F.col("address.geolocation.long"),
        },
        late={"email": F.col("email"), "city": F.col("address.city"), "phone": F.col("phone")},
        keys=keys,
    )
    return folded.select(
        F.col("first_batch_id"),
        F.col("id").alias("user_id"),
        or_empty(F.col("early.username")).alias("username"),
        or_empty(clean_email(F.col("late.email"))).alias("email"),
        or_empty(F.col("early.first_name")).alias("first_name"),
        or_empty(F.col("early.last_name")).alias("last_name"),
        or_empty(F.col("late.phone")).alias("phone"),
        or_empty(F.col("late.city")).alias("city"),
        or_empty(F.col("early.street")).alias("street"),
        or_empty(F.col("early.zipcode")).alias("zipcode"),
        parse_coordinate(F.col("early.lat")).alias("lat"),
        parse_coordinate(F.col("early.lng")).alias("lng"),
    )


def product_rows_wide(products: DataFrame, keys: tuple[str, ...] = ("id",), whole_texts: bool = False) -> DataFrame:
    """Cleaned product rows, one per id, before keys and declared precision.

    The dimension stores the first 300 characters of a description; ``whole_texts`` keeps all of it.
    """
    description = or_empty(F.col("early.description"))
    folded = _fold_versions(
        products,
        early={
            "title": F.col("title"),
            "category": F.col("category"),
            "description": F.col("description"),
            "image": F.col("image"),
        },
        late={"price": F.col("price"), "rate": F.col("rating.rate"), "count": F.col("rating.count")},
        keys=keys,
    )
    return folded.select(
        F.col("first_batch_id"),
        F.col("id").alias("product_id"),
        or_empty(F.col("early.title")).alias("title"),
        parse_price(F.col("late.price")).alias("price"),
        or_empty(title_case_letter_runs(F.col("early.category"))).alias("category"),
        (description if whole_texts else F.substring(description, 1, 300)).alias("description"),
        or_empty(F.col("early.image")).alias("image_url"),
        round_half_up(F.col("late.rate").cast("decimal(38,18)"), 1).alias("rating"),
        F.col("late.count").cast("int").alias("rating_count"),
    )


def conform_dim_user(wide: DataFrame) -> DataFrame:
    """Narrow coordinates to DECIMAL(10,6); keeps ``user_key`` when present."""
    cols = [c for c in DIM_USER_COLUMNS if c in wide.columns]
    narrowed = {"lat": narrow(F.col("lat"), 10, 6), "lng": narrow(F.col("lng"), 10, 6)}
    return wide.select(*[narrowed.get(c, F.col(c)).alias(c) for c in cols])


def conform_dim_product(wide: DataFrame) -> DataFrame:
    """Narrow price and rating to their declared types; keeps ``product_key`` when present."""
    cols = [c for c in DIM_PRODUCT_COLUMNS if c in wide.columns]
    narrowed = {"price": narrow(F.col("price"), 10, 2), "rating": narrow(F.col("rating"), 3, 1)}
    return wide.select(*[narrowed.get(c, F.col(c)).alias(c) for c in cols])


def user_rows(users: DataFrame) -> DataFrame:
    """The user dimension's rows without surrogate keys (joins on ``user_id``)."""
    return conform_dim_user(user_rows_wide(users))


def product_rows(products: DataFrame) -> DataFrame:
    """The product dimension's rows without surrogate keys (joins on ``product_id``)."""
    return conform_dim_product(product_rows_wide(products))


def with_first_seen_keys(rows: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Dense keys 1..n in order of (first batch, id)."""
    return dense_index(rows, ["first_batch_id", id_col], key_col)


def user_keys(users: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Ids and keys of the user dimension with the named attributes alone, since keying sorts all it is given."""
    rows = user_rows_wide(users).select("first_batch_id", "user_id", *attributes)
    return conform_dim_user(with_first_seen_keys(rows, "user_id", "user_key"))


def product_keys(products: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Ids, keys and prices of the product dimension with the named attributes alone."""
    rows = product_rows_wide(products).select("first_batch_id", "product_id", *dict.fromkeys(["price", *attributes]))
    return conform_dim_product(with_first_seen_keys(rows, "product_id", "product_key"))


def build_dim_user(users: DataFrame, wide: bool = False) -> DataFrame:
    """The user dimension: one cleaned row per user id with a dense key.

    username, names, street, zipcode and coordinates come from the earliest
    version of an id; email, city and phone from the latest.
    """
    keyed = with_first_seen_keys(user_rows_wide(users), "user_id", "user_key")
    if wide:
        return keyed.select(*DIM_USER_COLUMNS, "first_batch_id")
    return conform_dim_user(keyed)


def build_dim_product(products: DataFrame, wide: bool = False) -> DataFrame:
    """The product dimension: one cleaned row per product id with a dense key.

    title, category, description and image come from the earliest version;
    price and rating from the latest, even when NULL there.
    """
    keyed = with_first_seen_keys(product_rows_wide(products), "product_id", "product_key")
    if wide:
        return keyed.select(*DIM_PRODUCT_COLUMNS, "first_batch_id")
    return conform_dim_product(keyed)
