"""The REST fetch log: fetch outcomes and decoding of response bodies.

``api_responses`` holds one row per HTTP attempt. Bodies are decoded with
Spark's JSON reader on the executors: a body must be a valid JSON array to
yield rows; anything else is set aside with its ``request_id``. Elements are
typed with explicit schemas, so an absent key and an explicit ``null`` both
give NULL, and prices and coordinates are read as text.

Bare numbers of prices and coordinates are quoted before decoding, so their text
stays exactly as written (``86.440``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.sources.feeds import Feeds

PRODUCT_SCHEMA = (
    "id BIGINT, title STRING, price STRING, description STRING, category STRING, image STRING, "
    "rating STRUCT<rate: DOUBLE, count: INT>"
)
USER_SCHEMA = (
    "id BIGINT, email STRING, username STRING, phone STRING, "
    "name STRUCT<firstname: STRING, lastname: STRING>, "
    "address STRUCT<city: STRING, street: STRING, number: INT, zipcode: STRING, "
    "geolocation: STRUCT<lat: STRING, long: STRING>>"
)
CART_SCHEMA = "id BIGINT, userId BIGINT, date STRING, products ARRAY<STRUCT<productId: BIGINT, quantity: INT>>"

MAX_ATTEMPTS = 3
#: A bare JSON number as the value of a field that is read as text.
TEXT_NUMBER = (r'("(?:price|lat|long)"[ \t\r\n]*:[ \t\r\n]*)'
               r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,}])')


def json_array_elements(body: Column) -> Column:
    """The top-level elements of a JSON array body as JSON texts, or NULL
    when the body is not exactly one valid JSON array.

    Spark's reader ignores what follows the first value, so the body is decoded as
    the only element of an enclosing value, where anything after it is an error.
    """
    trimmed = F.trim(body, F.lit(" \t\r\n"))
    quoted = F.regexp_replace(trimmed, TEXT_NUMBER, '$1"$2"')
    enclosed = F.from_json(F.concat(F.lit('{"body":['), quoted, F.lit("]}")), "map<string, array<array<string>>>")
    one = trimmed.startswith("[") & trimmed.endswith("]") & (F.size(enclosed) == 1) & (F.size(enclosed["body"]) == 1)
    return F.when(one, enclosed["body"][0])


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """One row per fetch: attempts used, final status, success and record count.

    Bodies are reduced to their element count before the shuffle, so only
    small columns travel.
    """
    attempts = responses.select(
        "fetch_id", "batch_id", "endpoint", "page", "attempt", "status", "requested_at",
        F.when(F.col("status") == 200, F.size(json_array_elements(F.col("body")))).alias("_records"),
    )
    out = attempts.groupBy("fetch_id").agg(
        F.any_value("batch_id").alias("batch_id"),
        F.any_value("endpoint").alias("endpoint"),
        F.any_value("page").alias("page"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by("status", "attempt").alias("final_status"),
        F.coalesce(F.max(F.col("status") == 200), F.lit(False)).alias("succeeded"),
        F.max("_records").cast("int").alias("record_count"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return out.select("fetch_id", "batch_id", "endpoint", "page", "attempts", "final_status",
                      "succeeded", "record_count", "first_requested_at", "last_requested_at")


def failed_endpoints(responses: DataFrame) -> DataFrame:
    """(batch_id, endpoint) pairs with a fetch whose every attempt failed.

    Nothing from such an endpoint and run may be loaded downstream, since
    its collection would be incomplete.
    """
    return fetch_outcomes(responses).where(~F.col("succeeded")).select("batch_id", "endpoint").distinct()


def loadable_responses(responses: DataFrame) -> DataFrame:
    """Successful attempts of endpoints whose run fetched every page."""
    ok = responses.where(F.col("status") == 200)
    return ok.join(failed_endpoints(responses), ["batch_id", "endpoint"], "left_anti")


@dataclass(frozen=True)
class Decoded:
    """Rows decoded from response bodies, and what was set aside."""

    rows: DataFrame
    quarantine: DataFrame


def decode_bodies(responses: DataFrame, endpoint: str, schema: str, carry: Sequence[str] = ()) -> Decoded:
    """Status-200 bodies of ``endpoint`` as (request_id, src_pos, r) rows, with the ``carry`` columns of the response."""
    bodies = responses.where((F.col("status") == 200) & (F.col("endpoint") == endpoint)).select(
        "request_id", *carry, json_array_elements(F.col("body")).alias("_elements"))
    bad_bodies = bodies.where(F.col("_elements").isNull()).select(
        "request_id", F.lit(None).cast("int").alias("src_pos"), F.lit("invalid_json_array").alias("reason"))
    elements = bodies.select("request_id", *carry, F.posexplode("_elements").alias("src_pos", "_text")).select(
        "request_id", *carry, F.col("src_pos").cast("int").alias("src_pos"),
        F.from_json("_text", schema).alias("r"))
    no_id = elements.where(F.col("r.id").isNull()).select(
        "request_id", "src_pos", F.lit("missing_id").alias("reason"))
    return Decoded(rows=elements.where(F.col("r.id").isNotNull()), quarantine=bad_bodies.unionByName(no_id))


def parse_product_bodies(responses: DataFrame) -> Decoded:
    d = decode_bodies(responses, "/products", PRODUCT_SCHEMA)
    rows = d.rows.select(
        "request_id", "src_pos", "r.id", "r.title", "r.price", "r.description", "r.category", "r.image",
        F.col("r.rating.rate").alias("rate"), F.col("r.rating.count").alias("rating_count"))
    return Decoded(rows, d.quarantine)


def parse_user_bodies(responses: DataFrame) -> Decoded:
    d = decode_bodies(responses, "/users", USER_SCHEMA)
    rows = d.rows.select(
        "request_id", "src_pos", "r.id", "r.email", "r.username", "r.phone",
        F.col("r.name.firstname").alias("firstname"), F.col("r.name.lastname").alias("lastname"),
        F.col("r.address.city").alias("city"), F.col("r.address.street").alias("street"),
        F.col("r.address.number").alias("number"), F.col("r.address.zipcode").alias("zipcode"),
        F.col("r.address.geolocation.lat").alias("lat"), F.col("r.address.geolocation.long").alias("lng"))
    return Decoded(rows, d.quarantine)


def iso_utc_timestamp(text: Column) -> Column:
    """ISO-8601 text ending in ``Z`` as its UTC wall-clock time; NULL otherwise."""
    wall = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)Z$", 1)
    return F.when(wall != "", wall.try_cast("timestamp_ntz"))


def parse_cart_bodies(responses: DataFrame) -> Decoded:
    d = decode_bodies(responses, "/carts", CART_SCHEMA)
    rows = d.rows.select(
        "request_id", "src_pos", "r.id", F.col("r.userId").alias("user_id"),
        iso_utc_timestamp(F.col("r.date")).alias("order_ts"), F.col("r.products").alias("products"))
    return Decoded(rows, d.quarantine)


def logged_feeds(responses: DataFrame) -> tuple[Feeds, DataFrame]:
    """The three feeds as the logged bodies hold them, and all that was set aside.

    A record's ``batch_id`` is its run, request and place in the body together, so versions of an id have one order
    however the log is stored.
    """
    parts = {endpoint: decode_bodies(responses, endpoint, schema, carry=["batch_id"])
             for endpoint, schema in (("/products", PRODUCT_SCHEMA), ("/users", USER_SCHEMA), ("/carts", CART_SCHEMA))}
    version = F.struct("batch_id", "request_id", "src_pos").alias("batch_id")
    rows = {endpoint: part.rows.select("r.*", version) for endpoint, part in parts.items()}
    quarantine = [part.quarantine.select(F.lit(endpoint).alias("endpoint"), "*") for endpoint, part in parts.items()]
    carts = rows["/carts"].withColumn("date", iso_utc_timestamp(F.col("date")))
    return (Feeds(products=rows["/products"], users=rows["/users"], carts=carts),
            quarantine[0].unionByName(quarantine[1]).unionByName(quarantine[2]))
