"""The warehouse restated as plain SQL (DuckDB dialect), used to test the
Spark builders and reports independently of them.

Each constant is one SQL text over the landed tables registered as views
named ``products``, ``users`` and ``carts``. ``WAREHOUSE_CTES`` defines the
calendar, the two dimensions and the fact lines; report texts build on it.
Money stays exact: decimals are multiplied (never divided), and means are
computed on integer cents with explicit half-away-from-zero rounding.
"""

from __future__ import annotations

# Unicode white space, plus the ASCII separators Python's str.strip removes.
WS_CLASS = r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    """SQL removing surrounding white space from ``expr``."""
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def title_case_sql(expr: str) -> str:
    """SQL upper-casing the first letter of every run of letters, lowering the rest."""
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({expr}, '\\pL+|\\PL+'), "
        f"lambda x: CASE WHEN regexp_matches(x, '^\\pL') THEN upper(substr(x, 1, 1)) || lower(substr(x, 2)) "
        f"ELSE x END), '') END"
    )


def mean_sql(expr: str, src_scale: int, out_scale: int, count: str | None = None) -> str:
    """Exact mean of a decimal column with ``src_scale`` digits, rounded half
    away from zero to ``out_scale`` digits; NULL over no values. ``count``
    replaces the default divisor ``count(expr)``."""
    digits = max(src_scale, out_scale)
    n = count or f"count({expr})"
    num = f"CAST(sum({expr}) * {10 ** digits} AS HUGEINT)"
    den = f"({n} * {10 ** (digits - out_scale)})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE "
        f"CAST(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})) AS DECIMAL(38,0)) "
        f"* {10 ** -out_scale:.{out_scale}f} END"
    )


def decimal_text_sql(expr: str, scale: int) -> str:
    """Stripped text read as a decimal, rounded half up to ``scale``; NULL if unreadable."""
    return f"round(TRY_CAST({strip_sql(expr)} AS DECIMAL(38,18)), {scale})"


DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
       CAST(month(d) AS SMALLINT) AS month, strftime(d, '%B') AS month_name,
       CAST(weekofyear(d) AS SMALLINT) AS week_of_year, CAST(isodow(d) - 1 AS SMALLINT) AS day_of_week,
       strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend,
       day(d) = 1 AS is_month_start, d = last_day(d) AS is_month_end,
       d = last_day(d) AND month(d) % 3 = 0 AS is_quarter_end
FROM (SELECT CAST(generate_series AS DATE) AS d
      FROM generate_series(DATE '2023-01-01', DATE '2026-03-14', INTERVAL 1 DAY))
"""

DIM_USER_SQL = f"""
SELECT row_number() OVER (ORDER BY first_batch_id, id) AS user_key, id AS user_id,
       coalesce(e.username, '') AS username,
       coalesce(lower({strip_sql('l.email')}), '') AS email,
       coalesce(e.firstname, '') AS first_name, coalesce(e.lastname, '') AS last_name,
       coalesce(l.phone, '') AS phone, coalesce(l.city, '') AS city,
       coalesce(e.street, '') AS street, coalesce(e.zipcode, '') AS zipcode,
       TRY_CAST(CASE WHEN e.lat IS NULL OR {strip_sql('e.lat')} = '' THEN 0
                     ELSE {decimal_text_sql('e.lat', 6)} END AS DECIMAL(10,6)) AS lat,
       TRY_CAST(CASE WHEN e.lng IS NULL OR {strip_sql('e.lng')} = '' THEN 0
                     ELSE {decimal_text_sql('e.lng', 6)} END AS DECIMAL(10,6)) AS lng
FROM (
  SELECT id, min(batch_id) AS first_batch_id,
         arg_min({{'username': username, 'firstname': name.firstname, 'lastname': name.lastname,
                   'street': address.street, 'zipcode': address.zipcode,
                   'lat': address.geolocation.lat, 'lng': address.geolocation.long}}, batch_id) AS e,
         arg_max({{'email': email, 'city': address.city, 'phone': phone}}, batch_id) AS l
  FROM users GROUP BY id)
"""

DIM_PRODUCT_SQL = f"""
SELECT row_number() OVER (ORDER BY first_batch_id, id) AS product_key, id AS product_id,
       coalesce(e.title, '') AS title,
       TRY_CAST(CASE WHEN l.price IS NULL THEN 0 ELSE {decimal_text_sql('l.price', 2)} END
                AS DECIMAL(10,2)) AS price,
       coalesce({title_case_sql('e.category')}, '') AS category,
       substr(coalesce(e.description, ''), 1, 300) AS description,
       coalesce(e.image, '') AS image_url,
       CAST(round(CAST(CAST(l.rate AS VARCHAR) AS DECIMAL(38,18)), 1) AS DECIMAL(3,1)) AS rating,
       l.cnt AS rating_count
FROM (
  SELECT id, min(batch_id) AS first_batch_id,
         arg_min({{'title': title, 'category': category, 'description': description,
                   'image': image}}, batch_id) AS e,
         arg_max({{'price': price, 'rate': rating.rate, 'cnt': rating.count}}, batch_id) AS l
  FROM products GROUP BY id)
"""

KEPT_CARTS_SQL = """
SELECT id, k.userId AS userId, k.date AS date, k.products AS products, k.batch_id AS batch_id,
       k.extracted_at AS extracted_at, copies, first_batch_id, first_extracted_at
FROM (SELECT id, arg_max({'userId': userId, 'date': date, 'products': products,
                          'batch_id': batch_id, 'extracted_at': extracted_at}, batch_id) AS k,
             count(*) AS copies, min(batch_id) AS first_batch_id,
             min(extracted_at) AS first_extracted_at
      FROM carts GROUP BY id)
"""

DISCOUNT_PCT_SQL = (
    "CAST([0, 0, 0, 5, 10, 15, 20][CAST(('0x' || substr(md5('42:' || CAST({id} AS VARCHAR)), 1, 8))"
    " AS BIGINT) % 7 + 1] AS DECIMAL(5,2))"
)

FACT_LINES_SQL = f"""
SELECT order_id, line_no, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key,
       user_key, product_key, order_date, CAST(quantity AS SMALLINT) AS quantity,
       unit_price, discount_pct, discount_amt, net_price,
       CAST(round(net_price * quantity, 2) AS DECIMAL(12,2)) AS revenue,
       product_id, user_id
FROM (
  SELECT *, CAST(round(unit_price - discount_amt, 2) AS DECIMAL(10,2)) AS net_price
  FROM (
    SELECT x.*, p.product_key, p.price AS unit_price,
           coalesce(x.raw_quantity, 1) AS quantity,
           CAST(round(p.price * x.discount_pct * 0.01, 2) AS DECIMAL(10,2)) AS discount_amt
    FROM (
      SELECT c.order_id, c.user_key, c.user_id, c.order_date, c.discount_pct, i AS line_no,
             c.products[i].productId AS product_id, c.products[i].quantity AS raw_quantity
      FROM (
        SELECT k.id AS order_id, u.user_key, u.user_id, CAST(k.date AS DATE) AS order_date,
               {DISCOUNT_PCT_SQL.format(id='k.id')} AS discount_pct, k.products,
               unnest(range(1, coalesce(len(k.products), 0) + 1)) AS i
        FROM kept_carts k JOIN dim_user u ON k.userId = u.user_id) c
    ) x JOIN dim_product p ON x.product_id = p.product_id
    WHERE p.price IS NOT NULL))
"""

WAREHOUSE_CTES = f"""
WITH dim_date AS ({DIM_DATE_SQL}),
dim_user AS ({DIM_USER_SQL}),
dim_product AS ({DIM_PRODUCT_SQL}),
kept_carts AS ({KEPT_CARTS_SQL}),
lines AS ({FACT_LINES_SQL})
"""


def with_warehouse(select: str) -> str:
    """A full SQL text: the warehouse CTEs followed by ``select``."""
    return WAREHOUSE_CTES + select


# -- the building blocks, each as its own result ----------------------------------

DEDUPE_CARTS_SQL = f"""
SELECT id, userId, date, products, batch_id, extracted_at, copies, first_batch_id
FROM ({KEPT_CARTS_SQL})
"""

BUILD_DIM_DATE_SQL = f"SELECT * FROM ({DIM_DATE_SQL})"

BUILD_DIM_USER_SQL = f"SELECT * FROM ({DIM_USER_SQL})"

BUILD_DIM_PRODUCT_SQL = f"SELECT * FROM ({DIM_PRODUCT_SQL})"

BUILD_FACT_ORDERS_SQL = with_warehouse("""
SELECT row_number() OVER (ORDER BY order_id, line_no) AS order_line_id, order_id,
       CAST(line_no AS INTEGER) AS line_no, date_key, user_key, product_key, order_date, quantity,
       unit_price, discount_pct, discount_amt, net_price, revenue
FROM lines
""")

SURROGATE_KEYS_SQL = """
SELECT 'user' AS entity, id, row_number() OVER (ORDER BY min(batch_id), id) AS surrogate_key
FROM users GROUP BY id
UNION ALL
SELECT 'product', id, row_number() OVER (ORDER BY min(batch_id), id) FROM products GROUP BY id
"""

RESOLVE_ORDERS_SQL = with_warehouse("""
SELECT k.id AS cart_id, u.user_key, row_number() OVER (ORDER BY k.id) AS order_seq
FROM kept_carts k JOIN dim_user u ON k.userId = u.user_id
""")

ASSIGN_DISCOUNTS_SQL = f"""
SELECT id AS cart_id,
       CAST(CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) % 7 AS INTEGER) AS tier_index,
       {DISCOUNT_PCT_SQL.format(id='id')} AS discount_pct
FROM (SELECT DISTINCT id FROM carts)
"""

EXPLODE_CART_LINES_SQL = with_warehouse("""
SELECT order_id AS cart_id, CAST(line_no AS INTEGER) AS line_no, product_id, product_key,
       CAST(quantity AS INTEGER) AS quantity, unit_price
FROM lines
""")

PRICE_LINES_SQL = with_warehouse("""
SELECT order_id AS cart_id, CAST(line_no AS INTEGER) AS line_no, unit_price, discount_pct,
       discount_amt, net_price, revenue
FROM lines
""")

ORDER_BACKFILL_SQL = """
WITH pos AS (SELECT id AS cart_id, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS n
             FROM (SELECT DISTINCT id FROM carts)),
grid AS (SELECT CAST(c AS INTEGER) AS cycle, cart_id, c * n + pos AS slot, n
         FROM pos, range(100) t(c))
SELECT cycle, cart_id, CAST(slot AS BIGINT) AS slot,
       CAST(DATE '2023-01-01' + CAST(floor(CAST(slot AS DOUBLE) / (100.0 * n) * 1168) AS INTEGER) AS DATE)
         AS order_date
FROM grid
"""
