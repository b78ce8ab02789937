"""The quality reports of ``shopstar.operators.quality`` restated in plain SQL
(DuckDB dialect) over the warehouse CTEs, for tests."""

from __future__ import annotations

from shopstar.plans.warehouse_sql import (
    KEPT_CARTS_SQL, mean_sql, strip_sql, title_case_sql, with_warehouse,
)

QUALITY_CHECKS_SQL = with_warehouse("""
SELECT "check", violations, CASE WHEN violations = 0 THEN 'OK' ELSE 'WARN' END AS status
FROM (
  SELECT 'Negative revenue rows' AS "check", count(*) FILTER (WHERE revenue < 0) AS violations FROM lines
  UNION ALL SELECT 'Zero quantity rows', count(*) FILTER (WHERE quantity = 0) FROM lines
  UNION ALL SELECT 'Missing user keys', count(*) FILTER (WHERE user_key IS NULL) FROM lines
  UNION ALL SELECT 'Missing product keys', count(*) FILTER (WHERE product_key IS NULL) FROM lines
  UNION ALL SELECT 'Missing date keys', count(*) FILTER (WHERE date_key IS NULL) FROM lines)
""")

QUALITY_SUMMARY_SQL = with_warehouse(f"""
SELECT count(*) AS total_line_items, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT user_key) AS unique_users, count(DISTINCT product_key) AS unique_products,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       {mean_sql('revenue', 2, 2, 'count(DISTINCT order_id)')} AS avg_order_value,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM lines
""")

QUARANTINE_CART_LINES_SQL = with_warehouse("""
SELECT cart_id, CAST(line_no AS INTEGER) AS line_no, user_id,
       products[line_no].productId AS product_id, products[line_no].quantity AS quantity,
       CASE WHEN NOT known THEN 'no_user'
            WHEN line_no IS NULL THEN 'no_lines'
            WHEN products[line_no].productId IS NULL THEN 'no_product_id'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN p.price IS NULL THEN 'no_price' END AS reason
FROM (
  SELECT k.id AS cart_id, k.userId AS user_id, u.user_id IS NOT NULL AS known, k.products,
         unnest(CASE WHEN coalesce(len(k.products), 0) > 0 THEN range(1, len(k.products) + 1)
                     ELSE [CAST(NULL AS BIGINT)] END) AS line_no
  FROM kept_carts k LEFT JOIN dim_user u ON k.userId = u.user_id) e
LEFT JOIN dim_product p ON p.product_id = e.products[e.line_no].productId
WHERE NOT known OR line_no IS NULL OR products[line_no].productId IS NULL
   OR p.product_id IS NULL OR p.price IS NULL
""")

ORPHAN_CART_REFERENCES_SQL = f"""
WITH kept_carts AS ({KEPT_CARTS_SQL})
SELECT 'user' AS kind, userId AS ref_id, count(*) AS carts,
       CAST(sum(coalesce(len(products), 0)) AS BIGINT) AS lines
FROM kept_carts WHERE userId IS NOT NULL AND userId NOT IN (SELECT id FROM users)
GROUP BY userId
UNION ALL
SELECT 'product', pid, count(DISTINCT id), count(*)
FROM (SELECT id, unnest(products).productId AS pid FROM kept_carts)
WHERE pid IS NOT NULL AND pid NOT IN (SELECT id FROM products)
GROUP BY pid
"""

USER_GEO_VALIDATION_SQL = f"""
SELECT id AS user_id, v.lat AS lat_text, v.lng AS lng_text,
  CASE WHEN v.no_address OR v.no_geo OR v.lat IS NULL OR v.lng IS NULL
            OR {strip_sql('v.lat')} = '' OR {strip_sql('v.lng')} = '' THEN 'missing'
       WHEN TRY_CAST({strip_sql('v.lat')} AS DECIMAL(38,18)) IS NULL
            OR TRY_CAST({strip_sql('v.lng')} AS DECIMAL(38,18)) IS NULL THEN 'unreadable'
       WHEN NOT TRY_CAST({strip_sql('v.lat')} AS DECIMAL(38,18)) BETWEEN -90 AND 90
            OR NOT TRY_CAST({strip_sql('v.lng')} AS DECIMAL(38,18)) BETWEEN -180 AND 180 THEN 'out_of_range'
       ELSE 'ok' END AS status
FROM (SELECT id, arg_min({{'no_address': address IS NULL, 'no_geo': address.geolocation IS NULL,
                          'lat': address.geolocation.lat, 'lng': address.geolocation.long}}, batch_id) AS v
      FROM users GROUP BY id)
"""

PRODUCT_PRICE_PARSE_ERRORS_SQL = f"""
SELECT id, batch_id, price AS price_text,
  CASE WHEN {strip_sql('price')} = '' THEN 'empty'
       WHEN TRY_CAST({strip_sql('price')} AS DECIMAL(38,18)) IS NULL THEN 'non_numeric'
       WHEN TRY_CAST({strip_sql('price')} AS DECIMAL(38,18)) < 0 THEN 'negative' END AS reason
FROM (SELECT DISTINCT id, batch_id, price FROM products)
WHERE price IS NOT NULL AND ({strip_sql('price')} = ''
   OR TRY_CAST({strip_sql('price')} AS DECIMAL(38,18)) IS NULL
   OR TRY_CAST({strip_sql('price')} AS DECIMAL(38,18)) < 0)
"""

NORMALIZE_CATEGORIES_SQL = f"""
SELECT raw_category, coalesce({title_case_sql('raw_category')}, '') AS category, count(*) AS products
FROM (SELECT id, arg_min_null(category, batch_id) AS raw_category FROM products GROUP BY id)
GROUP BY raw_category
"""



def _lengths(source: str, label: str, limits: dict[str, int]) -> str:
    return "\n".join(
        f"UNION ALL SELECT '{label}', 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {source}"
        for c, n in limits.items())


def _ranges(source: str, label: str, ranges: dict[str, tuple[str, int, int]]) -> str:
    """``ranges`` maps a reported column name to (expression, precision, scale)."""
    return "\n".join(
        f"UNION ALL SELECT '{label}', 'numeric_range', '{c}', "
        f"count(*) FILTER (WHERE {e} IS NOT NULL AND TRY_CAST({e} AS DECIMAL({p},{s})) IS NULL) FROM {source}"
        for c, (e, p, s) in ranges.items())


def _repeats(source: str, label: str, constraint: str, col: str, nulls: bool) -> str:
    null_part = f" + count(*) FILTER (WHERE {col} IS NULL)" if nulls else ""
    return (f"UNION ALL SELECT '{label}', '{constraint}', '{col}', "
            f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {source} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) > 1)){null_part} FROM {source}")


# The dimensions before their coordinates, price and rating are narrowed, so
# values that would not fit the declared precision stay visible.
_WIDE_DIMS = f"""
, wide_user AS (
  SELECT u.*, w.lat AS wide_lat, w.lng AS wide_lng FROM dim_user u JOIN (
    SELECT id, CASE WHEN e.lat IS NULL OR {strip_sql('e.lat')} = '' THEN 0
                    ELSE round(TRY_CAST({strip_sql('e.lat')} AS DECIMAL(38,18)), 6) END AS lat,
               CASE WHEN e.lng IS NULL OR {strip_sql('e.lng')} = '' THEN 0
                    ELSE round(TRY_CAST({strip_sql('e.lng')} AS DECIMAL(38,18)), 6) END AS lng
    FROM (SELECT id, arg_min({{'lat': address.geolocation.lat, 'lng': address.geolocation.long}}, batch_id) AS e
          FROM users GROUP BY id)) w ON w.id = u.user_id),
wide_product AS (
  SELECT p.*, w.price AS wide_price, w.rating AS wide_rating FROM dim_product p JOIN (
    SELECT id, CASE WHEN l.price IS NULL THEN 0 ELSE round(TRY_CAST({strip_sql('l.price')} AS DECIMAL(38,18)), 2) END
                 AS price,
               round(CAST(CAST(l.rate AS VARCHAR) AS DECIMAL(38,18)), 1) AS rating
    FROM (SELECT id, arg_max({{'price': price, 'rate': rating.rate}}, batch_id) AS l FROM products GROUP BY id)) w
  ON w.id = p.product_id),
fact AS (SELECT row_number() OVER (ORDER BY order_id, line_no) AS order_line_id, * FROM lines)
"""

CONSTRAINT_VIOLATIONS_SQL = with_warehouse(_WIDE_DIMS + f"""
SELECT table_name, constraint_name, column_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'dim_date' AS table_name, 'not_null' AS constraint_name, 'full_date' AS column_name,
         count(*) FILTER (WHERE full_date IS NULL) AS violations FROM dim_date
  {_repeats('dim_date', 'dim_date', 'primary_key', 'date_key', True)}
  {_lengths('dim_date', 'dim_date', {'month_name': 10, 'day_name': 10})}
  {_repeats('wide_user', 'dim_user', 'primary_key', 'user_key', True)}
  {_repeats('wide_user', 'dim_user', 'unique', 'user_id', False)}
  UNION ALL SELECT 'dim_user', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM wide_user
  {_lengths('wide_user', 'dim_user', {'username': 50, 'first_name': 50, 'last_name': 50, 'email': 100,
                                      'street': 100, 'phone': 30, 'city': 80, 'zipcode': 20})}
  {_ranges('wide_user', 'dim_user', {'lat': ('wide_lat', 10, 6), 'lng': ('wide_lng', 10, 6)})}
  {_repeats('wide_product', 'dim_product', 'primary_key', 'product_key', True)}
  {_repeats('wide_product', 'dim_product', 'unique', 'product_id', False)}
  UNION ALL SELECT 'dim_product', 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM wide_product
  {_lengths('wide_product', 'dim_product', {'title': 200, 'category': 80})}
  {_ranges('wide_product', 'dim_product', {'price': ('wide_price', 10, 2), 'rating': ('wide_rating', 3, 1)})}
  {_repeats('fact', 'fact_orders', 'primary_key', 'order_line_id', True)}
  {_ranges('fact', 'fact_orders', {c: (c, p, s) for c, p, s in [('unit_price', 10, 2), ('discount_pct', 5, 2),
                                                               ('discount_amt', 10, 2), ('net_price', 10, 2),
                                                               ('revenue', 12, 2)]})}
  UNION ALL SELECT 'fact_orders', 'numeric_range', 'quantity',
         count(*) FILTER (WHERE quantity < -32768 OR quantity > 32767) FROM fact
  UNION ALL SELECT 'fact_orders', 'foreign_key', 'date_key',
         count(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)) FROM fact
  UNION ALL SELECT 'fact_orders', 'foreign_key', 'user_key',
         count(*) FILTER (WHERE user_key IS NOT NULL AND user_key NOT IN (SELECT user_key FROM dim_user)) FROM fact
  UNION ALL SELECT 'fact_orders', 'foreign_key', 'product_key',
         count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product))
         FROM fact)
WHERE violations > 0
""")
