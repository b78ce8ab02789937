"""The history operators of ``shopstar.operators.history`` restated in plain
SQL (DuckDB dialect), for tests."""

from __future__ import annotations

from shopstar.plans.warehouse_sql import decimal_text_sql, strip_sql, with_warehouse

USER_CHANGE_HISTORY_SQL = f"""
SELECT id AS user_id, batch_id, CAST(row_number() OVER w AS INTEGER) AS version,
       coalesce(lower({strip_sql('email')}), '') AS email, coalesce(city, '') AS city,
       coalesce(phone, '') AS phone, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT id, batch_id, email, address.city AS city, phone, extracted_at FROM users)
WINDOW w AS (PARTITION BY id ORDER BY batch_id)
"""

_VERSION_PRICE = (
    f"TRY_CAST(CASE WHEN price IS NULL THEN 0 ELSE {decimal_text_sql('price', 2)} END AS DECIMAL(10,2))"
)

PRODUCT_VERSIONS_SQL = f"""
SELECT id AS product_id, batch_id, {_VERSION_PRICE} AS price, extracted_at
FROM (SELECT DISTINCT id, batch_id, price, extracted_at FROM products)
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
SELECT product_id, batch_id, old_price, price AS new_price, extracted_at AS changed_at
FROM (SELECT *, lag(price) OVER w AS old_price, row_number() OVER w AS n
      FROM ({PRODUCT_VERSIONS_SQL}) WINDOW w AS (PARTITION BY product_id ORDER BY batch_id))
WHERE n > 1 AND price IS DISTINCT FROM old_price
"""

AS_OF_LINE_PRICES_SQL = with_warehouse(f"""
, versions AS ({PRODUCT_VERSIONS_SQL})
SELECT order_id, line_no, product_id, current_price, as_of_price,
       current_price IS DISTINCT FROM as_of_price AS price_changed
FROM (
  SELECT l.order_id, CAST(l.line_no AS INTEGER) AS line_no, l.product_id, l.unit_price AS current_price,
         (SELECT arg_max_null(v.price, v.batch_id) FROM versions v
          WHERE v.product_id = l.product_id AND v.batch_id <= k.batch_id) AS as_of_price
  FROM lines l JOIN kept_carts k ON k.id = l.order_id)
""")
