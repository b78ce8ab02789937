"""What the load jobs of ``shopstar.plans.loads`` return, restated in plain SQL
(DuckDB dialect) over the landed feeds, for tests."""

from __future__ import annotations

from shopstar.plans.warehouse_sql import DIM_PRODUCT_SQL, DIM_USER_SQL, with_warehouse

_CUTOFF = 20250101


def _upsert(dim_sql: str, feed: str, key: str) -> str:
    return f"""
SELECT d.*, CASE WHEN t.id IS NOT NULL AND b.id IS NOT NULL THEN 'matched'
                 WHEN t.id IS NOT NULL THEN 'unchanged' ELSE 'inserted' END AS action
FROM ({dim_sql}) d
LEFT JOIN (SELECT DISTINCT id FROM {feed} WHERE batch_id < {_CUTOFF}) t ON t.id = d.{key}
LEFT JOIN (SELECT DISTINCT id FROM {feed} WHERE batch_id >= {_CUTOFF}) b ON b.id = d.{key}
"""


UPSERT_DIM_USER_SQL = _upsert(DIM_USER_SQL, "users", "user_id")
UPSERT_DIM_PRODUCT_SQL = _upsert(DIM_PRODUCT_SQL, "products", "product_id")

APPEND_FACT_ORDERS_SQL = with_warehouse(f"""
, tagged AS (SELECT l.order_id, CAST(l.line_no AS INTEGER) AS line_no,
                    CASE WHEN k.batch_id < {_CUTOFF} THEN 0 ELSE 1 END AS part
             FROM lines l JOIN kept_carts k ON k.id = l.order_id)
SELECT row_number() OVER (ORDER BY part, order_id, line_no) AS order_line_id, order_id, line_no,
       CASE WHEN part = 0 THEN 'target' ELSE 'appended' END AS origin
FROM tagged
""")

FACT_LAYOUT_SQL = with_warehouse("""
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM lines GROUP BY 1
""")

WAREHOUSE_SQL_SQL = with_warehouse("""
SELECT d.year, d.month, count(DISTINCT l.order_id) AS orders, sum(l.revenue) AS revenue
FROM lines l JOIN dim_date d USING (date_key) GROUP BY 1, 2
""")

#: Every line with the first run that has its cart, user and product, computed from all runs at once.
LOAD_WAITING_LINES_SQL = """
WITH first_carts AS (
    SELECT id, min(batch_id) AS run FROM carts GROUP BY id
), kept AS (
    SELECT DISTINCT c.id, c.batch_id AS run, c.userId, c.products FROM carts c JOIN first_carts f ON c.id = f.id AND c.batch_id = f.run
), lines AS (
    SELECT id AS order_id, run, userId, unnest(products).productId AS product_id, unnest(range(1, len(products) + 1)) AS line_no
    FROM kept
)
SELECT order_id, CAST(line_no AS INTEGER) AS line_no, l.run AS arrived_batch_id,
       CASE WHEN u.run IS NOT NULL AND p.run IS NOT NULL THEN greatest(l.run, u.run, p.run) END AS loaded_batch_id,
       CASE WHEN u.run IS NULL AND p.run IS NULL THEN 'both' WHEN u.run IS NULL THEN 'user' WHEN p.run IS NULL THEN 'product' END
       AS missing
FROM lines l
LEFT JOIN (SELECT id, min(batch_id) AS run FROM users GROUP BY id) u ON l.userId = u.id
LEFT JOIN (SELECT id, min(batch_id) AS run FROM products GROUP BY id) p ON l.product_id = p.id
"""
