"""The analytics of ``shopstar.plans.analytics`` restated in plain SQL (DuckDB
dialect) over the warehouse CTEs, for tests."""

from __future__ import annotations

from shopstar.plans.reports_sql import REVENUE_BY_MONTH_SQL
from shopstar.plans.warehouse_sql import with_warehouse

_MONTHLY = REVENUE_BY_MONTH_SQL.replace("ORDER BY 1, 2", "")

REVENUE_RUNNING_TOTAL_SQL = f"""
SELECT year, month, total_revenue, total_orders,
       CAST(sum(total_revenue) OVER w AS DECIMAL(22,2)) AS cumulative_revenue,
       CAST(sum(total_orders) OVER w AS BIGINT) AS cumulative_orders
FROM ({_MONTHLY}) WINDOW w AS (ORDER BY year, month ROWS UNBOUNDED PRECEDING)
"""

REVENUE_YOY_GROWTH_SQL = f"""
WITH m AS ({_MONTHLY})
SELECT a.year, a.month, a.total_revenue AS revenue, b.total_revenue AS prior_year_revenue,
       CASE WHEN b.total_revenue IS NULL OR b.total_revenue = 0 THEN NULL
            ELSE CAST(a.total_revenue - b.total_revenue AS DOUBLE) / CAST(b.total_revenue AS DOUBLE) * 100
       END AS growth_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""

COHORT_RETENTION_SQL = with_warehouse("""
, act AS (SELECT DISTINCT user_key, date_trunc('month', order_date) AS m FROM lines WHERE order_date IS NOT NULL),
coh AS (SELECT user_key, min(m) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS month_offset,
       sz.cohort_size, count(*) AS active_customers,
       count(*) / sz.cohort_size AS retention
FROM act a JOIN coh c USING (user_key) JOIN sz USING (cohort_month)
GROUP BY 1, 2, 3
""")

NEW_VS_RETURNING_CUSTOMERS_SQL = with_warehouse("""
, um AS (SELECT user_key, CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(revenue) AS revenue
         FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT user_key, min(month_start) AS first_month FROM um GROUP BY 1)
SELECT month_start, count(*) FILTER (WHERE month_start = first_month) AS new_customers,
       count(*) FILTER (WHERE month_start <> first_month) AS returning_customers,
       CAST(coalesce(sum(revenue) FILTER (WHERE month_start = first_month), 0) AS DECIMAL(22,2)) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE month_start <> first_month), 0) AS DECIMAL(22,2)) AS returning_revenue
FROM um JOIN f USING (user_key) GROUP BY 1
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_warehouse("""
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, title, revenue, units
FROM (SELECT p.category, l.product_id, p.title, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue,
             CAST(sum(quantity) AS BIGINT) AS units,
             row_number() OVER (PARTITION BY p.category ORDER BY sum(revenue) DESC, l.product_id) AS rank
      FROM lines l JOIN dim_product p USING (product_key) GROUP BY 1, 2, 3)
WHERE rank <= 5
""")

REVENUE_BY_CITY_SQL = with_warehouse("""
SELECT u.city, count(DISTINCT user_key) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM lines l JOIN dim_user u USING (user_key) GROUP BY 1
""")

REVENUE_BY_WEEKDAY_SQL = with_warehouse("""
SELECT d.day_of_week, d.day_name, d.is_weekend, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM lines l JOIN dim_date d USING (date_key) GROUP BY 1, 2, 3
""")

DUPLICATE_USER_EMAILS_SQL = with_warehouse("""
SELECT email, user_id, count(*) OVER (PARTITION BY email) AS users_sharing
FROM dim_user WHERE email <> ''
QUALIFY count(*) OVER (PARTITION BY email) >= 2
""")

DISCOUNT_MIX_BY_MONTH_SQL = with_warehouse("""
SELECT d.year, d.month, discount_pct, count(DISTINCT order_id) AS orders,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT order_id) / sum(count(DISTINCT order_id)) OVER (PARTITION BY d.year, d.month) AS order_share
FROM lines l JOIN dim_date d USING (date_key) GROUP BY 1, 2, 3
""")

LATE_CART_ARRIVALS_SQL = with_warehouse("""
SELECT id AS cart_id, date AS order_ts, first_extracted_at, first_batch_id,
       CAST(floor(date_diff('microsecond', date, first_extracted_at) / 86400000000) AS INTEGER) AS delay_days
FROM kept_carts
WHERE date IS NOT NULL AND date_diff('microsecond', date, first_extracted_at) > 172800000000
""")

MONTHLY_REVENUE_RESTATEMENT_SQL = with_warehouse("""
SELECT d.year, d.month,
       CAST(coalesce(sum(revenue) FILTER (WHERE k.first_extracted_at < date_trunc('month', d.full_date) + INTERVAL 1 MONTH), 0) AS DECIMAL(22,2)) AS reported_revenue,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS final_revenue,
       CAST(sum(revenue) - coalesce(sum(revenue) FILTER (WHERE k.first_extracted_at < date_trunc('month', d.full_date) + INTERVAL 1 MONTH), 0) AS DECIMAL(22,2)) AS late_revenue,
       count(*) FILTER (WHERE k.first_extracted_at >= date_trunc('month', d.full_date) + INTERVAL 1 MONTH) AS late_lines
FROM lines l JOIN dim_date d USING (date_key) JOIN kept_carts k ON k.id = l.order_id
GROUP BY 1, 2
""")

CUSTOMER_ORDER_INTERVALS_SQL = with_warehouse("""
SELECT user_id, order_id, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       CAST(date_diff('day', lag(order_date) OVER w, order_date) AS INTEGER) AS days_since_previous
FROM (SELECT DISTINCT user_key, user_id, order_id, order_date FROM lines WHERE order_date IS NOT NULL)
WINDOW w AS (PARTITION BY user_key ORDER BY order_date, order_id)
""")

FREQUENTLY_BOUGHT_TOGETHER_SQL = with_warehouse("""
, b AS (SELECT DISTINCT order_id, product_id FROM lines),
n AS (SELECT count(DISTINCT order_id) AS B FROM b),
po AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
pr AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
       GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT product_a, product_b, pair_orders, pa.orders AS orders_a, pb.orders AS orders_b,
       pair_orders / n.B AS support, pair_orders / pa.orders AS confidence,
       (pair_orders / n.B) / ((pa.orders / n.B) * (pb.orders / n.B)) AS lift
FROM pr JOIN po pa ON pa.product_id = product_a JOIN po pb ON pb.product_id = product_b, n
""")

PRICE_SENSITIVITY_SQL = with_warehouse("""
, pp AS (SELECT p.category, l.product_id, p.price, sum(quantity) AS units
         FROM lines l JOIN dim_product p USING (product_key) GROUP BY 1, 2, 3)
SELECT category, count(*) AS products, avg(units) AS avg_units,
       CASE WHEN count(*) < 2 OR min(price) = max(price) OR min(units) = max(units) THEN NULL
            ELSE corr(CAST(price AS DOUBLE), CAST(units AS DOUBLE)) END AS corr_price_units
FROM pp GROUP BY 1
""")

#: The exact units that ``approx_top_products`` estimates.
TOP_PRODUCT_UNITS_SQL = with_warehouse("""
SELECT product_id, CAST(sum(quantity) AS DOUBLE) AS est_units
FROM lines GROUP BY 1
HAVING sum(quantity) >= 0.01 * (SELECT sum(quantity) FROM lines)
""")
