"""The reports of ``shopstar.plans.reports`` restated in plain SQL (DuckDB
dialect) over the warehouse CTEs, as an independent statement of what each
report returns. Tests run both and compare.
"""

from __future__ import annotations

from shopstar.plans.warehouse_sql import mean_sql, with_warehouse

_ORDERS = "count(DISTINCT order_id)"
_UNITS = "CAST(sum(quantity) AS BIGINT)"
_REVENUE = "CAST(sum(revenue) AS DECIMAL(22,2))"

REVENUE_BY_MONTH_SQL = with_warehouse(f"""
SELECT d.year, d.month, d.month_name, {_ORDERS} AS total_orders, {_UNITS} AS units_sold,
       {_REVENUE} AS total_revenue, {mean_sql('revenue', 2, 2)} AS avg_line_revenue
FROM lines l JOIN dim_date d USING (date_key)
GROUP BY 1, 2, 3 ORDER BY 1, 2
""")

REVENUE_BY_CATEGORY_SQL = with_warehouse(f"""
SELECT p.category, {_ORDERS} AS orders, {_UNITS} AS units_sold, {_REVENUE} AS total_revenue,
       {mean_sql('unit_price', 2, 2)} AS avg_price, {mean_sql('p.rating', 1, 2)} AS avg_rating
FROM lines l JOIN dim_product p USING (product_key)
GROUP BY 1 ORDER BY total_revenue DESC
""")

PRODUCT_REVENUE_SQL = with_warehouse(f"""
SELECT p.product_id, p.title, p.category, p.price, p.rating, p.rating_count,
       {_UNITS} AS units_sold, {_REVENUE} AS total_revenue,
       {mean_sql('discount_pct', 2, 1)} AS avg_discount_pct
FROM lines l JOIN dim_product p USING (product_key)
GROUP BY 1, 2, 3, 4, 5, 6 ORDER BY total_revenue DESC
""")

CUSTOMER_SUMMARY_SQL = with_warehouse(f"""
SELECT u.user_id, u.first_name || ' ' || u.last_name AS customer_name, u.email, u.city,
       {_ORDERS} AS total_orders, {_UNITS} AS units_bought, {_REVENUE} AS lifetime_value,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM lines l JOIN dim_user u USING (user_key)
GROUP BY 1, 2, 3, 4 ORDER BY lifetime_value DESC
""")

DISCOUNT_IMPACT_SQL = with_warehouse(f"""
SELECT discount_pct, {_ORDERS} AS orders, {_UNITS} AS units_sold,
       CAST(sum(discount_amt) AS DECIMAL(22,2)) AS total_discount_given, {_REVENUE} AS net_revenue
FROM lines GROUP BY 1 ORDER BY 1
""")

BEST_RATED_PRODUCTS_SQL = with_warehouse(f"""
SELECT p.title, p.category, p.rating, p.rating_count, {_UNITS} AS units_sold,
       {_REVENUE} AS total_revenue
FROM lines l JOIN dim_product p USING (product_key)
GROUP BY 1, 2, 3, 4 ORDER BY p.rating DESC NULLS FIRST
""")

REVENUE_BY_YEAR_SQL = with_warehouse(f"""
SELECT d.year, {_REVENUE} AS total_revenue, {_ORDERS} AS total_orders,
       {mean_sql('revenue', 2, 2)} AS avg_order_revenue
FROM lines l JOIN dim_date d USING (date_key)
GROUP BY 1 ORDER BY 1
""")

WAREHOUSE_ROW_COUNTS_SQL = with_warehouse("""
SELECT 'dim_date' AS table_name, count(*) AS rows FROM dim_date
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'fact_orders', count(*) FROM lines
""")

KPIS_SQL = with_warehouse(f"""
SELECT {_ORDERS} AS total_orders, count(*) AS total_line_items, {_REVENUE} AS total_revenue,
       {mean_sql('revenue', 2, 2)} AS avg_line_revenue,
       CAST(sum(discount_amt) AS DECIMAL(22,2)) AS total_discounts
FROM lines
""")

MONTHLY_TREND_SQL = with_warehouse(f"""
SELECT d.year, d.month, d.month_name, CAST(d.year AS VARCHAR) || '-' || lpad(CAST(d.month AS VARCHAR), 2, '0') AS period,
       {_REVENUE} AS revenue, {_ORDERS} AS orders
FROM lines l JOIN dim_date d USING (date_key)
GROUP BY 1, 2, 3 ORDER BY 1, 2
""")

CATEGORY_PERFORMANCE_SQL = with_warehouse(f"""
SELECT p.category, {_ORDERS} AS orders, {_UNITS} AS units_sold, {_REVENUE} AS revenue,
       {mean_sql('p.rating', 1, 2)} AS avg_rating
FROM lines l JOIN dim_product p USING (product_key)
GROUP BY 1 ORDER BY revenue DESC
""")

PRODUCT_RANKING_SQL = with_warehouse(f"""
SELECT p.title, p.category, p.price, p.rating, p.rating_count, {_UNITS} AS units_sold,
       {_REVENUE} AS revenue, {mean_sql('discount_pct', 2, 1)} AS avg_discount
FROM lines l JOIN dim_product p USING (product_key)
GROUP BY 1, 2, 3, 4, 5 ORDER BY revenue DESC
""")

CUSTOMER_LTV_BODY = f"""
SELECT u.user_id, u.first_name || ' ' || u.last_name AS customer_name, u.email, u.city, u.lat, u.lng,
       {_ORDERS} AS total_orders, {_UNITS} AS units_bought, {_REVENUE} AS lifetime_value,
       max(order_date) AS last_order
FROM lines l JOIN dim_user u USING (user_key)
GROUP BY 1, 2, 3, 4, 5, 6
"""

CUSTOMER_LTV_SQL = with_warehouse(CUSTOMER_LTV_BODY + " ORDER BY lifetime_value DESC")

RECENT_ORDERS_BODY = """
SELECT l.order_id, l.line_no, l.order_date, u.first_name || ' ' || u.last_name AS customer,
       p.title AS product, p.category, l.quantity, l.unit_price, l.discount_pct, l.revenue
FROM lines l JOIN dim_user u USING (user_key) JOIN dim_product p USING (product_key)
ORDER BY l.order_date DESC NULLS FIRST, l.order_id DESC, l.line_no
LIMIT 200
"""

RECENT_ORDERS_SQL = with_warehouse(RECENT_ORDERS_BODY)

DISCOUNT_ANALYSIS_SQL = with_warehouse(f"""
SELECT discount_pct, {_ORDERS} AS orders, {_UNITS} AS units_sold,
       CAST(sum(discount_amt) AS DECIMAL(22,2)) AS total_discounts, {_REVENUE} AS net_revenue
FROM lines GROUP BY 1 ORDER BY 1
""")

RATING_VS_REVENUE_SQL = with_warehouse(f"""
SELECT p.title, p.category, p.rating, p.price, {_UNITS} AS units_sold, {_REVENUE} AS revenue
FROM lines l JOIN dim_product p USING (product_key)
GROUP BY 1, 2, 3, 4
""")

TOP_N_PRODUCTS_SQL = with_warehouse(f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, title NULLS FIRST, category NULLS FIRST,
       price NULLS FIRST, rating NULLS FIRST, rating_count NULLS FIRST) AS INTEGER) AS rank, *
FROM (
  SELECT p.title, p.category, p.price, p.rating, p.rating_count, {_UNITS} AS units_sold,
         {_REVENUE} AS revenue, {mean_sql('discount_pct', 2, 1)} AS avg_discount
  FROM lines l JOIN dim_product p USING (product_key)
  GROUP BY 1, 2, 3, 4, 5)
ORDER BY rank LIMIT 10
""")

CUSTOMER_KPIS_SQL = with_warehouse(f"""
SELECT count(*) AS total_customers, max(lifetime_value) AS top_customer_ltv,
       {mean_sql('lifetime_value', 2, 2)} AS avg_customer_ltv
FROM ({CUSTOMER_LTV_BODY})
""")

CUSTOMER_LOCATIONS_SQL = with_warehouse(f"""
SELECT lat AS latitude, lng AS longitude, customer_name, lifetime_value
FROM ({CUSTOMER_LTV_BODY})
WHERE lat IS NOT NULL AND lng IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
""")

ORDER_FILTER_OPTIONS_SQL = with_warehouse(f"""
, recent AS ({RECENT_ORDERS_BODY})
SELECT 'category' AS facet, 0 AS position, 'All' AS value
UNION ALL SELECT 'customer', 0, 'All'
UNION ALL SELECT 'category', CAST(row_number() OVER (ORDER BY category) AS INTEGER), category
  FROM (SELECT DISTINCT category FROM recent)
UNION ALL SELECT 'customer', CAST(row_number() OVER (ORDER BY customer) AS INTEGER), customer
  FROM (SELECT DISTINCT customer FROM recent)
""")

FILTERED_RECENT_ORDERS_SQL = RECENT_ORDERS_SQL

CATEGORY_REVENUE_SHARE_SQL = with_warehouse(f"""
, perf AS (
  SELECT p.category, {_REVENUE} AS revenue
  FROM lines l JOIN dim_product p USING (product_key) GROUP BY 1)
SELECT category, revenue,
       CASE WHEN (SELECT sum(revenue) FROM perf) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST((SELECT sum(revenue) FROM perf) AS DOUBLE) END AS share
FROM perf
""")
