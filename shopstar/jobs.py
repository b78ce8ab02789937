"""Entry points: each job takes a session and the folder holding the landed
tables, and returns the job's result as a lazy DataFrame.

These are the functions a scheduler or notebook calls; everything below
them is a DataFrame-to-DataFrame function that can be reused on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as _F

from shopstar.operators import carts as _carts
from shopstar.operators.dimensions import build_dim_date as _build_dim_date, product_rows_wide as _product_rows_wide
from shopstar.operators import history as _history
from shopstar.operators import identities as _identities
from shopstar.operators import models as _models
from shopstar.operators import recommend as _recommend
from shopstar.operators import sketches as _sketches
from shopstar.operators import quality as _quality
from shopstar.operators.keys import dense_index as _dense_index
from shopstar.plans import analytics, incremental, loads, reports, stored, waiting
from shopstar.session import bound_task_input as _bound_task_input
from shopstar.sources import api as _api
from shopstar.sources import rest as _rest
from shopstar.sources.feeds import read_table as _read_table
from shopstar.plans.warehouse import Warehouse


def _wh(spark: SparkSession, root: str) -> Warehouse:
    _bound_task_input(spark)
    return Warehouse.from_root(spark, root)


# -- analysis queries ------------------------------------------------------------

def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_month(_wh(spark, root))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_category(_wh(spark, root))


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_revenue(_wh(spark, root))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_summary(_wh(spark, root))


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    return reports.discount_impact(_wh(spark, root))


def best_rated_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_rated_products(_wh(spark, root))


def revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_year(_wh(spark, root))


def warehouse_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.warehouse_row_counts(_wh(spark, root))


# -- dashboard datasets and page computations ---------------------------------------

def kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpis(_wh(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(_wh(spark, root))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_performance(_wh(spark, root))


def product_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_ranking(_wh(spark, root))


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_ltv(_wh(spark, root))


def recent_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_orders(_wh(spark, root))


def discount_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.discount_analysis(_wh(spark, root))


def rating_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_vs_revenue(_wh(spark, root))


def top_n_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return reports.top_n_products(reports.product_ranking(_wh(spark, root)), n)


def customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_kpis(reports.customer_ltv(_wh(spark, root)))


def customer_locations(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_locations(reports.customer_ltv(_wh(spark, root)))


def order_filter_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_filter_options(reports.recent_orders(_wh(spark, root)))


def filtered_recent_orders(spark: SparkSession, root: str, category: str = reports.ALL,
                           customer: str = reports.ALL) -> DataFrame:
    return reports.filtered_recent_orders(reports.recent_orders(_wh(spark, root)), category, customer)


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_revenue_share(reports.category_performance(_wh(spark, root)))


# -- building blocks of the load ---------------------------------------------------

def dedupe_carts(spark: SparkSession, root: str) -> DataFrame:
    return _carts.dedupe_carts(_wh(spark, root).feeds.carts)


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _build_dim_date(spark)


def build_dim_user(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_user


def build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_product


def build_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_orders


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)

    def keyed(feed: DataFrame, entity: str) -> DataFrame:
        first = feed.groupBy("id").agg(_F.min("batch_id").alias("first_batch_id"))
        return _dense_index(first, ["first_batch_id", "id"], "surrogate_key").select(
            _F.lit(entity).alias("entity"), "id", "surrogate_key")

    return keyed(w.feeds.users, "user").unionByName(keyed(w.feeds.products, "product"))


def resolve_orders(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return _carts.resolve_orders(w.kept_carts, w.dim_user)


def assign_discounts(spark: SparkSession, root: str) -> DataFrame:
    return _carts.assign_discounts(_wh(spark, root).kept_carts)


def explode_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return _carts.explode_cart_lines(w.kept_carts, w.dim_user, w.dim_product)


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return _carts.price_lines(_carts.explode_cart_lines(w.kept_carts, w.dim_user, w.dim_product),
                              _carts.assign_discounts(w.kept_carts))


def order_backfill(spark: SparkSession, root: str, cycles: int = 100) -> DataFrame:
    return _carts.order_backfill(_wh(spark, root).kept_carts, cycles=cycles)


# -- data quality ------------------------------------------------------------------

def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return _quality.quality_checks(_wh(spark, root).lines(keyed=True))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return _quality.quality_summary(_wh(spark, root).lines(keyed=True))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return _quality.constraint_violations(w.dim_date, w.dim_user_wide, w.dim_product_wide,
                                          w.numbered_lines(wide=True))


def quarantine_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    lines = _quality.quarantine_cart_lines(w.kept_carts, w.dim_user, w.dim_product)
    return loads.fresh_store(spark, "quarantine").written("quarantined_cart_lines", lines)


def orphan_cart_references(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return _quality.orphan_cart_references(w.kept_carts, w.feeds.users, w.feeds.products)


def user_geo_validation(spark: SparkSession, root: str) -> DataFrame:
    return _quality.user_geo_validation(_wh(spark, root).feeds.users)


def product_price_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    return _quality.product_price_parse_errors(_wh(spark, root).feeds.products)


def normalize_categories(spark: SparkSession, root: str) -> DataFrame:
    return _quality.normalize_categories(_wh(spark, root).feeds.products)


# -- history ---------------------------------------------------------------------

def user_change_history(spark: SparkSession, root: str) -> DataFrame:
    return _history.user_change_history(_wh(spark, root).feeds.users)


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return _history.product_price_changes(_wh(spark, root).feeds.products)


def as_of_line_prices(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return _history.as_of_line_prices(w.lines(cart_cols=["batch_id"]), w.feeds.products)


# -- analytics -------------------------------------------------------------------

def revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_running_total(analytics.monthly(_wh(spark, root)))


def revenue_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_yoy_growth(analytics.monthly(_wh(spark, root)))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cohort_retention(_wh(spark, root))


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.new_vs_returning_customers(_wh(spark, root))


def top_products_per_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return analytics.top_products_per_category(_wh(spark, root), k)


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_by_city(_wh(spark, root))


def revenue_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_by_weekday(_wh(spark, root))


def duplicate_user_emails(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duplicate_user_emails(_wh(spark, root).dim_user)


def discount_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.discount_mix_by_month(_wh(spark, root))


def late_cart_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_cart_arrivals(_wh(spark, root).feeds.carts)


def monthly_revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_revenue_restatement(_wh(spark, root))


def customer_order_intervals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_order_intervals(_wh(spark, root))


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return analytics.frequently_bought_together(_wh(spark, root))


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Accounts joined into persons through shared emails, with each person's orders and revenue."""
    w, store = _wh(spark, root), loads.fresh_store(spark, "identities")
    return _identities.customer_identities(w.feeds.users, w.lines(), lambda links: store.stage("links", links))


def price_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_sensitivity(_wh(spark, root))


# -- the REST fetch log -------------------------------------------------------------

def rest_json_source(spark: SparkSession, root: str) -> DataFrame:
    """Every page in ``page_requests``, fetched with ``server_replies`` standing for the server, one row per attempt."""
    return _rest.fetch_stored(_read_table(spark, root, "page_requests"), _read_table(spark, root, "server_replies"))


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _api.fetch_outcomes(_read_table(spark, root, "api_responses"))


def _decoded(spark: SparkSession, root: str, parse) -> DataFrame:
    """Rows of the logged bodies; what can't be read goes to the table of quarantined bodies."""
    decoded = parse(_read_table(spark, root, "api_responses"))
    loads.fresh_store(spark, "bodies").append_rows(loads.QUARANTINE, decoded.quarantine)
    return decoded.rows


def parse_product_bodies(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root, _api.parse_product_bodies)


def parse_user_bodies(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root, _api.parse_user_bodies)


def parse_cart_bodies(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root, _api.parse_cart_bodies)


def api_log_load(spark: SparkSession, root: str) -> DataFrame:
    """The order lines that the logged API responses alone give, as stored in a new warehouse."""
    store = loads.fresh_store(spark, "api-log")
    loads.load_responses(store, _read_table(spark, root, "api_responses"))
    return stored.order_lines(store)


# -- loading the warehouse ------------------------------------------------------------

UPSERT_CUTOFF = 20250101


def upsert_dim_user(spark: SparkSession, root: str, cutoff: int = UPSERT_CUTOFF) -> DataFrame:
    return loads.upsert_dim_user(loads.fresh_store(spark, "upsert-user"), _wh(spark, root).feeds.users, cutoff)


def upsert_dim_product(spark: SparkSession, root: str, cutoff: int = UPSERT_CUTOFF) -> DataFrame:
    return loads.upsert_dim_product(loads.fresh_store(spark, "upsert-product"), _wh(spark, root).feeds.products,
                                    cutoff)


def append_fact_orders(spark: SparkSession, root: str, cutoff: int = UPSERT_CUTOFF) -> DataFrame:
    return loads.append_fact_orders(loads.fresh_store(spark, "append"), _wh(spark, root).feeds, cutoff)


def fact_layout(spark: SparkSession, root: str) -> DataFrame:
    return loads.fact_layout(loads.fresh_store(spark, "layout"), _wh(spark, root).lines(keyed=True))


def warehouse_batch_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.warehouse_batch_load(loads.fresh_store(spark, "batch"), _wh(spark, root).feeds)


def staged_publish(spark: SparkSession, root: str) -> DataFrame:
    return loads.staged_publish(loads.fresh_store(spark, "publish"), _wh(spark, root).feeds)


def _loaded(spark: SparkSession, root: str, name: str) -> loads.WarehouseStore:
    """A new warehouse with the landed tables loaded into it."""
    store = loads.fresh_store(spark, name)
    loads.warehouse_batch_load(store, _wh(spark, root).feeds)
    return store


def load_waiting_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every cart line with the run that could load it, once its user and product had arrived."""
    return waiting.load_waiting_lines(loads.fresh_store(spark, "waiting"), _wh(spark, root).feeds)


def stored_order_lookup(spark: SparkSession, root: str, date_from: dt.date | None = dt.date(2025, 11, 1),
                        date_to: dt.date | None = dt.date(2025, 11, 30), user_ids: list[int] | None = [1],
                        product_ids: list[int] | None = None, order_ids: list[int] | None = None) -> DataFrame:
    """Order lines of the published warehouse by date range, customers, products or orders."""
    return stored.order_lines(_loaded(spark, root, "lookup"), date_from, date_to, user_ids, product_ids, order_ids)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """All eight dashboard datasets, computed from the published warehouse and published together."""
    return stored.refresh_dashboard(_loaded(spark, root, "dashboard"))


def warehouse_sql(spark: SparkSession, root: str, sql: str = loads.DEFAULT_WAREHOUSE_SQL) -> DataFrame:
    w = _wh(spark, root)
    loads.register_views({"dim_date": w.dim_date, "dim_user": w.dim_user, "dim_product": w.dim_product,
                          "fact_orders": w.fact_orders})
    return spark.sql(sql)


# -- sketches ----------------------------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return _sketches.approx_distinct_customers_by_month(_wh(spark, root).lines())


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return _sketches.approx_order_value_quantiles(_wh(spark, root).lines())


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    sketch = _sketches.unit_sketch(_wh(spark, root).lines())
    return _sketches.approx_top_products(loads.fresh_store(spark, "sketch").stage("units", sketch))


# -- models ------------------------------------------------------------------------

def user_geo_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    w = _wh(spark, root)
    ok = _quality.user_geo_validation(w.feeds.users).where(_F.col("status") == "ok").select("user_id")
    points = w.user_rows.join(ok, "user_id", "left_semi").select("user_id", "lat", "lng")
    return _models.user_geo_clusters(points, k)


def category_from_text(spark: SparkSession, root: str) -> DataFrame:
    predictions, _ = _models.category_from_text(
        _product_rows_wide(_wh(spark, root).feeds.products, whole_texts=True))
    return predictions


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten new products per customer; hits on their held-out orders go to the table ``recommendation_hits``."""
    store = loads.fresh_store(spark, "recommend")
    stage = lambda df: store.stage("recommend", df)
    bought = _recommend.purchases(_wh(spark, root).lines(), stage)
    recommended = stage(_recommend.recommend(bought, stage))
    store.append_rows("recommendation_hits", _recommend.hits(recommended, bought))
    return recommended


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    store = loads.fresh_store(spark, "rfm")
    return _models.customer_rfm_scores(_wh(spark, root).lines(), lambda measures: store.stage("measures", measures))


def incremental_batch_load(spark: SparkSession, root: str) -> DataFrame:
    return incremental.incremental_batch_load(loads.fresh_store(spark, "incremental"), _wh(spark, root).feeds)
