"""Ready-made runs of every query over a folder of shop tables.

Each function takes a Spark session and a folder holding the tables as
``<name>.parquet`` and returns the query's result DataFrame.  Jobs that write
(report refresh, ingest, export, migration) write below the shared
checkpoint folder of the session, never into the input folder.

Date-dependent reports are dated at the close of the latest month with
orders (``last_day(max(order_date))``), the reference date a month-end run of
the extract would use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import accounts, audits, catalog, history, outlook, placement, resends, sales, sketches, visits
from shopledger.plans import jobs
from shopledger.plans.store import TableStore
from shopledger.session import cut_shuffles_for, scratch_path
from shopledger.sources import request_bodies
from shopledger.sources.tables import ShopTables, load_shop, read_table


# Customers are judged as of this day, so that the 90 days after it can show how good the answers were.
OUTLOOK_DATE = dt.date(2025, 10, 3)


def closing_date(orders: DataFrame) -> dt.date:
    """Last day of the latest month that has an order (one aggregate row)."""
    value = orders.agg(F.last_day(F.max("order_date"))).first()[0]
    return value or dt.date.today()


def _shop(spark: SparkSession, folder: str) -> ShopTables:
    return load_shop(spark, folder)


def _scratch_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, scratch_path(spark, label))


def _store_over(spark: SparkSession, folder: str, label: str) -> TableStore:
    """A store that starts from the tables in ``folder`` and writes below the checkpoint folder."""
    cut_shuffles_for(spark, read_table(spark, folder, "order_items").count())
    return TableStore(spark, scratch_path(spark, label), base=folder)


# Sales reports

def customer_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.customer_stats(t.customers, t.orders, t.items)


def product_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.product_stats(t.products, t.orders, t.items)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.top_products(t.products, t.orders, t.items, 10)


def recent_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.recent_sales(t.products, t.orders, t.items, 30, closing_date(t.orders))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.category_sales(t.categories, t.products, t.orders, t.items)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.monthly_sales(t.orders, t.items)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.daily_sales(t.orders, t.items)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.top_customers(t.customers, t.orders, t.items, 10)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.top_products_per_category(t.categories, t.products, t.orders, t.items, 3)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.customer_cohorts(t.customers, t.orders, t.items)


def customer_product_purchases(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.customer_product_purchases(t.customers, t.orders, t.items, t.products)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.repeat_purchase_rate(t.customers, t.orders, t.items, closing_date(t.orders), 90)


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.stock_cover_days(t.products, t.orders, t.items, closing_date(t.orders), 30)


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.basket_pairs(t.products, t.orders, t.items, 100)


def prices_on_order_date(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sales.prices_on_order_date(t.items, t.orders, t.products)


def refresh_sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return jobs.refresh_sales_reports(t, _scratch_store(spark, "reports"), closing_date(t.orders))


# Approximate answers and forecasting

def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sketches.approx_distinct_buyers_per_product(t.orders, t.items, t.products)


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_daily_distinct_customers(read_table(spark, folder, "shop_orders"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sketches.approx_order_value_quantiles(t.orders, t.items)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_products(read_table(spark, folder, "order_items"))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return sketches.product_demand_forecast(t.products, t.orders, t.items, closing_date(t.orders))


def reorder_probability(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return outlook.reorder_probability(t.customers, t.orders, OUTLOOK_DATE)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return outlook.product_recommendations(t.customers, t.products, t.orders, t.items, OUTLOOK_DATE, 10)


# Catalog and history

def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return catalog.product_catalog(t.products, t.categories)


def category_list(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_list(read_table(spark, folder, "categories"))


def category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_lookup(read_table(spark, folder, "request_log"),
                                   read_table(spark, folder, "categories"))


def create_categories(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.create_categories(_store_over(spark, folder, "categories"),
                                  read_table(spark, folder, "category_requests"), "all")


def order_headers(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return history.order_headers(t.customers, t.orders)


def order_summaries(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return history.order_summaries(t.customers, t.orders, t.items)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return history.order_lines(t.customers, t.orders, t.items, t.products)


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return history.order_details(t.customers, t.orders, t.items, t.products)


def export_order_history_json(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_order_history_json(_shop(spark, folder), _scratch_store(spark, "export"), compression="gzip")


# Table lifecycle

def ingest_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ingest_shop_tables(spark, folder, _scratch_store(spark, "ingest"))


def apply_shop_schema(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.apply_shop_schema(_store_over(spark, folder, "schema"))


def migrate_item_prices(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.migrate_item_prices(_store_over(spark, folder, "migration"))


def load_customers_skip_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_customers(read_table(spark, folder, "customers"), _scratch_store(spark, "customers"))


# Request log

def parse_request_log(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.parse_request_log(read_table(spark, folder, "request_log"), _scratch_store(spark, "requests"))


def parse_order_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.keep_bodies(request_bodies.parse_order_bodies(read_table(spark, folder, "request_log")),
                            "/orders", _scratch_store(spark, "order-bodies"))


def parse_signup_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.keep_bodies(request_bodies.parse_signup_bodies(read_table(spark, folder, "request_log")),
                            "/users", _scratch_store(spark, "signup-bodies"))


def parse_category_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.keep_bodies(request_bodies.parse_category_bodies(read_table(spark, folder, "request_log")),
                            "/categories", _scratch_store(spark, "category-bodies"))


def customer_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Calls up to three days apart make up one visit, as the log holds few of each customer's calls."""
    return visits.customer_visits(read_table(spark, folder, "request_log"), dt.timedelta(days=3))


def process_request_log(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.process_request_log(_store_over(spark, folder, "calls"), read_table(spark, folder, "request_log"),
                                    closing_date(read_table(spark, folder, "shop_orders")), "all")


# Accounts

def validate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.validate_registrations(read_table(spark, folder, "signups"))


def register_customers(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.register_customers(_store_over(spark, folder, "registrations"),
                                   read_table(spark, folder, "signups"), "all")


def lookup_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.lookup_accounts(read_table(spark, folder, "request_log"),
                                    read_table(spark, folder, "customers"))


def delete_customers_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.erase_customers(_shop(spark, folder), read_table(spark, folder, "erasure_requests"),
                                _scratch_store(spark, "erasures"))


def update_reports_after_erasures(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.erase_and_update_reports(_store_over(spark, folder, "upkeep"),
                                         read_table(spark, folder, "erasure_requests"), "all")


def delete_customers_restrict(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.delete_unused_customers(_shop(spark, folder), read_table(spark, folder, "erasure_requests"),
                                        _scratch_store(spark, "restricted-erasures"))


def email_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.email_case_conflicts(read_table(spark, folder, "customers"))


def accounts_of_one_person(spark: SparkSession, folder: str) -> DataFrame:
    customers = read_table(spark, folder, "customers")
    cut_shuffles_for(spark, customers.count() * 16)  # a name is looked up once per letter
    return accounts.accounts_of_one_person(customers)


# Order placement

def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_requests")


def validate_order_requests(spark: SparkSession, folder: str) -> DataFrame:
    return placement.validate_order_requests(_requests(spark, folder), read_table(spark, folder, "customers"))


def price_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return placement.price_order_lines(_requests(spark, folder), t.customers, t.products)


def allocate_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return placement.allocate_stock(_requests(spark, folder), t.customers, t.products)


def decrement_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return placement.decrement_stock(_requests(spark, folder), t.customers, t.products)


def order_receipts(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return placement.order_receipts(_requests(spark, folder), t.customers, t.products, t.orders, t.items,
                                    closing_date(t.orders))


def place_orders(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.place_orders(_store_over(spark, folder, "placement"), _requests(spark, folder),
                             closing_date(read_table(spark, folder, "shop_orders")), "all")


def cancel_orders(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.cancel_orders(_store_over(spark, folder, "cancellations"),
                              read_table(spark, folder, "cancellation_requests"), "all")


def placement_rejects(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return placement.placement_rejects(_requests(spark, folder), t.customers, t.products, t.orders,
                                       t.items, closing_date(t.orders))


def replay_order_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return placement.replay_order_history(t.orders, t.items, t.customers, t.products)


def stock_contention(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return placement.stock_contention(_requests(spark, folder), t.customers, t.products)


def resent_order_requests(spark: SparkSession, folder: str) -> DataFrame:
    return resends.resent_order_requests(_requests(spark, folder))


# Backfill and data quality

def backfill_item_prices(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.backfill_item_prices(_shop(spark, folder), _scratch_store(spark, "prices"))


def count_null_prices(spark: SparkSession, folder: str) -> DataFrame:
    return audits.count_null_prices(read_table(spark, folder, "order_items"))


def check_price_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_price_non_negative(read_table(spark, folder, "order_items"))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return audits.check_not_null(t.categories, t.products, t.customers, t.orders, t.items)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return audits.check_unique(t.categories, t.products, t.customers, t.orders, t.items)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return audits.check_foreign_keys(t.categories, t.products, t.customers, t.orders, t.items)


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    audit = audits.integrity_audit(t.categories, t.products, t.customers, t.orders, t.items)
    store = _scratch_store(spark, "audit")
    return spark.read.parquet(store.write(audit, "integrity_audit"))


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.clean_order_items(_shop(spark, folder), _scratch_store(spark, "clean-lines"))


def price_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return audits.price_drift(t.items, t.products)


def refund_exposure(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return audits.refund_exposure(t.items, t.products)


def empty_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return audits.empty_orders(t.orders, t.items)


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return audits.customers_without_orders(t.customers, t.orders)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _shop(spark, folder)
    return audits.unsold_products(t.products, t.items)
