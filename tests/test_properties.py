"""Properties that hold across operators on the test tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopledger.operators import sales
from shopledger.sources.tables import ShopTables, load_shop, read_table
from tests.conftest import data_dir, rows_of


def test_customer_and_product_totals_agree_without_orphans(spark):
    t = load_shop(spark, os.path.join(data_dir(), "sf0.01"))
    known_orders = t.orders.join(t.customers.select("customer_id").distinct(), "customer_id", "left_semi")
    lines = (t.items.join(known_orders.select("order_id").distinct(), "order_id", "left_semi")
             .join(t.products.select("product_id"), "product_id", "left_semi"))
    customers = sales.customer_stats(t.customers, known_orders, lines).agg(
        F.sum("total_items"), F.sum("total_spent")).first()
    products = sales.product_stats(t.products, known_orders, lines).agg(
        F.sum("units_sold"), F.sum("turnover")).first()
    assert tuple(customers) == tuple(products)


def test_repartitioned_inputs_give_the_same_reports(spark):
    t = load_shop(spark, os.path.join(data_dir(), "odd"))
    shuffled = ShopTables(t.categories.repartition(3), t.products.repartition(5), t.customers.repartition(7),
                          t.orders.repartition(11), t.items.repartition(13))
    for report in (lambda x: sales.customer_stats(x.customers, x.orders, x.items),
                   lambda x: sales.category_sales(x.categories, x.products, x.orders, x.items),
                   lambda x: sales.daily_sales(x.orders, x.items)):
        assert rows_of(report(t)) == rows_of(report(shuffled))
