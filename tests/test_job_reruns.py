"""Writing jobs apply every batch once, see each other's writes and lose no column."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shopledger.plans import jobs
from shopledger.plans.store import TableStore
from shopledger.session import scratch_path
from shopledger.sources.schemas import SCHEMAS
from shopledger.sources.tables import load_shop, read_table
from tests.conftest import data_dir, rows_of

DAY = dt.date(2025, 12, 31)


@pytest.fixture
def store(spark):
    """A shop with one category, one product in stock and no customers."""
    store = TableStore(spark, scratch_path(spark, "reruns"))
    rows = {"categories": [(40, "Tools")], "products": [(1, 40, "Saw", Decimal("99.00"), 5)], "customers": [],
            "shop_orders": [], "order_items": []}
    for name, values in rows.items():
        store.write(spark.createDataFrame(values, SCHEMAS[name]), name)
    return store


def requests(spark, first, quantity=3):
    return spark.createDataFrame([(first, 1, [(1, quantity)], dt.datetime(2025, 12, 1))], SCHEMAS["order_requests"])


def test_customers_can_order_and_reruns_repeat_the_answer(spark, store):
    # A made-up sign-up.
    signup = spark.createDataFrame([(1, "Ann", "Lee", "ann@example.com", dt.datetime(2025, 12, 1))], SCHEMAS["signups"])
    registered = rows_of(jobs.register_customers(store, signup, "batch-0"))
    assert rows_of(jobs.register_customers(store, signup, "batch-0")) == registered
    placed = jobs.place_orders(store, requests(spark, 1), DAY, "batch-0")
    assert [r.status for r in placed.collect()] == ["placed"]
    jobs.place_orders(store, requests(spark, 2, 2), DAY, "batch-1")
    # The stock is gone now, but the first batch was placed.
    assert rows_of(jobs.place_orders(store, requests(spark, 1), DAY, "batch-0")) == rows_of(placed)
    assert store.read("shop_orders").count() == 2


def test_a_category_request_is_applied_once(spark, store):
    asked = spark.createDataFrame([(1, "Paint", dt.datetime(2025, 12, 1))], SCHEMAS["category_requests"])
    for batch in ("a", "a", "b"):
        jobs.create_categories(store, asked, batch)
    assert sorted(r.category_id for r in store.read("categories").collect()) == [40, 41, 42]


def test_recorded_prices_survive_an_older_part_without_the_column(spark, store):
    lines = spark.createDataFrame([(1, 1, 1, 1, Decimal("7.00")), (2, 1, 1, 1, Decimal("8.00"))], SCHEMAS["order_items"])
    store.write(lines.where("order_item_id = 1").drop("price"), "order_items")
    store.append(lines.where("order_item_id = 2"), "order_items")
    assert [r.filled for r in jobs.migrate_item_prices(store).collect()] == [1]
    assert {r.order_item_id: r.price for r in store.read("order_items").collect()} == {1: Decimal("99.00"), 2: Decimal("8.00")}
    assert [r.filled for r in jobs.migrate_item_prices(store).collect()] == [0]


def test_malformed_bodies_are_quarantined_and_secrets_withheld(spark):
    log = read_table(spark, os.path.join(data_dir(), "odd"), "request_log")
    store = TableStore(spark, scratch_path(spark, "log"))
    malformed = jobs.parse_request_log(log, store).where("status = 'malformed'")
    quarantine = store.read("quarantine")
    assert malformed.join(quarantine, "request_id", "left_anti").count() == 0
    assert quarantine.where("path LIKE '/users%' AND body IS NOT NULL").count() == 0


def test_lines_and_customers_are_written_completely(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    tables, store = load_shop(spark, folder), TableStore(spark, scratch_path(spark, "writes"))
    status = rows_of(jobs.clean_order_items(tables, store).groupBy("status").count())
    assert store.read("clean_order_items").count() == status_count(status, "clean")
    assert rows_of(store.read("quarantined_order_items").groupBy("status").count()) == {r: n for r, n in status.items() if r[0] != "clean"}
    kept = jobs.load_customers(tables.customers, store)
    assert kept.count() + store.read("skipped_customers").count() == tables.customers.distinct().count()
    assert jobs.load_customers(tables.customers, store).count() == 0
    report = jobs.delete_unused_customers(tables, read_table(spark, folder, "erasure_requests"), store)
    gone = report.where("status = 'deleted'")
    assert store.read("customers").join(gone, "customer_id", "left_semi").count() == 0


def status_count(counts, status):
    return next(n for s, n in counts if s == status)
