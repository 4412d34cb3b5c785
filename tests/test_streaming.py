"""Streams over files landed in parts end with the batch jobs' results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopledger.operators import sales
from shopledger.plans import jobs
from shopledger.plans.store import TableStore
from shopledger.sources import request_bodies
from shopledger.sources.schemas import SCHEMAS
from shopledger.sources.tables import load_shop, read_table
from shopledger.streaming import jobs as streams
from tests.conftest import data_dir, rows_of
from tests.shop_fixtures import day, frame, money


def land(df, key, folder, parts=3, reverse=False):
    low, high = df.agg(F.min(key), F.max(key)).first()
    width = (high - low) // parts + 1
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    for i in order:
        df.where((F.col(key) >= low + i * width) & (F.col(key) < low + (i + 1) * width)) \
          .coalesce(1).write.mode("append").parquet(folder)


def source(spark, name, folder):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


FOLDER = "sf0.001"


def test_product_sales_stream(spark):
    t = load_shop(spark, os.path.join(data_dir(), FOLDER))
    work = tempfile.mkdtemp(prefix="stream-")
    # Every line lands twice, in different batches, to check repeats count once.
    land(t.items.unionByName(t.items), "order_item_id", f"{work}/in")
    store = TableStore(spark, f"{work}/out")
    finish(streams.product_sales(source(spark, "order_items", f"{work}/in"), t.orders, t.products, store,
                                 f"{work}/ck", {"availableNow": True}))
    assert rows_of(streams.product_sales_view(store, t.products)) == rows_of(
        sales.product_stats(t.products, t.orders, t.items))


def test_daily_sales_stream_with_lines_before_orders(spark):
    t = load_shop(spark, os.path.join(data_dir(), FOLDER))
    work = tempfile.mkdtemp(prefix="stream-")
    land(t.orders, "order_id", f"{work}/orders", reverse=True)
    land(t.items, "order_item_id", f"{work}/items")
    store = TableStore(spark, f"{work}/out")
    finish(streams.daily_sales(source(spark, "shop_orders", f"{work}/orders"),
                               source(spark, "order_items", f"{work}/items"), store, f"{work}/ck",
                               {"availableNow": True}))
    assert rows_of(streams.daily_sales_view(store)) == rows_of(sales.daily_sales(t.orders, t.items))


def test_sales_streams_count_repeated_lines_of_late_orders_once_without_a_call_per_order(spark):
    products = frame(spark, "products", [(1, None, "Hat", money("5.00"), 9), (2, None, "Belt", money("7.00"), 9)])
    orders = [(1, None, day("2025-01-01")), (2, None, day("2025-01-02")), (3, None, day("2025-01-02")), (4, None, None)]
    items = [(10 * order + k, order, product, 2, price) for order in (1, 2, 4, 5)
             for k, (product, price) in enumerate([(1, money("4.50")), (1, None), (2, None), (None, None)])]
    work = tempfile.mkdtemp(prefix="stream-")
    for i in range(3):  # lines come before their order, with it and after it, and all come again
        frame(spark, "shop_orders", orders[i:i + 2]).coalesce(1).write.mode("append").parquet(f"{work}/orders")
        late = items[5 * (2 - i):] if i else items[::3]
        frame(spark, "order_items", late).coalesce(1).write.mode("append").parquet(f"{work}/items")
    frame(spark, "order_items", items).coalesce(1).write.mode("append").parquet(f"{work}/items")
    all_orders, all_items = frame(spark, "shop_orders", orders), frame(spark, "order_items", items)
    store = TableStore(spark, f"{work}/out")
    daily = streams.daily_sales(source(spark, "shop_orders", f"{work}/orders"), source(spark, "order_items", f"{work}/items"),
                                store, f"{work}/daily", {"availableNow": True})
    finish(daily)
    per_product = streams.product_sales(source(spark, "order_items", f"{work}/items"), all_orders, products, store,
                                        f"{work}/products", {"availableNow": True})
    finish(per_product)
    assert rows_of(streams.daily_sales_view(store)) == rows_of(sales.daily_sales(all_orders, all_items)) != {}
    assert rows_of(streams.product_sales_view(store, products)) == rows_of(
        sales.product_stats(products, all_orders, all_items)) != {}
    for query in (daily, per_product):
        assert {s.operatorName for s in query.lastProgress.stateOperators} == {"dedupe"}


@pytest.mark.parametrize("lines_first", [True, False])
def test_recent_sales_stream(spark, lines_first):
    t = load_shop(spark, os.path.join(data_dir(), FOLDER))
    work = tempfile.mkdtemp(prefix="stream-")
    land(t.orders.unionByName(t.orders), "order_id", f"{work}/orders", reverse=lines_first)
    land(t.items.unionByName(t.items), "order_item_id", f"{work}/items", reverse=not lines_first)
    store = TableStore(spark, f"{work}/out")
    finish(streams.recent_sales(source(spark, "shop_orders", f"{work}/orders"),
                                source(spark, "order_items", f"{work}/items"), store, f"{work}/ck",
                                trigger={"availableNow": True}))
    latest = t.orders.agg(F.max("order_date")).first()[0]
    assert rows_of(streams.recent_sales_view(store, t.products)) == rows_of(
        sales.recent_sales(t.products, t.orders, t.items, 30, latest))


def test_recent_sales_forget_old_orders_and_survive_a_stop(spark, monkeypatch):
    products = frame(spark, "products", [(1, None, "Hat", money("5.00"), 9), (2, None, "Belt", money("7.00"), 9)])
    days = ["2025-01-01", "2025-01-20", "2025-03-01", "2025-06-01", "2025-05-31", "2025-02-01"]
    orders = [(i, None, day(d)) for i, d in enumerate(days)] + [(6, None, None)]
    items = [(10 * i + k, i, product, 2, price) for i in range(8)
             for k, (product, price) in enumerate([(1, money("4.50")), (1, None), (2, None), (None, None), (3, None)])]
    work = tempfile.mkdtemp(prefix="stream-")
    for i in range(8):  # each order comes with the lines of the order after it and a repeat of the one before
        frame(spark, "shop_orders", orders[max(i - 1, 0):i + 1]).coalesce(1).write.mode("append").parquet(f"{work}/orders")
        late = [item for item in items if item[1] in ((i + 1) % 8, i - 1)]
        frame(spark, "order_items", late).coalesce(1).write.mode("append").parquet(f"{work}/items")

    def run(store):
        finish(streams.recent_sales(source(spark, "shop_orders", f"{work}/orders"),
                                    source(spark, "order_items", f"{work}/items"), store, f"{work}/ck",
                                    trigger={"availableNow": True}))

    store, write, writes = TableStore(spark, f"{work}/out"), TableStore.write, []

    def stop_once(self, *args, **options):
        writes.append(args)
        if len(writes) == 4:
            raise RuntimeError("stopped in mid-batch")
        return write(self, *args, **options)

    monkeypatch.setattr(TableStore, "write", stop_once)
    with pytest.raises(Exception, match="stopped in mid-batch"):
        run(store)
    store = TableStore(spark, f"{work}/out")
    run(store)
    expected = sales.recent_sales(products, frame(spark, "shop_orders", orders), frame(spark, "order_items", items),
                                  30, day("2025-06-01"))
    assert rows_of(streams.recent_sales_view(store, products)) == rows_of(expected) != {}
    assert store.read("recent_sales_days").agg(F.min("order_date")).first()[0] >= day("2025-02-01")
    kept = spark.read.format("statestore").load(f"{work}/ck").select("key.order_id").collect()
    # Orders 1 and 2 are forgotten.  So was order 0, but its lines came only at the very end and wait, as do those
    # of order 7, which never comes.
    assert {row.order_id for row in kept} == {0, 3, 4, 5, 6, 7}


def test_recent_sales_keep_neighbouring_orders_in_one_state(spark):
    products = frame(spark, "products", [(i, None, f"Hat {i}", money("5.00"), 9) for i in range(3)])
    first = day("2025-01-01")
    orders = [(i, None, first + dt.timedelta(days=3 * i)) for i in range(40)]
    items = [(10 * i + k, i, k % 3, 2, money("4.50") if k else None) for i in range(40) for k in range(5)]
    work = tempfile.mkdtemp(prefix="stream-")
    all_orders, all_items = frame(spark, "shop_orders", orders), frame(spark, "order_items", items)
    land(all_orders, "order_id", f"{work}/orders", parts=2)
    land(all_items.unionByName(all_items), "order_item_id", f"{work}/items", parts=2, reverse=True)
    store = TableStore(spark, f"{work}/out")
    finish(streams.recent_sales(source(spark, "shop_orders", f"{work}/orders"),
                                source(spark, "order_items", f"{work}/items"), store, f"{work}/ck",
                                trigger={"availableNow": True}, orders_per_state=10))
    assert rows_of(streams.recent_sales_view(store, products)) == rows_of(
        sales.recent_sales(products, all_orders, all_items, 30, orders[-1][2])) != {}
    kept = [row.order_id for row in spark.read.format("statestore").load(f"{work}/ck").select("key.order_id").collect()]
    assert len(kept) == len(set(kept)) and {30} <= set(kept) <= {0, 10, 20, 30}


def test_order_placement_stream(spark):
    folder = os.path.join(data_dir(), FOLDER)
    requests = read_table(spark, folder, "order_requests")
    work = tempfile.mkdtemp(prefix="stream-")
    land(requests, "request_id", f"{work}/in")
    store = TableStore(spark, f"{work}/out", base=folder)
    as_of = dt.date(2025, 12, 31)
    finish(streams.place_orders(source(spark, "order_requests", f"{work}/in"), store, as_of, f"{work}/ck",
                                {"availableNow": True}))
    batch_store = TableStore(spark, tempfile.mkdtemp(prefix="batch-"), base=folder)
    expected = rows_of(jobs.place_orders(batch_store, requests, as_of, "all"))
    assert rows_of(store.read("placement_outcomes")) == expected
    assert rows_of(store.read("products")) == rows_of(batch_store.read("products"))
    assert rows_of(store.read("order_items")) == rows_of(batch_store.read("order_items"))


def test_request_log_stream(spark):
    log = read_table(spark, os.path.join(data_dir(), FOLDER), "request_log")
    work = tempfile.mkdtemp(prefix="stream-")
    land(log, "request_id", f"{work}/in", reverse=True)
    store = TableStore(spark, f"{work}/out")
    finish(streams.parse_request_log(source(spark, "request_log", f"{work}/in"), store, f"{work}/ck",
                                     {"availableNow": True}))
    assert rows_of(store.read("routes")) == rows_of(request_bodies.parse_request_log(log))
    assert "password" not in " ".join(r.body or "" for r in store.read("quarantine").collect())


def run_with_a_stop(start, store, table, monkeypatch):
    """Runs a stream that stops once, just before its third write to ``table``, and starts it again."""
    append, writes = store.append, []

    def stop_once(df, name, **options):
        if name == table:
            writes.append(name)
            if len(writes) == 3:
                raise RuntimeError("stopped in mid-batch")
        return append(df, name, **options)

    monkeypatch.setattr(store, "append", stop_once)
    with pytest.raises(Exception, match="stopped in mid-batch"):
        finish(start(store))
    again = TableStore(store.spark, store.root, base=store.base)
    finish(start(again))
    return again


def test_late_signups_are_decided_in_request_order(spark, monkeypatch):
    folder = os.path.join(data_dir(), FOLDER)
    signups = read_table(spark, folder, "signups")
    work = tempfile.mkdtemp(prefix="stream-")
    land(signups, "request_id", f"{work}/in", reverse=True)
    store = run_with_a_stop(
        lambda s: streams.register_customers(source(spark, "signups", f"{work}/in"), s, f"{work}/ck",
                                             {"availableNow": True}),
        TableStore(spark, f"{work}/out", base=folder), "registrations", monkeypatch)
    batch_store = TableStore(spark, tempfile.mkdtemp(prefix="batch-"), base=folder)
    assert rows_of(store.read("registrations")) == rows_of(jobs.register_customers(batch_store, signups, "all"))
    assert rows_of(store.read("customers")) == rows_of(batch_store.read("customers"))


def test_late_order_requests_are_decided_in_request_order(spark, monkeypatch):
    folder = os.path.join(data_dir(), FOLDER)
    requests = read_table(spark, folder, "order_requests")
    work = tempfile.mkdtemp(prefix="stream-")
    land(requests, "request_id", f"{work}/in", reverse=True)
    as_of = dt.date(2025, 12, 31)
    store = run_with_a_stop(
        lambda s: streams.place_orders(source(spark, "order_requests", f"{work}/in"), s, as_of, f"{work}/ck",
                                       {"availableNow": True}),
        TableStore(spark, f"{work}/out", base=folder), "order_items", monkeypatch)
    batch_store = TableStore(spark, tempfile.mkdtemp(prefix="batch-"), base=folder)
    assert rows_of(store.read("placement_outcomes")) == rows_of(jobs.place_orders(batch_store, requests, as_of, "all"))
    for name in ("products", "shop_orders", "order_items", "receipts", "rejects"):
        assert rows_of(store.read(name)) == rows_of(batch_store.read(name))
