"""The table store and the writing jobs: atomic versions, reruns, round trips."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from shopledger.plans import jobs
from shopledger.plans.store import TableStore
from shopledger.sources.tables import load_shop, read_table
from tests.conftest import data_dir, rows_of


def new_store(spark, base=None):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"), base=base)


def test_versions_parts_and_tags(spark):
    store = new_store(spark)
    assert not store.exists("t")
    store.write(spark.range(3), "t", tag="a")
    store.append(spark.range(10, 12), "t", tag="b")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 10, 11]
    assert sorted(r.id for r in store.read("t", without_tag="b").collect()) == [0, 1, 2]
    store.write(spark.range(5, 6), "t")
    assert [r.id for r in store.read("t").collect()] == [5]
    assert store.has_tag("t", "a") and not store.has_tag("t", "zzz")


def test_ingest_keeps_distinct_rows_and_reruns_identically(spark):
    folder = os.path.join(data_dir(), "odd")
    store = new_store(spark)
    first = {r.table_name: r for r in jobs.ingest_shop_tables(spark, folder, store).collect()}
    again = {r.table_name: r for r in jobs.ingest_shop_tables(spark, folder, store).collect()}
    assert first == again
    for name, row in first.items():
        raw = read_table(spark, folder, name)
        assert row.rows_read == raw.count()
        assert row.rows_written == raw.distinct().count() == store.read(name).count()
        assert row.repeated_rows == row.rows_read - row.rows_written


def test_schema_script_creates_and_widens_only(spark):
    store = new_store(spark)
    store.write(spark.createDataFrame([(1, 2, 3, 4)], "order_item_id bigint, order_id bigint, product_id bigint, "
                                                      "quantity int"), "order_items")
    report = {r.table_name: (r.created, r.columns_added) for r in jobs.apply_shop_schema(store).collect()}
    assert report["order_items"] == (False, ["price"])
    assert report["categories"] == (True, [])
    assert store.read("order_items").first().asDict() == {
        "order_item_id": 1, "order_id": 2, "product_id": 3, "quantity": 4, "price": None}
    rerun = {r.table_name: (r.created, r.columns_added) for r in jobs.apply_shop_schema(store).collect()}
    assert all(v == (False, []) for v in rerun.values())


def test_price_migration_is_idempotent(spark):
    folder = os.path.join(data_dir(), "odd")
    t = load_shop(spark, folder)
    store = new_store(spark)
    store.write(t.items.drop("price"), "order_items")
    store.write(t.products, "products")
    first = jobs.migrate_item_prices(store).first()
    assert first.null_before == first.lines and first.filled > 0
    second = jobs.migrate_item_prices(store).first()
    assert second.filled == 0 and second.null_before == first.null_after


def test_compressed_export_is_small_and_reads_back_whole(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    sizes, rows = [], []
    for compression in ("none", "gzip"):
        store = new_store(spark)
        rows.append(rows_of(jobs.export_order_history_json(load_shop(spark, folder), store, compression=compression)))
        version = store.latest_version("order_history")
        sizes.append(sum(os.path.getsize(os.path.join(version, name)) for name in os.listdir(version)))
    assert rows[0] == rows[1] != {}
    assert sizes[1] * 4 < sizes[0]


def test_report_refresh_counts_written_rows(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    store = new_store(spark)
    status = {r.report: r.row_count for r in jobs.refresh_sales_reports(load_shop(spark, folder), store,
                                                                           dt.date(2025, 12, 31)).collect()}
    assert status["top_products"] == 10
    for name, count in status.items():
        assert store.read(name).count() == count


def test_erasure_removes_orders_and_lines_of_the_customer(spark):
    folder = os.path.join(data_dir(), "odd")
    t = load_shop(spark, folder)
    store = new_store(spark)
    report = jobs.erase_customers(t, read_table(spark, folder, "erasure_requests"), store)
    erased = {r.customer_id for r in report.where("customer_removed").collect()}
    assert store.read("customers").where(F.col("customer_id").isin(list(erased))).count() == 0
    remaining_orders = store.read("shop_orders")
    assert remaining_orders.where(F.col("customer_id").isin(list(erased))).count() == 0
    gone = t.orders.where(F.col("customer_id").isin(list(erased))).select("order_id")
    assert store.read("order_items").join(gone, "order_id", "left_semi").count() == 0


def test_reset_drops_children_first_and_recreates_empty(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    store = new_store(spark)
    jobs.ingest_shop_tables(spark, folder, store)
    report = {r.table_name: r.created for r in jobs.apply_shop_schema(store, reset=True).collect()}
    assert all(report.values())
    assert all(store.read(name).count() == 0 for name in report)
    drops = [r.version for r in store.commits("order_items").where("kind = 'drop'").collect()]
    parent_drops = [r.version for r in store.commits("categories").where("kind = 'drop'").collect()]
    assert drops and parent_drops and drops[0].split("/v-")[1] < parent_drops[0].split("/v-")[1]


def test_append_returning_fills_keys_and_defaults(spark):
    store = new_store(spark)
    store.write(spark.createDataFrame([(5, 1, dt.date(2025, 1, 1))], "order_id bigint, customer_id bigint, "
                                                                     "order_date date"), "shop_orders")
    rows = spark.createDataFrame([(30, 7, None), (10, 8, dt.date(2025, 2, 2))],
                                 "request_id bigint, customer_id bigint, order_date date")
    stored = jobs.append_returning(store, "shop_orders", rows, "order_id", "request_id",
                                   defaults={"order_date": dt.date(2025, 12, 31)})
    assert sorted(tuple(r) for r in stored.collect()) == [(6, 8, dt.date(2025, 2, 2)), (7, 7, dt.date(2025, 12, 31))]
    assert store.read("shop_orders").count() == 3


def test_catalog_tables_read_with_declared_schema(spark):
    spark.createDataFrame([(1, "Hats", "extra")], "category_id bigint, name string, note string") \
         .createOrReplaceTempView("shop_categories_view")
    from shopledger.sources.tables import read_catalog_table
    df = read_catalog_table(spark, "shop_categories_view", "categories")
    assert df.columns == ["category_id", "name"] and df.count() == 1
