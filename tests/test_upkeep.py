"""Reports kept up after erasures equal reports computed from the tables that are left."""

from __future__ import annotations

import os

import pytest

from shopledger.operators import sales, upkeep
from shopledger.plans import jobs
from shopledger.plans.store import TableStore
from shopledger.session import scratch_path
from shopledger.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, rows_of
from tests.shop_fixtures import day, frame, money, shop

KEYS = {"customer_stats": "customer_id", "product_stats": "product_id"}


def fresh(tables):
    return {"customer_stats": sales.customer_stats(tables.customers, tables.orders, tables.items),
            "product_stats": sales.product_stats(tables.products, tables.orders, tables.items)}


def expected_changes(before, after):
    """From two complete reports: the rows that differ, with their last six columns."""
    changes = []
    for name, key in KEYS.items():
        old, new = ({r[key]: r for r in reports[name].collect()} for reports in (before, after))
        changes += [(name, i, "updated" if i in new else "removed", *(new[i][-6:] if i in new else [None] * 6))
                    for i in old if old[i] != new.get(i)]
    return sorted(changes, key=str)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_same_as_computing_both_reports_again(spark, folder):
    folder = os.path.join(data_dir(), folder)
    store = TableStore(spark, scratch_path(spark, "upkeep"), base=folder)
    before = {name: df.checkpoint() for name, df in fresh(jobs.store_tables(store)).items()}
    changes = jobs.erase_and_update_reports(store, read_table(spark, folder, "erasure_requests"), "first")
    after = fresh(jobs.store_tables(store))
    for name, report in after.items():
        assert_same_rows(rows_of(store.read(name)), rows_of(report))
    assert sorted(map(tuple, changes.collect()), key=str) == expected_changes(before, after)

    kept = store.read("product_stats").count()
    again = jobs.erase_and_update_reports(store, read_table(spark, folder, "erasure_requests"), "first")
    assert rows_of(again) == rows_of(changes) and store.read("product_stats").count() == kept


def test_only_unsure_products_are_computed_again(spark, monkeypatch):
    dates = [day(f"2025-01-0{i}") for i in range(1, 5)]
    # The order of customer 2 lies between the others of products 1 and 3, is the last of 2 and the only one of 4.
    lines = [(i + 1, order, product, 1, money("2.00"))
             for i, (order, product) in enumerate([(1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (1, 3), (2, 3), (3, 3), (2, 4)])]
    tables = shop(spark, products=[(i, None, f"P{i}", money("2.00"), 5) for i in range(1, 5)],
                  customers=[(1, "A", "B", "a@example.test", None), (2, "C", "D", "c@example.test", None)],
                  orders=[(1, 1, dates[0]), (2, 2, dates[1]), (3, 1, dates[2])], items=lines)
    reports = {name: df.checkpoint() for name, df in fresh(tables).items()}
    computed = []
    monkeypatch.setattr(upkeep.sales, "product_stats", lambda products, *rest, make=sales.product_stats: (
        computed.extend(r.product_id for r in products.collect()), make(products, *rest))[1])
    erased = frame(spark, "erasure_requests", [(1, 2, None), (2, 2, None), (3, None, None), (4, 99, None)])
    result = upkeep.reports_after_erasures(erased, reports["customer_stats"], reports["product_stats"], tables)
    changes = {(r.report, r.id): r for r in result.changes.collect()}
    assert computed == [2]
    assert {k: r.change for k, r in changes.items()} == {
        ("customer_stats", 2): "removed", ("product_stats", 1): "updated", ("product_stats", 2): "updated",
        ("product_stats", 3): "updated", ("product_stats", 4): "removed"}
    assert changes["product_stats", 2].last_date == dates[0]
    assert changes["product_stats", 1].turnover == money("4.00") and changes["product_stats", 1].last_date == dates[2]
