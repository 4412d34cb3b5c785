"""Cancelled orders return their stock once, whatever is rerun (all rows are made up)."""

from __future__ import annotations

from decimal import Decimal

from shopledger.plans import jobs
from shopledger.plans.store import TableStore
from tests.shop_fixtures import day, frame, money

ORDERS = [(10, 1, day("2025-12-01")), (10, 1, day("2025-12-01")), (11, 2, None), (12, 1, None)]
ITEMS = [(1, 10, 1, 2, money("3.00")), (1, 10, 1, 2, money("3.00")), (2, 10, 99, 4, money("1.00")), (3, 10, 1, 1, None),
         (4, 11, 2, 5, money("2.00"))]


def requests(spark, *rows):
    return frame(spark, "cancellation_requests", [(*row, None) for row in rows])


def shop_store(spark, folder):
    store = TableStore(spark, str(folder))
    store.write(frame(spark, "products", [(1, 1, "Mug", money("3.00"), 5), (2, 1, "Pen", money("2.00"), 0)]), "products")
    store.write(frame(spark, "shop_orders", ORDERS), "shop_orders")
    store.write(frame(spark, "order_items", ITEMS), "order_items")
    return store


def stock(store):
    return {r.product_id: r.stock for r in store.read("products").collect()}


def outcome(report):
    return {r.request_id: (r.status, r.units_returned, r.refund) for r in report.collect()}


def test_first_request_of_the_owner_cancels(spark, tmp_path):
    store = shop_store(spark, tmp_path)
    asked = requests(spark, (1, 2, 10), (2, 1, 10), (3, 1, 10), (4, None, 10), (5, 1, None), (6, 1, 12))
    nothing = Decimal("0.00")
    expected = {1: ("not_found", 0, nothing), 2: ("cancelled", 3, Decimal("10.00")),
                3: ("already_cancelled", 0, nothing), 4: ("not_found", 0, nothing), 5: ("not_found", 0, nothing),
                6: ("cancelled", 0, nothing)}
    assert outcome(jobs.cancel_orders(store, asked, "a")) == expected
    assert stock(store) == {1: 8, 2: 0}
    assert outcome(jobs.cancel_orders(store, asked, "a")) == expected
    assert stock(store) == {1: 8, 2: 0}
    later = jobs.cancel_orders(store, requests(spark, (7, 1, 10), (8, 2, 11)), "b")
    assert outcome(later) == {7: ("already_cancelled", 0, nothing), 8: ("cancelled", 5, Decimal("10.00"))}
    assert stock(store) == {1: 8, 2: 5}


def test_a_stop_between_writes_returns_stock_once(spark, tmp_path, monkeypatch):
    store = shop_store(spark, tmp_path)
    append = store.append

    def stop(df, name, tag=None):
        if name == "cancellations":
            raise RuntimeError("stopped")
        return append(df, name, tag=tag)

    asked = requests(spark, (1, 1, 10))
    monkeypatch.setattr(store, "append", stop)
    try:
        jobs.cancel_orders(store, asked, "a")
    except RuntimeError:
        pass
    restarted = TableStore(spark, str(tmp_path))
    assert outcome(jobs.cancel_orders(restarted, asked, "a")) == {1: ("cancelled", 3, Decimal("10.00"))}
    assert stock(restarted) == {1: 8, 2: 0}


def test_a_purchase_stays_cancelled_when_a_late_request_renumbers_the_orders(spark, tmp_path):
    store = shop_store(spark, tmp_path)
    store.write(frame(spark, "customers", [(i, "A", "B", f"c{i}@example.test", None) for i in (1, 2)]), "customers")
    asked = lambda *rows: frame(spark, "order_requests", [(i, c, [(1, n)], None) for i, c, n in rows])
    today = day("2025-12-31")
    first = {r.request_id: r.order_id for r in jobs.place_orders(store, asked((5, 1, 2), (6, 2, 1)), today, "s/0").collect()}
    assert first == {5: 13, 6: 14} and stock(store)[1] == 2
    assert outcome(jobs.cancel_orders(store, requests(spark, (1, 1, 13)), "a"))[1][:2] == ("cancelled", 2)
    assert stock(store)[1] == 4

    late = asked((2, 2, 1), (5, 1, 2), (6, 2, 1))
    for _ in range(2):
        again = {r.request_id: r.order_id for r in jobs.place_orders(store, late, today, "s/1", redo=True).collect()}
        assert again == {2: 13, 5: 14, 6: 15}
        assert stock(store)[1] == 3  # of 5: requests 2 and 6 hold one each
    ids = lambda name: {r.order_id for r in store.read(name).collect()}
    assert ids("cancelled_orders") == {14}
    left = jobs.cancel_orders(store, requests(spark, (2, 1, 14), (3, 2, 13)), "b")
    assert outcome(left) == {2: ("already_cancelled", 0, Decimal("0.00")), 3: ("cancelled", 1, Decimal("3.00"))}
    assert stock(store)[1] == 4
