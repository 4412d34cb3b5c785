"""Approximate answers stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os
import datetime as dt
from collections import Counter

import pytest

from shopledger.operators import sketches
from shopledger.sources.tables import load_shop
from tests.conftest import data_dir, duck_views
from tests.shop_fixtures import day, money, shop


def within_bounds(estimates: dict, exact: dict) -> None:
    assert set(estimates) == set(exact)
    close = 0
    for key, true in exact.items():
        error = abs(estimates[key] - true)
        assert error <= max(0.25 * true, 3), (key, estimates[key], true)
        close += error <= 0.10 * true
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_buyers_per_product(spark, folder):
    path = os.path.join(data_dir(), folder)
    t = load_shop(spark, path)
    got = {r.product_id: r.buyers for r in sketches.approx_distinct_buyers_per_product(t.orders, t.items, t.products).collect()}
    exact = dict(duck_views(path).execute("""
        SELECT l.product_id, COUNT(DISTINCT o.customer_id) FROM order_items l
        JOIN shop_orders o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
        GROUP BY 1""").fetchall())
    within_bounds(got, exact)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_daily_distinct_customers(spark, folder):
    path = os.path.join(data_dir(), folder)
    t = load_shop(spark, path)
    got = {r.order_date: r.customers for r in sketches.approx_daily_distinct_customers(t.orders).collect()}
    exact = dict(duck_views(path).execute(
        "SELECT order_date, COUNT(DISTINCT customer_id) FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1"
    ).fetchall())
    within_bounds(got, exact)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_order_value_quantiles_are_order_values_near_their_rank(spark, folder):
    path = os.path.join(data_dir(), folder)
    t = load_shop(spark, path)
    values = sorted(v for (v,) in duck_views(path).execute("""
        WITH l AS (SELECT DISTINCT * FROM order_items)
        SELECT SUM(quantity * price) FROM l WHERE order_id IN (SELECT order_id FROM shop_orders)
        GROUP BY order_id HAVING SUM(quantity * price) IS NOT NULL""").fetchall())
    n = len(values)
    for row in sketches.approx_order_value_quantiles(t.orders, t.items).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert positions, row
        assert any(abs(pos - row.p * n) <= 0.01 * n + 1 for pos in positions), (row, positions[:3])


def test_top_products_by_units(spark):
    path = os.path.join(data_dir(), "odd")
    t = load_shop(spark, path)
    exact = dict(duck_views(path).execute(
        "SELECT product_id, SUM(quantity) FROM (SELECT DISTINCT * FROM order_items) WHERE product_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    total = sum(exact.values())
    got = {r.product_id: r.units for r in sketches.approx_top_products(t.items).collect()}
    for pid, units in exact.items():
        if units > 0.01 * total:
            assert pid in got
        if units < 0.009 * total:
            assert pid not in got
    for pid, units in got.items():
        assert abs(units - exact[pid]) <= 0.001 * total


def test_demand_forecast_picks_the_blend_with_the_lowest_backtest_error(spark):
    # Made-up history: product 1 sells 30 units in each of the four 30-day periods before the reference
    # day and nothing earlier, so the 30-day rate predicts every backtest period exactly.
    orders, items = [], []
    for k in range(4):
        orders.append((k + 1, 1, day("2025-12-31") - dt.timedelta(days=30 * k + 1)))
        items.append((k + 1, k + 1, 1, 30, money("1.00")))
    t = shop(spark, products=[(1, None, "Mug", money("1.00"), 10), (2, None, "Pen", money("1.00"), 5)],
             orders=orders, items=items)
    rows = {r.product_id: r for r in sketches.product_demand_forecast(
        t.products, t.orders, t.items, day("2025-12-31")).collect()}
    assert rows[1].method == "blend 1.00/0.00/0.00"
    assert (rows[1].units_30d, rows[1].units_90d, rows[1].units_365d) == (30, 90, 120)
    assert rows[1].forecast_units == 30.0 and rows[1].restock_units == 20
    assert rows[2].forecast_units == 0 and rows[2].restock_units == 0


def test_sketch_counts_do_not_change_with_partitioning(spark):
    path = os.path.join(data_dir(), "sf0.001")
    t = load_shop(spark, path)
    a = Counter(map(tuple, sketches.approx_daily_distinct_customers(t.orders).collect()))
    b = Counter(map(tuple, sketches.approx_daily_distinct_customers(t.orders.repartition(7)).collect()))
    assert a == b


def test_demand_forecast_beats_naive_forecasts_on_held_out_days(spark):
    path = os.path.join(data_dir(), "sf0.01")
    t = load_shop(spark, path)
    cutoff = day("2025-12-01")
    forecast = {r.product_id: (r.forecast_units, r.units_365d) for r in sketches.product_demand_forecast(
        t.products, t.orders, t.items, cutoff).collect()}
    actual = dict(duck_views(path).execute("""
        WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
        l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items)
        SELECT l.product_id, SUM(l.quantity) FROM l JOIN o ON l.order_id = o.order_id
        WHERE o.order_date > DATE '2025-12-01' AND o.order_date <= DATE '2025-12-31' GROUP BY 1""").fetchall())
    blend = sum(abs(f - actual.get(p, 0)) for p, (f, _) in forecast.items())
    zero = sum(abs(actual.get(p, 0)) for p in forecast)
    yearly = sum(abs(y * 30 / 365 - actual.get(p, 0)) for p, (_, y) in forecast.items())
    assert blend < zero
    assert blend <= 1.05 * yearly
