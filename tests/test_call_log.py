"""The changing calls of a log against a loop that applies them one by one (all calls are made up)."""

from __future__ import annotations

import json
import os
import random

import pytest
from shopledger.operators.call_log import process_calls
from shopledger.plans import jobs
from shopledger.plans.store import TableStore
from shopledger.session import scratch_path
from shopledger.sources.tables import read_table
from tests.conftest import rows_of
from tests.shop_fixtures import day, frame, money, shop

TODAY = day("2025-12-31")


def random_log(rng, n):
    """Few addresses, customers and products, so that calls keep getting in each other's way."""
    for i in rng.sample(range(n * 3), n):
        kind = rng.choice(["sign-up", "sign-up", "erase", "erase", "order", "order", "order", "category", "look"])
        user = rng.choice([None, 0, *range(1, 14)])
        if kind == "sign-up":
            body = json.dumps({"first_name": "A", "last_name": "B", "email": rng.choice(["a@x.io", "b@x.io", "c@x.io", "d@X.io", "bad"]),
                               "password": "made-up"})
            yield i, "POST", "/users", user, rng.choice([body] * 9 + [body[:-1]])
        elif kind == "erase":
            yield i, "DELETE", f"/users/{rng.choice([*range(1, 16), 'me', '007'])}", user, None
        elif kind == "order":
            items = [{"product_id": rng.randrange(0, 5), "quantity": rng.randrange(0, 4)} for _ in range(rng.randrange(4))]
            yield i, "POST", "/orders", user, json.dumps({"items": items})
        else:
            yield i, "POST" if kind == "category" else "GET", "/categories", user, rng.choice(['{"name": "new"}', '{"name": ""}', "[1]"])


def small_shop(spark):
    people = [(i, "First", "Last", f"{'aabc'[i - 1]}@x.io", None) for i in range(1, 5)]
    return shop(spark, categories=[(3, "toys")], products=[(i, 3, "thing", money("1.50"), 12) for i in range(1, 5)],
                customers=[*people, people[0]], orders=[(1, 1, TODAY), (2, 6, TODAY), (3, None, None), (4, 2, TODAY)],
                items=[(i, i % 5, 1, 1, None) for i in range(1, 9)])


def test_rerun_after_a_stop_applies_no_call_twice(spark, monkeypatch):
    root = scratch_path(spark, "calls")
    calls = [(i, None, *call) for i, *call in random_log(random.Random(9), 60)]
    log = frame(spark, "request_log", calls)
    tables = small_shop(spark)
    once, stopped = (TableStore(spark, f"{root}/{name}") for name in ("once", "stopped"))
    for store in (once, stopped):
        for name, df in zip(("categories", "products", "customers", "shop_orders", "order_items"),
                            (tables.categories, tables.products, tables.customers, tables.orders, tables.items)):
            store.write(df, name)
    expected = rows_of(jobs.process_request_log(once, log, TODAY, "all"))

    with monkeypatch.context() as patch:
        patch.setattr(stopped, "append", lambda *_, **__: 1 / 0)  # stops once the shop tables are written
        with pytest.raises(ZeroDivisionError):
            jobs.process_request_log(stopped, log, TODAY, "all")
    for _ in range(2):
        assert rows_of(jobs.process_request_log(TableStore(spark, f"{root}/stopped"), log, TODAY, "all")) == expected
    for name in ("categories", "products", "customers", "shop_orders", "order_items"):
        assert rows_of(TableStore(spark, f"{root}/stopped").read(name)) == rows_of(once.read(name))
    assert not any("made-up" in str(r) for r in once.read("quarantine").collect())
