"""Typed requests from logged JSON bodies (the bodies are made up for the test)."""

from __future__ import annotations

from shopledger.sources import request_bodies as rb


def log(spark, rows):
    return spark.createDataFrame(
        [(i, None, m, p, u, b) for i, (m, p, u, b) in enumerate(rows, start=1)],
        "request_id long, received_at timestamp_ntz, method string, path string, user_id long, body string")


def test_order_bodies(spark):
    bodies = [
        '{"items":[{"product_id":1,"quantity":2},{"product_id":"3","quantity":1.5},5,{"product_id":2.0,"quantity":1e1}]}',
        '{"items":{"product_id":1}}',
        '{"items":null}',
        '{"items":[]}',
        '{"items":[{"product_id":7,"quantity":3}]}x',
        ' {"items":[{"product_id":7,"quantity":3, "note":"hi"}]} \n',
        None,
        '',
        '{"items":[{"product_id":1,"quantity":2}]}}',
        '{"items":[{"product_id":1,"quantity":99999999999}]}',
    ]
    df = rb.parse_order_bodies(log(spark, [("POST", "/orders", 5, b) for b in bodies]))
    got = {r.request_id: (r.customer_id, None if r["items"] is None else
                          [None if x is None else (x.product_id, x.quantity) for x in r["items"]], r.malformed)
           for r in df.collect()}
    assert got == {
        1: (5, [(1, 2), (None, None), None, (None, None)], False),
        2: (5, None, True),
        3: (5, None, False),
        4: (5, [], False),
        5: (5, None, True),
        6: (5, [(7, 3)], False),
        7: (5, None, True),
        8: (5, None, True),
        9: (5, None, True),
        10: (5, [(1, None)], False),
    }


def test_signup_bodies_drop_the_password(spark):
    bodies = ['{"first_name": "Ann", "last_name": "Lee", "email": "ann@example.test", "password": "x"}',
              '{"first_name": "B\\u00f8", "last_name": 7, "email": null}',
              'not json']
    df = rb.parse_signup_bodies(log(spark, [("POST", "/users", None, b) for b in bodies]))
    assert "password" not in df.columns
    got = {r.request_id: (r.first_name, r.last_name, r.email, r.malformed) for r in df.collect()}
    assert got == {1: ("Ann", "Lee", "ann@example.test", False), 2: ("Bø", None, None, False),
                   3: (None, None, None, True)}


def test_category_bodies_and_logins(spark):
    rows = [("POST", "/categories", None, '{"name": "  Hats "}'), ("POST", "/categories", None, '{"name": 3}'),
            ("POST", "/users/login", None, '{"email": "Ann@EXAMPLE.test", "password": "x"}'),
            ("POST", "/users/login", None, '{"email": "not an address"}'),
            ("GET", "/categories", None, None)]
    df = log(spark, rows)
    assert {(r.request_id, r.name, r.malformed) for r in rb.parse_category_bodies(df).collect()} == {
        (1, "  Hats ", False), (2, None, False)}
    assert {(r.request_id, r.email) for r in rb.parse_login_emails(df).collect()} == {
        (3, "Ann@example.test"), (4, None)}


def test_routes_and_status(spark):
    rows = [("GET", "/categories/017", None, None), ("GET", "/users/login", None, None),
            ("POST", "/users/login", None, '{"email":"a@b.co"}'), ("DELETE", "/users/12", 1, None),
            ("GET", "/stats/top-products?n=5", 1, None), ("POST", "/orders", 1, '{"items": [}'),
            ("POST", "/orders", 1, None)]
    got = {r.request_id: (r.route, r.status) for r in rb.parse_request_log(log(spark, rows)).collect()}
    assert got == {1: ("GET /categories/{id}", "no_body"), 2: ("GET /users/login", "no_body"),
                   3: ("POST /users/login", "ok"), 4: ("DELETE /users/{id}", "no_body"),
                   5: ("GET /stats/top-products", "no_body"), 6: ("POST /orders", "malformed"),
                   7: ("POST /orders", "malformed")}
