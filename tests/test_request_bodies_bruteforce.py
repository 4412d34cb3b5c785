"""The body parsers agree with a plain Python parse of every logged body."""

from __future__ import annotations

import json
import os
import re

import pytest

from shopledger.sources import request_bodies as rb
from shopledger.sources.tables import read_table
from tests.conftest import data_dir

EMAIL = re.compile(r"[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}")


def strict_object(body):
    """The body as a dict when it is exactly one JSON object, else None."""
    if body is None:
        return None

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(body, parse_constant=no_constants)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text(obj, key):
    value = obj.get(key)
    return value if isinstance(value, str) else None


def integer(obj, key, bits):
    value = obj.get(key)
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def normalised(address):
    if address is None or not EMAIL.fullmatch(address):
        return None
    local, domain = address.split("@")
    return f"{local}@{domain.lower()}"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def log(spark, request):
    return read_table(spark, os.path.join(data_dir(), request.param), "request_log")


def test_order_bodies(log):
    rows = log.where("method = 'POST' AND path = '/orders'").collect()
    expected = {}
    for r in rows:
        obj = strict_object(r.body)
        if obj is None:
            expected[r.request_id] = (r.user_id, None, True)
        elif obj.get("items") is None:
            expected[r.request_id] = (r.user_id, None, False)
        elif not isinstance(obj["items"], list):
            expected[r.request_id] = (r.user_id, None, True)
        else:
            items = [(integer(e, "product_id", 64), integer(e, "quantity", 32)) if isinstance(e, dict) else None
                     for e in obj["items"]]
            expected[r.request_id] = (r.user_id, items, False)
    got = {r.request_id: (r.customer_id, None if r["items"] is None else
                          [None if x is None else (x.product_id, x.quantity) for x in r["items"]], r.malformed)
           for r in rb.parse_order_bodies(log).collect()}
    assert got == expected


def test_signup_category_and_login_bodies(log):
    signups, categories, logins = {}, {}, {}
    for r in log.where("method = 'POST'").collect():
        obj = strict_object(r.body)
        if r.path == "/users":
            signups[r.request_id] = ((None, None, None, True) if obj is None else
                                     (text(obj, "first_name"), text(obj, "last_name"), text(obj, "email"), False))
        elif r.path == "/categories":
            categories[r.request_id] = (None, True) if obj is None else (text(obj, "name"), False)
        elif r.path == "/users/login":
            logins[r.request_id] = None if obj is None else normalised(text(obj, "email"))
    assert {r.request_id: (r.first_name, r.last_name, r.email, r.malformed)
            for r in rb.parse_signup_bodies(log).collect()} == signups
    assert {r.request_id: (r.name, r.malformed) for r in rb.parse_category_bodies(log).collect()} == categories
    assert {r.request_id: r.email for r in rb.parse_login_emails(log).collect()} == logins


def test_route_status(log):
    expected = {}
    for r in log.collect():
        if r.method == "POST" and strict_object(r.body) is None:
            expected[r.request_id] = "malformed"
        elif r.body is None:
            expected[r.request_id] = "no_body"
        else:
            expected[r.request_id] = "ok"
    assert {r.request_id: r.status for r in rb.parse_request_log(log).collect()} == expected
