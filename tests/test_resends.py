"""Resent baskets equal a plain comparison of all requests.  All requests are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from shopledger.operators.resends import resent_order_requests
from tests.conftest import rows_of
from tests.shop_fixtures import frame

BASKETS = [[(1, 2)], [(1, 1), (1, 1)], [(1, 2), (2, 1)], [(2, 1), (1, 2)], [None], [(None, None)], [(None, 1)],
           [(1, None)], [], None]


def slow(requests, within):
    found = Counter()
    for number, customer, items, at in requests:
        basket = Counter(item or (None, None) for item in items or [])
        earlier = [n for n, c, other, t in requests if n < number and c == customer and abs(t - at) <= within
                   and Counter(item or (None, None) for item in other or []) == basket]
        if customer and basket and earlier:
            found[number, customer, max(earlier)] += 1
    return found


@pytest.mark.parametrize("hours", [0, 1, 24])
def test_equals_a_plain_comparison(spark, hours):
    chance = random.Random(hours)
    requests = [(i, chance.choice([None, 0, 1, 2]), chance.choice(BASKETS),
                 dt.datetime(2025, 12, 1) + dt.timedelta(hours=i // 4 + chance.choice([0, 0, 0, -30, 26])))
                for i in range(400)]
    within = dt.timedelta(hours=hours)
    expected = slow(requests, within)
    assert expected
    assert rows_of(resent_order_requests(frame(spark, "order_requests", requests), within)) == expected
