"""Money rounding, e-mail rules and distributed key numbering."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shopledger.functions.keys import assign_keys, exclusive_running_sum, in_ranges
from shopledger.functions.money import ratio_to_cents


@pytest.mark.parametrize("amount, count, expected", [
    ("100000.00", 20000001, "0.00"),
    ("0.05", 2, "0.03"),
    ("2384.68", 8, "298.09"),
    ("-0.05", 2, "-0.03"),
    ("35.00", 2, "17.50"),
    ("70.00", 4, "17.50"),
    ("10.00", 0, None),
    (None, 3, None),
])
def test_ratio_rounds_half_away_from_zero_exactly(spark, amount, count, expected):
    df = spark.createDataFrame([(Decimal(amount) if amount else None, count)], "a decimal(31,2), n bigint")
    value = df.select(ratio_to_cents(F.col("a"), F.col("n")).alias("r")).first()["r"]
    assert value == (Decimal(expected) if expected else None)


@pytest.mark.parametrize("ids", [
    list(range(1, 200)),
    [5, 10_000_000, 10_000_001, 3, 77, 123456789],
    [7],
])
@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_keys_follow_the_order_column(spark, ids, buckets):
    rows = [(i, i % 3 != 0) for i in ids]
    df = spark.createDataFrame(rows, "rid bigint, keep boolean").repartition(5)
    got = {r.rid: r.k for r in assign_keys(df, "rid", 1000, "k", where=F.col("keep"), buckets=buckets).collect()}
    expected, n = {}, 1000
    for rid, keep in sorted(rows):
        if keep:
            n += 1
            expected[rid] = n
        else:
            expected[rid] = None
    assert got == expected


def test_running_sum_is_exclusive(spark):
    df = spark.createDataFrame([(i, i * 2) for i in range(1, 50)], "rid bigint, w int")
    got = {r.rid: r.before for r in exclusive_running_sum(df, "rid", F.col("w"), "before", buckets=4).collect()}
    assert got == {i: sum(j * 2 for j in range(1, i)) for i in range(1, 50)}


def test_one_far_off_id_leaves_the_ranges_even(spark):
    ids = spark.range(1, 20_001).union(spark.createDataFrame([(10**15,)], "id bigint"))
    sizes = [r["count"] for r in in_ranges(ids, "id", 8).groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 5_000
    keys = assign_keys(ids, "id", 0, "key", buckets=8)
    assert keys.where("key != least(id, 20001)").count() == 0 and keys.count() == 20_001
