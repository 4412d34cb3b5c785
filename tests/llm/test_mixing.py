"""Mixes come near their targets, treat documents fairly and can be repeated."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopledger.llm import mixing
from shopledger.session import scratch_path


def expected_targets(sizes: dict, weights: dict, most: int) -> dict:
    """Shares by weight; what is above the limit goes to the others, until nothing is."""
    targets, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(targets[s] for s in full)
        rest = [s for s in sizes if s not in full]
        for s in rest:
            targets[s] = left * weights[s] / sum(weights[r] for r in rest)
        above = [s for s in rest if targets[s] > most * sizes[s]]
        if not above:
            return targets
        for s in above:
            targets[s] = most * sizes[s]
        full.update(above)


def mix(spark, docs, weights, **options):
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    return mixing.mix_sources(docs, table, scratch_path(spark, "mix"), **options)


@pytest.mark.parametrize("block", [4096, 5])
def test_sources_come_near_their_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    rng = random.Random(6)
    weights = {"a": 5.0, "b": 2.0, "É": 1.0, None: 5.0, "tiny": 50.0, "silent": 1.0}
    count = {"a": 300, "b": 90, "É": 200, None: 40, "tiny": 2, "silent": 3}
    rows = [(i, s, " ".join(["w"] * (0 if s == "silent" else rng.choice([1, 3, 20, 20, 400]))))
            for s, n in count.items() for i in range(n)]
    rows += [(0, "a", None), (None, "a", " \x85  x\ny "), (1, "a", "same"), (1, "a", "same")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(7)
    found = mix(spark, docs, weights).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)

    sizes, taken, last = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"]
        last[r.source] = max(last[r.source], r["size"])
    targets = expected_targets(sizes, weights, 3)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        ratio = r.target / r.source_size if r.source_size else 0
        assert int(ratio) <= r.copies <= -int(-ratio // 1) <= 3
    assert all(abs(taken[s] - targets[s]) <= last[s] / 2 + 1e-6 for s in sizes)
    assert targets["tiny"] == 3 * sizes["tiny"]

    again = mix(spark, docs.repartition(2), weights)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found))


def test_long_and_short_documents_have_the_same_chance(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(
        F.lit("w "), F.element_at(F.array(F.lit(1), F.lit(5), F.lit(60)), (F.col("id") % 3 + 1).cast("int"))).alias("text"))
    docs = docs.union(spark.createDataFrame([(-1, "b", "w " * 132_000)], docs.schema))
    found = mix(spark, docs, {"a": 0.3, "b": 1.7}).where("source = 'a'").groupBy("size").agg(F.avg("copies")).collect()
    assert len(found) == 3
    assert all(share == pytest.approx(0.3, abs=0.05) for _, share in found), found


def test_extra_columns_and_empty_tables(spark, documents, no_documents):
    named = lambda docs: docs.select("*", F.lit("s").alias("source"), *[F.lit(1).alias(c) for c in ("size", "open", "copies", "block")])
    found = mix(spark, named(documents), {"s": 1.0}).collect()
    assert len(found) == documents.count() and {r.copies for r in found} == {1}
    assert mix(spark, named(no_documents), {"s": 1.0}).count() == 0
