"""Conflict-skipping loads equal a row-by-row load (addresses are made up)."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from shopledger.operators.loading import skip_conflicts
from shopledger.sources.tables import read_table


def serial_load(rows, keys, existing=()):
    taken = {k: {r[i] for r in existing if r[i] is not None} for i, k in enumerate(keys)}
    kept = []
    for row in sorted(set(rows)):
        if any(row[i] is not None and row[i] in taken[k] for i, k in enumerate(keys)):
            continue
        kept.append(row)
        for i, k in enumerate(keys):
            if row[i] is not None:
                taken[k].add(row[i])
    return kept


def serial_ordered_load(rows, existing):
    """rows: (seq, id, email) loaded by seq; keys id and email."""
    taken_ids = {r[0] for r in existing if r[0] is not None}
    taken_emails = {r[1] for r in existing if r[1] is not None}
    kept = []
    for seq, rid, email in sorted(rows):
        if (rid is not None and rid in taken_ids) or (email is not None and email in taken_emails):
            continue
        kept.append((seq, rid, email))
        if rid is not None:
            taken_ids.add(rid)
        if email is not None:
            taken_emails.add(email)
    return kept


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["a", "b", "c", None])), max_size=14),
       st.lists(st.tuples(st.sampled_from([1, 2, 9]), st.sampled_from(["a", "x", None])), max_size=3))
def test_two_keys_equal_a_serial_load(spark, batch, existing):
    rows = [(seq, rid, email) for seq, (rid, email) in enumerate(batch)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "seq bigint, id bigint, email string")
    ex = spark.createDataFrame(existing, "id bigint, email string") if existing else None
    kept, skipped = skip_conflicts(df, ["id", "email"], "seq", ex)
    assert sorted(tuple(r) for r in kept.collect()) == serial_ordered_load(rows, existing)
    assert kept.count() + skipped.count() == len(rows)


def test_chains_resolve_like_a_serial_load(spark):
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, "b")]
    existing = [(9, "a")]
    kept, _ = skip_conflicts(spark.createDataFrame(rows, "id bigint, email string"), ["id", "email"], "id",
                             spark.createDataFrame(existing, "id bigint, email string"))
    assert sorted(tuple(r) for r in kept.collect()) == [(3, "b")]


def test_long_chain_of_clashes(spark):
    """Each row shares its id with the row before and its address with the row after, or the other way round."""
    rows = [(i, (i + 1) // 2, f"a{i // 2}") for i in range(17)]
    kept, _ = skip_conflicts(spark.createDataFrame(rows, "seq bigint, id bigint, email string"), ["id", "email"], "seq")
    assert sorted(tuple(r) for r in kept.collect()) == serial_ordered_load(rows, [])
