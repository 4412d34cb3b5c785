"""Fingerprints and groups equal a comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

from shopledger.functions.components import connected_components
from shopledger.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicates
from tests.llm.texts import odd_documents


def slow_fingerprint(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values, reach):
    """The smallest value reachable from each, by comparing all pairs."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= reach and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates(documents, no_documents):
    rows = odd_documents()
    assert all(fingerprint(t, 4) == slow_fingerprint(t) for _, t in rows)
    prints = {t: slow_fingerprint(t) for _, t in rows}
    root = components(sorted(set(prints.values())), 4)
    smallest = {}
    for i, t in rows:
        if i is not None:
            smallest[root[prints[t]]] = min(i, smallest.get(root[prints[t]], i))
    got = Counter((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in near_duplicates(documents).collect())
    assert got == Counter((i, prints[t], smallest.get(root[prints[t]])) for i, t in rows)
    assert near_duplicates(no_documents).count() == 0
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len({root[p] for p in prints.values()})


def test_no_link_is_lost_across_shards(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2 ** 63, 1200, dtype=np.uint64)
    # Chains of close fingerprints, one tight cluster and many loners.
    flips = np.uint64(1) << rng.integers(0, 64, (3, 400)).astype(np.uint64)
    near = np.bitwise_xor.accumulate(np.vstack([centres[:400], flips]), axis=0)
    cluster = centres[5] ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64)) ^ np.uint64(3)
    points = np.unique(np.concatenate([centres, near.ravel(), cluster]))
    frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint bigint")
    for shard in (100, 16_384):
        found = connected_components(link_fingerprints(frame, 3, shard=shard))
        got = {r.node % 2 ** 64: r.component for r in found.collect()}
        close = np.bitwise_count(points[:, None] ^ points) <= 3
        root, before = np.arange(len(points)), None
        while before is None or (root != before).any():
            before, root = root, np.where(close, root, len(points)).min(axis=1)
        groups = {}
        for p, r in zip(points.tolist(), root.tolist()):
            groups.setdefault(r, set()).add(got.get(p, p - 2 ** 64 if p >= 2 ** 63 else p))
        assert all(len(g) == 1 for g in groups.values())
        assert len({min(g) for g in groups.values()}) == len(groups)
