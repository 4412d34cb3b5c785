"""Benchmark windows are found wherever they occur."""

from __future__ import annotations

import random
import re
from collections import Counter

from shopledger.llm.decontamination import drop_contaminated, find_benchmark_text
from tests.llm.texts import odd_documents, sentence

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    document, hit, found = words(text), set(), set()
    for item, item_text in items:
        of_item = words(item_text)
        n = min(10, len(of_item))
        windows = {tuple(of_item[i:i + n]) for i in range(len(of_item) - n + 1)} if n else set()
        for i in range(len(document) - n + 1) if n else ():
            if tuple(document[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add("" if item is None else str(item))
    return len(document), len(hit), tuple(sorted(found))


def test_same_as_comparing_every_window(spark, documents, no_documents):
    rng, rows = random.Random(5), odd_documents()
    items = [(1, rows[0][1].upper() + "!"), (10, sentence(rng, 30)), (2, " ".join(rows[6][1].split()[:14])), (3, "tick tock"),
             (4, None), (5, "..."), (None, rows[7][1]), (2, rows[8][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_chars in (8_000_000, 200):  # the small bound scans in several passes
        found = find_benchmark_text(documents, benchmark, block_chars=block_chars).select("row.doc_id", "n_words", "spans", "items")
        got = Counter((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), tuple(r["items"])) for r in found.collect())
        assert got == Counter((i, *expected(t, items)) for i, t in rows)
    clean = drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert Counter(r.doc_id for r in clean.collect()) == Counter(i for i, t in rows if not expected(t, items)[1])
    assert find_benchmark_text(no_documents, benchmark).count() == 0
    assert drop_contaminated(documents, benchmark.where("false")).count() == len(rows)
