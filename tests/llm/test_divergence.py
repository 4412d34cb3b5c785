"""Vocabulary comparison against plain loops."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shopledger.llm.divergence import source_divergence
from shopledger.session import scratch_path

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, top: int) -> Counter:
    """(lang, source, part, item, value, rank) for (text, lang, source) rows."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(ASCII_LOWER))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    result = Counter()
    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= 3]
        shares = {}
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        for name, count in [*groups.items(), (None, sum(groups.values(), Counter()))]:
            total = sum(count[t] for t in kept) + len(kept)
            shares[name] = {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}
        far = lambda p, q: (p - q) * (p - q) // q
        for source, count in groups.items():
            own, whole = shares[source], shares[None]
            pairs = [(-sum(far(own[t], shares[o][t]) for t in kept), o.encode(), o) for o in groups if o != source]
            typical = [(-far(own[t], whole[t]), t.encode(), t) for t in kept if count[t] and own[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                result.update((lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(ranked))
    return result


def divergence(spark, docs, top=200) -> Counter:
    return Counter(map(tuple, source_divergence(docs, scratch_path(spark, "terms"), top).collect()))


def test_same_as_plain_loops(spark):
    rng = random.Random(5)
    words = ["The", "the,", "été", "ÉTÉ", "tic-tac-tic", "x\x85y", "a1b", "--", "7", "Ünder", "\U0001F600ok", "(see", "see)"]
    words += [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    text = lambda: rng.choice([" ", "\n", "\t\x0b ", " "]).join(rng.choices(words, k=rng.randrange(0, 40)))
    rows = [(text(), rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "É", "\U00010000", "￿", None]))
            for _ in range(150)]
    rows += [(None, "en", "silent"), ("rare words", "xx", "one"), ("other words", "xx", "two"), ("twice-twice twice", "yy", "s"),
             ("twice", "yy", "t"), ("once. once! (once)", "yy", "t"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    assert divergence(spark, docs, 7) == expected(rows, 7)


def test_extra_columns_and_empty_tables(spark, documents, no_documents):
    named = lambda docs: docs.select("*", F.lit("en").alias("lang"), (F.col("doc_id") % 3).alias("source"),
                                     *[F.lit(1).alias(c) for c in ("term", "chunk", "total", "place", "doc", "n_docs")])
    rows = [(r.text, "en", None if r.source is None else str(r.source)) for r in named(documents).collect()]
    assert divergence(spark, named(documents)) == expected(rows, 200)
    assert not divergence(spark, named(no_documents))
