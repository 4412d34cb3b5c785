"""Manifests and proofs against a plain Merkle tree."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopledger.llm.manifest import document_digest, extract_proofs, fold, write_manifest
from shopledger.session import scratch_path

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The top of a tree, and for each leaf its siblings from the bottom up as one text."""
    nodes, at, siblings = leaves, list(range(len(leaves))), [""] * len(leaves)
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 16 * 16
            siblings[leaf] += "".join(nodes[run:i] + nodes[i + 1:run + 16])
            at[leaf] = i // 16
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def expected(rows) -> Counter:
    """(doc_id, leaf, subroot, root, siblings) of every document."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0] or 0, sha("".join(map(field, row)))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(sources[s])]) for s in names}
    root, upper = tree([trees[s][0] for s in names])
    return Counter((doc_id if known else None, leaf, trees[s][0], root, below + above) for s, above in zip(names, upper)
                   for (known, doc_id, leaf), below in zip(sorted(sources[s]), trees[s][1]))


def proofs(spark, docs, **options):
    return extract_proofs(spark, write_manifest(docs, scratch_path(spark, "manifest"), **options))


def summary(found) -> Counter:
    joined = F.array_join(F.flatten(F.transform("path", lambda p: F.array(p["before"], p["after"]))), "")
    return Counter(map(tuple, found.select("doc_id", "digest", "subroot", "root", joined).collect()))


def test_same_trees_as_plain_loops(spark):
    rng = random.Random(4)
    sizes = {"a": 1, "b": 2, "C": 16, "é": 17, "\U00010000": 33, "￿": 256, None: 257, "": 600, "hot": 4100}
    rows = [(rng.randrange(10 ** 9), s, rng.choice(["en", None, "de"]), rng.choice([None, 7, -12]), rng.choice(["É x", "", None]))
            for s, n in sizes.items() for _ in range(n)]
    rows += [(None, "b", None, None, None)] * 3 + [(5, "b", "en", 1, "one"), (5, "b", "en", 1, "two")]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(6)
    assert summary(proofs(spark, docs)) == expected(rows)


@pytest.mark.parametrize("sources", [1, 16, 40, 300])
def test_many_sources(spark, sources):
    rows = [(i, f"s{i % sources}", "en", 1, "text") for i in range(330)]
    assert summary(proofs(spark, spark.createDataFrame(rows, COLUMNS))) == expected(rows)


def test_altered_copies_do_not_lead_to_the_root(spark, documents, no_documents):
    whole = lambda docs: docs.select("*", F.lit("web").alias("source"), F.lit(None).alias("lang"), F.lit(1).alias("n_chars"),
                                     F.upper("text").alias("copy"), F.lit(0).alias("tree"), F.lit(1).alias("digest"))
    found = proofs(spark, whole(documents), received=document_digest(text="copy"))
    rows = found.select("root", "digest", "received", fold(F.col("digest"), F.col("path")).alias("own"),
                        fold(F.col("received"), F.col("path")).alias("copy")).collect()
    assert len(rows) == documents.count()
    assert all(r.own == r.root and (r.copy == r.root) == (r.digest == r.received) for r in rows)
    assert 0 < sum(r.digest == r.received for r in rows) < len(rows)
    assert proofs(spark, whole(no_documents)).count() == 0
