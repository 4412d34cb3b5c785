"""Measures equal plain counts, and junk is told from prose."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shopledger.llm.quality import judge_quality, repeated_words
from tests.llm.texts import odd_documents, passage

BLANK = re.compile("[ \t-\r]+")


def expected(text):
    words = [w for w in BLANK.split(text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = {w for w in windows if windows.count(w) > 1} if len(words) < 3000 else set(windows)
    repeated = {i + k for i, w in enumerate(windows) if w in many for k in range(3)}
    lines = [line for line in (text or "").split("\n") if BLANK.sub("", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures(spark, documents, no_documents):
    labels = spark.createDataFrame([(0, 1), (1, 1), (1, 0), (None, 1)], "doc_id bigint, quality int")
    for r in judge_quality(documents, labels).collect():
        n, *_, repeated = counts = expected(r["row"].text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (n < 50 or 2 * repeated > n)
        assert not (r.kept and r.base_failed)
    assert judge_quality(no_documents, labels).count() == 0
    unlabelled = judge_quality(documents, labels.where("false"))
    assert unlabelled.where("kept = base_failed").count() == 0


def test_held_out_documents(spark):
    rng = random.Random(2)
    good = [(i, passage(rng, 12)) for i in range(120)]
    junk = [(i, passage(rng, 12).upper().replace(" ", "$$$ ")) for i in range(120, 160)]
    docs = spark.createDataFrame(good + junk, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 160, 2)], "doc_id bigint, quality int")
    kept = {r["row"].doc_id for r in judge_quality(docs, labels).where("kept").collect()}
    assert kept == {i for i, _ in good}


def test_no_false_repeats_in_a_very_long_text(spark):
    words = F.transform(F.sequence(F.lit(1), F.col("id").cast("int")), lambda i: i.cast("string"))
    assert spark.range(4_200_000, 4_200_001).select(repeated_words(words)).first()[0] == 0
