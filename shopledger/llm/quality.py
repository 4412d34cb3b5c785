"""Judging documents by how much their n-grams resemble trusted text.

Two multinomials over hashed n-grams are counted: one over all documents, one over
documents that are labelled good.  A document's score is the mean log-likelihood
ratio of its n-grams between the two; text made of n-grams that hardly occur in
trusted documents scores far below zero.  N-grams are the words themselves and the
last three characters of each word, which tell running text from symbol and
punctuation debris.  Everything is a Spark expression; only the fixed-size table of
ratios passes the driver.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import indexes, let

BUCKETS = 1 << 14
# Trusted documents that the target is counted over; their ids are broadcast.
TRUSTED_DOCUMENTS = 20_000
# Half as likely in trusted text as in the corpus, on average over a document's n-grams.
LEAST_SCORE = -0.7
SYMBOLS = r"[#*$%&|<>]+"
BLANKS = " \t\n\x0b\f\r"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def words_of(text: Column) -> Column:
    """The words of ``text``, split at ASCII white space; none for NULL."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(
        F.expr("CAST(array() AS array<string>)"))


def _buckets(word: Column) -> list[Column]:
    """A word's two n-grams as places in the table of ratios."""
    return [F.hash(word).bitwiseAND(BUCKETS - 1),
            F.hash(F.substring(word, -3, 3)).bitwiseAND(BUCKETS - 1) + BUCKETS]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Windows are sorted by their hash, with their positions, so that equal ones are neighbours.
    """
    def count(words: Column) -> Column:
        window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(3)])
        windows = F.sort_array(F.transform(
            indexes(F.size(words) - 2), lambda i: F.struct(window(i).alias("hash"), i.alias("at"))))

        def covered(windows: Column) -> Column:
            same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
            repeated = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
            return F.size(F.array_distinct(F.flatten(F.transform(
                repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

        return let(windows, covered)
    return let(words, count)


def _ratios(docs: DataFrame, labels: DataFrame, trusted_documents: int) -> list[float] | None:
    """Log ratio of each bucket's share in trusted text to its share in all text; None without trusted text."""
    trusted = (labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
               .where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_documents)
               .select("doc_id", F.lit(True).alias("trusted")))
    words = (docs.select("doc_id", words_of(F.col("text")).alias("words"))
             .join(F.broadcast(trusted), "doc_id", "left").select("trusted", F.explode("words").alias("word")))
    counts = (words.select("trusted", F.explode(F.array(*_buckets(F.col("word")))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("good")).collect())
    all_n, all_good = sum(r.n for r in counts), sum(r.good for r in counts)
    if not all_good:
        return None
    # One is added to each bucket, so that unseen n-grams have a finite ratio.
    seen = {r.bucket: (r.n, r.good) for r in counts}
    scale = log((all_n + 2 * BUCKETS) / (all_good + 2 * BUCKETS))
    return [log((good + 1) / (n + 1)) + scale for n, good in (seen.get(b, (0, 0)) for b in range(2 * BUCKETS))]


def judge_quality(docs: DataFrame, labels: DataFrame, *, least_score: float = LEAST_SCORE,
                  trusted_documents: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Measure and judge ``docs`` (doc_id, text, any others) with ``labels`` (doc_id, quality).

    One row per row of ``docs``: ``row`` (all its columns), the measures ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``score``,
    ``base_failed`` (fewer than 50 words, or more than half of them in repeated three-word
    windows) and ``kept``.  NULL and empty texts have no words and fail.  A document is
    trusted if all its labels say 1; without trusted documents only the base rules judge.
    """
    ratios = _ratios(docs.select("doc_id", F.col("text").cast("string")), labels, trusted_documents)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(F.struct("*").alias("row"), text.alias("text"), words_of(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    if ratios is None:
        score = F.lit(0.0)
    else:
        table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
        total = F.aggregate("words", F.lit(0.0), lambda sum_, word: sum_ + sum(
            (F.get(table, bucket) for bucket in _buckets(word)), F.lit(0.0)))
        score = F.when(F.size("words") > 0, total / (2 * F.size("words"))).otherwise(0.0)
    measured = split.select(
        "row", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"), score.alias("score"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)))
