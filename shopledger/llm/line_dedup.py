"""Removing passages of lines that occurred before, anywhere in a corpus.

Every three consecutive lines (blank ones skipped) form a window.  Windows are
hashed and counted over all documents; the first occurrence of a window stays, and
the lines covered by any later one go.  Every line removed was therefore seen
earlier, and text that occurs once is never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import indexes, let

WINDOW = 3


def _filled(lines: Column) -> Column:
    """Positions of the lines that are not blank."""
    return F.filter(indexes(F.size(lines)), lambda i: F.get(lines, i).rlike(r"\S"))


def _windows(text: Column) -> Column:
    """Hash of every window, in order."""
    def of(lines: Column) -> Column:
        return let(_filled(lines), lambda filled: F.transform(
            indexes(F.size(filled) - (WINDOW - 1)),
            lambda i: F.xxhash64(*[F.get(lines, F.get(filled, i + k)) for k in range(WINDOW)])))
    return let(F.split(text, "\n"), of)


def _without(lines: Column, later: Column) -> Column:
    """Positions of the lines that stay when the windows numbered ``later`` go, blank lines inside included."""
    covered = let(_filled(lines), lambda filled: F.flatten(F.transform(
        later, lambda i: F.sequence(F.get(filled, i), F.get(filled, i + (WINDOW - 1))))))
    return F.array_except(indexes(F.size(lines)), covered)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove lines in later occurrences of three-line windows from ``docs`` (doc_id, text, any others).

    One row per row of ``docs``: ``row`` (all its columns), ``text`` (what is left),
    ``n_lines`` and ``n_removed``.  Occurrences are ordered by doc_id (missing ids first),
    then a hash of the text, then position.  Rows with the same doc_id and text are one
    document and keep the same lines.  NULL text stays NULL, with no lines; texts
    of fewer than three lines that are not blank stay whole.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                        F.col("text").cast("string").alias("text"))
    keyed = keyed.withColumn("key", F.xxhash64("id", "text"))
    windows = (keyed.where("text IS NOT NULL").select("id", "key", F.posexplode(_windows(F.col("text"))))
               .select("id", "key", F.col("pos").alias("at"), F.col("col").alias("window")))
    place = F.struct("id", "key", "at")
    # Both aggregates combine before their shuffles: a passage on very many documents is one row per task.
    first = (windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first != last"))
    later = (windows.join(first, "window").where(place != F.col("first"))
             .groupBy("id", "key").agg(F.collect_set("at").alias("later"))  # at most one per line of a text
             .withColumnsRenamed({"id": "later_id", "key": "later_key"}))
    marked = keyed.join(later, keyed["id"].eqNullSafe(later["later_id"]) & (keyed["key"] == later["later_key"]), "left")
    lines = F.split("text", "\n")
    kept = F.when(F.col("later").isNull(), F.col("text")).otherwise(let(lines, lambda lines: F.array_join(
        F.transform(_without(lines, F.col("later")), lambda i: F.get(lines, i)), "\n")))
    counted = F.when(F.col("later").isNull(), 0).otherwise(
        let(lines, lambda lines: F.size(lines) - F.size(_without(lines, F.col("later")))))
    return marked.select("row", kept.alias("text"),
                         F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("bigint").alias("n_lines"),
                         counted.cast("bigint").alias("n_removed"))
