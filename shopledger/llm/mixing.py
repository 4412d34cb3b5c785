"""Mixing sources to target weights by repeating and leaving out whole documents.

A source whose target is 1.4 times its size should take every document once and four
in ten a second time.  Which ones is settled by pivotal rounding: two documents with open
fractions meet, and one passes as much of its fraction to the other, counted in words,
as it takes for one of them to become whole.  A draw decides the direction, so that every
document keeps its chance.  The sum of words does not change on the way: a source misses
its target by no more than half of one document, the last one open.

Documents first meet within blocks of their source; the one that each block leaves open
meets those of other blocks, and so on up a tree.  Blocks and draws follow from hashes of
the documents, not from how Spark deals them to tasks, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII white space separates words.
WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source that meet in one block, on average.
BLOCK = 4096


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: int) -> DataFrame:
    """(source, source_size, target): the words of all sources shared out by weight.

    ``sizes``: source, source_size; ``weights``: source, weight.  No source gets more than
    ``max_copies`` times its size; what it would get beyond that is shared among the others.
    """
    open_sources = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).select(
        sizes["source"], "source_size", F.col("weight").cast("double").alias("weight"),
        (F.col("source_size") * max_copies).alias("most")).checkpoint()
    left = open_sources.agg(F.sum("source_size")).first()[0] or 0
    full = []
    while True:
        total = open_sources.agg(F.sum("weight")).first()[0] or 1.0
        share = open_sources.withColumn("target", F.lit(float(left)) * F.col("weight") / total)
        above = share.where("target >= most").withColumn("target", F.col("most").cast("double")).checkpoint()
        taken, n = above.agg(F.sum("most"), F.count("*")).first()
        if not n:
            return reduce(DataFrame.unionByName, full, share).select("source", "source_size", "target")
        full.append(above)
        left -= taken
        open_sources = share.where("target < most").drop("target").checkpoint()


def _meet(rows: DataFrame) -> DataFrame:
    """Lets the documents of each (source, block) meet until one at most keeps an open part.

    ``open``: the words of a further copy that a document should give, between 0 and its
    ``size``, or NULL once ``copies`` is settled; ``draw``: a number in [0, 1).  The larger
    documents meet first, so that a small one tends to be left.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict | None = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if waiting is None or (waiting["source"], waiting["block"]) != (row["source"], row["block"]):
                    done += [waiting] if waiting else []
                    waiting = row
                    continue
                # Words that the waiting document can give to the other one, and take from it.
                give = min(waiting["open"], row["size"] - row["open"])
                take = min(waiting["size"] - waiting["open"], row["open"])
                giver, taker, words = (waiting, row, give) if row["draw"] * (give + take) < take else (row, waiting, take)
                emptied, filled = giver["open"] == words, taker["size"] - taker["open"] == words
                giver["open"] = None if emptied else giver["open"] - words
                taker["open"] = None if filled else taker["open"] + words
                taker["copies"] += filled
                settled = [r for r in (waiting, row) if r["open"] is None]
                done += settled
                waiting = next((r for r in (waiting, row) if r["open"] is not None), None)
            yield pa.RecordBatch.from_pylist(done, batch.schema)
        if waiting:
            yield pa.RecordBatch.from_pylist([waiting], batch.schema)

    ordered = (rows.repartition("source", "block")
               .sortWithinPartitions("source", "block", F.desc("size"), "key"))
    return ordered.mapInArrow(run, rows.schema)


def mix_sources(docs: DataFrame, weights: DataFrame, folder: str, max_copies: int = 3, seed: int = 0) -> DataFrame:
    """How many ``copies`` of each document (doc_id, source, text) a mix of the sources takes.

    The mix has as many words as ``docs``, shared out by ``weights`` (source, weight; one row
    per source, NULL being a source too).  Returns doc_id, source, ``size`` (words),
    ``source_size``, ``target`` (words its source should give) and ``copies``, one row per
    document.  NULL and empty texts have no words and are taken as often as their source
    allows in whole copies.  Repeated rows are documents of their own.  Intermediate tables go
    to the new ``folder``.
    """
    spark = docs.sparkSession
    docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("key")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    # One row per source, read back so that Spark knows its size before it joins.
    (source_targets(sources, weights, max_copies).join(sources.select(F.col("source").alias("_source"), "n"),
                                                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
     .write.parquet(f"{folder}/targets"))
    targets = spark.read.parquet(f"{folder}/targets").withColumnRenamed("source", "_source")

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["_source"])).drop("_source")
            .withColumn("copies", F.floor(ratio))
            .withColumn("open", F.nullif((ratio - F.col("copies")) * F.col("size"), F.lit(0.0)))
            .withColumn("block", F.pmod("key", F.ceil(F.col("n") / BLOCK))))
    most_blocks = (targets.agg(F.max("n")).first()[0] or 0) // BLOCK
    settled, level = [rows.where("open IS NULL")], 0
    while True:
        meeting = rows.where("open IS NOT NULL").withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64("key", F.lit(level)), 11) * F.lit(2.0 ** -53))
        _meet(meeting).write.parquet(f"{folder}/met-{level}")
        rows = spark.read.parquet(f"{folder}/met-{level}").drop("draw")
        if not most_blocks:
            break
        settled.append(rows.where("open IS NULL"))
        rows = rows.withColumn("block", F.expr(f"block div {BLOCK}"))
        most_blocks, level = most_blocks // BLOCK, level + 1
    # The one document that a source has left goes to the nearer number of copies.
    last = rows.withColumn("copies", F.col("copies") + F.when(F.col("open") * 2 >= F.col("size"), 1).otherwise(0))
    return reduce(DataFrame.unionByName, settled, last).select(
        "doc_id", "source", "size", "source_size", "target", "copies")
