"""How the vocabulary of each source differs from that of the others and of its language.

Documents repeat the same white-space chunks over and over, so no text is cut into terms.
Tasks count the chunks of their documents; the counts of one chunk then meet in one row,
where the chunk is cut into its terms once, and the terms bring its counts back.

Shares are whole billionths, so all sums are exact and do not depend on the order of adding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# ASCII letters and everything beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
CHUNKS = "lang string, source string, chunk string, n bigint, n_docs bigint, first bigint, last bigint"
# Terms found in fewer documents of a language are not compared.  Two documents can be
# named by the lowest and highest of their numbers, so more than three would need lists.
MIN_DOCS = 3
BILLION = 1_000_000_000
# Numbers in a block of shares that a task compares at once.
BLOCK = 1_000_000


def _count_batch(batch: pa.RecordBatch, first_number: int) -> pa.RecordBatch:
    chunks = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
    found = pc.dictionary_encode(chunks.flatten())
    langs, sources = pc.dictionary_encode(batch["lang"]), pc.dictionary_encode(batch["source"])

    # One number per chunk and document, then one per chunk and group.
    docs, size = batch.num_rows, len(langs.dictionary) * len(sources.dictionary)
    group_of = langs.indices.to_numpy() * len(sources.dictionary) + sources.indices.to_numpy()
    in_docs, times = np.unique(found.indices.to_numpy().astype("i8") * docs + pc.list_parent_indices(chunks).to_numpy(),
                               return_counts=True)
    chunk, doc = np.divmod(in_docs, docs)
    order = np.argsort(in_groups := chunk * size + group_of[doc], kind="stable")
    in_groups, starts, n_docs = np.unique(in_groups[order], return_index=True, return_counts=True)
    lang, source = np.divmod(in_groups % size, len(sources.dictionary))
    return pa.RecordBatch.from_arrays([
        langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), found.dictionary.take(pa.array(in_groups // size)),
        np.add.reduceat(times[order], starts) if len(starts) else starts, n_docs,
        first_number + doc[order][starts], first_number + doc[order][starts + n_docs - 1]],
        names=["lang", "source", "chunk", "n", "n_docs", "first", "last"])


def count_chunks(docs: DataFrame) -> DataFrame:
    """How often each chunk (ASCII letters in lower case) occurs, per language and source.

    Partial counts, one row per batch of documents, with the number of documents that have
    the chunk and the lowest and highest of their numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            if batch.num_rows:
                yield _count_batch(batch, number)
            number += batch.num_rows

    return docs.select("text", "lang", "source").mapInArrow(run, CHUNKS)


def cut_chunks(counts: DataFrame) -> DataFrame:
    """(term, lang, sources, n_docs, first, last): each distinct chunk cut into its terms, with its counts."""
    per_source = (counts.repartition("chunk").groupBy("chunk", "lang", "source")
                  .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.min("first").alias("first"),
                       F.max("last").alias("last")))
    per_lang = per_source.groupBy("chunk", "lang").agg(
        F.collect_list(F.struct("source", "n")).alias("sources"), F.sum("n_docs").alias("n_docs"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    chunks = per_lang.groupBy("chunk").agg(
        F.collect_list(F.struct("lang", "sources", "n_docs", "first", "last")).alias("found"))
    return (chunks.select(F.explode(F.regexp_extract_all("chunk", F.lit(TERM), 0)).alias("term"), "found")
            .select("term", F.inline("found")))


def _common(found: DataFrame) -> DataFrame:
    """(lang, term) of the terms in at least MIN_DOCS documents of the language."""
    # A chunk in enough documents stands for that many, which need no numbers.
    docs = F.when(F.col("n_docs") < MIN_DOCS, F.array("first", "last")).otherwise(
        F.array(*[F.lit(-1 - i).cast("bigint") for i in range(MIN_DOCS)]))
    return (found.select("lang", "term", F.explode(docs).alias("doc")).distinct()
            .groupBy("lang", "term").count().where(F.col("count") >= MIN_DOCS).select("lang", "term"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, at least 1."""
    scaled = (count.cast("decimal(20,0)") + 1).cast("decimal(21,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, (total + terms).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(shares: DataFrame) -> DataFrame:
    """(lang, a, b, value): distances between the shares of sources ``a`` and ``b``, summed over terms.

    ``shares``: per term its language, the share that it has in each source without it
    (``absent``), and the places and shares of the sources that have it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = pc.dictionary_encode(batch["lang"])
            for code, lang in enumerate(langs.dictionary):
                rows = batch.filter(pc.equal(langs.indices, code))
                absent = np.array(rows["absent"][0].as_py())
                sums = np.zeros((len(absent), len(absent)), "i8")
                step = max(1, BLOCK // len(absent))
                for block in (rows.slice(i, step) for i in range(0, rows.num_rows, step)):
                    held = np.tile(absent, (block.num_rows, 1))
                    held[pc.list_parent_indices(block["places"]), pc.list_flatten(block["places"])] = (
                        pc.list_flatten(block["shares"]))
                    for a in range(len(absent)):
                        sums[a] += ((held[:, a, None] - held) ** 2 // held).sum(axis=0)
                a, b = np.indices(sums.shape).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * sums.size, pa.string()), a, b, sums.ravel()],
                                                 names=["lang", "a", "b", "value"])

    parts = shares.select("lang", "absent", "places", "shares").mapInArrow(run, "lang string, a bigint, b bigint, value bigint")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, folder: str, top: int = 200) -> DataFrame:
    """Compares the sources of ``docs`` (text, lang, source) within each language.

    Part ``pair``: per source, each other source of the language, with the distance between
    their vocabularies.  Part ``term``: per source, the ``top`` terms that it uses more than
    the language does.  Both rank by ``value``, the largest first.  NULL texts, languages
    and sources count as empty; repeated rows count as documents of their own.  A source
    without terms is compared like any other, and an empty table gives no rows.  Counts go
    to the new ``folder``.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    cut_chunks(count_chunks(docs)).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    (found.join(_common(found), ["lang", "term"]).select("lang", "term", F.inline("sources"))
     .groupBy("lang", "term", "source").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/terms"))
    terms = spark.read.parquet(f"{folder}/terms")

    # One row per source; the result has a row for every two of them, so these stay few.
    by_lang = Window.partitionBy("lang")
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = terms.groupBy("lang").agg(F.countDistinct("term").alias("terms"))
    (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(kept, "lang", "left")
     .fillna(0, ["total", "terms"])
     .withColumn("place", F.row_number().over(by_lang.orderBy("source")) - 1)
     .withColumn("lang_total", F.sum("total").over(by_lang)).write.parquet(f"{folder}/sources"))
    sources = spark.read.parquet(f"{folder}/sources")

    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    lists = sources.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", absent.alias("p")))),
                                                    lambda s: s["p"]).alias("absent"))
    shares = (terms.join(sources, ["lang", "source"])
              .withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
              .groupBy("lang", "term", "terms", "lang_total")
              .agg(F.sum("n").alias("n"), F.collect_list(F.struct("source", "place", "p")).alias("held"))
              .withColumn("q", _share(F.col("n"), F.col("lang_total"), F.col("terms"))))
    sums = _pair_sums(shares.join(lists, "lang").select(
        "lang", "absent", F.col("held.place").alias("places"), F.col("held.p").alias("shares")))
    a = sources.select("lang", "source", F.col("place").alias("a"))
    b = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = (a.join(b, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    typical = (shares.select("lang", "term", "q", F.inline("held")).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       _distance(F.col("p"), F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top)))
